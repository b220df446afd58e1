"""Queries for next year's rates and other what-if rate cards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from docktally.books import Books
from docktally.config import NEXT_YEAR_RATE_CHANGE, RateChange
from docktally.functions.expressions import with_columns
from docktally.jobs.outputs import Outputs
from docktally.jobs.rate_outlook import publish_proposal, publish_rate_change
from docktally.operators import rate_change, rating
from docktally.sources import schemas
from docktally.sources.card import read_scenarios
from docktally.sources.readers import read_table

# Default proposal, used when none is given: per-cell price changes scattered between -4% and +12%, and a
# lower DIM divisor for every second service in the catalog.
TRIAL_PRICE = "published_base * (96 + (7 * zone + 13 * weight_lb) % 17) / 100"
TRIAL_DIVISOR = 120


def forward_rate_card(
    spark: SparkSession, data_dir: str, change: RateChange = NEXT_YEAR_RATE_CHANGE
) -> DataFrame:
    """Return next year's published prices and DIM divisors alongside the current ones."""
    services = read_table(spark, data_dir, schemas.SERVICES)
    return rate_change.forward_price_list(services, Books(spark, data_dir).card, change)


def rate_change_detail(
    spark: SparkSession, data_dir: str, change: RateChange = NEXT_YEAR_RATE_CHANGE
) -> DataFrame:
    """Reprice each of this year's shipments on next year's rate card."""
    books = Books(spark, data_dir)
    return rate_change.change_detail(books.shipments, books.card, change)


def rate_change_summary(
    spark: SparkSession, data_dir: str, change: RateChange = NEXT_YEAR_RATE_CHANGE
) -> DataFrame:
    """Compare next year's effective increase on the actual shipment mix with the announced rate."""
    books = Books(spark, data_dir)
    spend = rate_change.repriced_spend(
        books.shipments, books.card, change, by_lever=False
    )
    return rate_change.change_summary(spend, change)


def rate_change_levers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    change: RateChange = NEXT_YEAR_RATE_CHANGE,
) -> DataFrame:
    """Publish next year's increase broken down by cost driver, with its summary and shipment detail.

    The four drivers are base rates, the DIM divisor, accessorial fees and the fuel index. The announced
    rate covers base rates only.
    """
    return publish_rate_change(
        Books(spark, data_dir), Outputs(spark, output_dir), change
    ).levers


def rate_change_mitigation(
    spark: SparkSession, data_dir: str, change: RateChange = NEXT_YEAR_RATE_CHANGE
) -> DataFrame:
    """Compute how much of next year's increase each client can offset by changing its service mix."""
    books = Books(spark, data_dir)
    return rate_change.mitigation(books.shipments, books.card, change)


def rate_scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend per carrier under every what-if scenario, for budgeting and negotiation."""
    books = Books(spark, data_dir)
    return rate_change.scenario_sweep(
        books.shipments, books.card, read_scenarios(spark, data_dir)
    )


def proposed_tariff_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prices: DataFrame | None = None,
    divisors: Mapping[str, int] | None = None,
) -> DataFrame:
    """Reprice every shipment under a carrier's proposed price list, proposed divisors, and both combined.

    ``prices`` has one published_base per service, zone and weight_lb, and ``divisors`` maps services to
    new divisors. The per-service impact is written to the ``proposed_tariff_by_service`` report.
    """
    books = Books(spark, data_dir)
    current_prices = rating.price_list(
        read_table(spark, data_dir, schemas.SERVICES), books.card
    )
    if prices is None and divisors is None:
        prices = with_columns(current_prices, published_base=TRIAL_PRICE)
        divisors = {
            svc.service: TRIAL_DIVISOR
            for svc in books.card.services
            if svc.service_ord % 2
        }
    proposed_prices = current_prices if prices is None else prices
    return publish_proposal(
        books, Outputs(spark, output_dir), proposed_prices, divisors or {}
    ).detail
