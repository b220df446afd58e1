"""Manifest queries: ingestion, service coverage, weights, fees and contracted prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docktally.books import Books
from docktally.config import RateChange
from docktally.functions.expressions import with_columns
from docktally.functions.tariff import FEES
from docktally.jobs import loading
from docktally.jobs.amendments import merge_amendments
from docktally.jobs.outputs import Outputs
from docktally.jobs.publication import publish
from docktally.operators import rating, scorecards
from docktally.plans.concurrency import run_concurrently
from docktally.sources import schemas
from docktally.sources.prices import PriceList
from docktally.sources.readers import read_table


def manifest_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the manifest, write the valid rows and quarantine the rest.

    Returns one row per distinct manifest row, with its occurrence count and the first matching status:
    missing_value, bad_measure, unknown_code, conflicting_key or accepted. All other queries use the
    accepted rows only.
    """
    accepted, rejected = loading.load_manifest(
        Books(spark, data_dir), Outputs(spark, output_dir)
    )
    all_rows = with_columns(accepted, status="'accepted'").unionByName(rejected)
    return all_rows.selectExpr(
        "tracking_id",
        "ship_date",
        "client",
        "service",
        "manifest_weight_lb",
        "copies",
        "status",
    )


def rate_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each shipment's expected cost and late-delivery flag to a table partitioned by month.

    Returns one row per accepted shipment, read back from the table. Rejected rows are quarantined. If
    ``output_dir`` is set, the rows are also published to ``data/shipments.parquet`` under it.
    """
    books = Books(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    books.require("labels", "card")
    books.card.require()
    shipments, _ = run_concurrently(
        spark,
        lambda: loading.store_rated_manifest(books, outputs),
        lambda: loading.quarantine_manifest(books, outputs),
    )
    if output_dir:
        publish(spark, output_dir, shipments=shipments)
    return shipments


def manifest_amendment_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections, late-arriving labels and voids into the stored rated manifest.

    Returns one row per remaining label. ``amendment_id`` identifies the amendment that took effect, and is
    null for a label that was never amended.
    """
    amendments = read_table(spark, data_dir, schemas.AMENDMENTS)
    merged = merge_amendments(
        Books(spark, data_dir), Outputs(spark, output_dir), amendments
    )
    return merged.selectExpr(
        "tracking_id",
        "amendment_id",
        "ship_date",
        "client",
        "service",
        "billable_lb",
        "expected_total",
        "delivered_late",
    )


def rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published price and transit days for every zone and weight that each service covers."""
    services = read_table(spark, data_dir, schemas.SERVICES)
    return rating.price_list(services, Books(spark, data_dir).card).selectExpr(
        "service",
        "zone",
        "weight_lb",
        "carrier",
        "mode",
        "published_base",
        "transit_days",
    )


def service_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each shipment is eligible for its requested service, and the service used.

    A parcel outside the service's zones, weight limit or Postal size limit falls back to the default service.
    """
    return Books(spark, data_dir).parcels.selectExpr(
        "tracking_id",
        "requested_service",
        "zone_ok",
        "weight_ok",
        "size_ok",
        "covered",
        "service",
    )


def contract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's carrier, DIM divisor, discount, fuel index and promised transit days."""
    return Books(spark, data_dir).parcels.selectExpr(
        "tracking_id",
        "service",
        "carrier",
        "mode",
        "dim_divisor",
        "month",
        "discount_pct",
        "fuel_pct",
        "promised_days",
    )


def billable_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's actual, DIM and billable weight, and its size surcharge flags."""
    books = Books(spark, data_dir)
    return rating.with_billable_weight(books.parcels, books.card).selectExpr(
        "tracking_id",
        "actual_lb",
        "dim_lb",
        "billable_lb",
        "additional_handling",
        "large_package",
    )


def accessorial_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's six accessorial fees and their sum.

    Postal services charge no accessorials, and the large package fee replaces the additional handling fee.
    """
    books = Books(spark, data_dir)
    return rating.quote_parcels(books.parcels, books.card).selectExpr(
        "tracking_id", *FEES, "accessorials"
    )


def shipment_quote(
    spark: SparkSession,
    data_dir: str,
    change: RateChange = RateChange(),
    prices: DataFrame | None = None,
    divisors: dict[str, int] | None = None,
) -> DataFrame:
    """Return each shipment's full unrounded quote, with an optional rate change, price list or divisors."""
    books = Books(spark, data_dir)
    card = books.card.changed(change).with_divisors(divisors or {})
    quotes = rating.quote_parcels(
        books.parcels, card, None if prices is None else PriceList(prices)
    )
    return rating.add_pricing_barrier(quotes).selectExpr(
        "tracking_id",
        "billable_lb",
        "published_base",
        "base",
        *FEES,
        "accessorials",
        "fuel_pct",
        "fuel",
        "total",
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and promised delivery times by service, zone and month."""
    return scorecards.delivery_performance(Books(spark, data_dir).shipments)
