"""Compute the expected cost of each shipment under the contract.

Rating is a projection: it requires no join or shuffle, and works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from docktally.functions import parcel, tariff
from docktally.functions.expressions import (
    constant,
    with_columns,
    index_of,
    select_columns,
)
from docktally.functions.money import round_to_cents
from docktally.plans.formulas import add_pushdown_barrier, limit_codegen_method_size
from docktally.sources.card import RateCard
from docktally.sources.prices import PriceList
from docktally.sources.schemas import MANIFEST

# The manifest columns that a price depends on.
PRICING_INPUT_COLUMNS = (
    "service",
    "tier",
    "zone",
    "ship_date",
    "manifest_weight_lb",
    *parcel.DIMENSION_COLUMNS,
    "is_residential",
    "das_type",
    "address_correction",
)


def add_pricing_barrier(priced: DataFrame) -> DataFrame:
    """Prevent predicate pushdown from inlining price expressions into filters.

    Filters on manifest columns or ``month`` are still pushed down to the scan. ``service`` is excluded
    because the service used is derived from the coverage rules.
    """
    return add_pushdown_barrier(
        priced, given={*MANIFEST.columns, "month"} - {"service"}
    )


def service_index_expr(card: RateCard, service: str = "service") -> str:
    """Build an expression for the catalog index of the service named in the given column."""
    return index_of(constant(card.service_names), service)


def build_lookup_keys(card: RateCard) -> dict[str, str]:
    """Build the key columns used to look up tariff terms by service, tier and zone."""
    return {
        "service_no": service_index_expr(card),
        "tier_no": index_of(constant(card.tiers), "tier"),
        "distance": tariff.DISTANCE,
    }


def with_rating_inputs(parcels: DataFrame, card: RateCard) -> DataFrame:
    """Add the input columns for the tariff formulas: cube, size flags, season and lookup keys."""
    limit_codegen_method_size(parcels.sparkSession)
    return with_columns(
        parcels,
        **build_lookup_keys(card),
        box_cube_in3=parcel.CUBE,
        month="month(ship_date)",
        in_peak=tariff.in_peak_season(card.fees),
        **parcel.size_flags(card.limits),
    )


def resolve_service(accepted: DataFrame, card: RateCard) -> DataFrame:
    """Add rating inputs and fall back to the default service if the requested one does not cover a parcel.

    ``service`` is overwritten with the service used. Coverage is not rechecked for the default service.
    """
    terms = card.tariff()
    is_covered = terms.covered()
    routed = with_columns(
        with_rating_inputs(accepted, card),
        requested_service="service",
        **terms.coverage(),
        service_no=f"IF({is_covered}, service_no, 0)",
    )
    return with_columns(
        routed,
        covered=" AND ".join(terms.coverage()),
        **{term: terms[term] for term in ("service", "carrier", "mode", "dim_divisor")},
        discount_pct=terms.discount_pct(),
        fuel_pct=terms.fuel_pct(),
        promised_days=terms.transit_days(),
    )


def with_billable_weight(parcels: DataFrame, card: RateCard) -> DataFrame:
    """Add the uncapped ``actual_lb`` and ``dim_lb``, and the capped ``billable_lb``."""
    terms = card.tariff()
    return with_columns(
        parcels,
        actual_lb=parcel.round_up_weight("manifest_weight_lb"),
        dim_lb=parcel.round_up_weight(f"box_cube_in3 / {terms['dim_divisor']}"),
        billable_lb=terms.billable_lb(),
    )


def quote_parcels(
    parcels: DataFrame, card: RateCard, prices: PriceList | None = None
) -> DataFrame:
    """Add an unrounded quote (weights, base, six fees, fuel and total) to parcels that have rating inputs.

    For a what-if quote, pass ``card.changed(...)``, or use ``prices`` to override individual tariff
    prices. The service is unchanged and its coverage is not rechecked.
    """
    terms = card.tariff()
    with_weights = with_billable_weight(parcels, card)
    if prices:
        terms = replace(terms, listed_price="listed_base")
        with_weights = prices.look_up(with_weights, "billable_lb", terms.listed_price)
    charges = terms.charges()
    published_price = terms.published_price("billable_lb")
    with_charges = with_columns(with_weights, published_base=published_price, **charges)
    return with_columns(
        with_charges, **tariff.charge_totals({column: column for column in charges})
    )


def rate_shipments(
    accepted: DataFrame, card: RateCard, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return each accepted shipment with its contracted charges and delivery outcome.

    Each ``expected_`` amount is rounded independently, so their sum can differ from the total by a cent.
    """
    rated = select_columns(
        quote_parcels(resolve_service(accepted, card), card),
        *keep,
        "tracking_id",
        "ship_date",
        "month",
        "client",
        "origin_dc",
        "zone",
        "service",
        "carrier",
        "mode",
        "tier",
        "discount_pct",
        "manifest_weight_lb",
        *parcel.DIMENSION_COLUMNS,
        "box_id",
        "item_cube_in3",
        "box_cube_in3",
        "is_residential",
        "das_type",
        "address_correction",
        "billable_lb",
        expected_base=round_to_cents("base"),
        expected_resi=round_to_cents("acc_residential"),
        expected_das=round_to_cents("acc_das"),
        expected_ah=round_to_cents("acc_additional_handling"),
        expected_lp=round_to_cents("acc_large_package"),
        expected_addr=round_to_cents("acc_address_correction"),
        expected_peak=round_to_cents("acc_peak"),
        expected_fuel_pct="fuel_pct",
        expected_accessorials=round_to_cents("accessorials"),
        expected_fuel=round_to_cents("fuel"),
        expected_total=round_to_cents("total"),
        promised_days="promised_days",
        actual_days="actual_days",
        delivered_late="coalesce(actual_days > promised_days, false)",
        service_guaranteed="mode = 'Air'",
    )
    return add_pricing_barrier(rated)


def price_list(services: DataFrame, card: RateCard) -> DataFrame:
    """Explode services into one row per covered zone and weight, with the published price and transit days."""
    service_zones = with_columns(
        services,
        service_no=service_index_expr(card),
        zone="explode(sequence(min_zone, max_zone))",
    )
    terms = card.tariff()
    return with_columns(
        with_columns(
            service_zones,
            distance=tariff.DISTANCE,
            weight_lb="explode(sequence(1, max_weight))",
        ),
        published_base=terms.published_price("weight_lb"),
        transit_days=terms.transit_days(),
    )
