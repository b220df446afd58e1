"""Approximate metrics that use sketches and random sampling to trade a known error for much less computation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktally.functions import money
from docktally.functions.expressions import (
    constant,
    with_columns,
    case_when,
    is_in,
    select_columns,
    aggregate_by,
)
from docktally.operators import intake, rating, shopping
from docktally.plans import ranking
from docktally.plans.staging import materialize_summary, stage
from docktally.sources.card import RateCard
from docktally.sources.schemas import MANIFEST

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Sketches with 2^14 entries are exact up to that many labels, with a 0.8% standard error above that.
SKETCH_LG_NOM_ENTRIES = 14

# Multiple of the expected sample size to retain while the exact row count per service is still unknown.
OVERSAMPLING_FACTOR = 1.5


def compute_cost_quantiles(shipments: DataFrame) -> DataFrame:
    """Compute the approximate median and tail quantiles of cost per package for each client and carrier."""
    quantiles = (
        f"percentile_approx(expected_total, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return aggregate_by(
        shipments,
        ["client", "carrier"],
        shipments="count(*)",
        p50_cost=f"{quantiles}[0]",
        p90_cost=f"{quantiles}[1]",
        p99_cost=f"{quantiles}[2]",
        max_cost="max(expected_total)",
    )


def estimate_distinct_billed_labels(lines: DataFrame) -> DataFrame:
    """Estimate the number of distinct labels each carrier billed, per month and year to date.

    Year-to-date counts merge the monthly theta sketches, so the lines are scanned once. A sketch keeps
    the smallest hashes, which makes the estimates independent of row order.
    """
    monthly_sketches = aggregate_by(
        with_columns(lines, invoice_month="trunc(invoice_date, 'month')"),
        ["carrier", "invoice_month"],
        lines="count(*)",
        sketch=f"theta_sketch_agg(tracking_id, {SKETCH_LG_NOM_ENTRIES})",
    )
    ytd_window = "PARTITION BY carrier, year(invoice_month) ORDER BY invoice_month"
    return select_columns(
        monthly_sketches,
        "carrier",
        "invoice_month",
        "lines",
        labels="theta_sketch_estimate(sketch)",
        labels_ytd=f"theta_sketch_estimate(theta_union_agg(sketch, {SKETCH_LG_NOM_ENTRIES}) OVER ({ytd_window}))",
    )


def sample_per_service(
    shipments: DataFrame,
    sampling_interval: int,
    min_sample_size: int,
    estimated_sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Draw an exact-size uniform sample stratified by service, adding ``population`` and ``sample_size``.

    Selects the shipments with the smallest hashes, so the sample is deterministic. One pass counts the rows
    in every hash bucket (``slice``) and retains the buckets needed according to ``estimated_sizes``. If that
    retains too few rows, a second pass uses the exact sizes, and a third falls back to retaining all rows.
    """
    bucket_bits = (
        sampling_interval * ranking.get_bucket_count(shipments.sparkSession)
    ).bit_length()
    hash_expr = "xxhash64(tracking_id)"
    cutoff_cases = []
    for service, size in (estimated_sizes or {}).items():
        fraction = OVERSAMPLING_FACTOR * max(
            min_sample_size / size, 1 / sampling_interval
        )
        cutoff_cases.append(
            (
                f"service = {constant(service)}",
                f"slice <= {int(fraction * 2**bucket_bits)}",
            )
        )
    is_retained = case_when(cutoff_cases, "true")
    bucketed = select_columns(
        shipments,
        "service",
        slice=f"shiftrightunsigned({hash_expr}, {64 - bucket_bits})",
        row="struct(*)",
    )
    masked = with_columns(bucketed, row=f"IF({is_retained}, row, NULL)")
    row_counts = stage(
        aggregate_by(masked, ["service", "slice", "row"], held="count(*)"), "sample"
    )

    bucket_sizes = with_columns(
        aggregate_by(row_counts, ["service", "slice"], held="sum(held)"),
        population="sum(held) OVER (PARTITION BY service)",
        before="sum(held) OVER (PARTITION BY service ORDER BY slice) - held",
    )
    target_size = f"least(population, greatest({min_sample_size}, (population + {sampling_interval - 1}) div {sampling_interval}))"
    required_buckets = materialize_summary(
        with_columns(bucket_sizes, sample_size=target_size).filter(
            "before < sample_size"
        )
    )
    if not required_buckets.filter(f"NOT {is_retained}").isEmpty():
        exact_sizes = dict(
            required_buckets.select("service", "population").distinct().collect()
        )
        return sample_per_service(
            shipments,
            sampling_interval,
            min_sample_size,
            None if exact_sizes == estimated_sizes else exact_sizes,
        )
    rank_expr = f"before + row_number() OVER (PARTITION BY service, slice ORDER BY {hash_expr}, tracking_id)"
    retained_rows = row_counts.filter("row IS NOT NULL").select("slice", "row.*")
    candidates = retained_rows.join(
        F.broadcast(required_buckets), ["service", "slice"]
    )  # Broadcasts at most services x buckets rows
    return with_columns(candidates, place=rank_expr).filter("place <= sample_size")


def estimate_savings_from_sample(
    manifest: DataFrame,
    card: RateCard,
    sampling_interval: int = 20,
    min_sample_size: int = 500,
) -> DataFrame:
    """Estimate each service's rate-shopping savings and their standard error by pricing only a sample.

    Stratum sizes are estimated from the services requested in the raw ``manifest``. Sampled rows are
    pruned to the columns needed for pricing.
    """
    requested_counts = (
        manifest.filter(is_in("service", card.service_names)).groupBy("service").count()
    )
    parcels = rating.resolve_service(
        intake.ManifestDeduplicator(manifest).accepted(card), card
    )
    pricing_inputs = parcels.select("tracking_id", *rating.PRICING_INPUT_COLUMNS)
    sample = sample_per_service(
        pricing_inputs,
        sampling_interval,
        min_sample_size,
        dict(requested_counts.collect()),
    )
    null_columns = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in MANIFEST.columns.items()
        if name not in pricing_inputs.columns
    }
    rated = rating.rate_shipments(
        with_columns(sample, **null_columns), card, keep=("population",)
    )
    plan = shopping.build_least_cost_plan(rated, card, keep=["population"])
    finite_population_correction = "(1 - count(*) / max(population))"
    variance = "coalesce(var_samp(savings), 0D)"
    return aggregate_by(
        plan,
        ["current_service"],
        shipments="max(population)",
        sampled="count(*)",
        estimated_savings=f"{money.total('savings')} * (max(population) / count(*))",
        standard_error=f"max(population) * sqrt({finite_population_correction} * {variance} / count(*))",
    )
