"""Anomaly scoring for invoice lines that pass every audit rule.

No rule checks the billed zone, delivery area and size fees, or whether a total equals the sum of its
components, so each line is evaluated on several overcharge signals. Each excess gets a rarity weight,
based on Goldstein and Dengel's histogram-based outlier score (2012): 1 if one in ten lines of the same
service has an excess that large, 3 for one in a thousand. The score is the rarity-weighted sum of the
excess dollars, so a rare difference of a few cents ranks below a real overcharge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktally.functions import money
from docktally.functions.expressions import (
    array_expr,
    with_columns,
    index_of,
    element_at_index,
    select_columns,
    struct_expr,
    aggregate_by,
)
from docktally.plans import ranking
from docktally.plans.staging import materialize_summary, stage

# Maps each overcharge signal to the SQL expression for its excess in dollars.
SIGNALS = {
    "zone_above_manifest": "IF(zone_billed > zone, variance_usd, 0D)",
    "other_service_billed": "IF(service <> service_used, variance_usd, 0D)",
    "base_above_contract": "billed_base - expected_base",
    "fees_above_contract": "billed_accessorials - expected_accessorials",
    "fuel_above_index": "billed_fuel - fuel_bearing * expected_fuel_pct",
    "total_above_its_parts": "billed_total - billed_base - billed_accessorials - billed_fuel",
}
UNMATCHED = "no_shipment_on_file"

# An excess of this many cents or fewer is treated as rounding error.
ROUNDING_TOLERANCE_CENTS = 2
# Excesses are binned on a log2 scale; the last bin has no upper bound.
BINS_PER_SIGNAL = 32


def _excess_cents_expr(excess: str) -> str:
    # Cap at the line's total variance, since an excess offset by other charges costs nothing.
    cents = money.cents(f"least({excess}, variance_usd)")
    return f"IF(matched AND {cents} > {ROUNDING_TOLERANCE_CENTS}, {cents}, 0D)"


def _bin_index_expr(signal_no: int) -> str:
    log_bin = f"int(least(floor(log2(greatest(cents[{signal_no}], 1))), {BINS_PER_SIGNAL - 1}))"
    return f"{signal_no * BINS_PER_SIGNAL} + {log_bin}"


def _compute_rarity_by_service(binned_df: DataFrame) -> DataFrame:
    counts_df = aggregate_by(
        with_columns(binned_df, bin="explode(bins)"),
        ["service", "bin"],
        lines="count(*)",
    )
    partition = f"PARTITION BY service, bin div {BINS_PER_SIGNAL}"
    inverse_tail_prob = f"sum(lines) OVER ({partition}) / sum(lines) OVER ({partition} ORDER BY bin DESC)"
    return aggregate_by(
        with_columns(counts_df, score=f"log10({inverse_tail_prob})"),
        ["service"],
        rarity="map_from_entries(collect_list(struct(bin, score)))",
    )


def score_anomalies(screened_df: DataFrame) -> DataFrame:
    """Return the anomaly score, main signal and rank of every line without an exception.

    Unmatched lines have no contract price to compare with. They score 0 and rank last, ordered by amount.
    """
    output_columns = (
        "invoice_line_id",
        "tracking_id",
        "client",
        "carrier",
        "service",
        "billed_total",
        "expected_total",
        "variance_usd",
    )
    excess_df = select_columns(
        screened_df.filter("exception_type = 'none'"),
        *output_columns,
        "matched",
        cents=array_expr(map(_excess_cents_expr, SIGNALS.values())),
    )
    binned_df = with_columns(
        stage(excess_df, "signals"),
        bins=array_expr(map(_bin_index_expr, range(len(SIGNALS)))),
    )
    rarity_df = F.broadcast(
        materialize_summary(_compute_rarity_by_service(binned_df.filter("matched")))
    )  # one row per service

    signal_scores = [
        f"coalesce(rarity[bins[{n}]], 0D) * cents[{n}] / 100"
        for n in range(len(SIGNALS))
    ]
    total_score = f"({' + '.join(signal_scores)})"
    scored_df = with_columns(
        binned_df.join(rarity_df, "service", "left"),
        scores=array_expr(signal_scores),
        anomaly_score=total_score,
        sort_key=struct_expr(
            unmatched="NOT matched",
            usualness=f"0D - {total_score}",
            shortfall="0D - coalesce(variance_usd, billed_total)",
            line="invoice_line_id",
        ),
    )
    top_signal = element_at_index(
        list(SIGNALS), index_of("scores", "array_max(scores)")
    )
    return select_columns(
        ranking.with_running_sums(
            ranking.bucket_by_range(scored_df, binned_df.count()), position="1"
        ),
        *output_columns,
        "anomaly_score",
        main_signal=f"CASE WHEN NOT matched THEN '{UNMATCHED}' WHEN anomaly_score > 0 THEN {top_signal} END",
        position="position",
    )
