"""Checks for overcharge causes that the nine billing rules miss or detect only line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docktally.config import AuditRules
from docktally.functions import money
from docktally.functions.expressions import (
    with_columns,
    double_literal,
    is_in,
    select_columns,
    aggregate_by,
)
from docktally.operators import divisors, rating
from docktally.operators.audit import (
    IS_FULL_CLAIM,
    EVIDENCE_COLUMNS,
    WEIGHT_RULES,
    split_weight_flags,
)
from docktally.plans.joins import skew_join
from docktally.plans.staging import stage
from docktally.sources.card import RateCard

IS_ZONE_OVERBILLED = "zone_billed > zone"
# Audit columns required by ``find_zone_overcharges``.
ZONE_COLUMNS = (
    "invoice_line_id",
    "tracking_id",
    "client",
    "carrier",
    "service",
    "tier",
    "zone",
    "zone_billed",
    "billed_weight_lb",
    "billed_base",
    "expected_fuel_pct",
    "exception_type",
    "recovery_usd",
    "flag_duplicate_billing",
    "flag_manifested_not_shipped",
)


def find_zone_overcharges(audited_df: DataFrame, card: RateCard) -> DataFrame:
    """Return lines billed in a higher zone than they shipped to, with the overcharge including fuel.

    The overcharge is the billed base minus the contract price for the billed service and weight in the
    correct zone, capped at the price difference between the two zones. Fully claimed lines are excluded.
    This usually explains an excess base that the audit already claims. That portion is reported as
    ``claimed_usd``, and only ``unclaimed_usd`` may be added to the recovery.
    """
    terms = card.tariff()
    net_price = f"{terms.published_price('pounds')} * (1 - {terms.discount_pct()})"
    lines_df = with_columns(
        audited_df.filter(f"{IS_ZONE_OVERBILLED} AND NOT {IS_FULL_CLAIM}"),
        **rating.build_lookup_keys(card),
        shipped_zone="zone",
        pounds=f"int(greatest(least(ceil(billed_weight_lb), {card.limits.max_billable_lb}), 1))",
    )
    billed_zone_df = with_columns(
        lines_df, right_price=money.round_to_cents(net_price), zone="zone_billed"
    )
    excess = money.subtract_amounts(f"least(billed_base, {net_price})", "right_price")
    overcharge = money.round_to_cents(
        f"greatest({excess}, 0D) * (1 + expected_fuel_pct)"
    )
    is_base_claimed = is_in("exception_type", (*WEIGHT_RULES, "rate_variance"))
    claimed_amount = f"IF({is_base_claimed}, least(overcharge_usd, recovery_usd), 0D)"
    return select_columns(
        with_columns(
            with_columns(billed_zone_df, **rating.build_lookup_keys(card)),
            overcharge_usd=overcharge,
        ),
        "invoice_line_id",
        "tracking_id",
        "client",
        "carrier",
        "service",
        "shipped_zone",
        "zone_billed",
        "exception_type",
        "overcharge_usd",
        claimed_usd=claimed_amount,
        unclaimed_usd=money.subtract_amounts("overcharge_usd", claimed_amount),
    )


def find_misread_labels(reconciled_df: DataFrame, shipments_df: DataFrame) -> DataFrame:
    """Return unmatched lines whose trimmed, uppercased tracking ID matches exactly one shipment.

    Once the ID is corrected, the line can be audited and its shipment drops out of the unbilled accrual.
    """
    normalized_id = "upper(trim(tracking_id))"
    unmatched_df = select_columns(
        reconciled_df.filter("NOT matched AND tracking_id IS NOT NULL"),
        "invoice_line_id",
        "tracking_id",
        "carrier",
        "billed_total",
        spelling=normalized_id,
    )
    candidates_df = aggregate_by(
        with_columns(shipments_df, spelling=normalized_id),
        ["spelling"],
        shipment="first(struct(tracking_id, client, expected_total))",
        alike="count(*)",
    )
    return select_columns(
        skew_join(
            stage(unmatched_df, "unmatched"),
            candidates_df.filter("alike = 1"),
            "spelling",
            "inner",
        ),
        "invoice_line_id",
        "tracking_id",
        "carrier",
        "billed_total",
        likely_tracking_id="shipment.tracking_id",
        client="shipment.client",
        variance_usd=money.subtract_amounts("billed_total", "shipment.expected_total"),
    )


def detect_scale_drift(
    screened_df: DataFrame, rules: AuditRules = AuditRules(), min_z: float = 3.0
) -> DataFrame:
    """Compare each site's weight discrepancy rate with all other sites using a two-proportion z-test.

    Divisor errors are caused by the carrier and are not counted, however many incorrect divisors a
    service uses. A site at least ``min_z`` standard errors above the rest probably has scales that
    read low, so its disputes would be rejected until the scales are checked.
    """
    columns = ("origin_dc", "excess_lb", "flag_duplicate_billing", *EVIDENCE_COLUMNS)
    lines_df = stage(screened_df.filter("matched").select(*columns), "weights")
    sites_df = aggregate_by(
        split_weight_flags(
            lines_df, divisors.learn_divisors_iteratively(lines_df, rules)
        ).filter("NOT flag_duplicate_billing"),
        ["origin_dc"],
        lines="count(*)",
        discrepancies="count_if(flag_weight_discrepancy)",
        avg_excess_lb="avg(excess_lb) FILTER (WHERE flag_weight_discrepancy)",
    )
    totals_df = aggregate_by(
        sites_df, totals="struct(sum(lines) AS lines, sum(discrepancies) AS found)"
    )
    other_lines = "(overall.lines - lines)"
    rates_df = with_columns(
        sites_df.withColumn("overall", totals_df.scalar()),
        discrepancy_rate="discrepancies / lines",
        rate_elsewhere=f"try_divide(overall.found - discrepancies, {other_lines})",
    )
    pooled_rate = "(overall.found / overall.lines)"
    standard_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / lines + try_divide(1, {other_lines})))"
    z_score = f"try_divide(discrepancy_rate - rate_elsewhere, {standard_error})"
    return with_columns(
        rates_df,
        z_score=z_score,
        check_scales=f"coalesce({z_score} >= {double_literal(min_z)}, false)",
    ).drop("overall")
