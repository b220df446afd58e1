"""The invoice audit: nine billing rules, the disputable amount, and late-delivery refunds.

The audit has two passes. ``screen_invoice_lines`` evaluates each line independently and finalizes all
dollar amounts, but classifies every overbilled weight as a scale error. ``audit`` then learns which
services are billed with an incorrect divisor and reclassifies the affected lines. Reports that only
need amounts skip the second pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from docktally.config import AuditRules, FeeSchedule
from docktally.functions import money, tariff
from docktally.functions.expressions import (
    array_expr,
    constant,
    with_columns,
    double_literal,
    case_when,
    element_at_index,
    select_columns,
)
from docktally.operators import divisors
from docktally.operators.rating import service_index_expr
from docktally.plans.staging import stage
from docktally.sources.card import RateCard

# Billing rules in priority order; the first one violated determines a line's exception type.
WHOLE_LINE_RULES = ("duplicate_billing", "manifested_not_shipped")
WEIGHT_RULES = ("dim_misapplication", "weight_discrepancy")
PRICE_RULES = ("rate_variance", "fuel_percentage_error")
FEE_RULES = (
    "unearned_residential",
    "unearned_address_correction",
    "unearned_peak_surcharge",
)
RULES = (*WHOLE_LINE_RULES, *WEIGHT_RULES, *PRICE_RULES, *FEE_RULES)
FLAGS = tuple(f"flag_{rule}" for rule in RULES)

AUDIT_COLUMNS = (
    "invoice_line_id",
    "tracking_id",
    "invoice_date",
    "carrier",
    "service",
    "billed_total",
    "matched",
    "client",
    "month",
    "expected_total",
    "variance_usd",
    *FLAGS,
    "exception_type",
    "recovery_usd",
    "gsr_eligible",
    "gsr_refund_usd",
)
# Columns the second pass reads, and columns that are final only after that pass.
EVIDENCE_COLUMNS = (*divisors.PATTERN_COLUMNS, "overbilled")
ATTRIBUTED_COLUMNS = (*(f"flag_{rule}" for rule in WEIGHT_RULES), "exception_type")
# Audit columns plus those needed to re-evaluate a line without its source invoice or shipment.
REVISABLE_COLUMNS = tuple(
    dict.fromkeys(
        (*AUDIT_COLUMNS, *EVIDENCE_COLUMNS, "partial_claim", "late_guaranteed")
    )
)

IS_EXCEPTION = "exception_type <> 'none'"
IS_FULL_CLAIM = "(flag_duplicate_billing OR flag_manifested_not_shipped)"
WEIGHT_RULE = "IF(flag_dim_misapplication, 'dim_misapplication', 'weight_discrepancy')"

_EXCEPTION_TYPE = case_when(zip(FLAGS, map(constant, RULES)), "'none'")
_PER_MILLION = 1_000_000


class Audit(NamedTuple):
    """The audited lines and the incorrect divisors learned from them."""

    lines: DataFrame
    divisors: DataFrame


def _compare(reconciled_df: DataFrame, card: RateCard, rules: AuditRules) -> DataFrame:
    address_fee = (
        f"billed_address_correction * {double_literal(card.fees.address_correction)}"
    )
    fuel_basis = f"(billed_base + billed_accessorials - {address_fee})"
    relative_tolerance = f"{double_literal(rules.rate_tolerance_share)} * expected_base"
    return with_columns(
        reconciled_df,
        contract_divisor=element_at_index(
            [s.dim_divisor for s in card.services], service_index_expr(card)
        ),
        overbilled="matched AND billed_weight_lb > billable_lb",
        excess_lb="billed_weight_lb - billable_lb",
        base_gap=money.subtract_amounts("billed_base", "expected_base"),
        tolerance_usd=f"greatest({double_literal(rules.rate_tolerance_usd)}, {relative_tolerance})",
        fuel_bearing=fuel_basis,
        implied_fuel_pct=f"IF({fuel_basis} > 0, billed_fuel / {fuel_basis}, 0D)",
        late_guaranteed="matched AND service_guaranteed AND delivered_late",
    )


def _build_flag_exprs(fees: FeeSchedule, rules: AuditRules) -> dict[str, str]:
    # Compare whole numbers so floating-point error cannot flag a difference equal to the tolerance.
    tolerance_ppm = round(rules.rate_tolerance_share * _PER_MILLION)
    exceeds_tolerance = (
        f"base_gap > {double_literal(rules.rate_tolerance_usd)} AND"
        f" {money.cents('base_gap')} * {_PER_MILLION} > {money.cents('expected_base')} * {tolerance_ppm}"
    )
    shipment_checks = {
        "rate_variance": f"billed_weight_lb = billable_lb AND {exceeds_tolerance}",
        "fuel_percentage_error": (
            f"implied_fuel_pct > expected_fuel_pct + {double_literal(rules.fuel_tolerance)}"
        ),
        "unearned_residential": "billed_residential = 1 AND NOT is_residential",
        "unearned_address_correction": "billed_address_correction = 1 AND NOT address_correction",
        "unearned_peak_surcharge": f"billed_peak = 1 AND NOT {tariff.in_peak_season(fees)}",
    }
    return {
        "flag_duplicate_billing": "is_duplicate",
        "flag_manifested_not_shipped": "NOT shipped_scan",
        "flag_dim_misapplication": "false",
        "flag_weight_discrepancy": "overbilled",
        **{
            f"flag_{rule}": f"matched AND {condition}"
            for rule, condition in shipment_checks.items()
        },
    }


def _partial_claim_expr(fees: FeeSchedule) -> str:
    """Build the claim amount for the highest-priority partial-line rule, including any fuel surcharge."""
    fuel_multiplier = "(1 + expected_fuel_pct)"
    residential_fee = f"IF(mode = 'Air', {double_literal(fees.residential_air)}, {double_literal(fees.residential_ground)})"
    claims = [
        (
            "overbilled OR flag_rate_variance",
            f"(billed_base - expected_base) * {fuel_multiplier}",
        ),
        (
            "flag_fuel_percentage_error",
            "billed_fuel - fuel_bearing * expected_fuel_pct",
        ),
        ("flag_unearned_residential", f"{residential_fee} * {fuel_multiplier}"),
        ("flag_unearned_address_correction", double_literal(fees.address_correction)),
        (
            "flag_unearned_peak_surcharge",
            element_at_index(fees.peak_by_band, tariff.weight_band(fees)),
        ),
    ]
    return case_when(claims, "0D")


def compute_claims(flagged_df: DataFrame) -> DataFrame:
    """Derive the exception type and amounts from the flags. Only the highest-priority rule is priced.

    A late guaranteed shipment is refunded in full, unless the whole line is already disputed.
    """
    claim = f"IF({IS_FULL_CLAIM}, billed_total, least(greatest(partial_claim, 0D), billed_total))"
    is_refundable = f"late_guaranteed AND NOT {IS_FULL_CLAIM}"
    return with_columns(
        flagged_df,
        exception_type=_EXCEPTION_TYPE,
        recovery_usd=money.round_to_cents(claim),
        gsr_eligible=is_refundable,
        gsr_refund_usd=f"IF({is_refundable}, billed_total, 0D)",
    )


def screen_invoice_lines(
    reconciled_df: DataFrame, card: RateCard, rules: AuditRules = AuditRules()
) -> DataFrame:
    """Flag and price each reconciled line, treating every overbilled weight as a scale error."""
    flagged_df = with_columns(
        _compare(reconciled_df, card, rules), **_build_flag_exprs(card.fees, rules)
    )
    return compute_claims(
        with_columns(
            flagged_df,
            partial_claim=_partial_claim_expr(card.fees),
            **divisors.build_hit_range_exprs(rules),
        )
    )


def split_weight_flags(screened_df: DataFrame, divisors_df: DataFrame) -> DataFrame:
    """Reclassify overbilled lines explained by a learned plateau from scale errors to divisor errors."""
    is_explained = divisors.explained_by_plateau_expr(divisors_df)
    return with_columns(
        screened_df,
        flag_dim_misapplication=is_explained,
        flag_weight_discrepancy=f"overbilled AND NOT {is_explained}",
    )


def attribute_weight_errors(
    screened_df: DataFrame, divisors_df: DataFrame
) -> DataFrame:
    """Split the weight flags and recompute the exception type."""
    return with_columns(
        split_weight_flags(screened_df, divisors_df), exception_type=_EXCEPTION_TYPE
    )


def audit(
    screened_df: DataFrame,
    rules: AuditRules = AuditRules(),
    columns: Sequence[str] = AUDIT_COLUMNS,
    where: str = "true",
) -> Audit:
    """Run the second pass, returning ``columns`` for lines that are overbilled or match ``where``.

    The screened lines are staged because they are read twice; fewer rows or columns make that cheaper.
    """
    needs_exception_type = "exception_type" in columns
    required_columns = dict.fromkeys(
        (*columns, *EVIDENCE_COLUMNS, *(FLAGS if needs_exception_type else ()))
    )
    staged_df = stage(
        screened_df.filter(f"overbilled OR ({where})").selectExpr(*required_columns),
        "screened",
    )
    divisors_df = divisors.learn_divisors(staged_df, rules)
    lines_df = (
        attribute_weight_errors(staged_df, divisors_df)
        if needs_exception_type
        else split_weight_flags(staged_df, divisors_df)
    )
    return Audit(lines_df.selectExpr(*dict.fromkeys(columns)), divisors_df)


def unearned_fees(screened_df: DataFrame) -> DataFrame:
    """Return one row per invoice line and violated fee rule."""
    violated_rules = array_expr(
        f"IF(flag_{rule}, '{rule}', NULL)" for rule in FEE_RULES
    )
    exploded_df = select_columns(
        screened_df.filter(" OR ".join(f"flag_{rule}" for rule in FEE_RULES)),
        "invoice_line_id",
        f"explode({violated_rules}) AS rule",
        "tracking_id",
        "carrier",
        "ship_date",
    )
    return exploded_df.filter("rule IS NOT NULL")
