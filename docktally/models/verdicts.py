"""Prediction of analyst verdicts on new invoice lines from labeled history.

The models are trained on lines invoiced before the cutoff date. Labels on later lines are only passed
through to the output.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from docktally.functions.expressions import (
    constant,
    with_columns,
    double_literal,
    case_when,
    is_in,
    element_at_index,
    select_columns,
    struct_expr,
    aggregate_by,
)
from docktally.models.classifier import predict, feature_tokens_expr
from docktally.operators.audit import RULES, WEIGHT_RULE, WEIGHT_RULES
from docktally.operators.divisors import HIT_RANGE_COLUMNS
from docktally.plans.concurrency import run_concurrently
from docktally.plans.joins import union_by_name
from docktally.plans.staging import stage

# Audit columns required by the models.
ATTRIBUTION_COLUMNS = (
    "invoice_line_id",
    "invoice_date",
    "service",
    "origin_dc",
    "error_label",
    "overbilled",
    *HIT_RANGE_COLUMNS,
    "excess_lb",
    "flag_dim_misapplication",
)
MODEL_COLUMNS = (*ATTRIBUTION_COLUMNS, "exception_type")

# Both weight rules share one finding type. Types without history fall back to statistics over all lines.
_WEIGHT, _ANY = "weight", "any"

# One token per (service, divisor) pair that would explain the billed weight. This lets the model detect
# a second incorrect divisor on a service, which the single-plateau rule classifies as scale errors.
_DIVISOR_TOKENS = (
    "transform(sequence(first_hit, last_hit), d -> concat(service, '/', d))"
)
_LINE_TOKENS = feature_tokens_expr(
    rule=WEIGHT_RULE,
    explainable="first_hit IS NOT NULL",
    service="service",
    site="origin_dc",
    excess="least(ceil(excess_lb), 8)",
)
_MOST_LIKELY_RULE = element_at_index(WEIGHT_RULES, "IF(dim_probability >= 0.5, 0, 1)")


def _before_cutoff_expr(cutoff: date) -> str:
    return f"invoice_date < DATE '{cutoff.isoformat()}'"


def _with_dim_probability(audited_df: DataFrame, cutoff: date) -> DataFrame:
    """Score overbilled lines from ``cutoff`` on, falling back to the audit flag without labeled history."""
    tokens_expr = f"concat({_LINE_TOKENS}, coalesce({_DIVISOR_TOKENS}, array()))"
    overcharges_df = with_columns(audited_df.filter("overbilled"), tokens=tokens_expr)
    scored_df = predict(
        overcharges_df.filter(
            f"{_before_cutoff_expr(cutoff)} AND {is_in('error_label', WEIGHT_RULES)}"
        ),
        "error_label = 'dim_misapplication'",
        overcharges_df.filter(f"NOT {_before_cutoff_expr(cutoff)}"),
        shrinkage=3.0,
    )
    return with_columns(
        scored_df,
        dim_probability="coalesce(probability, double(flag_dim_misapplication))",
    )


def attribute_overcharges(audited_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each weight overcharge from ``cutoff`` on is a divisor error."""
    return select_columns(
        _with_dim_probability(audited_df, cutoff),
        "invoice_line_id",
        f"{WEIGHT_RULE} AS rule",
        "error_label",
        "dim_probability",
        predicted_rule=_MOST_LIKELY_RULE,
    )


def _finding_type_expr(rule: str) -> str:
    return f"IF({is_in(rule, WEIGHT_RULES)}, '{_WEIGHT}', {rule})"


def select_best_labels(labeled_df: DataFrame) -> DataFrame:
    """Return the best-matching ``label`` for each ``finding`` type, for any number of distinct labels.

    Labels are ranked by F1 score because a majority vote would favor "none" over rare errors.
    The audit's own finding adds a pseudocount of one, provided analysts have used that label.
    """
    findings_df = select_columns(
        labeled_df, finding=_finding_type_expr("exception_type"), label="error_label"
    )
    pair_counts_df = stage(
        aggregate_by(findings_df, ["finding", "label"], lines="count(*)"), "rulings"
    )
    label_counts_df = aggregate_by(pair_counts_df, ["label"], uses="sum(lines)")
    pseudocounts_df = select_columns(
        label_counts_df.filter(is_in("label", ("none", *RULES))),
        "label",
        finding=_finding_type_expr("label"),
        lines="1",
    )
    fallback_df = with_columns(pair_counts_df, finding=constant(_ANY))
    counts_df = aggregate_by(
        union_by_name(pair_counts_df, pseudocounts_df, fallback_df),
        ["finding", "label"],
        lines="sum(lines)",
    )
    is_weight_label = is_in("label", WEIGHT_RULES)
    totals_df = aggregate_by(
        counts_df,
        ["finding"],
        total="sum(lines)",
        weight_lines=f"sum(lines) FILTER (WHERE {is_weight_label})",
        weight_labels=f"count_if({is_weight_label})",
    )
    candidates_df = counts_df.join(label_counts_df, "label").join(
        F.broadcast(totals_df), "finding"
    )  # at most ten finding types
    best_label = "min(struct(-lines / (total + uses), label, lines, total, weight_lines, weight_labels))"
    return aggregate_by(candidates_df, ["finding"], best=best_label).select(
        "finding", "best.*"
    )


def _verdict_expr(best: Row | None) -> str:
    """Build a struct of a finding's predicted label and its historical precision as the confidence."""
    if best is None:
        return struct_expr(label="'none'", confidence="0D")
    if (
        best.finding == _WEIGHT
        and best.label in WEIGHT_RULES
        and best.weight_labels == len(WEIGHT_RULES)
    ):
        weight_label_share = double_literal(best.weight_lines / best.total)
        confidence = (
            f"{weight_label_share} * greatest(dim_probability, 1 - dim_probability)"
        )
        return struct_expr(label=_MOST_LIKELY_RULE, confidence=confidence)
    return struct_expr(
        label=constant(best.label), confidence=double_literal(best.lines / best.total)
    )


def predict_verdicts(audited_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the verdict and its confidence for each line invoiced on or after ``cutoff``.

    Predictions are based on how analysts labeled each type of audit finding. The regression used by
    ``attribute_overcharges`` chooses between the two weight rules.
    """
    labeled_df = audited_df.filter(
        f"{_before_cutoff_expr(cutoff)} AND error_label IS NOT NULL"
    )
    best_by_finding, overcharges_df = run_concurrently(
        audited_df.sparkSession,
        lambda: {row.finding: row for row in select_best_labels(labeled_df).collect()},
        lambda: _with_dim_probability(audited_df, cutoff),
    )

    def prediction_expr(finding: str) -> str:
        return _verdict_expr(best_by_finding.get(finding, best_by_finding.get(_ANY)))

    is_weight_exception = is_in("exception_type", WEIGHT_RULES)
    non_weight_cases = [
        (f"exception_type = '{r}'", prediction_expr(r))
        for r in RULES
        if r not in WEIGHT_RULES
    ]
    output_columns = ("invoice_line_id", "error_label")
    non_weight_df = audited_df.filter(
        f"NOT {_before_cutoff_expr(cutoff)} AND NOT {is_weight_exception}"
    )
    predictions_df = union_by_name(
        select_columns(
            overcharges_df.filter(is_weight_exception),
            *output_columns,
            guess=prediction_expr(_WEIGHT),
        ),
        select_columns(
            non_weight_df,
            *output_columns,
            guess=case_when(non_weight_cases, prediction_expr("none")),
        ),
    )
    return select_columns(
        predictions_df,
        *output_columns,
        predicted_label="guess.label",
        confidence="guess.confidence",
    )
