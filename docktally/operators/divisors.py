"""Detect services that a carrier bills with a lower DIM divisor than the contract specifies.

For a large box, almost any inflated weight matches some divisor by chance, so a single line is not
evidence. An incorrect divisor appears as a peak in the number of overbilled lines each candidate explains.

The candidates that explain a line form a contiguous range, so each service has at most a few hundred
hit patterns. Counting lines per pattern is the only step that processes the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from docktally.config import AuditRules
from docktally.functions.expressions import (
    constant,
    with_columns,
    double_literal,
    case_when,
    select_columns,
    aggregate_by,
)
from docktally.plans.joins import union_by_name
from docktally.plans.staging import materialize_summary

GROUP_COLUMNS = ("carrier", "service", "contract_divisor")
HIT_RANGE_COLUMNS = ("first_hit", "last_hit")
PATTERN_COLUMNS = (*GROUP_COLUMNS, *HIT_RANGE_COLUMNS)

_ON_PLATEAU = "exists(plateau, d -> d >= p.first_hit AND d <= p.last_hit)"


def build_hit_range_exprs(rules: AuditRules) -> dict[str, str]:
    """Build expressions for the min and max candidate divisors that explain an overbilled weight.

    A divisor explains the weight if the rounded-up DIM weight equals the billed weight and exceeds the
    actual weight. Both expressions are null if no candidate does.
    """
    first_hit = f"greatest(ceil(box_cube_in3 / greatest(billed_weight_lb, 2)), {rules.min_divisor})"
    last_hit = (
        "least(ceil(box_cube_in3 / greatest(billed_weight_lb - 1, 1)), contract_divisor,"
        f" {rules.max_divisor + 1}) - 1"
    )
    is_explained = (
        "overbilled AND billed_weight_lb = rint(billed_weight_lb)"
        f" AND billed_weight_lb - 1 >= manifest_weight_lb AND {first_hit} <= {last_hit}"
    )
    return {
        name: f"int(IF({is_explained}, {bound}, NULL))"
        for name, bound in zip(HIT_RANGE_COLUMNS, (first_hit, last_hit))
    }


def collect_plateaus(learned_divisors: DataFrame) -> dict[str, list[int]]:
    """Collect each service's plateau divisors to the driver. A service has at most one plateau per candidate."""
    divisors_by_service: dict[str, list[int]] = {}
    for service, plateau in learned_divisors.select("service", "plateau").collect():
        divisors_by_service[service] = sorted(
            {*divisors_by_service.get(service, ()), *plateau}
        )
    return divisors_by_service


def explained_by_plateau_expr(learned_divisors: DataFrame) -> str:
    """Build a predicate that is true if a learned plateau divisor for the line's service explains its weight."""

    def overlap_expr(plateau: Sequence[int]) -> str:
        starts = [d for d in plateau if d - 1 not in plateau]
        ends = [d for d in plateau if d + 1 not in plateau]
        return " OR ".join(
            f"last_hit >= {start} AND first_hit <= {end}"
            for start, end in zip(starts, ends)
        )

    cases = (
        (f"service = {constant(service)}", overlap_expr(divisors))
        for service, divisors in collect_plateaus(learned_divisors).items()
    )
    return f"coalesce({case_when(cases, 'false')}, false)"


def count_patterns(screened_lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count overbilled lines by billed service, the ``by`` columns and hit range."""
    return aggregate_by(
        screened_lines.filter("overbilled"),
        [*GROUP_COLUMNS, *by, *HIT_RANGE_COLUMNS],
        lines="count(*)",
    )


def group_patterns(
    pattern_counts: DataFrame, rules: AuditRules, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate patterns into one row per group that has enough candidates below its contract divisor."""
    max_candidate = f"least(contract_divisor - 1, {rules.max_divisor})"
    eligible = pattern_counts.filter(
        f"{max_candidate} - {rules.min_divisor} + 1 >= {max(rules.min_candidates, 1)}"
    )
    return aggregate_by(
        eligible,
        [*GROUP_COLUMNS, *by],
        candidates=f"sequence({rules.min_divisor}, {max_candidate})",
        patterns="collect_list(struct(first_hit, last_hit, lines))",
    )


def _count_lines_expr(condition: str) -> str:
    return f"aggregate(patterns, 0L, (n, p) -> n + IF({condition}, p.lines, 0))"


def _count_hits(groups: DataFrame) -> DataFrame:
    hits = f"transform(candidates, d -> {_count_lines_expr('d >= p.first_hit AND d <= p.last_hit')})"
    return with_columns(groups, overbilled_lines=_count_lines_expr("true"), hits=hits)


def evaluate_peaks(groups: DataFrame, rules: AuditRules) -> DataFrame:
    """Test each group's peak against a baseline of chance hits.

    The baseline is the median hit count of the candidates with the fewest hits. The plateau contains the
    candidates whose counts are close to the peak; it can have gaps, and ``lines`` counts the lines it explains.
    """
    # An interpolated percentile is below the next larger count, so using the count at or just before
    # it selects the same baseline candidates.
    threshold = f"sort_array(hits)[(size(hits) - 1) * {rules.quiet_percentile} div 100]"
    with_peak = with_columns(
        _count_hits(groups),
        peak_hits="array_max(hits)",
        quiet=f"filter(sort_array(hits), n -> n <= {threshold})",
    )
    is_near_peak = f"hits[i] >= {double_literal(rules.plateau_share)} * peak_hits"
    peak_stats = with_columns(
        with_peak,
        peak_divisor="IF(peak_hits > 0, candidates[array_position(hits, peak_hits) - 1], NULL)",
        coincidence_baseline="(quiet[(size(quiet) - 1) div 2] + quiet[size(quiet) div 2]) / 2",
        plateau=f"filter(candidates, (d, i) -> {is_near_peak})",
    )
    return with_columns(
        peak_stats,
        systemic=(
            f"peak_hits > 0 AND peak_hits >= {rules.min_peak_hits}"
            f" AND peak_hits >= {double_literal(rules.min_peak_over_baseline)} * coincidence_baseline"
            f" AND peak_hits >= {double_literal(rules.min_peak_share)} * overbilled_lines"
        ),
        plateau_min="array_min(plateau)",
        plateau_max="array_max(plateau)",
        lines=_count_lines_expr(_ON_PLATEAU),
    ).drop("hits", "quiet")


def sweep_divisors(
    screened_lines: DataFrame, rules: AuditRules = AuditRules()
) -> DataFrame:
    """Count the overbilled lines each candidate divisor explains per billed service, including zero counts."""
    hit_counts = _count_hits(group_patterns(count_patterns(screened_lines), rules))
    exploded = hit_counts.selectExpr("*", "posexplode(hits) AS (place, hit_lines)")
    return exploded.selectExpr(
        "carrier",
        "service",
        "candidates[place] AS divisor",
        "contract_divisor",
        "overbilled_lines",
        "hit_lines AS hits",
    )


def learn_divisors(
    screened_lines: DataFrame, rules: AuditRules = AuditRules()
) -> DataFrame:
    """Return one row per service with a systemic divisor error, including the ``plateau`` of likely divisors."""
    return learn_divisors_from_counts(count_patterns(screened_lines), rules)


def learn_divisors_from_counts(
    pattern_counts: DataFrame, rules: AuditRules, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``learn_divisors``, but takes the output of ``count_patterns``."""
    peaks = evaluate_peaks(group_patterns(pattern_counts, rules, by), rules)
    return (
        materialize_summary(peaks.drop("patterns", "candidates"))
        .filter("systemic")
        .selectExpr(
            *by,
            "carrier",
            "service",
            "peak_divisor AS divisor_applied",
            "plateau_min",
            "plateau_max",
            "contract_divisor",
            "lines",
            "coincidence_baseline",
            "plateau",
        )
    )


def learn_divisors_iteratively(
    screened_lines: DataFrame, rules: AuditRules = AuditRules()
) -> DataFrame:
    """Find multiple divisors per service by repeating detection on the remaining unexplained lines.

    Each round that finds a systemic peak removes every line the peak explains, so the number of rounds is
    bounded by the number of candidates. Only the first round scans the lines; later ones use the hit patterns.
    """
    groups = group_patterns(count_patterns(screened_lines), rules)
    findings = []
    for round_no in count(1):
        systemic_peaks = materialize_summary(evaluate_peaks(groups, rules)).filter(
            "systemic"
        )
        findings.append(with_columns(systemic_peaks, round_no=str(round_no)))
        if systemic_peaks.isEmpty():
            break
        unexplained_patterns = f"filter(patterns, p -> {_ON_PLATEAU} IS NOT TRUE)"
        groups = select_columns(
            systemic_peaks, *GROUP_COLUMNS, "candidates", patterns=unexplained_patterns
        )
    return union_by_name(*findings).selectExpr(
        "carrier",
        "service",
        "round_no",
        "overbilled_lines",
        "peak_divisor AS divisor_applied",
        "plateau_min",
        "plateau_max",
        "lines",
        "coincidence_baseline",
        "plateau",
    )
