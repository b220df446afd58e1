import math
from itertools import product

import pyarrow as pa
import pytest

from docktally import AuditRules
from docktally.functions.expressions import with_columns
from docktally.operators import divisors
from tests.samples import collect_by_key


def overbilled(spark, contract_divisor=139, **services):
    """Build overbilled lines from a {(first_hit, last_hit): line count} mapping for each service."""
    rows = [
        {"service": service, "first_hit": first_hit, "last_hit": last_hit}
        for service, counts_by_range in services.items()
        for (first_hit, last_hit), line_count in counts_by_range.items()
        for _ in range(line_count)
    ]
    lines = spark.createDataFrame(pa.Table.from_pylist(rows))
    return with_columns(
        lines, carrier="'C'", contract_divisor=str(contract_divisor), overbilled="true"
    )


def test_hit_range_matches_brute_force_search(spark):
    boundary_volumes = [
        float(divisor * pounds)
        for divisor in (99, 100, 113, 129, 138)
        for pounds in (1, 6, 7)
    ]
    volumes = [
        math.nextafter(volume, toward)
        for volume in boundary_volumes
        for toward in (0, volume, math.inf)
    ]
    columns = (
        "box_cube_in3",
        "billed_weight_lb",
        "manifest_weight_lb",
        "contract_divisor",
    )
    cases = product(
        [*volumes, 1e300], [2.0, 6.5, 7.0, 8.0], [0.5, 6.0, 6.01], [130, 166]
    )
    lines = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, case)) for case in cases])
    )
    ranges = with_columns(
        with_columns(lines, overbilled="true"),
        **divisors.build_hit_range_exprs(AuditRules())
    ).collect()

    for (
        volume,
        billed_weight,
        manifest_weight,
        contract_divisor,
        _,
        first_hit,
        last_hit,
    ) in ranges:
        candidates = range(100, min(139, contract_divisor))
        hits = [
            d
            for d in candidates
            if math.ceil(manifest_weight) < math.ceil(volume / d) == billed_weight
        ]
        assert hits == (
            [] if first_hit is None else list(range(first_hit, last_hit + 1))
        )
    assert any(row.first_hit for row in ranges)


def test_peak_must_meet_count_baseline_and_share_thresholds(spark):
    lines = overbilled(
        spark,
        nine={(110, 110): 9},
        ten={(110, 110): 10},
        noisy={(100, 138): 4, (110, 110): 15},
        clear={(100, 138): 4, (110, 110): 16},
        rare={(110, 110): 12, (None, None): 389},
        common={(110, 110): 12, (None, None): 388},
    )
    learned_by_service = collect_by_key(divisors.learn_divisors(lines), "service")
    assert set(learned_by_service) == {"ten", "clear", "common"}
    assert learned_by_service["clear"].coincidence_baseline == 4


def test_tied_peak_selects_smallest_divisor_and_plateau_excludes_gaps(spark):
    lines = overbilled(
        spark, S={(105, 106): 20, (107, 109): 14, (110, 110): 15, (120, 120): 20}
    )
    learned_df = divisors.learn_divisors(lines)
    row = learned_df.first()

    assert (row.divisor_applied, row.plateau, row.lines) == (
        105,
        [105, 106, 110, 120],
        55,
    )
    assert lines.filter(divisors.explained_by_plateau_expr(learned_df)).count() == 55


@pytest.mark.parametrize(
    ("contract_divisor", "candidates"), [(90, 0), (104, 0), (105, 5)]
)
def test_sweep_requires_at_least_five_candidate_divisors(
    spark, contract_divisor, candidates
):
    lines = overbilled(spark, contract_divisor, S={(100, 101): 30})
    assert divisors.sweep_divisors(lines).count() == candidates


def test_iterative_learning_finds_each_divisor_from_remaining_lines(spark):
    lines = overbilled(
        spark, S={(104, 105): 90, (120, 121): 40, (130, 130): 12, (None, None): 5}
    )
    rounds_df = divisors.learn_divisors_iteratively(lines).select(
        "round_no", "overbilled_lines", "divisor_applied", "lines"
    )
    assert sorted(rounds_df.collect()) == [
        (1, 147, 104, 90),
        (2, 57, 120, 40),
        (3, 17, 130, 12),
    ]
