"""Hypergeometric sampling as Spark SQL expressions, and random contingency tables with fixed margins.

All randomness is derived from hashes of a ``key``, so samples are deterministic under recomputation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktally.functions.expressions import (
    array_expr,
    with_columns,
    double_literal,
    select_columns,
    struct_expr,
    aggregate_by,
    explode_structs,
)
from docktally.session import get_shuffle_partitions

# The ratio-of-uniforms hat function's width is linear in the standard deviation (Stadlober, 1990).
HAT_SLOPE = 2 * math.sqrt(2 / math.e)
HAT_OFFSET = 3 - 2 * math.sqrt(3 / math.e)

# The acceptance rate is at least 23%, so all attempts fail with probability < 1e-18. The fallback is the mode.
_MAX_ATTEMPTS = 160

# Number of times a task bisects its range of sources before the ranges are repartitioned.
_HALVINGS_PER_TASK = 4


def _let_binding(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _uniform(*keys: str) -> str:
    """Build SQL that hashes ``keys`` to a uniform value in the open interval (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({', '.join(keys)}), 12) + 0.5D) / {double_literal(1 << 52)})"


def _stirling_error(n: str) -> str:
    """Build SQL for ``ln(n!)`` minus its approximation ``(n + 1/2) ln(n + 1) - (n + 1) + ln(2 pi) / 2``."""
    x = f"({n} + 1D)"
    exact = f"ln(factorial(int({n}))) - ({x} - 0.5D) * ln({x}) + {x} - {double_literal(math.log(2 * math.pi) / 2)}"
    series = f"(1D / 12 - (1D / 360 - 1D / 1260 / ({x} * {x})) / ({x} * {x})) / {x}"
    return f"IF({n} <= 20, {exact}, {series})"


def _log_factorial_ratio(a: str, b: str) -> str:
    """Build SQL for ``ln(a! / b!)``, avoiding catastrophic cancellation between two large logarithms."""
    main_term = f"({b} + 0.5D) * log1p(({a} - {b}) / ({b} + 1D)) + ({a} - {b}) * (ln({a} + 1D) - 1)"
    return f"({main_term} + {_stirling_error(a)} - {_stirling_error(b)})"


def hypergeometric(population: str, marked: str, drawn: str, key: str) -> str:
    """Build SQL that samples the number of marked items drawn without replacement, in constant time."""
    marked_ratio = "(urn.marked / greatest(urn.population, 1D))"
    finite_correction = (
        "(urn.population - urn.drawn) / greatest(urn.population - 1, 1D)"
    )
    variance = (
        f"urn.drawn * {marked_ratio} * (1 - {marked_ratio}) * {finite_correction}"
    )
    lower = "greatest(0, urn.drawn + urn.marked - urn.population)"
    upper = "least(urn.drawn, urn.marked)"
    mode = "floor((urn.drawn + 1D) * (urn.marked + 1) / (urn.population + 2))"
    hat = struct_expr(
        least=lower,
        most=upper,
        mode=f"greatest({lower}, least({upper}, {mode}))",
        centre=f"urn.drawn * {marked_ratio} + 0.5D",
        width=f"{double_literal(HAT_SLOPE)} * sqrt({variance} + 0.5D) + {double_literal(HAT_OFFSET)}",
    )

    # An outcome's probability is inversely proportional to the factorials of its 2x2 contingency table cells.
    counts = (
        "{}",
        "urn.marked - {}",
        "urn.drawn - {}",
        "urn.population - urn.marked - urn.drawn + {}",
    )
    cells = array_expr(
        struct_expr(usual=count.format("hat.mode"), tried=count.format("k"))
        for count in counts
    )
    log_ratio = _log_factorial_ratio("cell.usual", "cell.tried")
    log_odds = f"aggregate({cells}, 0D, (odds, cell) -> odds + {log_ratio})"

    u, v = (_uniform("urn.key", "attempt", axis) for axis in "01")
    accepted = f"IF(k >= hat.least AND k <= hat.most, IF(2 * ln({u}) <= {log_odds}, k, NULL), NULL)"
    attempt = _let_binding(
        "k", f"floor(hat.centre + hat.width * ({v} - 0.5D) / {u})", accepted
    )
    sample = f"aggregate(sequence(1, {_MAX_ATTEMPTS}), bigint(NULL), (found, attempt) -> coalesce(found, {attempt}))"
    urn = struct_expr(population=population, marked=marked, drawn=drawn, key=key)
    return _let_binding(
        "urn", urn, _let_binding("hat", hat, f"coalesce({sample}, hat.mode)")
    )


def _multivariate_hypergeometric(
    cum_counts: str, drawn: str, n_categories: int, key: str
) -> str:
    """Build SQL for a multivariate hypergeometric sample. ``n_categories`` must be a power of two.

    Input and output counts are prefix sums starting at 0. The first and last sums are known up front,
    and each pass samples the midpoints between the known ones.
    """
    left_sum = "known[i div 2]"
    right_sum = "known[i div 2 + 1]"
    range_start = f"{cum_counts}[(i - 1) * stride]"
    left_sample = hypergeometric(
        population=f"{cum_counts}[(i + 1) * stride] - {range_start}",
        marked=f"{cum_counts}[i * stride] - {range_start}",
        drawn=f"{right_sum} - {left_sum}",
        key=f"xxhash64({key}, i * stride)",
    )
    refined = f"transform(sequence(0, 2 * size(known) - 2), i -> {left_sum} + IF(i % 2 = 0, 0, {left_sample}))"
    strides = array_expr(
        str(n_categories >> level) for level in range(1, n_categories.bit_length())
    )
    return f"aggregate({strides}, array(0L, {drawn}), (known, stride) -> {refined})"


def communication_matrix(
    sizes: DataFrame, n_sources: int, offset_expr: str, n_targets: int, seed: int
) -> DataFrame:
    """Sample the number of rows each source sends to each target under a uniform random permutation.

    ``sizes`` holds the row count (``rows``) of each ``source``, for at most ``n_sources`` sources.
    ``offset_expr`` is SQL for the total rows sent to all targets preceding ``target``, for each ``target``
    from 0 to ``n_targets``. Returns the non-zero cells as ``source``, ``target``, ``rows`` and ``before``
    (the cell's row offset within its source).

    The sources are bisected recursively, with the first half sampling its rows from the target counts
    (Gustedt, 2008). Each task holds only a few matrix rows at a time, and the driver holds none.
    """
    n_padded = 1 << max(1, (n_targets - 1).bit_length())
    offsets = f"transform(transform(sequence(0, {n_padded}), t -> least(t, {n_targets})), target -> {offset_expr})"
    all_sources = aggregate_by(
        sizes, members="sort_array(collect_list(struct(source, rows)))"
    )
    ranges_df = with_columns(
        all_sources, ends=f"CAST({offsets} AS array<bigint>)"
    ).filter("size(members) > 0")
    for level in range((n_sources - 1).bit_length()):
        if level and level % _HALVINGS_PER_TASK == 0:
            n_partitions = min(1 << level, get_shuffle_partitions(sizes.sparkSession))
            ranges_df = ranges_df.repartition(n_partitions, F.expr("members[0].source"))
        first_half = "slice(members, 1, size(members) div 2)"
        second_half = "slice(members, size(members) div 2 + 1, size(members))"
        drawn = f"aggregate({first_half}, 0L, (total, member) -> total + member.rows)"
        key = f"xxhash64({seed}L, {level}, members[0].source)"
        halves = [
            struct_expr(members=first_half, ends="taken"),
            struct_expr(
                members=second_half,
                ends="zip_with(ends, taken, (held, gone) -> held - gone)",
            ),
        ]
        sampled_df = with_columns(
            ranges_df, taken=_multivariate_hypergeometric("ends", drawn, n_padded, key)
        )
        ranges_df = explode_structs(sampled_df, halves).filter("size(members) > 0")
    cell = struct_expr(target="t", rows="ends[t + 1] - ends[t]", before="ends[t]")
    cells = f"inline(transform(sequence(0, {n_targets - 1}), t -> {cell}))"
    return select_columns(ranges_df, "members[0].source AS source", cells).filter(
        "rows > 0"
    )
