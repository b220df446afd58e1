"""Exact ranks and running sums over datasets too large to sort in a single task.

Rows are ordered by a ``sort_key`` struct. It must be unique, so that a long run of tied amounts can be
split across buckets like any other range. The input is read more than once, so stage it first.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktally.functions.expressions import (
    constant,
    with_columns,
    double_literal,
    select_columns,
    struct_expr,
    aggregate_by,
)
from docktally.session import get_shuffle_partitions

BUCKETS_PER_PARTITION = 4
MAX_BUCKETS = 50_000
SAMPLED_KEYS_PER_BUCKET = 16

# Approximate number of keys that each pass of ``find_keys_at_positions`` samples per position.
SAMPLED_KEYS_PER_SEARCH = 10_000


def _key_literal_expr(json: str, rows: DataFrame, type_template: str = "{}") -> str:
    key_type = rows.schema["sort_key"].dataType.simpleString()
    return f"from_json({constant(json)}, '{type_template.format(key_type)}')"


def get_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count large enough to spread evenly over the session's shuffle partitions."""
    return min(BUCKETS_PER_PARTITION * get_shuffle_partitions(spark), MAX_BUCKETS)


class RangeBounds(NamedTuple):
    """Range bucket boundaries: the number of boundary keys, and the keys as a JSON array."""

    size: int
    json: str


def sample_range_bounds(
    rows: DataFrame, num_buckets: int, row_count: int
) -> RangeBounds:
    """Estimate boundaries for about ``num_buckets`` equal-sized buckets, from a sample bounded by that count."""
    sample_size = SAMPLED_KEYS_PER_BUCKET * num_buckets
    sample_df = rows.select("sort_key").sample(
        sample_size / max(row_count, sample_size), seed=0
    )
    boundaries = f"filter(sort_array(collect_list(sort_key)), (k, i) -> i % {SAMPLED_KEYS_PER_BUCKET} = 0)"
    return RangeBounds(
        *aggregate_by(
            sample_df, cuts=f"size({boundaries})", json=f"to_json({boundaries})"
        ).first()
    )


def assign_range_buckets(rows: DataFrame, cuts: RangeBounds) -> DataFrame:
    """Add each row's bucket index as ``slice``: the number of boundaries at or below its key."""
    step_sizes = constant([1 << bit for bit in range(cuts.size.bit_length(), -1, -1)])
    next_boundary = f"try_element_at({_key_literal_expr(cuts.json, rows, 'array<{}>')}, passed + step)"
    binary_search = f"aggregate({step_sizes}, 0, (passed, step) -> passed + IF({next_boundary} <= k, step, 0))"
    return with_columns(
        rows, slice=f"coalesce(transform(array(sort_key), k -> {binary_search})[0], 0)"
    )


def bucket_by_range(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Split rows into range buckets of roughly equal size, adding the bucket index as ``slice``.

    The boundaries are literals in the query plan, so bucketing is deterministic across task retries.
    """
    total_rows = rows.count() if row_count is None else row_count
    return assign_range_buckets(
        rows, sample_range_bounds(rows, get_bucket_count(rows.sparkSession), total_rows)
    )


def with_running_sums(
    bucketed_df: DataFrame, within: Sequence[str] = (), **amounts: str
) -> DataFrame:
    """Add the running sum of each amount in ``sort_key`` order, restarting per ``within`` group.

    Each is the total of earlier buckets plus the running sum within the row's bucket, so no window holds
    more than one bucket, or one row per bucket. The running sum of ``1`` is the row number.
    """
    keyed_df = with_columns(bucketed_df, _run=f"struct({', '.join(within) or 'true'})")
    bucket_totals_df = aggregate_by(
        keyed_df, ["_run", "slice"], **{n: f"sum({a})" for n, a in amounts.items()}
    )
    offset_window = "PARTITION BY _run ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offset_exprs = {
        f"_before_{name}": f"coalesce(sum({name}) OVER ({offset_window}), 0)"
        for name in amounts
    }
    offsets_df = select_columns(bucket_totals_df, "_run", "slice", **offset_exprs)
    if not within:
        offsets_df = F.broadcast(
            offsets_df
        )  # One row per bucket, so at most about MAX_BUCKETS rows

    running_window = (
        "PARTITION BY _run, slice ORDER BY sort_key ROWS UNBOUNDED PRECEDING"
    )
    running_sums = {
        name: f"_before_{name} + sum({a}) OVER ({running_window})"
        for name, a in amounts.items()
    }
    return with_columns(
        keyed_df.join(offsets_df, ["_run", "slice"]), **running_sums
    ).drop("_run", *offset_exprs)


class _KeyRange(NamedTuple):
    """An inclusive range of sort keys and its estimated row count."""

    size: float
    low: str | None = None
    high: str | None = None


def _probe(bracket: _KeyRange, position: int, seed: int) -> str:
    """Build an aggregate of the position's rank within a key range, the range's row count and a key sample."""
    is_below = f"sort_key < {bracket.low}" if bracket.low else "false"
    in_range = f"NOT ({is_below}) AND " + (
        f"sort_key <= {bracket.high}" if bracket.high else "true"
    )
    sample_rate = min(SAMPLED_KEYS_PER_SEARCH / max(bracket.size, 1), 1)
    is_sampled = (
        f"xxhash64(sort_key, {seed}) <= {double_literal((2 * sample_rate - 1) * 2**63)}"
    )
    return struct_expr(
        rank=f"{position} - count_if({is_below})",
        held=f"count_if({in_range})",
        keys=f"sort_array(collect_list(sort_key) FILTER (WHERE {in_range} AND {is_sampled}))",
    )


def _narrowed_range_expr(probe: str) -> str:
    rank, row_count, keys = (f"{probe}.{field}" for field in ("rank", "held", "keys"))
    sample_size = f"size({keys})"
    # Allow four standard deviations of the sample rank, or zero if the sample covers the whole range.
    margin = f"IF({sample_size} = {row_count}, 0, int(2 * sqrt({sample_size})) + 1)"
    estimated_index = f"try_cast(rint(try_divide({rank} * double({sample_size}), {row_count})) AS int) - 1"
    return struct_expr(
        holds=f"{rank} BETWEEN 1 AND {row_count}",
        size=f"least({row_count}, try_divide((2 * {margin} + 1) * double({row_count}), {sample_size}))",
        low=f"to_json(get({keys}, {estimated_index} - {margin}))",
        high=f"to_json(get({keys}, {estimated_index} + {margin}))",
    )


def find_keys_at_positions(
    rows: DataFrame, positions: Collection[int], max_rows: int
) -> dict[int, str]:
    """Return the ``sort_key`` at each 1-based position as a SQL literal, omitting out-of-range positions.

    Uses Floyd-Rivest selection (1975) and does not shuffle the rows. Each pass counts the rows below a key
    range exactly and samples those inside it, narrowing the range about 25-fold until the sample covers it.
    If a range turns out not to contain its position, the search backtracks to the previous range.
    """
    range_stacks = {
        position: [_KeyRange(max_rows)] for position in positions if position > 0
    }
    keys_by_position = {}
    for seed in count():
        if not range_stacks:
            return keys_by_position
        probes = {
            f"at_{p}": _probe(stack[-1], p, seed) for p, stack in range_stacks.items()
        }
        results = (
            aggregate_by(rows, **probes)
            .selectExpr(*map(_narrowed_range_expr, probes))
            .first()
        )
        for (position, stack), result in zip(range_stacks.items(), results):
            low, high = (
                bound and _key_literal_expr(bound, rows)
                for bound in (result.low, result.high)
            )
            if not result.holds:
                stack.pop()
            elif low and low == high:
                keys_by_position[position] = low
            else:
                previous = stack[-1]
                stack.append(
                    _KeyRange(result.size, low or previous.low, high or previous.high)
                )
        range_stacks = {
            p: stack
            for p, stack in range_stacks.items()
            if stack and p not in keys_by_position
        }
