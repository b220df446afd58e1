"""Box size optimization: extend the existing catalog or design a new one.

Each job scans the shipments once and optimizes over an aggregate whose size depends on the boxes
rather than on the number of shipments.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from docktally.config import VOID_ALLOWANCE
from docktally.functions import money
from docktally.functions.expressions import (
    with_columns,
    double_literal,
    case_when,
    element_at_index,
    select_columns,
    aggregate_by,
)
from docktally.operators import packaging
from docktally.plans.staging import stage
from docktally.sources.card import Box, RateCard


def _find_candidate_boxes(
    sorted_boxes: Sequence[Box], stocked: set[int], first_fit_idx: int
) -> list[int]:
    """Return the box indices that could be selected for contents that first fit at ``first_fit_idx``."""
    large_enough = [idx for idx in stocked if idx >= first_fit_idx]
    if large_enough:
        return list(range(first_fit_idx, min(large_enough) + 1))
    max_volume = max((sorted_boxes[idx].volume for idx in stocked), default=0)
    return [idx for idx, box in enumerate(sorted_boxes) if box.volume >= max_volume]


def _select_box(
    sorted_boxes: Sequence[Box], stocked: set[int], first_fit_idx: int
) -> int | None:
    large_enough = [idx for idx in stocked if idx >= first_fit_idx]
    if large_enough:
        return min(large_enough)
    return max(sorted(stocked), key=lambda idx: sorted_boxes[idx].volume, default=None)


def _compute_savings_by_box(
    shipments_df: DataFrame,
    card: RateCard,
    sorted_boxes: Sequence[Box],
    stocked: set[int],
    required_volume: str,
) -> DataFrame:
    """Aggregate cents saved and parcels moved by first-fit box index (``step``) and candidate box."""
    candidates_by_step = [
        _find_candidate_boxes(sorted_boxes, stocked, step)
        for step in range(len(sorted_boxes) + 1)
    ]
    first_fit_df = with_columns(
        shipments_df, step=packaging.first_large_enough(sorted_boxes, required_volume)
    )
    candidates_df = with_columns(
        with_columns(
            first_fit_df,
            box_no=f"explode_outer({element_at_index(candidates_by_step, 'step')})",
        ),
        fitted_cube_in3=element_at_index(
            [box.volume for box in sorted_boxes], "box_no"
        ),
        fitted_sides=element_at_index([box[1:] for box in sorted_boxes], "box_no"),
    )
    return aggregate_by(
        packaging.price_fitted_box(
            candidates_df.filter("fitted_cube_in3 < box_cube_in3"), card
        ),
        ["step", "box_no"],
        cents=f"sum({money.cents('packaging_savings')})",
        moved="count_if(packaging_savings > 0)",
    )


def extend_catalog(
    shipments_df: DataFrame,
    card: RateCard,
    catalog: Sequence[Box],
    candidates: Sequence[Box],
    additions: int = 2,
    void_allowance: float = VOID_ALLOWANCE,
) -> DataFrame:
    """Greedily add the candidate sizes that increase right-sizing savings the most."""
    sorted_boxes = packaging.by_size([*catalog, *candidates])
    stocked = {idx for idx, box in enumerate(sorted_boxes) if box in catalog}
    required_volume = f"item_cube_in3 * {double_literal(void_allowance)}"
    savings_rows = _compute_savings_by_box(
        shipments_df, card, sorted_boxes, stocked, required_volume
    ).collect()

    def get_selected_rows(boxes: set[int]) -> list:
        return [
            row
            for row in savings_rows
            if row.box_no == _select_box(sorted_boxes, boxes, row.step)
        ]

    def sum_savings(boxes: set[int]) -> float:
        return sum((row.cents for row in get_selected_rows(boxes)), 0.0)

    results = []
    for round_no in range(1, min(additions, len(candidates)) + 1):
        unused = set(range(len(sorted_boxes))) - stocked
        best_idx = min(
            unused,
            key=lambda idx: (-sum_savings(stocked | {idx}), sorted_boxes[idx].box_id),
        )
        cents_before = sum_savings(stocked)
        stocked.add(best_idx)
        num_moved = sum(
            row.moved for row in get_selected_rows(stocked) if row.box_no == best_idx
        )
        cents_after = sum_savings(stocked)
        results.append(
            (
                round_no,
                sorted_boxes[best_idx].box_id,
                cents_after / 100,
                (cents_after - cents_before) / 100,
                num_moved,
            )
        )
    return shipments_df.sparkSession.createDataFrame(
        results,
        "round_no int, box_id string, total_savings double, added_savings double,"
        " shipments_moved bigint",
    )


def find_optimal_volumes(
    required_volumes: np.ndarray, counts: np.ndarray, num_sizes: int
) -> list[int]:
    """Select ``num_sizes`` of the ascending ``required_volumes`` to minimize total shipped volume.

    Uses dynamic programming with one layer per box size. The optimal split point is non-decreasing in
    the new size, so divide-and-conquer optimization fills each layer in O(n log n).
    """
    if len(required_volumes) <= num_sizes:
        return required_volumes.tolist()
    volumes = np.concatenate(([0.0], required_volumes))
    cumulative_counts = np.concatenate(([0.0], np.cumsum(counts)))
    cost = (
        volumes * cumulative_counts
    )  # minimum shipped volume for the first i entries, using the sizes so far
    backpointers = []
    for layer in range(1, num_sizes):
        next_cost = np.full_like(cost, np.inf)
        splits = np.zeros(len(cost), dtype=int)
        stack = [(layer + 1, len(required_volumes), layer, len(required_volumes) - 1)]
        while stack:
            first, last, low, high = stack.pop()
            if first > last:
                continue
            mid = (first + last) // 2
            split_range = slice(low, min(high, mid - 1) + 1)
            totals = cost[split_range] + volumes[mid] * (
                cumulative_counts[mid] - cumulative_counts[split_range]
            )
            best_split = low + int(totals.argmin())
            next_cost[mid], splits[mid] = totals[best_split - low], best_split
            stack += [
                (first, mid - 1, low, best_split),
                (mid + 1, last, best_split, high),
            ]
        cost = next_cost
        backpointers.append(splits)
    boundaries = [len(required_volumes)]
    for splits in reversed(backpointers):
        boundaries.append(splits[boundaries[-1]])
    return [int(required_volumes[end - 1]) for end in reversed(boundaries)]


def redesign_catalog(
    parcels_df: DataFrame,
    catalog: Sequence[Box],
    void_allowance: float = VOID_ALLOWANCE,
) -> DataFrame:
    """Choose as many integer box volumes as the catalog has boxes, minimizing the empty space shipped.

    Only contents that fit the current catalog are included, so its largest box bounds the histogram size.
    """
    fitting_df = packaging.fit_boxes(parcels_df, catalog, void_allowance).filter("fits")
    required_volumes_df = select_columns(fitting_df, need="ceil(needed_in3)")
    histogram_df = stage(
        aggregate_by(required_volumes_df, ["need"], parcels="count(*)"), "needs"
    )
    histogram_table = histogram_df.toArrow().sort_by("need")
    volumes = find_optimal_volumes(
        *(column.to_numpy() for column in histogram_table.columns), len(catalog)
    )

    box_cases = (
        (f"need <= {volume}", str(n)) for n, volume in enumerate(volumes, start=1)
    )
    return aggregate_by(
        with_columns(histogram_df, box_no=case_when(box_cases, "0")),
        ["box_no"],
        volume_in3="max(need)",
        shipments="sum(parcels)",
        waste_in3="max(need) * sum(parcels) - sum(need * parcels)",
    )
