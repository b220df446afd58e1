import math
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from docktally.operators import catalog_design
from docktally.sources.card import Box
from tests import samples
from tests.samples import BOXES, collect_by_key, make_shipment


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 300), st.integers(1, 10**9), max_size=10),
    st.integers(1, 5),
)
def test_optimal_volumes_minimize_wasted_space(histogram, num_sizes):
    required_volumes = sorted(histogram)

    def compute_waste(volumes) -> float:
        assigned_volumes = (
            min((v for v in volumes if v >= required), default=math.inf)
            for required in required_volumes
        )
        return sum(
            (volume - required) * histogram[required]
            for volume, required in zip(assigned_volumes, required_volumes)
        )

    counts = np.array([histogram[required] for required in required_volumes])
    optimal_volumes = catalog_design.find_optimal_volumes(
        np.array(required_volumes), counts, num_sizes
    )
    assert len(set(optimal_volumes)) == min(num_sizes, len(required_volumes))
    assert compute_waste(optimal_volumes) == min(
        map(compute_waste, combinations(required_volumes, len(optimal_volumes)))
    )


def test_redesign_handles_freight_sized_items(spark):
    catalog = [Box("crate", 1000.0, 1000.0, 1000.0), BOXES[0]]
    rows = [
        make_shipment(str(volume), item_cube_in3=volume)
        for volume in (8.0, 16.0, 8e7, 8e7 + 8)
    ]
    boxes = catalog_design.redesign_catalog(
        samples.manifest(spark, rows), catalog
    ).collect()
    assert sorted(boxes) == [(1, 20, 2, 10), (2, 100_000_010, 2, 10)]


def test_large_volumes_one_cubic_inch_apart_get_separate_boxes(spark):
    catalog = [Box("crate", 60.0, 60.0, 60.0), *BOXES[:3]]
    rows = [make_shipment(str(n), item_cube_in3=200_000.0 + n) for n in range(4)]
    boxes = catalog_design.redesign_catalog(
        samples.manifest(spark, rows), catalog, void_allowance=1
    ).collect()
    assert sorted(boxes) == [(n + 1, 200_000 + n, 1, 0) for n in range(4)]
