"""Minimum-cost shipment allocation under multiple carrier capacity constraints.

This is a transportation problem with many shipments and few destinations: one pool per limited
carrier, and one for all other carriers. It is solved exactly using shadow prices. Each limited pool
gets a surcharge, every shipment picks the pool with the highest gain net of surcharges, and the
surcharges are adjusted until all capacities are met. All per-shipment work runs in Spark; between
iterations the driver collects only histograms of cent amounts, whose size is bounded by the price range.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import DataFrame

from docktally.config import ShopPolicy
from docktally.functions import money
from docktally.functions.expressions import (
    array_expr,
    constant,
    with_columns,
    double_literal,
    case_when,
    index_of,
    element_at_index,
    select_columns,
    aggregate_by,
)
from docktally.operators import shopping
from docktally.plans import ranking
from docktally.plans.staging import stage
from docktally.sources.card import RateCard

# Capped because each iteration evaluates every subset of the limited carriers.
MAX_LIMITED_CARRIERS = 8

# Sentinel gain, in cents, for a pool that a shipment cannot use.
_UNAVAILABLE_GAIN = -(10**12)

PoolIds = tuple[int, ...]


def _compute_pool_options(
    shipments_df: DataFrame,
    card: RateCard,
    limited_carriers: Sequence[str],
    min_saving: float,
) -> DataFrame:
    """Compute each shipment's best service in every pool and the resulting gain in cents."""
    pool_by_carrier = {
        carrier: pool for pool, carrier in enumerate(limited_carriers, start=1)
    }
    pools = range(len(limited_carriers) + 1)

    def pool_offers_expr(pool: int) -> str:
        return shopping.filter_offers_expr(
            card, lambda s: constant(pool_by_carrier.get(s.carrier, 0) == pool)
        )

    offers_df = with_columns(
        shopping.with_offers(shipments_df, card),
        home=element_at_index(
            [pool_by_carrier.get(offer.carrier, 0) for offer in card.services],
            "service_no",
        ),
        **{f"offers_{pool}": pool_offers_expr(pool) for pool in pools},
    )
    gains, services = [], []
    for pool in pools:
        cost = f"array_min(offers_{pool})"
        gain = money.subtract_amounts("expected_total", cost)
        meets_min_saving = f"{gain} >= {double_literal(min_saving)}"
        cases = [
            (meets_min_saving, f"bigint({money.cents(gain)})"),
            (f"home = {pool}", "0L"),
        ]
        gains.append(case_when(cases, str(_UNAVAILABLE_GAIN)))
        services.append(
            f"IF({meets_min_saving}, {index_of(f'offers_{pool}', cost)}, service_no)"
        )
    return select_columns(
        offers_df,
        "tracking_id",
        "service",
        "expected_total",
        "home",
        gains=array_expr(gains),
        services=array_expr(services),
    )


def _with_net_gains(df: DataFrame, prices: Sequence[int]) -> DataFrame:
    return with_columns(
        df, net=f"zip_with(gains, {constant(prices)}, (gain, price) -> gain - price)"
    )


def _preference_margin_expr(subset: PoolIds, pools: range) -> str:
    """Build the best net gain inside ``subset`` minus the best outside, clamped if either is unavailable."""
    inside, outside = (
        [f"net[{p}]" for p in pools if (p in subset) == in_subset]
        for in_subset in (True, False)
    )
    max_margin = -_UNAVAILABLE_GAIN // 2
    return f"least(greatest(array_max({array_expr(inside)}) - array_max({array_expr(outside)}), -{max_margin}), {max_margin})"


def _find_best_price_shift(
    margins: np.ndarray, counts: np.ndarray, capacity: int, min_shift: int
) -> tuple[float, int]:
    """Return the improvement in the dual bound on savings and the best price shift for a pool subset.

    A shipment's margin is how much it prefers the subset to all other pools. The best shift is the one
    closest to 0, and not below ``min_shift``, that leaves ``capacity`` shipments preferring the subset.
    """
    order = np.argsort(-margins)
    margins, counts = margins[order], counts[order]
    ranks = np.cumsum(counts)

    def margin_at(rank: int) -> float:
        return -math.inf if rank > ranks[-1] else margins[np.searchsorted(ranks, rank)]

    max_shift = margin_at(capacity) if capacity else math.inf
    shift = int(max(min(0, max_shift), margin_at(capacity + 1), min_shift))
    surplus_loss = np.maximum(margins, 0) - np.maximum(margins - shift, 0)
    return int(surplus_loss @ counts) - shift * capacity, shift


def _compute_clearing_prices(
    gain_classes_df: DataFrame, capacities: Sequence[int]
) -> list[int]:
    """Compute surcharges, in cents, at which shipments' preferred pools can be filled exactly.

    The dual bound on savings is L-natural convex in the prices, so they are optimal once no joint
    shift of a subset of pools improves it (Murota, Discrete Convex Analysis, 2003).
    """
    pools = range(len(capacities))
    subsets = [subset for size in pools[1:] for subset in combinations(pools[1:], size)]
    margins_expr = array_expr(
        _preference_margin_expr(subset, pools) for subset in subsets
    )
    prices = [0] * len(capacities)
    while subsets:
        net_gains_df = _with_net_gains(gain_classes_df, prices)
        exploded_df = net_gains_df.selectExpr(
            "shipments", f"posexplode({margins_expr}) AS (subset, margin)"
        )
        histogram = aggregate_by(
            exploded_df, ["subset", "margin"], shipments="sum(shipments)"
        ).toArrow()
        subset_ids, margins, counts = (
            column.to_numpy() for column in histogram.columns
        )
        steps = []
        for subset_id, subset in enumerate(subsets):
            mask = subset_ids == subset_id
            capacity = sum(capacities[p] for p in subset)
            min_shift = -min(prices[p] for p in subset)
            steps.append(
                (
                    *_find_best_price_shift(
                        margins[mask], counts[mask], capacity, min_shift
                    ),
                    subset,
                )
            )
        improvement, shift, subset = max(steps)
        if improvement <= 0:
            break
        for pool in subset:
            prices[pool] += shift
    return prices


def compute_pool_quotas(
    demand: Mapping[PoolIds, int], capacities: Sequence[int], prices: Sequence[int]
) -> dict[tuple[PoolIds, int], int]:
    """Split shipments among their tied pools so that capacities hold and surcharged pools are full."""
    unassigned = dict(demand)
    assigned: Counter[tuple[PoolIds, int]] = Counter()

    def augment(pool: int, max_flow: int, visited: frozenset[int]) -> int:
        """Move shipments into ``pool`` along an augmenting path, refilling any pool they are taken from."""
        eligible_groups = [group for group in unassigned if pool in group]
        for group in eligible_groups:
            if flow := min(max_flow, unassigned[group]):
                unassigned[group] -= flow
                assigned[group, pool] += flow
                return flow
        for group in eligible_groups:
            for source_pool in (
                p for p in group if p not in visited and assigned[group, p]
            ):
                if flow := augment(
                    source_pool,
                    min(max_flow, assigned[group, source_pool]),
                    visited | {source_pool},
                ):
                    assigned[group, source_pool] -= flow
                    assigned[group, pool] += flow
                    return flow
        return 0

    for pool in sorted(range(len(capacities)), key=lambda p: -prices[p]):
        remaining = capacities[pool]
        while remaining and (flow := augment(pool, remaining, frozenset([pool]))):
            remaining -= flow
    return dict(sorted((+assigned).items()))


def _with_preferred_pools(df: DataFrame, prices: Sequence[int]) -> DataFrame:
    best_pools = (
        f"filter({constant(range(len(prices)))}, pool -> net[pool] = array_max(net))"
    )
    return with_columns(_with_net_gains(df, prices), favourites=best_pools)


def _assigned_pool_expr(
    df: DataFrame, quotas: Mapping[tuple[PoolIds, int], int]
) -> str:
    """Build the expression for a shipment's pool. Tied shipments fill the quotas in tracking ID order."""
    tied_quotas = [
        (pool, size) for (group, pool), size in quotas.items() if len(group) > 1
    ]
    end_positions = list(accumulate(size for _, size in tied_quotas))
    sort_key = "struct(favourites, tracking_id)"
    tied_df = select_columns(df.filter("size(favourites) > 1"), sort_key=sort_key)
    boundary_keys = ranking.find_keys_at_positions(
        tied_df, end_positions, max(end_positions, default=0)
    )
    quota_cases = (
        (f"{sort_key} <= {boundary_keys[end]}", str(pool))
        for (pool, _), end in zip(tied_quotas, end_positions)
    )
    return case_when([("size(favourites) = 1", "favourites[0]"), *quota_cases], "NULL")


def allocate(
    shipments_df: DataFrame,
    card: RateCard,
    shares: Mapping[str, float],
    min_saving: float = ShopPolicy.min_saving,
) -> DataFrame:
    """Return the plan that maximizes savings without any carrier exceeding its share of shipments.

    A carrier already above its share is capped at its current count. Each shipment either keeps its
    service or moves to one that meets its delivery commitment and saves at least ``min_saving``.
    """
    if len(shares) > MAX_LIMITED_CARRIERS:
        raise ValueError(
            f"at most {MAX_LIMITED_CARRIERS} carriers can be limited at once"
        )
    options_df = stage(
        _compute_pool_options(shipments_df, card, list(shares), min_saving),
        "pool-choices",
    )
    gain_classes_df = stage(
        aggregate_by(options_df, ["home", "gains"], shipments="count(*)"),
        "gain-classes",
    )
    current_counts = Counter(
        dict(
            aggregate_by(
                gain_classes_df, ["home"], shipments="sum(shipments)"
            ).collect()
        )
    )
    num_shipments = current_counts.total()
    limits = (
        max(math.floor(s * num_shipments), current_counts[p])
        for p, s in enumerate(shares.values(), start=1)
    )
    capacities = [num_shipments, *limits]

    prices = (
        _compute_clearing_prices(gain_classes_df, capacities)
        if num_shipments
        else [0] * len(capacities)
    )
    demand_df = aggregate_by(
        _with_preferred_pools(gain_classes_df, prices),
        ["favourites"],
        size="sum(shipments)",
    )
    quotas = compute_pool_quotas(
        {tuple(group): size for group, size in sorted(demand_df.collect())},
        capacities,
        prices,
    )

    preferences_df = _with_preferred_pools(options_df, prices)
    assigned_df = with_columns(
        with_columns(preferences_df, pool=_assigned_pool_expr(preferences_df, quotas)),
        service_no="services[pool]",
    )
    terms = card.tariff()
    return select_columns(
        assigned_df,
        "tracking_id",
        current_service="service",
        current_cost="expected_total",
        planned_service=terms["service"],
        planned_carrier=terms["carrier"],
        planned_cost=f"({money.cents('expected_total')} - gains[pool]) / 100",
        savings="gains[pool] / 100",
    )
