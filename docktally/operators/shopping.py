"""Rate shopping: quote each shipment on every service and select the cheapest eligible one.

A shipment's quotes are stored in ``offers``, an array of unrounded costs in catalog order with null
for ineligible services. Selection is an expression on that array, so rate shopping never explodes or
shuffles shipments, and ties go to the first service in catalog order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from docktally.config import ShopPolicy
from docktally.functions import money
from docktally.functions.expressions import (
    array_expr,
    constant,
    with_columns,
    double_literal,
    index_of,
    is_in,
    element_at_index,
    select_columns,
    struct_expr,
    fraction_where,
    aggregate_by,
    explode_structs,
)
from docktally.functions.tariff import (
    WEIGHT_BASED_CHARGES,
    Tariff,
    charge_totals,
    weight_band,
)
from docktally.operators import rating
from docktally.plans.joins import union_by_name
from docktally.sources.card import RateCard, Service

# Columns of a rated shipment that are carried over to its plan row.
CURRENT_SERVICE_COLUMNS = (
    "tracking_id",
    "client",
    "zone",
    "service",
    "carrier",
    "expected_total",
    "promised_days",
)

BEST_COST = "array_min(offers)"
BEST_SERVICE_INDEX = index_of("offers", BEST_COST)


def _meets_promise_expr(tariff: Tariff, slack_days: int) -> str:
    max_days = f"promised_days + {slack_days}" if slack_days else "promised_days"
    return f"{tariff.transit_days()} <= {max_days}"


def with_offers(
    shipments: DataFrame, card: RateCard, slack_days: int | None = 0
) -> DataFrame:
    """Add ``offers`` to rated shipments: the cost on each service that can deliver the parcel on time.

    On time means within ``promised_days`` plus ``slack_days``. Pass None to allow any transit time.
    """
    shared_columns: dict[str, str] = {}

    def get_shared_column(expression: str) -> str:
        """Return the column name for a weight or fee expression, reused by services with the same terms."""
        return shared_columns.setdefault(expression, f"_shared_{len(shared_columns)}")

    def offer_expr(tariff: Tariff) -> str:
        charges = tariff.charges(pounds=get_shared_column(tariff.billable_lb()))
        charge_exprs = {
            name: sql if name in WEIGHT_BASED_CHARGES else get_shared_column(sql)
            for name, sql in charges.items()
        }
        conditions = tariff.coverage()
        if slack_days is not None:
            conditions["zone_ok"] = _meets_promise_expr(tariff, slack_days)
        return f"IF({' AND '.join(conditions.values())}, {charge_totals(charge_exprs)['total']}, NULL)"

    offers = array_expr(offer_expr(card.tariff(service)) for service in card.services)
    inputs_df = with_columns(
        rating.with_rating_inputs(shipments, card),
        **{c: sql for sql, c in shared_columns.items()},
    )
    return rating.add_pricing_barrier(
        with_columns(inputs_df, offers=offers).drop(*shared_columns.values())
    )


def filter_offers_expr(card: RateCard, condition: Callable[[Service], str]) -> str:
    """Build an expression for ``offers`` with null for each service that fails ``condition``."""
    return array_expr(
        f"IF({condition(s)}, offers[{i}], NULL)" for i, s in enumerate(card.services)
    )


def savings_expr(cost: str, min_saving: float, current: str = "expected_total") -> str:
    """Build an expression for an offer's savings: 0 if there is no offer or they are below ``min_saving``."""
    savings = money.subtract_amounts(current, cost)
    return f"IF({savings} >= {double_literal(min_saving)}, {savings}, 0D)"


def build_plan(
    df: DataFrame,
    card: RateCard,
    min_saving: float,
    service_no: str = BEST_SERVICE_INDEX,
    cost: str = BEST_COST,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a plan from each shipment's selected offer, skipping switches that save less than ``min_saving``."""
    meets_min_saving = f"{money.subtract_amounts('expected_total', cost)} >= {double_literal(min_saving)}"
    selected_df = with_columns(
        df,
        service_no=service_no,
        cost=cost,
        moves=f"coalesce({meets_min_saving}, false)",
    )
    tariff = card.tariff()
    return select_columns(
        selected_df,
        "tracking_id",
        "client",
        "zone",
        current_service="service",
        current_carrier="carrier",
        current_cost="expected_total",
        optimal_service=f"IF(moves, {tariff['service']}, service)",
        optimal_carrier=f"IF(moves, {tariff['carrier']}, carrier)",
        optimal_cost=f"IF(moves, {money.round_to_cents('cost')}, expected_total)",
        current_transit="promised_days",
        optimal_transit=f"IF(moves, {tariff.transit_days()}, promised_days)",
        savings=f"IF(moves, {money.subtract_amounts('expected_total', 'cost')}, 0D)",
        switched=f"moves AND {tariff['service']} <> service",
        **{column: column for column in keep},
    )


def build_service_quotes(shipments: DataFrame, card: RateCard) -> DataFrame:
    """Return one row per shipment and service, with a null cost if the service cannot carry the parcel."""
    quotes_df = with_offers(shipments, card, slack_days=None).selectExpr(
        "tracking_id",
        "zone",
        "service_no AS current_no",
        "posexplode(offers) AS (service_no, cost)",
    )
    tariff = card.tariff()
    return select_columns(
        quotes_df,
        "tracking_id",
        service=tariff["service"],
        carrier=tariff["carrier"],
        feasible="cost IS NOT NULL",
        cost="cost",
        transit_days=tariff.transit_days(),
        is_current="service_no = current_no",
    )


def build_least_cost_plan(
    shipments: DataFrame,
    card: RateCard,
    slack_days: int = ShopPolicy.slack_days,
    min_saving: float = ShopPolicy.min_saving,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign each shipment to the cheapest service that meets its delivery promise, ignoring capacity limits."""
    return build_plan(
        with_offers(shipments, card, slack_days), card, min_saving, keep=keep
    )


def build_relaxed_plan(
    shipments: DataFrame,
    card: RateCard,
    slack_days: int = 1,
    min_saving: float = ShopPolicy.min_saving,
) -> DataFrame:
    """Build the plan with a relaxed delivery promise; ``extra_savings`` is the gain due to ``slack_days``."""
    on_time_offers = filter_offers_expr(
        card, lambda service: _meets_promise_expr(card.tariff(service), 0)
    )
    offers_df = with_columns(
        with_offers(shipments, card, slack_days),
        punctual_cost=f"array_min({on_time_offers})",
    )
    plan_df = build_plan(offers_df, card, min_saving, keep=["punctual_cost"])
    baseline_savings = savings_expr("punctual_cost", min_saving, current="current_cost")
    extra_savings = money.subtract_amounts("savings", baseline_savings)
    return with_columns(plan_df, extra_savings=extra_savings).drop("punctual_cost")


def compute_savings_floor_curve(
    shipments: DataFrame, card: RateCard, floors_cents: Sequence[int]
) -> DataFrame:
    """Compute switched shipments, savings and forgone savings at each minimum-saving threshold."""
    savings_df = select_columns(
        with_offers(shipments, card),
        gain=money.subtract_amounts("expected_total", BEST_COST),
        switches=f"{BEST_SERVICE_INDEX} <> service_no",
    )
    aggregations = {}
    for floor in sorted({0, *floors_cents}):
        meets_floor = f"switches AND {money.cents('gain')} >= {floor}"
        aggregations[f"moves_{floor}"] = f"count_if({meets_floor})"
        aggregations[f"savings_{floor}"] = money.total("gain", where=meets_floor)
    points = (
        struct_expr(
            floor_cents=str(floor),
            switched_shipments=f"moves_{floor}",
            savings=f"savings_{floor}",
            forgone_savings=money.subtract_amounts("savings_0", f"savings_{floor}"),
        )
        for floor in floors_cents
    )
    return explode_structs(aggregate_by(savings_df, **aggregations), points)


def summarize_savings_by(plan: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate spend, savings and switch rate by each dimension column in a single pass."""
    groups = (
        struct_expr(dimension=constant(name), group_value=f"string({name})")
        for name in dimensions
    )
    return aggregate_by(
        explode_structs(
            plan, groups, keep=["current_cost", "optimal_cost", "savings", "switched"]
        ),
        ["dimension", "group_value"],
        shipments="count(*)",
        current_spend=money.total("current_cost"),
        optimized_spend=money.total("optimal_cost"),
        savings=money.total("savings"),
        switch_rate=fraction_where("switched"),
        savings_pct=f"try_divide({money.total('savings')}, {money.total('current_cost')})",
    )


def migration_matrix(plan: DataFrame) -> DataFrame:
    """Aggregate switched shipments and their savings by current and optimal service."""
    return aggregate_by(
        plan.filter("switched"),
        ["current_service", "optimal_service"],
        shipments="count(*)",
        savings=money.total("savings"),
    )


def summarize_air_to_ground(migrations: DataFrame, card: RateCard) -> DataFrame:
    """Return one row totaling a migration matrix's shipments and savings from Air to any other mode."""
    air_services = [entry.service for entry in card.services if entry.mode == "Air"]
    is_air_to_ground = f"{is_in('current_service', air_services)} AND NOT {is_in('optimal_service', air_services)}"
    return aggregate_by(
        migrations.filter(is_air_to_ground),
        air_to_ground_pkgs="coalesce(sum(shipments), 0)",
        air_to_ground_savings=money.total("savings"),
    )


def compute_cost_of_caps(uncapped_plan: DataFrame, capped_plan: DataFrame) -> DataFrame:
    """Compare each client's savings with and without capacity caps."""
    combined_df = union_by_name(
        select_columns(uncapped_plan, "client", free="savings"),
        select_columns(capped_plan, "client", held="savings"),
    )
    return aggregate_by(
        combined_df,
        ["client"],
        unconstrained=money.total("free"),
        constrained=money.total("held"),
        cost_of_cap=money.subtract_amounts(money.total("free"), money.total("held")),
    )


def build_routing_guide(
    shipments: DataFrame, card: RateCard, min_saving: float = ShopPolicy.min_saving
) -> DataFrame:
    """Select the default service that saves the most per lane, and compare it with per-shipment selection."""
    service_indices = range(len(card.services))
    savings_df = select_columns(
        with_offers(shipments, card),
        "origin_dc",
        "zone",
        "promised_days",
        weight_band=element_at_index(("light", "mid", "heavy"), weight_band(card.fees)),
        gains=array_expr(
            savings_expr(f"offers[{i}]", min_saving) for i in service_indices
        ),
    )
    lane_keys = ["origin_dc", "zone", "promised_days", "weight_band"]
    lanes_df = aggregate_by(
        savings_df,
        lane_keys,
        shipments="count(*)",
        moved=array_expr(f"count_if(gains[{i}] > 0)" for i in service_indices),
        saved=array_expr(money.total(f"gains[{i}]") for i in service_indices),
        best_case=money.total("array_max(gains)"),
    )
    best_index = (
        f"IF(array_max(saved) > 0, {index_of('saved', 'array_max(saved)')}, NULL)"
    )
    return select_columns(
        lanes_df,
        *lane_keys,
        "shipments",
        default_service=element_at_index(card.service_names, best_index),
        moved_shipments=f"coalesce(get(moved, {best_index}), 0)",
        savings="array_max(saved)",
        best_case_savings="best_case",
    )
