"""Rate shopping queries: service quotes, capacity-constrained plans and their summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from docktally.books import Books
from docktally.config import EXECUTABLE_POLICY, REGIONAL_CARRIER, ShopPolicy
from docktally.operators import allocation, shopping
from docktally.operators.capacity import Shortlist, plan_services

# Maximum volume share per carrier, enforced either sequentially or simultaneously.
SUCCESSIVE_CAPS = ShopPolicy(
    caps={"Vantrel": 0.18, "Tessery": 0.13, "Brambleway": 0.33}
)
JOINT_LIMITS = MappingProxyType({"Vantrel": 0.18, "Oxlip": 0.04, "Tessery": 0.13})


def quote_all_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost, feasibility and transit time of every shipment on every service."""
    books = Books(spark, data_dir)
    return shopping.build_service_quotes(books.shipments, books.card)


def rate_shop_plan(
    spark: SparkSession, data_dir: str, policy: ShopPolicy = EXECUTABLE_POLICY
) -> DataFrame:
    """Select the cheapest service that meets each shipment's delivery promise, subject to regional capacity.

    Returns one row per accepted shipment. ``policy`` sets the capacity caps, the extra transit days allowed
    and the minimum savings required to switch services.
    """
    books = Books(spark, data_dir)
    return plan_services(books.shipments, books.card, policy)


def least_cost_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cheapest service that meets each shipment's delivery promise, ignoring capacity limits."""
    return rate_shop_plan(spark, data_dir, ShopPolicy())


def multi_cap_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan with three carriers' capacity caps applied sequentially."""
    return rate_shop_plan(spark, data_dir, SUCCESSIVE_CAPS)


def optimal_capacity_plan(
    spark: SparkSession, data_dir: str, shares: Mapping[str, float] = JOINT_LIMITS
) -> DataFrame:
    """Build the cheapest plan that satisfies several carriers' capacity limits simultaneously.

    Unlike ``multi_cap_plan``, the result never exceeds a limit unless the carrier already exceeds it.
    """
    books = Books(spark, data_dir)
    return allocation.allocate(books.shipments, books.card, shares)


def relaxed_promise(
    spark: SparkSession, data_dir: str, slack_days: int = 1
) -> DataFrame:
    """Compute the incremental savings from extending the current delivery promise by ``slack_days``."""
    books = Books(spark, data_dir)
    return shopping.build_relaxed_plan(books.shipments, books.card, slack_days)


def materiality_floor(
    spark: SparkSession,
    data_dir: str,
    floors_cents: Sequence[int] = (0, 25, 50, 100, 200, 500),
) -> DataFrame:
    """Return the service switches and savings that remain at each per-shipment savings threshold."""
    books = Books(spark, data_dir)
    return shopping.compute_savings_floor_curve(
        books.shipments, books.card, floors_cents
    )


def capacity_curve(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (0, 5, 10, 18, 25, 30, 100),
) -> DataFrame:
    """Compute the savings from each increment of regional capacity.

    Returns one row per cap, summarizing ``rate_shop_plan`` capped at that percentage of all shipments.
    """
    books = Books(spark, data_dir)
    return Shortlist(books.shipments, books.card).curve(REGIONAL_CARRIER, percents)


def savings_by(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = (
        "client",
        "zone",
        "current_carrier",
        "current_service",
    ),
) -> DataFrame:
    """Aggregate the capped plan's spend, savings and switch rate by client, zone, carrier and service."""
    return shopping.summarize_savings_by(rate_shop_plan(spark, data_dir), dimensions)


def migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the shipments and dollars that the capped plan moves, by source and target service."""
    return shopping.migration_matrix(rate_shop_plan(spark, data_dir))


def air_to_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the air shipments that a cheaper mode would deliver as fast, and the premium paid on them."""
    books = Books(spark, data_dir)
    migrations = shopping.migration_matrix(plan_services(books.shipments, books.card))
    return shopping.summarize_air_to_ground(migrations, books.card)


def capped_vs_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's rate shopping savings with and without the regional capacity cap."""
    books = Books(spark, data_dir)
    shortlist = Shortlist(books.shipments, books.card)
    return shopping.compute_cost_of_caps(
        shortlist.plan({}), shortlist.plan(EXECUTABLE_POLICY.caps)
    )


def routing_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one default service per lane, to avoid paying for unnecessarily fast delivery.

    A lane is a combination of site, zone, delivery promise and weight band. ``best_case_savings`` is the
    amount saved by selecting a service per shipment instead.
    """
    books = Books(spark, data_dir)
    return shopping.build_routing_guide(books.shipments, books.card)
