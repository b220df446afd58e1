"""Compare each query with its reference SQL on typical, unusual, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from docktally import queries
from docktally.operators import rating
from docktally.queries.sql import has_statement
from tests.plan_watch import (
    find_plan_violations,
    recorded_plans,
    create_tracked_session,
)

QUERIES = queries.get_queries_by_name()

# Maps rate card tables to the queries that do not depend on them. Those queries run with the tables omitted.
QUERIES_BY_UNUSED_TABLES = {
    ("discount_tiers", "fuel_rates", "transit_times"): """
        approx_billed_labels duplicate_billing forward_rate_card invoice_intake manifested_not_shipped
        stream_duplicate_billing
    """,
    ("fuel_rates", "transit_times"): """
        accessorial_fees billable_weight box_catalog_redesign divisor_peeling divisor_sweep
        implied_tariff_fit joint_weight_recall learned_divisors manifest_intake overcharge_attribution
        rate_variance service_coverage smallest_fitting_box stream_divisor_watch stream_invoice_matching
        unearned_fees utilization_histogram weight_overcharges
    """,
    ("discount_tiers", "fuel_rates"): """
        rate_table
    """,
    ("transit_times",): """
        approx_cost_quantiles box_catalog_extension carrier_cost_split carrier_mix_shift dim_exposure
        dim_exposure_by_box dispute_queue divisor_claims exception_classifier exception_register
        fuel_percentage_error invoice_anomaly_scores pack_line_compliance packaging_by_client
        packaging_summary price_recovery proposed_tariff_impact rate_change_detail rate_change_levers
        rate_change_summary rate_scenario_sweep reconcile_lines right_size_boxes score_detection
        shipment_quote stream_weekly_spend top_recovery_accounts unbilled_accrual variance_bridge
    """,
    ("fuel_rates",): """
        delivery_performance refund_claim_calendar service_failure_refund
    """,
}


@pytest.fixture(
    scope="module", params=["year_dir", "odd_dir", "awkward_dir", "empty_dir"]
)
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, folder, tmp_path_factory):
    """Yield a future of each selected query's plans and rows. Queries run concurrently to overlap startup time."""

    def run_query(name: str, input_dir: Path):
        unused_tables = next(
            (
                tables
                for tables, names in QUERIES_BY_UNUSED_TABLES.items()
                if name in names.split()
            ),
            (),
        )
        for table_path in Path(folder).glob("*.parquet"):
            if table_path.stem not in unused_tables:
                (input_dir / table_path.name).symlink_to(table_path)
        result = QUERIES[name](
            create_tracked_session(spark, name), str(input_dir)
        ).toArrow()
        return plans[name], result

    dependent_tests = (
        item for item in request.session.items if "outcomes" in item.fixturenames
    )
    query_names = dict.fromkeys(
        item.callspec.params["name"] for item in dependent_tests
    )
    with recorded_plans() as plans:
        pool = ThreadPoolExecutor(6)
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("flaw", "reported"),
    [
        (lambda df: df.crossJoin(df.sparkSession.range(2)), "BroadcastNestedLoopJoin"),
        (
            lambda df: df.selectExpr("*", "rank() OVER (ORDER BY zone) AS place"),
            "Window",
        ),
        (lambda df: df.mapInArrow(lambda batches: batches, df.schema), "MapInArrow"),
    ],
)
def test_detects_plan_violation_upstream_of_materialized_table(
    spark, empty_dir, monkeypatch, flaw, reported
):
    original_rate_shipments = rating.rate_shipments
    monkeypatch.setattr(
        rating, "rate_shipments", lambda *args: flaw(original_rate_shipments(*args))
    )
    with recorded_plans() as plans:
        QUERIES["rate_manifest"](create_tracked_session(spark, "flawed"), empty_dir)
    assert [
        violation.split()[0]
        for plan in plans["flawed"]
        for violation in find_plan_violations(plan)
    ] == [reported]
