"""Test that tracing selected tracking IDs matches the results of running the jobs on the full dataset."""

import duckdb
import pyarrow.parquet as pq

from docktally import Books, cli
from docktally.jobs.trace import trace_labels
from tests.comparison import assert_same_rows, get_expected_result
from tests.plan_watch import recorded_plans, create_tracked_session

FULL_TRACE_SQL = """
    SELECT tracking_id, 'shipment' AS record, m.ship_date AS dated, NULL::BIGINT AS invoice_line_id, status,
        coalesce(r.service, m.service) AS service, expected_total, NULL::DOUBLE AS billed_total,
        NULL::TEXT AS exception_type, NULL::DOUBLE AS recovery_usd, NULL::DOUBLE AS gsr_refund_usd
    FROM manifest_rows m LEFT JOIN rate_manifest r USING (tracking_id)
    UNION ALL
    SELECT l.tracking_id, 'bill', l.invoice_date, invoice_line_id, l.status, l.service, expected_total,
        l.billed_total, replace(exception_type, 'dim_misapplication', 'weight_discrepancy'),
        recovery_usd, gsr_refund_usd
    FROM invoice_rows l LEFT JOIN audited_lines USING (invoice_line_id)
"""


def test_trace_matches_full_audit_for_every_status_and_exception_type(
    spark, awkward_dir
):
    connection = duckdb.connect()
    for name in ("manifest_rows", "rate_manifest", "invoice_rows", "audited_lines"):
        connection.register(name, get_expected_result(awkward_dir, name))
    connection.sql(
        f"CREATE TABLE records AS FROM ({FULL_TRACE_SQL}) WHERE tracking_id IS NOT NULL"
    )
    sample_ids_sql = (
        "SELECT max(tracking_id) FROM records GROUP BY record, status, exception_type"
    )
    tracking_ids = [
        tracking_id for (tracking_id,) in connection.sql(sample_ids_sql).fetchall()
    ]
    expected = connection.sql(
        f"FROM records WHERE tracking_id IN ({sample_ids_sql})"
    ).to_arrow_table()

    assert len(tracking_ids) > 10
    assert_same_rows(
        trace_labels(Books(spark, awkward_dir), [*tracking_ids, "it's not on file"]),
        expected,
    )


def test_scans_each_raw_table_once_with_tracking_id_filter_pushdown(spark, year_dir):
    session = create_tracked_session(spark, "trace")
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    with recorded_plans() as plans:
        assert trace_labels(Books(session, year_dir), ["absent"]).collect() == []
    for table in ("shipment_manifest", "invoice_lines"):
        (scan,) = (
            line
            for plan in plans["trace"]
            for line in plan.splitlines()
            if f"/{table}." in line
        )
        assert "EqualTo(tracking_id,absent)" in scan


def test_cli_prints_shipment_for_tracking_id(spark, year_dir, capsys):
    tracking_ids = pq.read_table(f"{year_dir}/shipment_manifest.parquet")[
        "tracking_id"
    ].drop_null()
    assert cli.main(["trace", tracking_ids[0].as_py(), "--input", year_dir]) == 0
    assert "shipment" in capsys.readouterr().out
