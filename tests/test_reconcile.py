"""Test that skew handling for hot keys and heavily duplicated lines preserves results in one balanced pass."""

from collections import Counter

import pytest

from docktally.functions.expressions import with_columns
from docktally.operators import rating
from docktally.operators.reconcile import InvoiceLines
from docktally.plans.staging import stage
from tests import samples
from tests.comparison import assert_same_rows
from tests.plan_watch import ExecutionMetrics

LINES, SHIPPED = 90_000, 1000
HOT = samples.label(7)
HOT_AND_UNKNOWN = "photocopied"


def make_invoice_lines(spark, line_id_expr: str = "id"):
    """Build unordered invoice lines: 1/3 bill one shipment, 1/6 share an unmatched tracking ID and 1/6 have none."""
    permuted_df = spark.range(LINES, numPartitions=3).selectExpr(
        f"id * 7919 % {LINES} AS id"
    )
    ids_df = permuted_df.selectExpr(f"{line_id_expr} AS id")
    tracking_id_expr = (
        f"CASE WHEN id % 3 = 2 THEN '{HOT}' WHEN id % 6 = 1 THEN '{HOT_AND_UNKNOWN}'"
        f" WHEN id % 3 = 0 THEN format_string('{samples.LABEL_FORMAT}', id div 7) END"
    )
    columns = (
        "id AS invoice_line_id",
        f"{tracking_id_expr} AS tracking_id",
        "9D AS billed_total",
    )
    return stage(
        ids_df.selectExpr(
            *columns, "date_from_unix_date(int(id * 31 % 400)) AS invoice_date"
        ),
        "test",
    )


def compute_reference_bills(lines_df):
    window_clause = "OVER (PARTITION BY tracking_id ORDER BY invoice_line_id)"
    return lines_df.distinct().selectExpr(
        "invoice_line_id",
        "tracking_id",
        f"first(invoice_line_id) {window_clause} AS original_line_id",
        f"IF(tracking_id IS NULL, 1L, row_number() {window_clause}) AS bill_number",
        f"datediff(invoice_date, first(invoice_date) {window_clause}) AS days_after_original",
        "billed_total",
    )


@pytest.fixture(scope="module")
def shipments(spark, card):
    return stage(
        rating.rate_shipments(samples.make_numbered_manifest(spark, SHIPPED), card),
        "test",
    )


@pytest.mark.parametrize("flooded", [(), (2,), (50_000,), (4,)])
def test_results_match_reference_window_by_tracking_id(spark, shipments, flooded):
    lines_df = make_invoice_lines(
        spark, *(f"IF(id % 5 < 2, {line_id}, id)" for line_id in flooded)
    )
    invoice_lines = InvoiceLines.of(lines_df)
    reference_df = compute_reference_bills(lines_df)
    assert {row.tracking_id for row in invoice_lines.hot.collect()} == {
        HOT,
        HOT_AND_UNKNOWN,
    }
    assert invoice_lines.floods.values == flooded

    assert_same_rows(invoice_lines.duplicates(), reference_df.filter("bill_number > 1"))
    expected_df = reference_df.join(shipments, "tracking_id", "left").selectExpr(
        "invoice_line_id", "bill_number > 1 AS is_duplicate", "expected_total"
    )
    assert_same_rows(
        invoice_lines.reconciled(shipments).select(*expected_df.columns), expected_df
    )


def test_first_bill_for_hot_key_is_not_duplicate_after_credits(spark, card, shipments):
    line_df = samples.invoices(spark, [samples.make_invoice_line(shipments.first(), 0)])
    numbered_df = with_columns(line_df, invoice_line_id="explode(sequence(1L, 20000L))")
    invoices_df = with_columns(
        numbered_df, billed_total="IF(invoice_line_id < 9000, -9D, 9D)"
    )
    invoice_lines = InvoiceLines.of(stage(invoices_df, "test"), card)
    assert invoice_lines.hot is not None
    assert [
        row.invoice_line_id
        for row in invoice_lines.marked().filter("NOT is_duplicate").collect()
    ] == [9000]


def test_hot_keys_are_balanced_with_one_scan_and_one_shuffle_per_table(
    spark, shipments
):
    reconciled_df = InvoiceLines.of(make_invoice_lines(spark)).reconciled(shipments)
    lines_df = reconciled_df.selectExpr("*", "spark_partition_id() AS task")
    partition_counts = Counter(
        row.task for row in lines_df.collect() if row.tracking_id == HOT
    )
    metrics = ExecutionMetrics(lines_df)

    assert (
        max(partition_counts.values())
        < 1.25 * partition_counts.total() / len(partition_counts)
        < LINES / 9
    )
    assert (
        metrics.rows_read("invoice_line_id")
        == metrics.rows_shuffled("invoice_line_id")
        == LINES
    )
    assert metrics.rows_read("expected_total") == SHIPPED
