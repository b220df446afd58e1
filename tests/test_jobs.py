import csv
import re
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docktally import Books, Outputs, cli
from docktally.jobs import ledger, loading
from docktally.jobs.reaudit import reaudit, find_revisable_lines
from docktally.operators import rating
from docktally.plans import staging
from docktally.sources import schemas
from docktally.sources.readers import conform_to_schema, read_table
from tests import samples
from tests.comparison import assert_same_rows, get_expected_result, get_physical_plan
from tests.plan_watch import ExecutionMetrics

REPORTS = [
    "exception_register",
    "recovery_summary",
    "score_detection",
    "carrier_scorecard",
    "client_scorecard",
    "migration_matrix",
    "packaging_by_client",
    "rate_change_levers",
]


def assert_matches_expected(df, input_dir: str, name: str) -> None:
    expected = get_expected_result(input_dir, name)
    assert_same_rows(df.select(*expected.column_names), expected)


def test_audit_ignores_error_labels_row_order_and_duplicate_rows(spark, year_dir):
    books = Books(spark, year_dir)
    outputs = Outputs(spark)
    unlabelled_df = conform_to_schema(
        books.invoices.drop("error_label"), schemas.INVOICES
    )
    books.invoices = unlabelled_df.union(unlabelled_df).repartition(5, "billed_total")
    books.manifest = books.manifest.union(books.manifest).repartition(3, "length_in")
    audited_df, divisors_df = loading.run_audit(books, outputs)

    assert_same_rows(audited_df, get_expected_result(year_dir, "invoice_audit"))
    assert_same_rows(divisors_df, get_expected_result(year_dir, "learned_divisors"))
    assert not outputs.table("quarantine/invoices").read().isEmpty()
    assert not outputs.table("quarantine/manifest").read().isEmpty()


def test_incremental_reaudit_is_idempotent_and_lists_each_changed_claim_once(
    spark, year_dir
):
    outputs = Outputs(spark)
    amendments = read_table(spark, year_dir, schemas.AMENDMENTS)
    for batch_filter in ("amendment_id % 2 = 0", "true", "amendment_id % 3 = 0"):
        changes_df = reaudit(
            Books(spark, year_dir), outputs, amendments.filter(batch_filter)
        )

    assert_same_rows(changes_df, get_expected_result(year_dir, "amendment_reaudit"))
    assert {row.action for row in changes_df.collect()} == {
        "raise",
        "withdraw",
        "revise",
    }
    audit_table = outputs.table("amended_audit")
    assert audit_table.read().count() == len(
        get_expected_result(year_dir, "accepted_lines")
    )
    assert spark.read.parquet(audit_table.folders()[-1]).isEmpty()


def test_ledger_matches_full_audit_after_partial_load_and_late_arriving_lines(
    spark, awkward_dir
):
    outputs = Outputs(spark)

    def make_filtered_books(invoice_filter: str) -> Books:
        books = Books(spark, awkward_dir)
        books.invoices = books.invoices.filter(invoice_filter)
        return books

    arrived_filter = "invoice_line_id > 100000 OR invoice_date < '2025-01-01'"
    partial_df = ledger.load_ledger(
        make_filtered_books(arrived_filter), outputs, max_batches=2
    )
    expected_df = (
        make_filtered_books(f"({arrived_filter}) AND invoice_date < '2025-04-01'")
        .audit()
        .lines
    )
    assert_same_rows(partial_df.select(*expected_df.columns), expected_df)
    assert [tag[:10] for tag in ledger.open_ledger(outputs).tags()] == [
        "2024-10-01",
        "2025-01-01",
    ]

    resumed_df = ledger.load_ledger(make_filtered_books("true"), outputs)
    assert_matches_expected(resumed_df, awkward_dir, "invoice_audit")
    assert not resumed_df.filter("revised").isEmpty()

    folders_before_rerun = ledger.open_ledger(outputs).folders()
    unchanged_books = make_filtered_books("true")
    ledger.load_ledger(unchanged_books, outputs)
    assert ledger.open_ledger(outputs).folders() == folders_before_rerun
    assert "manifest" not in vars(unchanged_books)

    table = ledger.open_ledger(outputs)
    plateaus = table.notes()["plateaus"]
    tracking_id = (
        resumed_df.filter("exception_type = 'none' AND matched").first().tracking_id
    )
    batch_df = spark.range(1).select(F.lit(tracking_id).alias("tracking_id"))
    assert {
        row.tracking_id
        for row in ledger.find_affected_lines(table, batch_df, plateaus).collect()
    } == {tracking_id}
    affected_df = ledger.find_affected_lines(
        table, batch_df.filter("false"), plateaus | {"GROUND": [101]}
    )
    assert {(row.service, row.overbilled) for row in affected_df.collect()} == {
        ("GROUND", True)
    }


def test_cli_lists_runs_and_saves_queries_and_reports_errors(
    spark, awkward_dir, tmp_path, capsys
):
    assert cli.main(["list"]) == 0
    assert "spend_review" in capsys.readouterr().out

    output_path = str(tmp_path / "carrier_cost_split")
    assert (
        cli.main(
            ["run", "carrier_cost_split", "--input", awkward_dir, "--save", output_path]
        )
        == 0
    )
    assert "Quillon" in capsys.readouterr().out
    saved_df = Outputs(spark, str(tmp_path)).table("carrier_cost_split").read()
    assert_matches_expected(saved_df, awkward_dir, "carrier_cost_split")

    assert cli.main(["sql", "SELECT 1", "--input", str(tmp_path)]) == 2
    assert "is missing" in capsys.readouterr().err


def test_shipments_are_written_to_month_partitions_without_sorting(
    spark, empty_dir, tmp_path
):
    books = Books(spark.newSession(), empty_dir)
    row_count = 300_000

    @F.udf("int", useArrow=False)
    def count_files_at_last_row(row_id: int) -> int | None:
        if row_id < row_count - 1:
            return None
        deadline = time.monotonic() + 20
        while (
            file_count := len(list(tmp_path.rglob("part-*.parquet")))
        ) < 12 and time.monotonic() < deadline:
            time.sleep(0.1)
        return file_count

    ids_df = books.spark.range(row_count, numPartitions=1)
    books.shipments = ids_df.select(
        (F.col("id") % 12 + 1).alias("month"),
        count_files_at_last_row("id").alias("begun"),
    )
    stored_df = loading.store_rated_manifest(books, Outputs(books.spark, str(tmp_path)))
    assert stored_df.selectExpr("count(*)", "max(begun)").first() == (row_count, 12)
    assert (
        books.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    )


def test_large_audit_uses_more_shuffle_partitions_than_session_default(
    spark, card, tmp_path, monkeypatch
):
    shipments = [samples.make_shipment(samples.label(i)) for i in range(50)]
    rated_rows = samples.make_rated_shipments(spark, card, shipments).collect()
    lines = [
        samples.make_invoice_line(row, line_id)
        for line_id, row in enumerate(rated_rows * 2)
    ]
    books = Books(
        spark, samples.write_input_tables(tmp_path, shipments, lines)
    ).with_staged_intake()
    monkeypatch.setattr(
        staging,
        "TASK_INPUT_BYTES",
        staging.estimate_size_bytes(books.invoices) // 7 + 1,
    )
    plan = get_physical_plan(books.reconciled)
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == ["7", "7"]
    assert books.reconciled.selectExpr(
        "count_if(matched)", "count_if(is_duplicate)"
    ).first() == (100, 50)


@pytest.mark.parametrize("source", ["manifest", "shipments"])
@pytest.mark.parametrize(
    ("shipped", "billed"), [(2_200_000, 2_200_000), (4_400_000, 1), (1, 4_400_000)]
)
def test_audit_partition_count_depends_on_row_counts_of_both_tables(
    spark, card, tmp_path, source, shipped, billed
):
    shipment = samples.make_shipment(samples.label(0))
    line = samples.make_invoice_line(
        samples.make_rated_shipments(spark, card, [shipment]).first(), 0
    )
    template_books = Books(
        spark, samples.write_input_tables(tmp_path, [shipment], [line])
    )

    def replicate_with_unique_keys(template_df, row_count: int):
        keys = {
            "tracking_id": F.col("id").cast("string"),
            "invoice_line_id": F.col("id"),
        }
        values = {
            name: F.lit(value) for name, value in template_df.first().asDict().items()
        } | keys
        columns = (
            values[name].cast(dtype).alias(name) for name, dtype in template_df.dtypes
        )
        return staging.stage(spark.range(row_count).select(*columns), "test")

    books = Books(spark, template_books.folder)
    manifest = replicate_with_unique_keys(template_books.manifest, shipped)
    books.invoices = replicate_with_unique_keys(template_books.invoices, billed)
    setattr(
        books,
        source,
        manifest if source == "manifest" else rating.rate_shipments(manifest, card),
    )
    plan = get_physical_plan(books.reconciled)
    assert re.findall(r"Exchange hashpartitioning\(\w*label#\d+, (\d+)\)", plan) == [
        "6",
        "6",
    ]
    counts = books.reconciled.selectExpr("count(*)", "count_if(matched)").first()
    assert counts == (billed, min(shipped, billed))


def test_reaudit_joins_only_amended_and_overbilled_lines(spark):
    stored_df = spark.range(10_000).selectExpr(
        "id AS invoice_line_id",
        "string(nullif(id, 9)) AS tracking_id",
        "IF(id = 3, NULL, id IN (1, 2, 9)) AS overbilled",
        "IF(id = 7, 1L, NULL) AS amendment_id",
    )
    revisable_df = find_revisable_lines(
        stored_df, spark.range(2, 5).selectExpr("string(id) AS tracking_id")
    )
    assert sorted(row.invoice_line_id for row in revisable_df.collect()) == [
        1,
        2,
        3,
        4,
        7,
        9,
    ]
    assert ExecutionMetrics(revisable_df).rows_shuffled("invoice_line_id") == 0
