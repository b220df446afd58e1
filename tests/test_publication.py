"""What other tools find at the published paths. Nothing here reads them through the library."""

import csv
import hashlib
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from docktally.queries import reports
from docktally.sources.files import Folder
from docktally.sources.publishing import Output, Publisher
from tests.comparison import assert_same_rows, get_expected_result

QUERY_NAMES_BY_OUTPUT = {
    "shipments": "rate_manifest",
    "invoices": "accepted_lines",
    "detection_scorecard": "score_detection",
    "service_migration": "migration_matrix",
    "headline_stats": "spend_review",
}


def parts(path: Path) -> list[Path]:
    return sorted(path.glob(f"*{path.suffix}")) if path.is_dir() else [path]


def read(path: Path, schema: pa.Schema | None = None) -> pa.Table:
    if path.suffix == ".parquet":
        return pq.read_table(path)
    parse_options = pa.csv.ParseOptions(newlines_in_values=True)
    convert_options = pa.csv.ConvertOptions(
        column_types=schema,
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    return pa.concat_tables(
        pa.csv.read_csv(part, None, parse_options, convert_options)
        for part in parts(path)
    )


def get_file_checksums(folder: Path) -> dict[Path, str]:
    files = (path for path in folder.glob("[!_]*/**/*") if path.is_file())
    return {path: hashlib.sha256(path.read_bytes()).hexdigest() for path in files}


def make_outputs(spark, row_count: int) -> list[Output]:
    df = spark.range(row_count, numPartitions=3)
    return [
        Output("data/table.parquet", df),
        Output("outputs/long.csv", df),
        Output("outputs/short.csv", df, one_file=True),
    ]


@pytest.fixture(scope="module")
def published(spark, data_root, awkward_dir, tmp_path_factory) -> Path:
    """Return an output directory where the edge-case dataset's spend review has overwritten an earlier one."""
    output_dir = tmp_path_factory.mktemp("published")
    for input_dir in (str(data_root / "sf0.001"), awkward_dir):
        reports.spend_review(spark, input_dir, str(output_dir))
    return output_dir


@pytest.fixture
def database(spark, tmp_path_factory) -> str:
    database_dir = tmp_path_factory.mktemp("catalog")
    spark.sql(f"CREATE DATABASE {database_dir.name} LOCATION '{database_dir}'")
    return database_dir.name


def test_spark_sql_reads_latest_table_by_path(spark, published, awkward_dir):
    actual_df = spark.newSession().sql(
        f"SELECT * FROM parquet.`{published}/data/shipments.parquet`"
    )
    assert_same_rows(actual_df, get_expected_result(awkward_dir, "rate_manifest"))


def test_reports_preserve_sort_order_and_small_reports_are_single_files(published):
    exception_rows = read(published / "outputs/exception_register.csv").to_pylist()
    sort_keys = [
        (-row["recovery_usd"], row["invoice_line_id"]) for row in exception_rows
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)
    with (published / "outputs/carrier_scorecard.csv").open(
        newline="", encoding="utf-8"
    ) as file:
        spends = [float(row["spend"]) for row in csv.DictReader(file)]
    assert len(spends) > 1 and spends == sorted(spends, reverse=True)


def test_failed_write_leaves_published_files_unchanged(spark, tmp_path):
    publisher = Publisher(spark, str(tmp_path))
    publisher.publish(*make_outputs(spark, 5))
    original_checksums = get_file_checksums(tmp_path)
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        publisher.publish(
            *make_outputs(spark, 7)[:2], Output("outputs/short.csv", failing_df)
        )
    assert original_checksums and get_file_checksums(tmp_path) == original_checksums


@pytest.mark.parametrize("renames", range(6))
def test_interrupted_publish_leaves_no_partial_output_and_retry_succeeds(
    spark, tmp_path, monkeypatch, renames
):
    publisher = Publisher(spark, str(tmp_path))
    original_move = Folder.move
    allowed_moves = iter(range(renames))
    paths = [tmp_path / output.path for output in make_outputs(spark, 0)]
    publisher.publish(*make_outputs(spark, 5))

    def move_or_raise(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_or_raise)
        publisher.publish(*make_outputs(spark, 7))
    assert {len(read(path)) for path in paths if path.exists()} <= {5, 7}
    publisher.publish(*make_outputs(spark, 7))
    assert [sorted(read(path)["id"].to_pylist()) for path in paths] == [
        list(range(7))
    ] * 3


def test_empty_version_is_readable_and_previous_version_is_retained(spark, tmp_path):
    publisher = Publisher(spark, str(tmp_path))
    for row_count in (5, 0):
        publisher.publish(*make_outputs(spark, row_count))
    for output in make_outputs(spark, 0):
        assert read(tmp_path / output.path).to_pydict() == {"id": []}
        assert len(read(tmp_path / "_editions/000002/replaced" / output.path)) == 5


@pytest.mark.parametrize("path", ["rows.json", "../rows.csv", "/rows.csv"])
def test_rejects_path_outside_output_dir_or_with_unsupported_format(
    spark, tmp_path, path
):
    with pytest.raises(ValueError, match="published path"):
        Publisher(spark, str(tmp_path)).publish(Output(path, spark.range(1)))
