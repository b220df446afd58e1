import csv
import random
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from docktally.sources import tables
from docktally.sources.tables import CSV, Table
from tests.comparison import assert_same_rows, get_physical_plan


def make_key_value_df(spark, *rows):
    keys = pa.array([k for k, _ in rows], pa.string())
    values = pa.array([v for _, v in rows], pa.int64())
    return spark.createDataFrame(pa.table({"key": keys, "value": values}))


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Generate random strings from tokens that CSV writers and readers commonly mishandle.
    rng = random.Random(5)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "\U0001f4e6",
        "a",
        "null",
        "\\N",
    ]
    tokens += ["\x00", "\ufeff", "\u2028", "'"]
    texts = [None, "", '""', "x" * 5000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(1500)]
    rows = [
        {
            "first": text,
            "day": date(2025, 1, 1) if n % 2 else None,
            "amount": n / 7,
            "last": text,
        }
        for n, text in enumerate(texts)
    ]
    input_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    report = Table(spark, str(tmp_path), file_format=CSV)
    assert_same_rows(report.replace(input_df), input_df)

    parsed_texts = []
    for path in sorted(Path(report.folders()[0]).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parsed_texts += [row["last"] for row in csv.DictReader(file)]
    assert parsed_texts == [text or "" for text in texts]


def test_replace_overwrites_rows_and_preserves_column_order(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["key"])
    table.replace(make_key_value_df(spark, ("01", 1), ("b", 2)))
    table.replace(make_key_value_df(spark, ("01", 3)))
    table.add(make_key_value_df(spark, ("c", 4)))
    assert sorted(table.read().collect()) == [("01", 3), ("c", 4)]
    assert table.replace(make_key_value_df(spark)).collect() == []


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
        )

    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == 5


def test_upsert_keeps_latest_row_per_key_and_tagged_writes_are_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_MERGED_VERSIONS", 3)
    table = Table(spark, str(tmp_path), key=["key"])
    table.add(make_key_value_df(spark, ("a", 1), (None, 1), ("z", 1)), tag="one")
    table.add(make_key_value_df(spark, (None, 2), ("b", 2)), tag="two")
    table.add(make_key_value_df(spark, ("b", 3)))
    assert Counter(table.read().collect()) == Counter(
        [("a", 1), ("z", 1), (None, 2), ("b", 3)]
    )

    table.add(make_key_value_df(spark, ("a", 4)))
    table.add(make_key_value_df(spark, ("a", 9)), tag="one")
    assert len(table.folders()) == 1
    assert Counter(table.read().collect()) == Counter(
        [("a", 4), ("z", 1), (None, 2), ("b", 3)]
    )


def test_key_and_latest_tag_persist_after_deleting_superseded_versions(spark, tmp_path):
    Table(spark, str(tmp_path), key=["key"]).add(
        make_key_value_df(spark, ("a", 1)), tag="one"
    )
    table = Table(spark, str(tmp_path))
    (superseded_dir,) = table.folders()
    table.compact()
    shutil.rmtree(superseded_dir)

    table.add(make_key_value_df(spark, ("b", 9)), tag="one")
    table.add(make_key_value_df(spark, ("a", 2)), tag="two")
    assert table.read().collect() == [("a", 2)]


def test_tiered_compaction_of_appends_preserves_partitions_and_metadata(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_MERGED_VERSIONS", 2)
    Table(spark, str(tmp_path), partition_by=["key"]).add(
        make_key_value_df(spark, ("0", 0))
    )
    table = Table(spark, str(tmp_path))
    for i in range(1, 5):
        table.add(make_key_value_df(spark, (str(i % 2), i)), notes={"last": i})

    assert [Path(folder).name for folder in table.folders()] == [
        "000004-full",
        "000007-since5",
    ]
    assert sorted(row.value for row in table.read().collect()) == list(range(5))
    assert (
        get_physical_plan(table.read().filter("key = '1'")).count(
            "PartitionFilters: [isnotnull(key"
        )
        == 2
    )
    assert table.notes() == {"last": 4}
    assert table.read(as_of=1).collect() == [("0", 0)]


def test_empty_write_to_partitioned_table_preserves_column_order(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["month"])
    df = spark.range(1).selectExpr("12 AS month", "7 AS zone")
    table.add(df.filter("false"))
    table.add(df)
    assert table.read().collect() == [(12, 7)]
