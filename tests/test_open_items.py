"""Test that open items are re-audited for late or conflicting manifest rows without a full history scan."""

import shutil

import pytest

from docktally import Outputs
from docktally.sources.tables import Table
from docktally.streaming.open_items import find_lines_to_reaudit
from tests import samples
from tests.plan_watch import ExecutionMetrics
from tests.samples import label, make_shipment

MANIFEST = "shipment_manifest.parquet"
INVOICES = "invoice_lines.parquet"


def labels(spark, *tracking_ids):
    return spark.createDataFrame(
        [(tracking_id,) for tracking_id in tracking_ids], "tracking_id string"
    )


def test_batch_reads_unmatched_lines_and_prunes_most_matched_lines(spark):
    invoice_table = Outputs(spark).table("bills", partition_by=["matched"])
    tracking_id_expr = f"format_string('{samples.LABEL_FORMAT}', id) AS tracking_id"
    invoice_table.add(
        spark.range(100_000, numPartitions=20).selectExpr(
            tracking_id_expr, "id", "id % 100 > 0 AS matched"
        )
    )

    conflicting_ids_df = labels(spark, label(90_001), label(90_777))
    reaudit_df = find_lines_to_reaudit(
        invoice_table.read(),
        labels(spark, label(300), label(301)).union(conflicting_ids_df),
        conflicting_ids_df,
    )
    assert sorted(row.id for row in reaudit_df.collect()) == [300, 90_001, 90_777]
    assert (
        0 < ExecutionMetrics(reaudit_df).rows_read("matched") <= 6000
        and ExecutionMetrics(reaudit_df).rows_shuffled("matched") == 0
    )
