"""Streaming job that incrementally maintains open items as manifest and invoice files arrive.

An invoice line is open if it has a claim or no matching shipment yet. Each line is audited on arrival and
stored with its finding. Two events can invalidate that finding: the label is exported late, or it is
re-exported with conflicting values and no longer counts as a shipment. Unmatched lines are therefore
checked against all labels in a batch, and matched lines only against its conflicting labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from docktally.books import Books
from docktally.functions import money
from docktally.functions.expressions import select_columns
from docktally.jobs.manifest_index import ManifestIndex
from docktally.jobs.outputs import Outputs
from docktally.operators import audit, disputes
from docktally.plans.joins import BitmapKeyFilter, union_by_name
from docktally.plans.staging import stage
from docktally.sources.keyed_files import within_key_ranges
from docktally.streaming.runner import TriggerConfig, StreamJob

_FINDING_COLUMNS = (
    "client",
    "matched",
    "exception_type",
    "recovery_usd",
    "gsr_refund_usd",
)
_OPEN_ITEM_COLUMNS = (
    "invoice_line_id",
    "tracking_id",
    "invoice_date",
    "carrier",
    *_FINDING_COLUMNS,
    "suspense_usd",
)


def find_lines_to_reaudit(
    bills_df: DataFrame, new_labels_df: DataFrame, conflicts_df: DataFrame
) -> DataFrame:
    """Return the stored invoice lines whose findings may be affected by newly exported labels.

    The lines are filtered without a shuffle. The result may include a few false positives, which are
    harmless because re-auditing is idempotent.
    """
    unmatched_df = BitmapKeyFilter(new_labels_df, "tracking_id").likely(
        bills_df.filter("NOT matched")
    )
    matched_df = within_key_ranges(
        bills_df.filter("matched"), conflicts_df, "tracking_id"
    )
    return unmatched_df.union(
        BitmapKeyFilter(conflicts_df, "tracking_id").likely(matched_df)
    )


def _audit_lines(
    lines_df: DataFrame, manifest_index: ManifestIndex, books: Books
) -> DataFrame:
    return select_columns(
        audit.screen_invoice_lines(
            manifest_index.reconcile(lines_df), books.card, books.rules
        ),
        *lines_df.columns,
        *_FINDING_COLUMNS,
        suspense_usd=f"IF(matched, 0D, {money.subtract_amounts('billed_total', 'recovery_usd')})",
        is_open=f"NOT matched OR {disputes.HAS_CLAIM}",
    )


def track_open_items(
    books: Books, outputs: Outputs, trigger_config: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain one current row per invoice line with a claim or no shipment, auditing lines independently.

    ``suspense_usd`` is the billed amount of an unmatched line that no claim covers. The result does not depend
    on file arrival order, provided the input is append-only. The ``bills`` table stores each line's initial
    finding, and ``revisions`` stores the latest finding for each re-audited line.
    """
    with StreamJob(books, outputs, "open_items", trigger_config) as job:
        manifest_index = job.manifest_index()
        lines_df = job.invoice_lines()
        bills_table = job.outputs.table("bills", partition_by=["matched"])
        revisions_table = job.outputs.table("revisions", key=["invoice_line_id"])

        def reaudit_lines(batch_df: DataFrame) -> DataFrame:
            new_labels_df = batch_df.filter("invoice_line_id IS NULL").select(
                "tracking_id"
            )
            reaudit_df = batch_df.filter("false")
            if bills_table.exists() and not new_labels_df.isEmpty():
                conflicts_df = stage(
                    manifest_index.contradicted(new_labels_df), "contradicted-labels"
                )
                candidates_df = find_lines_to_reaudit(
                    bills_table.read(), new_labels_df, conflicts_df
                )
                reaudit_df = stage(candidates_df.select(lines_df.columns), "reopened")
            return _audit_lines(reaudit_df, manifest_index, books).select(
                *_OPEN_ITEM_COLUMNS, "is_open"
            )

        def audit_new_lines(batch_df: DataFrame) -> DataFrame:
            audited_df = _audit_lines(
                batch_df.filter("invoice_line_id IS NOT NULL"), manifest_index, books
            )
            return audited_df.sortWithinPartitions("matched", "tracking_id")

        job.apply_batches(
            union_by_name(lines_df, job.exported_labels()),
            {revisions_table: reaudit_lines, bills_table: audit_new_lines},
        )
    unrevised_df = (
        bills_table.read()
        .filter("is_open")
        .join(revisions_table.read_keys(), "invoice_line_id", "anti")
    )
    return unrevised_df.select(*_OPEN_ITEM_COLUMNS).union(
        revisions_table.read().filter("is_open").select(*_OPEN_ITEM_COLUMNS)
    )
