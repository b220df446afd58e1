"""Look up all records for a few tracking IDs in the raw tables, to answer carrier or client inquiries."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from docktally.books import Books
from docktally.functions.expressions import with_columns, is_in, select_columns
from docktally.operators import intake
from docktally.plans.concurrency import run_concurrently
from docktally.plans.joins import union_by_name
from docktally.plans.staging import stage

_RECORD_COLUMNS = (
    "tracking_id",
    "record",
    "dated",
    "invoice_line_id",
    "status",
    "service",
)
_AMOUNT_COLUMNS = (
    "expected_total",
    "billed_total",
    "exception_type",
    "recovery_usd",
    "gsr_refund_usd",
)


def _filter_books_by_labels(books: Books, tracking_ids: Collection[str]) -> Books:
    """Push the tracking ID filter down to both scans and stage the rows, so the raw tables are not reread."""
    books.require("manifest", "invoices", "card")
    filtered_dfs = (
        df.filter(is_in("tracking_id", tracking_ids))
        for df in (books.manifest, books.invoices)
    )
    subset = Books(books.spark, books.folder, books.card, books.rules)
    subset.manifest, subset.invoices = run_concurrently(
        books.spark, *(partial(stage, df, "trace") for df in filtered_dfs)
    )
    return subset


def trace_labels(books: Books, tracking_ids: Collection[str]) -> DataFrame:
    """Return each tracking ID's distinct manifest rows and invoice lines with their outcomes, ordered by date.

    ``record`` is ``shipment`` or ``bill``, and ``status`` is ``accepted`` or the intake rejection reason.
    Amounts match the full audit. Only the full audit can distinguish a wrong divisor from a scale error, so
    every overbilled weight is reported as a ``weight_discrepancy`` here. Unknown tracking IDs produce no rows.
    """
    subset = _filter_books_by_labels(books, tracking_ids)
    rated_df = select_columns(
        subset.shipments, "tracking_id", "ship_date", "service", "expected_total"
    )
    shipments_df = union_by_name(
        with_columns(rated_df, status="'accepted'"), subset.labels.rejected(subset.card)
    )
    audited_df = select_columns(
        subset.screened,
        "tracking_id",
        "invoice_date",
        "invoice_line_id",
        "service",
        *_AMOUNT_COLUMNS,
    )
    invoice_lines_df = union_by_name(
        with_columns(audited_df, status="'accepted'"),
        intake.get_rejected_invoice_lines(subset.invoices, subset.card),
    )
    records_df = union_by_name(
        with_columns(shipments_df, record="'shipment'", dated="ship_date"),
        with_columns(invoice_lines_df, record="'bill'", dated="invoice_date"),
    )
    return records_df.select(*_RECORD_COLUMNS, *_AMOUNT_COLUMNS).orderBy(
        "tracking_id", "dated", "invoice_line_id"
    )
