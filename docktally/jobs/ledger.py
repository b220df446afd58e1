"""Incremental invoice audit that upserts quarterly batches into a ledger table.

After each batch, the ledger matches a full audit of all lines loaded so far. A batch can change earlier
results in only two ways: by adding a lower line id for a tracking id, or by changing a learned divisor.
Each batch therefore reprocesses only the original (non-duplicate) lines for its tracking ids and the
overbilled lines of services whose divisor plateau changed, and writes only new or changed rows. Divisors
are learned from cumulative counts stored in each batch's metadata.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from docktally.books import Books
from docktally.functions.expressions import (
    with_columns,
    is_in,
    select_columns,
    aggregate_by,
)
from docktally.jobs.outputs import Outputs
from docktally.operators import audit, divisors, intake, reconcile
from docktally.plans.joins import BitmapKeyFilter
from docktally.plans.staging import stage
from docktally.sources.tables import Table

_REVISABLE_FLAGS = "struct(flag_duplicate_billing, flag_dim_misapplication)"
_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(("as_of", "carrier", "service"), pa.string())
    | dict.fromkeys(("contract_divisor", *divisors.HIT_RANGE_COLUMNS), pa.int32())
    | {"lines": pa.int64()}
)


def open_ledger(outputs: Outputs) -> Table:
    """Return the ledger table. Its tags identify committed batches by quarter and lowest line id."""
    return outputs.table("audit_ledger", key=["invoice_line_id"])


def _cumulative_batch_counts(
    ledger: Table, pending_df: DataFrame, batch_starts: Sequence[str]
) -> dict[str, list]:
    """Return the cumulative count of overbilled lines per hit pattern after each batch.

    A service has at most a few hundred patterns, so the counts are safe to collect to the driver.
    """
    batch_counts_df = divisors.count_patterns(pending_df, ["batch_start"])
    new_counts = batch_counts_df.selectExpr(
        "string(batch_start)", *divisors.PATTERN_COLUMNS, "lines"
    ).collect()
    totals = Counter(
        {tuple(pattern): n for *pattern, n in ledger.notes().get("counts", ())}
    )
    counts_by_batch = {}
    for start in batch_starts:
        totals.update(
            {
                tuple(pattern): n
                for batch_start, *pattern, n in new_counts
                if batch_start == start
            }
        )
        counts_by_batch[start] = [(*pattern, n) for pattern, n in totals.items()]
    return counts_by_batch


def find_affected_lines(
    ledger: Table, batch_df: DataFrame, plateaus: dict[str, list[int]]
) -> DataFrame:
    """Return the ledger lines whose audit result may change given a new batch and the updated plateaus."""
    previous = ledger.notes().get("plateaus", {})
    changed_services = [
        service
        for service in {*previous, *plateaus}
        if previous.get(service) != plateaus.get(service)
    ]
    plateau_changed = f"(overbilled AND {is_in('service', sorted(changed_services))})"

    def filter_affected(ledger_df: DataFrame) -> DataFrame:
        # Each batch has at most one initially non-duplicate line per tracking id, so there is no key skew.
        originals_df = ledger_df.filter(
            f"NOT {plateau_changed} AND first_exception_type <> 'duplicate_billing'"
        )
        rebilled_df = BitmapKeyFilter(
            batch_df.select("tracking_id").distinct(), "tracking_id"
        ).only(originals_df)
        return ledger_df.filter(plateau_changed).unionByName(rebilled_df)

    return ledger.read(filter_affected)


def _build_upserts(
    ledger: Table, batch_df: DataFrame, divisors_df: DataFrame
) -> DataFrame:
    """Return the audited batch lines, plus the existing ledger lines whose result the batch changes."""
    invoice_lines = reconcile.InvoiceLines.of(
        with_columns(batch_df, is_new="true", first_exception_type="string(NULL)")
    )
    if ledger.exists():
        affected_df = find_affected_lines(
            ledger, batch_df, divisors.collect_plateaus(divisors_df)
        )
        invoice_lines = invoice_lines.including(
            with_columns(affected_df, is_new="false")
        )
    flagged_df = with_columns(
        invoice_lines.marked(),
        verdict_before=_REVISABLE_FLAGS,
        flag_duplicate_billing="is_duplicate OR (flag_duplicate_billing AND NOT is_new)",
    )
    audited_df = audit.compute_claims(
        audit.attribute_weight_errors(flagged_df, divisors_df)
    )
    return select_columns(
        audited_df.filter(f"is_new OR verdict_before <> {_REVISABLE_FLAGS}"),
        *audit.REVISABLE_COLUMNS,
        "batch_start",
        first_exception_type="coalesce(first_exception_type, exception_type)",
    )


def _load(books: Books, ledger: Table, max_batches: int | None) -> None:
    """Load the invoice lines in ``books`` in quarterly batches. None may already be in the ledger."""
    lines_df = select_columns(
        books.screened,
        *audit.REVISABLE_COLUMNS,
        batch_start="trunc(invoice_date, 'quarter')",
    )
    pending_df = stage(lines_df, "pending-lines", partition_by=("batch_start",))
    quarters_df = aggregate_by(
        pending_df, ["batch_start"], lowest_id="min(invoice_line_id)"
    )
    min_line_ids = dict(
        quarters_df.selectExpr("string(batch_start)", "lowest_id").collect()
    )
    counts = _cumulative_batch_counts(
        ledger, pending_df, sorted(min_line_ids)[:max_batches]
    )
    rows = [
        dict(zip(_COUNTS_SCHEMA.names, (start, *row)))
        for start, batch_counts in counts.items()
        for row in batch_counts
    ]
    counts_df = books.spark.createDataFrame(pa.Table.from_pylist(rows, _COUNTS_SCHEMA))
    divisors_df = divisors.learn_divisors_from_counts(
        counts_df, books.rules, by=["as_of"]
    )

    for start in counts:
        batch_df = pending_df.filter(f"batch_start = DATE '{start}'")
        batch_divisors_df = divisors_df.filter(f"as_of = '{start}'")
        metadata = {
            "counts": counts[start],
            "plateaus": divisors.collect_plateaus(batch_divisors_df),
        }
        ledger.add(
            _build_upserts(ledger, batch_df, batch_divisors_df),
            f"{start}-{min_line_ids[start]}",
            metadata,
        )
    if not ledger.exists():
        ledger.replace(_build_upserts(ledger, pending_df.filter("false"), divisors_df))


def load_ledger(
    books: Books, outputs: Outputs, max_batches: int | None = None
) -> DataFrame:
    """Load the accepted lines not yet in the ledger, oldest quarter first, and return the updated ledger.

    Each batch is committed atomically with its completion marker, so an interrupted run resumes at the
    first incomplete batch. Late-arriving lines for an already loaded quarter form a separate batch.
    Only shipments billed by new lines are rated, and the manifest is not read if there are no new lines.
    """
    ledger = open_ledger(outputs)
    if not ledger.exists():
        _load(books, ledger, max_batches)
    else:
        valid_df = intake.filter_valid_invoice_lines(books.invoices, books.card)
        new_lines_df = stage(
            valid_df.join(ledger.read_keys(), "invoice_line_id", "anti"), "new-lines"
        )
        if not new_lines_df.isEmpty():
            _load(books.only_for(new_lines_df), ledger, max_batches)
    return with_columns(ledger.read(), revised="exception_type <> first_exception_type")
