"""Apply manifest amendments incrementally to a stored audit and list the claims that change.

Each stored line retains its audit result for the unamended manifest, plus the ID of the amendment behind
its current result. A run reconciles only lines whose tracking ID has a newer amendment, and writes only
those and the lines reclassified by newly learned divisors. It is therefore safe to rerun after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from docktally.books import Books
from docktally.functions import money
from docktally.functions.expressions import with_columns, case_when, select_columns
from docktally.jobs.amendments import amended_manifest, merge_amendments
from docktally.jobs.outputs import Outputs
from docktally.operators import audit, divisors, reconcile
from docktally.plans.joins import BitmapKeyFilter, skew_join
from docktally.plans.staging import stage
from docktally.sources.schemas import INVOICES

_VERDICT_COLUMNS = ("exception_type", "recovery_usd", "gsr_refund_usd")
_OLD_VERDICT_COLUMNS = {f"old_{column}": column for column in _VERDICT_COLUMNS}
_LINE_COLUMNS = tuple(dict.fromkeys((*INVOICES.columns, *audit.REVISABLE_COLUMNS)))
_STORED_COLUMNS = (*_LINE_COLUMNS, *_OLD_VERDICT_COLUMNS, "amendment_id")


def find_revisable_lines(stored_df: DataFrame, amended_df: DataFrame) -> DataFrame:
    """Return lines that amendments or new divisors can change, plus a few false positives, without shuffling them."""
    always_included = "coalesce(overbilled, false) OR amendment_id IS NOT NULL"
    remaining_df = stored_df.filter(f"NOT ({always_included})")
    return stored_df.filter(always_included).union(
        BitmapKeyFilter(amended_df, "tracking_id").likely(remaining_df)
    )


def _compute_revisions(
    books: Books, stored_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    """Return the stored lines affected by the amended manifest, with updated audit results."""
    facts_expr = f"struct({', '.join(reconcile.SHIPMENT_FACT_COLUMNS)}, service AS service_used, amendment_id)"
    amended_df = stage(
        select_columns(
            manifest_df.filter("amendment_id IS NOT NULL"),
            "tracking_id",
            now=facts_expr,
        ),
        "amended",
    )
    joined_df = skew_join(
        find_revisable_lines(stored_df, amended_df), amended_df, "tracking_id", "left"
    )
    flagged_df = with_columns(joined_df, stale="NOT now.amendment_id <=> amendment_id")
    candidates_df = stage(flagged_df.filter("stale OR overbilled"), "open-lines")

    # A deleted label has null shipment facts, so its invoice lines become unmatched.
    stale_df = candidates_df.filter("stale").select(
        *INVOICES.columns,
        *_OLD_VERDICT_COLUMNS,
        "flag_duplicate_billing",
        "stale",
        "now.*",
    )
    screened_df = audit.screen_invoice_lines(
        reconcile.with_reconciliation_columns(stale_df, "flag_duplicate_billing"),
        books.card,
        books.rules,
    )
    lines_df = screened_df.select(*_STORED_COLUMNS, "stale").union(
        candidates_df.filter("NOT stale").select(*_STORED_COLUMNS, "stale")
    )
    learned_divisors = divisors.learn_divisors(lines_df, books.rules)
    audited_df = audit.attribute_weight_errors(
        with_columns(lines_df, by_divisor_before="flag_dim_misapplication"),
        learned_divisors,
    )
    return audited_df.filter(
        "stale OR by_divisor_before <> flag_dim_misapplication"
    ).select(*_STORED_COLUMNS)


def find_changed_claims(stored_df: DataFrame) -> DataFrame:
    """Return lines whose audit result differs from the original. A claim is the recovery plus the refund."""
    old_cents, new_cents = (
        money.cents(f"{prefix}recovery_usd + {prefix}gsr_refund_usd")
        for prefix in ("old_", "")
    )
    action_cases = [
        (f"{old_cents} = 0 AND {new_cents} > 0", "'raise'"),
        (f"{old_cents} > 0 AND {new_cents} = 0", "'withdraw'"),
    ]
    return select_columns(
        stored_df.filter(
            " OR ".join(
                f"{old_col} <> {new_col}"
                for old_col, new_col in _OLD_VERDICT_COLUMNS.items()
            )
        ),
        "invoice_line_id",
        "tracking_id",
        "carrier",
        "amendment_id",
        *(
            column
            for old_col, new_col in _OLD_VERDICT_COLUMNS.items()
            for column in (old_col, f"{new_col} AS new_{new_col}")
        ),
        change_usd=f"({new_cents} - {old_cents}) / 100",
        action=case_when(action_cases, "'revise'"),
    )


def reaudit(books: Books, outputs: Outputs, amendments_df: DataFrame) -> DataFrame:
    """Merge amendments, upsert revisions into ``amended_audit``, and write and return ``changed_claims``.

    The first run in an output directory stores a full audit of ``books``; later runs only apply new amendments.
    """
    books.card.require()
    audit_table = outputs.table("amended_audit", key=["invoice_line_id"])
    if not audit_table.exists():
        lines_df, _ = books.with_staged_intake().audit(_LINE_COLUMNS)
        audit_table.replace(
            with_columns(lines_df, **_OLD_VERDICT_COLUMNS, amendment_id="bigint(NULL)")
        )
    merge_amendments(books, outputs, amendments_df)
    audit_table.add(
        _compute_revisions(books, audit_table.read(), amended_manifest(outputs).read())
    )
    return outputs.table("changed_claims").replace(
        find_changed_claims(audit_table.read())
    )
