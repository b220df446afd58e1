"""Invoice queries: ingestion, the full audit, and individual audit rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docktally.books import Books
from docktally.functions.expressions import with_columns, select_columns
from docktally.jobs import loading
from docktally.jobs.ledger import load_ledger
from docktally.jobs.outputs import Outputs
from docktally.jobs.reaudit import reaudit
from docktally.operators import audit, divisors
from docktally.sources import schemas
from docktally.sources.readers import read_table


def invoice_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate re-sent invoice lines, write the valid ones and quarantine the rest.

    Returns one row per line id, with its copy count and the first applicable status: missing_value,
    bad_amount, unknown_code or accepted. A re-sent copy does not count as duplicate billing.
    """
    accepted_df, rejected_df = loading.load_invoices(
        Books(spark, data_dir), Outputs(spark, output_dir)
    )
    lines_df = with_columns(accepted_df, status="'accepted'").unionByName(rejected_df)
    return lines_df.selectExpr(
        "invoice_line_id",
        "tracking_id",
        "invoice_date",
        "carrier",
        "service",
        "billed_total",
        "copies",
        "status",
    )


def invoice_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit every invoice line against nine rules, and write the learned divisors and rejected rows.

    Returns one row per accepted line, with a flag per rule, the first violated rule as ``exception_type``,
    the amount to dispute, and any late-delivery refund.
    """
    return loading.run_audit(Books(spark, data_dir), Outputs(spark, output_dir)).lines


def incremental_invoice_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit invoices into a ledger in quarterly batches, updating earlier verdicts where needed.

    Returns one row per accepted line. ``revised`` indicates whether a later batch changed the line's
    original verdict.
    """
    return load_ledger(Books(spark, data_dir), Outputs(spark, output_dir)).selectExpr(
        "invoice_line_id",
        "batch_start",
        "first_exception_type",
        "exception_type",
        "recovery_usd",
        "gsr_refund_usd",
        "revised",
    )


def amendment_reaudit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply manifest amendments to the stored audit and return the claims that change.

    Returns one row per line whose exception type, recovery or refund differs from the audit of the
    unamended manifest. ``action`` indicates whether to raise, withdraw or revise the claim.
    """
    amendments_df = read_table(spark, data_dir, schemas.AMENDMENTS)
    return reaudit(Books(spark, data_dir), Outputs(spark, output_dir), amendments_df)


def reconcile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each invoice line to its shipment's contracted charge.

    The join key is the exact tracking id. Unmatched lines are kept, with nulls in the shipment
    columns.
    """
    return Books(spark, data_dir).reconciled.selectExpr(
        "invoice_line_id",
        "tracking_id",
        "invoice_date",
        "carrier",
        "service",
        "billed_total",
        "matched",
        "client",
        "month",
        "billable_lb",
        "expected_total",
        "variance_usd",
    )


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines that duplicate the original bill for the same label.

    The original is the line with the lowest id, regardless of date, so ``days_after_original`` can be
    negative.
    """
    return Books(spark, data_dir).bills.duplicates()


def manifested_not_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines for labels that have no outbound scan."""
    return select_columns(
        Books(spark, data_dir).bills.marked().filter("NOT shipped_scan"),
        "invoice_line_id",
        "tracking_id",
        "carrier",
        "invoice_date",
        "billed_total",
        also_duplicate="is_duplicate",
    )


def divisor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overbilled weights explained by each candidate DIM divisor, per service."""
    return divisors.sweep_divisors(Books(spark, data_dir).screened)


def learned_divisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that are systematically billed with a lower DIM divisor than the contracted one.

    ``divisor_applied`` explains the most overbilled lines. Divisors from ``plateau_min`` to
    ``plateau_max`` explain nearly as many, because weights are billed in whole pounds.
    """
    return divisors.learn_divisors(Books(spark, data_dir).screened).drop("plateau")


def divisor_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all incorrect divisors per service by iteratively fitting the remaining unexplained lines."""
    return divisors.learn_divisors_iteratively(Books(spark, data_dir).screened).drop(
        "plateau"
    )


def weight_overcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each overbilled weight as a systemic divisor error or a random scale error."""
    output_columns = (
        "invoice_line_id",
        "tracking_id",
        "carrier",
        "service",
        "billed_weight_lb",
        "billable_lb",
        "excess_lb",
    )
    lines_df, _ = Books(spark, data_dir).audit(
        [*output_columns, "flag_dim_misapplication"], where="overbilled"
    )
    return select_columns(lines_df, *output_columns, rule=audit.WEIGHT_RULE)


def rate_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines billed at the correct weight whose base charge exceeds the discounted contract price."""
    return select_columns(
        Books(spark, data_dir).screened.filter("flag_rate_variance"),
        "invoice_line_id",
        "tracking_id",
        "billed_base",
        "expected_base",
        "base_gap",
        "tolerance_usd",
    )


def fuel_percentage_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose fuel charge implies a rate above the published index."""
    return select_columns(
        Books(spark, data_dir).screened.filter("flag_fuel_percentage_error"),
        "invoice_line_id",
        "tracking_id",
        "billed_fuel",
        "fuel_bearing",
        "implied_fuel_pct",
        "expected_fuel_pct",
    )


def unearned_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residential, address correction and peak fees that the manifest does not support."""
    return audit.unearned_fees(Books(spark, data_dir).screened)


def price_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disputable amount for each flagged line."""
    columns = ["invoice_line_id", "exception_type", "billed_total", "recovery_usd"]
    return Books(spark, data_dir).audit(columns, where=audit.IS_EXCEPTION).lines


def service_failure_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refunds due on guaranteed shipments that were delivered late.

    The full line amount is refunded, even if part of it is also disputed. Each label is refunded at most once.
    """
    return select_columns(
        Books(spark, data_dir).screened.filter("gsr_eligible"),
        "invoice_line_id",
        "tracking_id",
        "client",
        "carrier",
        "invoice_date",
        days_late="actual_days - promised_days",
        gsr_refund_usd="gsr_refund_usd",
    )
