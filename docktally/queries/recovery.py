"""Queries for audit results: exception registers, dispute queues, claims and rule accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docktally.books import Books
from docktally.jobs.outputs import Outputs
from docktally.jobs.publication import publish
from docktally.operators import blind_spots, detection, disputes, intake
from docktally.operators.audit import IS_EXCEPTION


def exception_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all flagged lines as a CSV dispute register, sorted by recovery descending.

    Returns the rows read back from the files, which round-trip any text and distinguish empty strings from
    nulls. If ``output_dir`` is set, the latest register is always at ``outputs/exception_register.csv``.
    """
    lines, _ = Books(spark, data_dir).audit(
        disputes.REGISTER_COLUMNS, where=IS_EXCEPTION
    )
    report = Outputs(spark, output_dir).report("exception_register")
    register = report.replace(disputes.exception_register(lines))
    if output_dir:
        publish(spark, output_dir, exception_register=register)
    return register


def recovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged lines and recoverable amounts by exception type, reporting refunds separately."""
    lines, _ = Books(spark, data_dir).audit(
        disputes.CLAIM_COLUMNS, where=disputes.HAS_CLAIM
    )
    return disputes.recovery_summary(lines)


def dispute_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all disputes by recovery, with the cumulative share recovered at each rank.

    Disputes take effort, so this shows the point of diminishing returns, overall and per client.
    """
    lines, _ = Books(spark, data_dir).audit(disputes.QUEUE_COLUMNS, where=IS_EXCEPTION)
    return disputes.dispute_queue(lines)


def divisor_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly evidence for disputing an incorrect DIM divisor with the carrier."""
    columns = (
        "carrier",
        "service",
        "invoice_date",
        "client",
        "excess_lb",
        "exception_type",
        "recovery_usd",
    )
    return disputes.divisor_claims(
        Books(spark, data_dir).audit(columns, where="overbilled")
    )


def refund_claim_calendar(
    spark: SparkSession, data_dir: str, filing_days: int = 15
) -> DataFrame:
    """Return late-delivery refunds by filing deadline, so claims can be filed before they expire.

    A claim is open from its invoice date through ``filing_days`` days later, inclusive.
    """
    return disputes.refund_calendar(Books(spark, data_dir).screened, filing_days)


def variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the variance between billed and contracted charges by carrier, exception type and component."""
    lines, _ = Books(spark, data_dir).audit(disputes.BRIDGE_COLUMNS, where="matched")
    return disputes.variance_bridge(lines)


def unbilled_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contracted cost of parcels shipped but not yet invoiced at each month end."""
    books = Books(spark, data_dir)
    return disputes.unbilled_accrual(
        books.shipments, intake.filter_valid_invoice_lines(books.invoices, books.card)
    )


def score_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each audit rule's recall and precision against the analysts' ground-truth labels.

    Always returns nine rows. Unlabeled lines are audited but not scored.
    """
    lines, _ = Books(spark, data_dir).audit(
        detection.SCORED_COLUMNS, detection.COUNTS_IN_SCORES
    )
    return detection.score_rules(lines)


def joint_weight_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall for weight overcharges, regardless of which of the two causes was assigned."""
    lines, _ = Books(spark, data_dir).audit(
        detection.WEIGHT_COLUMNS, detection.LABELLED_WEIGHT
    )
    return detection.joint_weight_recall(lines)


def zone_overcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines billed at a higher zone than the parcel's actual zone, with the unclaimed overcharge."""
    books = Books(spark, data_dir)
    lines, _ = books.audit(
        blind_spots.ZONE_COLUMNS, where=blind_spots.IS_ZONE_OVERBILLED
    )
    return blind_spots.find_zone_overcharges(lines, books.card)


def misread_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched lines that match a shipment once the join key is trimmed and case-normalized."""
    books = Books(spark, data_dir).with_staged_intake()
    return blind_spots.find_misread_labels(books.reconciled, books.shipments)


def scale_drift_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packing sites where frequent carrier weight corrections suggest miscalibrated scales."""
    return blind_spots.detect_scale_drift(Books(spark, data_dir).screened)
