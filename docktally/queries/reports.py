"""Queries for the spend review, its scorecards and headline metrics, and the predefined SQL analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docktally.analyses import build_overview, run_analysis, sql_text
from docktally.books import Books
from docktally.jobs.amendments import merge_amendments
from docktally.jobs.outputs import Outputs
from docktally.jobs.publication import control_totals, publish_review
from docktally.jobs.review import SpendReview
from docktally.jobs.sql_pack import query_review, run_analyses
from docktally.operators import disputes, headlines, packaging, scorecards, shopping
from docktally.operators.audit import IS_EXCEPTION
from docktally.operators.capacity import plan_services
from docktally.plans.concurrency import run_concurrently
from docktally.sources import schemas
from docktally.sources.readers import read_table


def spend_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full review: write the rated tables and nine reports, and return 24 headline metrics.

    If ``output_dir`` is set, the outputs are also published to fixed paths under ``data/`` and ``outputs/``.
    """
    metrics = SpendReview(Books(spark, data_dir), Outputs(spark, output_dir)).run()
    if output_dir:
        publish_review(spark, output_dir)
    return metrics


def published_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the review to fixed paths, then overwrite it with the review of the amended manifest.

    Returns one row per published table or report, with the row count and control total read back from
    its path afterwards.
    """
    books = Books(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    amendments = read_table(spark, data_dir, schemas.AMENDMENTS)
    SpendReview(books, outputs).run()
    publish_review(spark, outputs.folder)

    amended_books = Books(spark, data_dir, books.card)
    amended_books.manifest = merge_amendments(books, Outputs(spark), amendments).select(
        *schemas.MANIFEST.columns
    )
    SpendReview(amended_books, outputs).run()
    publish_review(spark, outputs.folder)
    return control_totals(spark, outputs.folder)


def analysis_pack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, prefix: str = ""
) -> DataFrame:
    """Register the SQL views, publish the predefined analyses and return an overview of their results.

    Writes the tables backing the ``shipments``, ``invoices`` and ``audited`` views, registers the views, and
    writes the full result of each analysis whose name starts with ``prefix`` as a report.
    """
    return build_overview(
        run_analyses(Books(spark, data_dir), Outputs(spark, output_dir), prefix)
    )


def stored_review_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str | None = None,
) -> DataFrame:
    """Run the review, then execute a SQL statement against its stored tables only.

    The default statement breaks down each carrier's shipments by ship month and billing month. To query
    an existing review, call ``query_review`` with its output directory.
    """
    outputs = Outputs(spark, output_dir)
    SpendReview(Books(spark, data_dir), outputs).run()
    return query_review(spark, outputs.folder, statement or sql_text("billing_months"))


def carrier_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracted spend, unit costs, surcharge share and on-time performance by carrier and zone band."""
    shipments = Books(spark, data_dir).shipments
    return run_analysis(spark, "01_carrier_spend_profile", shipments=shipments)


def recovery_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recoveries, refunds and leakage relative to invoiced spend, by ship month."""
    return run_analysis(
        spark, "02_recovery_by_month", audited=Books(spark, data_dir).screened
    )


def carrier_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's change in volume share and cost per package from H1 to H2."""
    return run_analysis(
        spark, "03_carrier_mix_shift", shipments=Books(spark, data_dir).shipments
    )


def dim_exposure_by_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 client and box combinations by added DIM weight."""
    return run_analysis(
        spark, "04_dim_exposure_by_box", shipments=Books(spark, data_dir).shipments
    )


def top_recovery_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 client and carrier pairs by recoverable amount."""
    columns = ["client", "carrier", "exception_type", "recovery_usd"]
    lines, _ = Books(spark, data_dir).audit(columns, where=IS_EXCEPTION)
    return run_analysis(spark, "05_top_recovery_accounts", audited=lines)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's cost, surcharge share, on-time performance and billing accuracy."""
    books = Books(spark, data_dir)
    return scorecards.carrier_scorecard(books.shipments, books.screened)


def carrier_cost_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's cost per package into transportation, accessorials and fuel."""
    return scorecards.carrier_cost_split(Books(spark, data_dir).shipments)


def monthly_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracted spend and billing leakage for all twelve months.

    Leakage is recoveries plus refunds. Unlike in ``recovery_by_month``, it is measured against contracted
    spend.
    """
    books = Books(spark, data_dir)
    return scorecards.monthly_leakage(books.shipments, books.screened)


def client_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's cost and its four sources of recoverable or avoidable spend."""
    books = Books(spark, data_dir).with_staged_intake()
    plan, screened, right_sized = run_concurrently(
        spark,
        lambda: plan_services(books.shipments, books.card),
        lambda: books.screened,
        lambda: packaging.right_size(books.shipments, books.card, books.boxes),
    )
    return scorecards.client_scorecard(books.shipments, screened, plan, right_sized)


def opportunity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down invoiced spend into the four savings opportunities and the remaining spend."""
    books = Books(spark, data_dir).with_staged_intake()
    summaries = run_concurrently(
        spark,
        lambda: headlines.plan_totals(plan_services(books.shipments, books.card)),
        lambda: headlines.billing_totals(books.screened),
        lambda: packaging.packaging_totals(
            packaging.right_size(books.shipments, books.card, books.boxes)
        ),
    )
    return headlines.opportunity_breakdown(headlines.portfolio(*summaries))


def top_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key findings: the top exception type, six service migrations and four divisors."""
    books = Books(spark, data_dir).with_staged_intake()
    plan, (lines, inferred_divisors) = run_concurrently(
        spark,
        lambda: plan_services(books.shipments, books.card),
        lambda: books.audit(disputes.CLAIM_COLUMNS, where=disputes.HAS_CLAIM),
    )
    return headlines.top_findings(
        disputes.recovery_summary(lines),
        shopping.migration_matrix(plan),
        inferred_divisors,
    )
