"""Approximate and model-based queries: sketches, sampling, tariff fitting and predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docktally.books import Books
from docktally.models import anomalies, lateness, tariff_fit, verdicts
from docktally.operators import estimates, intake

# Models are trained on data before this date and score data on or after it.
PREDICTION_CUTOFF = date(2025, 10, 1)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail cost per package by client and carrier, to show skew that averages hide."""
    return estimates.compute_cost_quantiles(Books(spark, data_dir).shipments)


def approx_billed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct parcels billed by each carrier, per month and year to date."""
    books = Books(spark, data_dir)
    columns = ("carrier", "invoice_date", "tracking_id")
    return estimates.estimate_distinct_billed_labels(
        intake.accepted_lines(books.invoices, books.card, columns)
    )


def sampled_savings_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rate-shopping savings per service from a random sample."""
    books = Books(spark, data_dir)
    return estimates.estimate_savings_from_sample(books.manifest, books.card)


def implied_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the net tariff actually billed per service and tier, for comparison with the contract."""
    return tariff_fit.fit_tariffs(Books(spark, data_dir).reconciled)


def exception_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict the analyst verdict for each invoice line from ``cutoff`` onward, training on earlier verdicts."""
    lines_df, _ = Books(spark, data_dir).audit(verdicts.MODEL_COLUMNS)
    return verdicts.predict_verdicts(lines_df, cutoff)


def overcharge_attribution(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Classify weight overcharges from ``cutoff`` onward as divisor or scale errors, training on earlier ones."""
    lines_df, _ = Books(spark, data_dir).audit(
        verdicts.ATTRIBUTION_COLUMNS, where="overbilled"
    )
    return verdicts.attribute_overcharges(lines_df, cutoff)


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict late-delivery probability for parcels from ``cutoff`` onward, using features known at ship time."""
    books = Books(spark, data_dir)
    return lateness.predict_lateness(books.shipments, cutoff, books.card.fees)


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the lines that pass all nine audit rules by the anomaly score of their charges."""
    return anomalies.score_anomalies(Books(spark, data_dir).screened)
