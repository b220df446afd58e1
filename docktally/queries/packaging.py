"""Packaging queries: DIM exposure, box right-sizing and catalog design."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docktally.books import Books
from docktally.jobs.outputs import Outputs
from docktally.operators import catalog_design, packaging
from docktally.sources import schemas
from docktally.sources.card import read_boxes


def _load_right_sized_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    books = Books(spark, data_dir)
    return packaging.right_size(books.shipments, books.card, books.boxes)


def dim_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each box's utilization and the extra cost of billing by dimensional instead of actual weight."""
    books = Books(spark, data_dir)
    return packaging.dim_exposure(books.parcels, books.card).selectExpr(
        "tracking_id",
        "actual_lb",
        "dim_lb",
        "dim_billed",
        "dim_penalty_lb",
        "cube_utilization",
        "dim_penalty_usd",
    )


def smallest_fitting_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest catalog box that holds each shipment's contents and padding."""
    books = Books(spark, data_dir)
    return packaging.fit_boxes(books.accepted, books.boxes).selectExpr(
        "tracking_id", "needed_in3", "fitted_box_id", "fitted_cube_in3", "fits"
    )


def right_size_boxes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-rate each shipment in its smallest fitting box, and write the results and a summary report.

    Returns one row per accepted shipment. Fit is by volume only, boxes are never upsized, and savings
    are 0 if the new box costs more.
    """
    outputs = Outputs(spark, output_dir)
    detail_df = _load_right_sized_shipments(spark, data_dir).selectExpr(
        *packaging.RIGHT_SIZED_COLUMNS, "dim_penalty_usd"
    )
    stored_df = outputs.table("right_sized").replace(detail_df)
    summary_df = packaging.packaging_summary(packaging.packaging_totals(stored_df))
    outputs.report("packaging_summary").replace(summary_df)
    return stored_df.drop("dim_penalty_usd")


def packaging_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize DIM exposure and right-sizing savings across the whole manifest."""
    return packaging.packaging_summary(
        packaging.packaging_totals(_load_right_sized_shipments(spark, data_dir))
    )


def packaging_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unused box volume and right-sizing savings per client."""
    totals_df = packaging.packaging_totals(
        _load_right_sized_shipments(spark, data_dir), ["client"]
    )
    return packaging.packaging_by_client(totals_df)


def utilization_histogram(
    spark: SparkSession, data_dir: str, bins: int = 28
) -> DataFrame:
    """Compute the histogram and mean of box utilization across all shipments."""
    return packaging.utilization_histogram(Books(spark, data_dir).accepted, bins)


def pack_line_compliance(
    spark: SparkSession, data_dir: str, floor: float = 0.5
) -> DataFrame:
    """Report the sites and boxes with utilization below ``floor``, and the recommended box for each."""
    return packaging.pack_line_compliance(
        _load_right_sized_shipments(spark, data_dir), floor
    )


def repack_and_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-size and then rate-shop each shipment, reporting the overlap between the two savings."""
    books = Books(spark, data_dir)
    return packaging.repack_and_shop(books.shipments, books.card, books.boxes)


def box_catalog_extension(
    spark: SparkSession, data_dir: str, additions: int = 2
) -> DataFrame:
    """Select the new box sizes that add the most right-sizing savings.

    Returns one row per added size, in selection order, with the catalog's total savings after adding it.
    """
    books = Books(spark, data_dir)
    candidates = read_boxes(spark, data_dir, schemas.BOX_CANDIDATES)
    return catalog_design.extend_catalog(
        books.shipments, books.card, books.boxes, candidates, additions
    )


def box_catalog_redesign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box volumes for a new catalog with the same number of boxes that minimizes unused volume."""
    books = Books(spark, data_dir)
    return catalog_design.redesign_catalog(books.accepted, books.boxes)
