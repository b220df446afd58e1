"""The five predefined SQL analyses, each stored as a ``.sql`` file in this package.

They read ``{shipments}`` (the rated manifest) or ``{audited}`` (the audited invoice lines). Each ratio
is a single division of whole numbers, so exact ties always round away from zero.
"""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from docktally.functions.expressions import constant, select_columns
from docktally.plans.joins import union_by_name

# Maps each analysis to the expressions for the overview's subject, detail and value columns.
ANALYSES = {
    "01_carrier_spend_profile": ("carrier", "zone_band", "spend"),
    "02_recovery_by_month": ("month", "NULL", "billing_recovery"),
    "03_carrier_mix_shift": ("carrier", "NULL", "mix_shift_impact"),
    "04_dim_exposure_by_box": ("client", "box_id", "spend"),
    "05_top_recovery_accounts": ("client", "carrier", "recovery_usd"),
}


def sql_text(name: str) -> str:
    """Read the SQL statement for the named analysis."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def run_analysis(spark: SparkSession, name: str, **tables: DataFrame) -> DataFrame:
    """Run an analysis against the tables it references. The result is ordered by ``position``."""
    return spark.sql(sql_text(name), **tables)


def build_overview(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the analysis results into one table, keeping each row's grouping keys and main metric."""

    def select_overview_columns(name: str, df: DataFrame) -> DataFrame:
        subject, detail, value = ANALYSES[name]
        return select_columns(
            df,
            analysis=constant(name),
            position="position",
            subject=f"string({subject})",
            detail=f"string({detail})",
            value=value,
        )

    return union_by_name(
        *(select_overview_columns(name, df) for name, df in results.items())
    )
