"""Estimation of the net tariff actually billed per service and tier, from invoice data."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from docktally.config import MIN_ZONE
from docktally.functions.expressions import with_columns, select_columns, aggregate_by

# The three regressors are treated as collinear if their correlation matrix determinant is below this.
COLLINEARITY_THRESHOLD = 1e-13

_REGRESSORS = ("z", "w", "zw")


def _covariance_column_name(left: str, right: str) -> str:
    return "cov_" + "_".join(sorted((left, right)))


def _determinant_expr(columns: tuple[str, ...]) -> str:
    """Build the determinant of the covariance matrix between the regressors (rows) and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(r, v) for v in columns] for r in _REGRESSORS
    )
    minors = (
        f"({e} * {i} - {f} * {h})",
        f"({d} * {i} - {f} * {g})",
        f"({d} * {h} - {e} * {g})",
    )
    return f"({a} * {minors[0]} - {b} * {minors[1]} + {c} * {minors[2]})"


def fit_tariffs(reconciled_df: DataFrame) -> DataFrame:
    """Fit ``a + b*z + w*(c + d*z)`` by least squares for each billed service and tier.

    ``z`` is the billed zone minus ``MIN_ZONE`` and ``w`` is the billed weight. A single aggregation
    computes each group's covariances, and Cramer's rule solves for the coefficients. Coefficients are
    null when the system is underdetermined, for example when a group has only one zone.
    """
    zone_offset = f"(double(zone_billed) - {MIN_ZONE})"
    observations_df = select_columns(
        reconciled_df.filter(
            "matched AND zone_billed IS NOT NULL AND NOT is_duplicate"
        ),
        "service",
        "tier",
        z=zone_offset,
        w="billed_weight_lb",
        zw=f"{zone_offset} * billed_weight_lb",
        y="billed_base",
    )
    variables = (*_REGRESSORS, "y")
    moments_df = aggregate_by(
        observations_df,
        ["service", "tier"],
        lines="count(*)",
        **{f"mean_{v}": f"avg({v})" for v in variables},
        **{
            _covariance_column_name(u, v): f"covar_pop({u}, {v})"
            for u, v in combinations_with_replacement(variables, 2)
        },
    )
    variance_product = " * ".join(_covariance_column_name(r, r) for r in _REGRESSORS)
    is_full_rank = f"try_divide({_determinant_expr(_REGRESSORS)}, {variance_product}) > {COLLINEARITY_THRESHOLD}"

    def slope_expr(regressor: str) -> str:
        numerator_columns = tuple("y" if r == regressor else r for r in _REGRESSORS)
        return f"IF({is_full_rank}, try_divide({_determinant_expr(numerator_columns)}, {_determinant_expr(_REGRESSORS)}), NULL)"

    slopes_df = with_columns(
        moments_df,
        fitted_b=slope_expr("z"),
        fitted_c=slope_expr("w"),
        fitted_d=slope_expr("zw"),
    )
    return slopes_df.selectExpr(
        "service",
        "tier",
        "lines",
        "mean_y - fitted_b * mean_z - fitted_c * mean_w - fitted_d * mean_zw AS fitted_a",
        "fitted_b",
        "fitted_c",
        "fitted_d",
    )
