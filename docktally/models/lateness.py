"""Late-delivery prediction from features known at ship time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from docktally.config import FeeSchedule
from docktally.functions.expressions import with_columns, select_columns
from docktally.functions.tariff import in_peak_season
from docktally.models.classifier import predict, feature_tokens_expr


def predict_lateness(
    shipments_df: DataFrame, cutoff: date, fees: FeeSchedule = FeeSchedule()
) -> DataFrame:
    """Predict the probability of late delivery for each parcel shipped on or after ``cutoff``.

    The model is trained on earlier parcels with a recorded delivery. If there are none, every parcel gets 0.5.
    """
    features_df = with_columns(
        shipments_df,
        was_late="IF(actual_days IS NULL, NULL, delivered_late)",
        tokens=feature_tokens_expr(
            service="service",
            zone="zone",
            site="origin_dc",
            area="das_type",
            corrected="address_correction",
            weekday="weekday(ship_date)",
            peak=in_peak_season(fees),
            weight="floor(log2(billable_lb))",
        ),
    )
    before_cutoff = f"ship_date < DATE '{cutoff.isoformat()}'"
    train_df = features_df.filter(before_cutoff)
    inference_df = features_df.filter(f"NOT {before_cutoff}")
    return select_columns(
        predict(train_df, "was_late", inference_df, shrinkage=5.0),
        "tracking_id",
        "service",
        "was_late",
        late_probability="coalesce(probability, 0.5D)",
    )
