"""A carrier's published price list, which can be any size and need not follow a formula."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktally.functions.expressions import aggregate_by
from docktally.plans.staging import stage
from docktally.sources.readers import InputError, conform_to_schema
from docktally.sources.schemas import PRICES

# Price lists up to this size are broadcast. Larger ones use a salted shuffle join to mitigate key skew.
MAX_BROADCAST_BYTES = 64 << 20
_CELL_OVERHEAD_BYTES = 64
_NUM_SALTS = 16

_CELL_KEY_COLUMNS = ("service", "zone", "weight_lb")


class PriceList:
    """Validated rows of (service, zone, weight_lb, published_base).

    Duplicates and rows containing nulls are dropped. Conflicting prices for a cell raise ``InputError``.
    """

    def __init__(self, rows: DataFrame) -> None:
        non_null = conform_to_schema(rows, PRICES).dropna()
        prices = aggregate_by(
            non_null,
            _CELL_KEY_COLUMNS,
            published_base="min(published_base)",
            highest="max(published_base)",
        )
        staged = stage(prices, "price-list")
        estimated_bytes, conflicting_key = aggregate_by(
            staged,
            size=f"coalesce(sum(octet_length(service) + {_CELL_OVERHEAD_BYTES}), 0)",
            doubled=f"min(struct({', '.join(_CELL_KEY_COLUMNS)})) FILTER (WHERE highest > published_base)",
        ).first()
        if conflicting_key:
            raise InputError(
                f"the price list gives two prices for the cell {conflicting_key.asDict()}"
            )
        self.cells = staged.drop("highest")
        self._is_small = estimated_bytes <= MAX_BROADCAST_BYTES

    def look_up(self, parcels: DataFrame, pounds: str, price_col: str) -> DataFrame:
        """Left join prices on service, zone and the ``pounds`` column, adding ``price_col`` (null if unlisted)."""
        join_keys = ["service", "zone", pounds]
        prices = self.cells.toDF(*join_keys, price_col)
        if self._is_small:
            return parcels.join(F.broadcast(prices), join_keys, "left")
        salted_prices = prices.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        salted_parcels = parcels.withColumn(
            "salt", F.pmod(F.hash("tracking_id"), _NUM_SALTS)
        )
        return salted_parcels.join(salted_prices, [*join_keys, "salt"], "left").drop(
            "salt"
        )
