"""Join utilities that handle key skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktally.functions.expressions import (
    constant,
    with_columns,
    index_of,
    is_in,
    element_at_index,
    aggregate_by,
)
from docktally.session import get_shuffle_partitions

# A key is hot if it would fill this fraction of an average shuffle partition and has enough
# sampled rows for a reliable estimate.
HOT_KEY_PARTITION_FRACTION = 0.25
SAMPLE_FRACTION = 0.005
MIN_SAMPLED_ROWS = 20

# Number of salt values a hot key gets for each shuffle partition it would fill.
SALTS_PER_PARTITION = 32

# Maximum number of 64-bit words in a broadcast key filter, regardless of key count or length.
BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class HotKeys:
    """The values of a column that have too many rows for a single task.

    They only select between two equivalent code paths, so missing a hot key does not affect results.
    The threshold on their ``shares`` of the rows allows at most four hot keys per shuffle partition.
    """

    column: str
    values: tuple = ()
    shares: tuple[float, ...] = ()

    @classmethod
    def find(cls, rows: DataFrame, column: str) -> HotKeys:
        """Detect hot keys from a sample of ``column``."""
        sample_df = rows.select(column).sample(SAMPLE_FRACTION, seed=0)
        frequent_df = (
            sample_df.groupBy(column).count().filter(f"count >= {MIN_SAMPLED_ROWS}")
        )
        max_hot_keys = (
            get_shuffle_partitions(rows.sparkSession) / HOT_KEY_PARTITION_FRACTION
        )
        top_keys = (
            frequent_df.orderBy("count", ascending=False)
            .limit(int(max_hot_keys))
            .collect()
        )
        if not top_keys:
            return cls(column)
        sample_size = sample_df.count()
        shares = {
            key: key_count / sample_size
            for key, key_count in top_keys
            if key_count * max_hot_keys >= sample_size
        }
        return cls(column, tuple(shares), tuple(shares.values()))

    def _is_hot(self) -> Column:
        is_non_null_hot = F.expr(
            is_in(self.column, (value for value in self.values if value is not None))
        )
        return (
            F.col(self.column).isNull() | is_non_null_hot
            if None in self.values
            else is_non_null_hot
        )

    def route(
        self,
        rows: DataFrame,
        default_transform: Callable[[DataFrame], DataFrame],
        hot_transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``hot_transform`` to rows with hot keys and ``default_transform`` to the rest."""
        if not self.values:
            return default_transform(rows)
        is_hot = self._is_hot()
        non_hot_df = rows.filter(~is_hot.eqNullSafe(True))
        return default_transform(non_hot_df).unionByName(
            hot_transform(rows.filter(is_hot))
        )

    def lanes(self, partitions: int) -> str:
        """Build an expression for the number of salt values for a row's key, which is 1 unless it is hot."""
        salt_counts = (
            math.ceil(SALTS_PER_PARTITION * partitions * share) for share in self.shares
        )
        salts_by_key = dict(zip(self.values, salt_counts, strict=True))
        null_salts = salts_by_key.pop(None, 1)
        keys = list(salts_by_key)
        hot_salts = (
            element_at_index(
                list(salts_by_key.values()), index_of(constant(keys), self.column)
            )
            if keys
            else "1"
        )
        return f"IF({is_in(self.column, keys)}, {hot_salts}, IF({self.column} IS NULL, {null_salts}, 1))"


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a salted inner, left, semi or anti join of distinct rows to a table with few rows per key.

    Rows with a hot key are salted by a hash of their content, and the key's lookup rows are replicated for
    each salt value. Each side is scanned and shuffled once, and neither has to be small enough to broadcast.
    """
    hot_keys = HotKeys.find(skewed_df, key)
    if not hot_keys.values:
        return skewed_df.join(lookup_df, key, how)
    partitions = get_shuffle_partitions(skewed_df.sparkSession)
    num_salts = hot_keys.lanes(partitions)
    # Repartition explicitly: one key's rows compress so well that AQE would coalesce them into very few partitions.
    salted_df = with_columns(
        skewed_df, _lane=f"int(pmod(xxhash64(*), {num_salts}))"
    ).repartition(partitions, key, "_lane")
    replicated_df = with_columns(
        lookup_df, _lane=f"explode(sequence(0, {num_salts} - 1))"
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_lane"], how).drop(
        "_lane"
    )


class BitmapKeyFilter:
    """Filter a large table by a stored set of keys without shuffling the whole table.

    Keys are hashed into a bitmap, as in a Bloom filter. A row whose bit is unset cannot match and is not
    shuffled; only the rest are joined with the keys. A fuller bitmap yields more false positives but does
    not affect results.
    """

    def __init__(self, keys_df: DataFrame, key: str) -> None:
        self._key, self._keys = key, keys_df.select(key)
        word, bit = self._word_and_bit()
        self._bitmap = F.broadcast(
            self._keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
        )

    def _word_and_bit(self) -> tuple[Column, Column]:
        key_hash = f"xxhash64(CAST({self._key} AS {self._keys.dtypes[0][1]}))"
        bit = f"shiftleft(1L, int(shiftrightunsigned({key_hash}, 58)))"
        return F.expr(f"pmod({key_hash}, {BITMAP_WORDS})"), F.expr(bit)

    def _by_bitmap(self, rows: DataFrame, how: str) -> DataFrame:
        word, bit = self._word_and_bit()
        is_set = (word == F.col("bitmap.word")) & (
            bit.bitwiseAND(F.col("bitmap.bits")) != 0
        )
        return rows.join(self._bitmap.alias("bitmap"), is_set, how)

    def likely(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows plus a few false positives, without a shuffle."""
        return self._by_bitmap(rows, "semi")

    def unlikely(self, rows: DataFrame) -> DataFrame:
        """Return the rows that ``likely`` excludes, which are guaranteed not to match."""
        return self._by_bitmap(rows, "anti")

    def only(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set (semi join)."""
        return self.likely(rows).join(self._keys, self._key, "semi")

    def without(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the set (anti join)."""
        false_positives_df = self.likely(rows).join(self._keys, self._key, "anti")
        return self.unlikely(rows).unionByName(false_positives_df)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    key_struct = f"struct({', '.join(keys)})"
    keyed_right = with_columns(right, _group=key_struct).drop(*keys)
    return (
        with_columns(left, _group=key_struct)
        .join(keyed_right, "_group", how)
        .drop("_group")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge one-row summaries with different columns into one row."""
    combined_df = union_by_name(*summaries)
    return aggregate_by(
        combined_df, **{column: f"max({column})" for column in combined_df.columns}
    )
