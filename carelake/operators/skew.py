"""Joins and group aggregates for skewed data, where one key may hold a large share of the rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from carelake.sources.scratch import checkpoint, materialize_with_stats, quoted

JoinKind = Literal["inner", "left"]

# Maximum uncompressed size, in bytes, of a lookup table that can be broadcast.
BROADCAST_BYTES = 16 * 2**20
# Rows per salt for many-to-many joins, where each row has many matches.
MANY_TO_MANY = 256

# A hot key has more than this share of all rows, so there are fewer than 10,000 hot keys.
_HOT_KEY_SHARE = 1e-4
_SALTS_PER_TASK = 4


class Lookup:
    """A lookup table with few rows per key, materialized and sized to choose a join strategy."""

    def __init__(self, df: DataFrame, *key: str):
        self.key = list(key)
        self.rows, self.count, self.size = materialize_with_stats(df)

    def attach_to(self, df: DataFrame, how: JoinKind = "inner") -> DataFrame:
        """Join the lookup to `df`: a broadcast join if it is small, otherwise a salted join."""
        if self.size <= BROADCAST_BYTES:
            return df.join(broadcast(self.rows), self.key, how)
        # Without the hint, Spark might still broadcast the lookup based on its compressed size.
        return salted_join(df, self.rows.hint("merge"), self.key, how=how)


def with_group_totals(df: DataFrame, group_col: str, *aggregates: Column) -> DataFrame:
    """Join each non-null group's aggregates to its rows, avoiding a window's one task per group."""
    return Lookup(df.groupBy(group_col).agg(*aggregates), group_col).attach_to(df)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    rows_per_salt: int = 2000,
    how: JoinKind = "inner",
) -> DataFrame:
    """Join two DataFrames, salting hot keys to spread their matches across tasks.

    A hot key's left rows are split into buckets of about `rows_per_salt`, capped at a few buckets
    per task, and its right rows are replicated to every bucket. This also helps with high join
    fan-out, which adaptive query execution (AQE) misses because it detects skew from input sizes.

    Only the list of hot keys is broadcast; all other keys are joined unsalted. The left side is
    read twice, and its salt is a hash of the row, so task retries are deterministic.
    """
    num_partitions = get_shuffle_partitions(left_df)
    num_salts = least(
        ceil(col("count") / rows_per_salt), lit(num_partitions * _SALTS_PER_TASK)
    )
    key_counts_df = left_df.groupBy(*key).count()
    hot_key_threshold = greatest(F.sum("count") * _HOT_KEY_SHARE, lit(rows_per_salt))
    is_hot_key = col("count") > key_counts_df.select(hot_key_threshold).scalar()
    hot_keys_df = checkpoint(
        key_counts_df.filter(is_hot_key).select(*key, num_salts.alias("_salts"))
    )
    if hot_keys_df.isEmpty():
        return left_df.join(right_df, list(key), how)
    salts_per_key = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(broadcast(hot_keys_df), list(key), "left").withColumn(
            "_salt", salt
        )
        return df.drop("_salts").repartition(num_partitions, *key, "_salt")

    hashable_cols = (
        quoted(name) for name, dtype in left_df.dtypes if "map<" not in dtype
    )
    left_salt = pmod(xxhash64(*hashable_cols), salts_per_key)
    right_salts = explode(sequence(lit(0), salts_per_key - 1))
    joined_df = add_salt(left_df, left_salt).join(
        add_salt(right_df, right_salts), [*key, "_salt"], how
    )
    return joined_df.drop("_salt")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Repartitioning with an explicit count stops AQE from coalescing partitions that are small now
    but are about to fan out in a join.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
