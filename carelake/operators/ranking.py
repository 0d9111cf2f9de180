"""Ranking and order statistics that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, monotonically_increasing_id

from carelake.operators.skew import Lookup
from carelake.sources.scratch import checkpoint

Order = Sequence[Column | str]

# `monotonically_increasing_id` uses this many low bits for the row and the rest for the partition.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    rank_col: str = "row_no",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1.

    Filtering directly on the row number lets Spark apply a per-task limit before the shuffle (for
    `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    ranked_df = df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
    return ranked_df.withColumn(rank_col, col(rank_col).cast("long"))


def number_rows(df: DataFrame, order_by: Order, rank_col: str = "row_no") -> DataFrame:
    """Assign consecutive global row numbers, starting at 1, using a distributed sort.

    End `order_by` with a unique column so that the sort can split ties across partitions. The
    checkpoint pins the sampled range boundaries, and only one count per partition is collected.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(rank_col, monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({rank_col}, {_ROW_BITS}))"
    row_index = f"({rank_col} & {2**_ROW_BITS - 1})"
    row_counts = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return sorted_df.withColumn(
        rank_col, expr(f"array({offsets_sql})[{partition_id}] + {row_index}")
    )


def aggregate_with_median(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
    value: str,
    tie_break: str,
) -> DataFrame:
    """Aggregate each group and add `median_<value>`, the exact median of a non-null column.

    Spark's built-in `median` collects all values of a group in one task. This instead runs one
    distributed sort by group and value, then looks up each group's middle rows by row number.
    """
    numbered_df = number_rows(df, [*group_cols, value, tie_break], "_place")
    bounds_sum = F.min("_place") + F.max("_place")
    agg_df = numbered_df.groupBy(*group_cols).agg(
        *aggregates, bounds_sum.alias("_ends")
    )
    median_positions = explode(expr("sequence(_ends DIV 2, (_ends + 1) DIV 2)"))
    return (
        Lookup(agg_df.withColumn("_place", median_positions), "_place")
        .attach_to(numbered_df.select("_place", value))
        .groupBy(agg_df.drop("_ends").columns)
        .agg(avg(value).alias(f"median_{value}"))
    )
