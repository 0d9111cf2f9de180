"""Key-based deduplication, anti joins and upserts.

Rows are deduplicated map-side before the shuffle, so even a hot key with a third of the input
shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, struct

from carelake.operators.ranking import top_per_group


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the full row with the smallest `order_col` for each key, preserving nulls."""
    return top_per_group(df, key_cols, [asc(order_col)], 1, "_place").drop("_place")


def last_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the full row with the largest `order_col` for each key, preserving nulls."""
    return top_per_group(df, key_cols, [desc(order_col)], 1, "_place").drop("_place")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` whose key is not in `right_df`."""
    return left_df.join(right_df.select(*key_cols), list(key_cols), "left_anti").select(
        left_df.columns
    )


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Like `anti_join`, but treat nulls in the key columns as equal."""
    key_struct = struct(*key_cols).alias("_values")
    return anti_join(
        left_df.select("*", key_struct), right_df.select(key_struct), ["_values"]
    ).drop("_values")


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    only_incoming: bool = False,
) -> DataFrame:
    """Update matching rows with the columns of `incoming_df`, including nulls, and insert new keys.

    Keys must be unique in both inputs. Columns missing from `incoming_df` keep their values, or are
    null for inserted rows. Adds an `action` column of 'inserted', 'updated' or 'unchanged', based
    on a null-safe comparison. With `only_incoming`, unmatched existing rows are omitted.
    """
    update_cols = [name for name in incoming_df.columns if name not in key_cols]
    value_cols = [name for name in existing_df.columns if name not in key_cols]
    old_df = existing_df.select(*key_cols, struct(*value_cols).alias("old"))
    new_df = incoming_df.select(*key_cols, struct(*update_cols).alias("new"))
    has_changes = " OR ".join(
        f"old.{name} IS DISTINCT FROM new.{name}" for name in update_cols
    )
    merge_exprs = {name: f"old.{name}" for name in value_cols} | {
        name: f"IF(new IS NULL, old.{name}, new.{name})" for name in update_cols
    }
    return old_df.join(
        new_df, list(key_cols), "right" if only_incoming else "full"
    ).selectExpr(
        *(f"{merge_exprs.get(name, name)} AS {name}" for name in existing_df.columns),
        f"""CASE
            WHEN old IS NULL THEN 'inserted'
            WHEN new IS NOT NULL AND ({has_changes}) THEN 'updated'
            ELSE 'unchanged'
        END AS action""",
    )
