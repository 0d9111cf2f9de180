"""As-of (point-in-time) join: match each row to the version in effect at its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, last, struct


def asof_join(
    df: DataFrame,
    versions_df: DataFrame,
    key_col: str,
    time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each row to the latest version of its key where `valid_from_col` <= `time_col`.

    The version columns are null if there is no match. The inputs are unioned, sorted by time within
    each key and forward-filled, which takes one shuffle and avoids a per-key cross join.
    """
    version_cols = [name for name in versions_df.columns if name != key_col]
    changes_df = versions_df.select(
        key_col,
        col(valid_from_col).alias(time_col),
        struct(*version_cols).alias("_new"),
    )
    fill_window = (
        Window.partitionBy(key_col)
        .orderBy(time_col, isnull("_new"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(changes_df, allowMissingColumns=True)
        .withColumn("_in_force", last("_new", ignorenulls=True).over(fill_window))
        .filter(isnull("_new"))
        .select(*df.columns, "_in_force.*")
    )
