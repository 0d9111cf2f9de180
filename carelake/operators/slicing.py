"""Split or filter a table by range or date, so that each step scans only the data it needs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from carelake.functions.dates import on_dates


def split_by_range(df: DataFrame, column: str, num_slices: int) -> list[DataFrame]:
    """Split `df` into ascending ranges of similar size on a non-null numeric or date column.

    Every row is in exactly one slice, and equal values stay together. The filters are simple
    comparisons, so predicate pushdown lets a Parquet scan skip the other slices' row groups.
    """
    if num_slices < 2:
        return [df]
    quantiles = [i / num_slices for i in range(1, num_slices)]
    bounds = df.select(percentile_approx(column, quantiles, 100)).first()[0]
    if bounds is None:
        return [df] * num_slices
    value = col(column)
    inner_ranges = (
        (value > low) & (value <= high) for low, high in zip(bounds, bounds[1:])
    )
    return [
        df.filter(predicate)
        for predicate in (value <= bounds[0], *inner_ranges, value > bounds[-1])
    ]


def collect_distinct_dates(df: DataFrame, column: str) -> set[date]:
    """Collect a column's distinct dates. The result is bounded by date range, not row count."""
    return {row[column] for row in df.select(column).dropna().distinct().collect()}


def filter_to_matching_dates(
    existing_df: DataFrame, incoming_df: DataFrame, column: str
) -> DataFrame:
    """Filter `existing_df` to the dates in `incoming_df`, with a predicate pushed to the scan."""
    return existing_df.filter(
        on_dates(column, collect_distinct_dates(incoming_df, column))
    )
