"""Approximate queries and samples over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.defaults import TODAY
from carelake.ingest.feeds import read_cleaned_feed
from carelake.schema import WEEKLY_FEED
from carelake.sketches import estimates, sampling
from carelake.sources.data_folder import read_table, read_tables


def approx_reporting_hospitals(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate distinct hospitals with valid rows per state and month, per state, and overall."""
    return estimates.estimate_reporting_hospitals(
        read_cleaned_feed(spark, data_dir, WEEKLY_FEED, today)
    )


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly quantiles of adult bed occupancy across hospitals."""
    return estimates.estimate_occupancy_quantiles(
        read_table(spark, data_dir, "logistics")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among the hospital keys, names, cities and states in the raw weekly feed."""
    return estimates.estimate_frequent_values(
        read_table(spark, data_dir, "weekly_feed")
    )


def approx_load_overlap(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate the key overlap of each pair of weekly loads. A duplicate delivery scores near 1."""
    return estimates.estimate_load_overlap(
        read_cleaned_feed(spark, data_dir, WEEKLY_FEED, today)
    )


def audit_sample(spark: SparkSession, data_dir: str, per_state: int = 50) -> DataFrame:
    """Return a reproducible sample of weekly records, stratified by state, with sample weights."""
    return sampling.audit_sample(
        *read_tables(spark, data_dir, "logistics", "hospitals"), per_state
    )
