"""Helpers for reading and combining the landed feeds in a data folder."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carelake.ingest.cleaning import accepted, validate_feed
from carelake.schema import FEEDS, Feed
from carelake.sources.data_folder import read_feed


def read_cleaned_feed(
    spark: SparkSession, data_dir: str, feed: Feed, today: date
) -> DataFrame:
    """Read a landed feed's accepted, cleaned rows with their row id, load id and received date."""
    return accepted(validate_feed(read_feed(spark, data_dir, feed), feed, today))


def union_feed_results(query_fn: Callable[[Feed], DataFrame]) -> DataFrame:
    """Run `query_fn` on both feeds and union the results, adding a leading `feed` column."""
    weekly_df, quality_df = (
        query_fn(feed).select(lit(feed.name).alias("feed"), "*") for feed in FEEDS
    )
    return weekly_df.unionByName(quality_df)
