"""Readers for a data directory, which has one Parquet file or directory per table: `<name>.parquet`.

It contains the three stored tables and each feed in two forms: landed rows (`weekly_feed`) and raw
CSV lines (`weekly_csv`). Schemas are explicit, so opening a table triggers no schema inference job.
"""

from pyspark.sql import DataFrame, SparkSession

from carelake.schema import (
    HOSPITALS,
    LOGISTICS,
    QUALITY,
    QUALITY_FEED,
    WEEKLY_FEED,
    Feed,
)
from carelake.sources.lines import TextFiles, text_files_from_table

SCHEMAS = {
    "hospitals": HOSPITALS.schema,
    "logistics": LOGISTICS.schema,
    "quality": QUALITY.schema,
    "weekly_feed": WEEKLY_FEED.landed_schema,
    "quality_feed": QUALITY_FEED.landed_schema,
    "weekly_csv": "file_name string, line_no bigint, line_text string",
    "quality_csv": "file_name string, line_no bigint, release_date string, line_text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, f"{feed.name}_feed")


def read_csv_lines(spark: SparkSession, data_dir: str, feed: Feed) -> TextFiles:
    return text_files_from_table(
        read_table(spark, data_dir, f"{feed.name}_csv"), feed.dated
    )
