"""Matching queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.defaults import REPORT_WEEK
from carelake.matching import identity, proximity
from carelake.sources.data_folder import read_table, read_tables


def duplicate_hospital_pairs(
    spark: SparkSession, data_dir: str, max_edits: int = 3
) -> DataFrame:
    """Return candidate duplicate hospital pairs with the same zip and similar names."""
    return identity.find_duplicate_pairs(
        read_table(spark, data_dir, "hospitals"), max_edits
    )


def hospital_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hospital keys by site, matching on key (ignoring leading zeros), name or address."""
    return identity.resolve_identity_groups(read_table(spark, data_dir, "hospitals"))


def nearest_free_icu(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK
) -> DataFrame:
    """Return the three nearest hospitals with free ICU beds for each ICU-strained hospital."""
    return proximity.nearest_free_icu(
        *read_tables(spark, data_dir, "logistics", "hospitals"), week
    )


def hospital_service_areas(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK
) -> DataFrame:
    """Cluster nearby hospitals into service areas, with each area's bed totals for `week`."""
    return proximity.service_areas(
        *read_tables(spark, data_dir, "logistics", "hospitals"), week
    )
