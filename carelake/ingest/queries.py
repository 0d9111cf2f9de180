"""Scan, cleaning, data quality and reconciliation queries over the tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.defaults import TODAY
from carelake.ingest import checks, merging, reconciling
from carelake.ingest.cleaning import validate_feed
from carelake.ingest.feeds import read_cleaned_feed, union_feed_results
from carelake.schema import QUALITY_FEED, WEEKLY_FEED, Feed
from carelake.sources import csv_files
from carelake.sources.data_folder import (
    read_csv_lines,
    read_feed,
    read_table,
    read_tables,
)
from carelake.sources.scratch import new_scratch_path


def scan_weekly_csv(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Read the 17 feed columns of valid weekly CSV lines as strings, with file and line number."""
    return _read_valid_lines(spark, data_dir, WEEKLY_FEED, today)


def scan_quality_csv(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Read the nine feed columns of each valid quality CSV line, with its release date."""
    return _read_valid_lines(spark, data_dir, QUALITY_FEED, today)


def audit_csv_files(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report header drift, malformed lines and invalid release dates for each delivered file."""
    return union_feed_results(lambda feed: _scan(spark, data_dir, feed, today).audit())


def clean_weekly(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the accepted weekly rows, typed and with sentinel values nulled out."""
    return read_cleaned_feed(spark, data_dir, WEEKLY_FEED, today).drop(
        "load_id", "received_on"
    )


def clean_quality(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the accepted quality rows, typed and renamed to match the stored schema."""
    return read_cleaned_feed(spark, data_dir, QUALITY_FEED, today).drop(
        "load_id", "received_on"
    )


def check_row_constraints(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find raw values that are negative, over ICU capacity or future-dated."""
    return union_feed_results(
        lambda feed: checks.find_row_violations(
            read_feed(spark, data_dir, feed), feed, today
        )
    )


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw fields that do not fit the type or width of their target column."""
    return union_feed_results(
        lambda feed: checks.find_type_violations(read_feed(spark, data_dir, feed), feed)
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate fact table keys in the raw feeds."""
    return union_feed_results(
        lambda feed: checks.find_key_violations(read_feed(spark, data_dir, feed), feed)
    )


def check_foreign_key(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find hospitals referenced by accepted rows but missing from the `hospitals` table."""
    hospitals = read_table(spark, data_dir, "hospitals")
    return union_feed_results(
        lambda feed: checks.find_unknown_hospitals(
            read_cleaned_feed(spark, data_dir, feed, today),
            hospitals,
            feed.facts.date_column,
        )
    )


def audit_stored_tables(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count the stored rows that violate each primary key, foreign key and value constraint."""
    tables = read_tables(spark, data_dir, "hospitals", "logistics", "quality")
    return checks.audit_tables(*tables, today)


def detect_changed_hospitals(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find quality rows whose name, address, city, zip or state differs from the stored value."""
    return merging.find_changed_hospitals(
        clean_quality(spark, data_dir, today), read_table(spark, data_dir, "hospitals")
    )


def load_row_counts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count the rows read, rejected, skipped and inserted by each load."""

    def count_feed_rows(feed: Feed) -> DataFrame:
        validated_df = validate_feed(read_feed(spark, data_dir, feed), feed, today)
        stored_df = read_table(spark, data_dir, feed.facts.name)
        return reconciling.reconcile_row_counts(validated_df, stored_df, feed.facts)

    return union_feed_results(count_feed_rows)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure in each weekly load for missing, suppressed and unparseable values."""
    return reconciling.profile_measures(read_feed(spark, data_dir, WEEKLY_FEED))


def ignored_corrections(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the corrections discarded by first-write-wins, alongside the retained values."""
    return reconciling.find_ignored_corrections(
        clean_weekly(spark, data_dir, today), read_table(spark, data_dir, "logistics")
    )


def lost_reports(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Find hospital-weeks that are not stored because all of their rows were rejected."""
    validated_df = validate_feed(
        read_feed(spark, data_dir, WEEKLY_FEED), WEEKLY_FEED, today
    )
    return reconciling.find_lost_reports(
        validated_df, read_table(spark, data_dir, "logistics"), today
    )


def delivery_delays(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Summarize the delivery delays of weekly reports not yet stored, by state and month."""
    weekly_df = read_cleaned_feed(spark, data_dir, WEEKLY_FEED, today)
    tables = read_tables(spark, data_dir, "logistics", "hospitals")
    return reconciling.compute_delivery_delays(weekly_df, *tables)


def feed_disagreements(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find mismatches between the two feeds' latest descriptions of each hospital."""
    return reconciling.find_feed_mismatches(
        clean_weekly(spark, data_dir, today), clean_quality(spark, data_dir, today)
    )


def weekly_totals_as_known(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each week's point-in-time COVID totals as late rows and corrections arrived."""
    return reconciling.compute_point_in_time_totals(
        read_cleaned_feed(spark, data_dir, WEEKLY_FEED, today)
    )


def _scan(
    spark: SparkSession, data_dir: str, feed: Feed, today: date
) -> csv_files.CsvScan:
    return csv_files.scan_csv(read_csv_lines(spark, data_dir, feed), feed, today)


def _read_valid_lines(
    spark: SparkSession, data_dir: str, feed: Feed, today: date
) -> DataFrame:
    scan = _scan(spark, data_dir, feed, today).parsed_once()
    scan.set_aside(new_scratch_path(spark, "unread"))
    return scan.values()
