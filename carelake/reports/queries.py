"""Entry points that run the reports against the tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.defaults import REPORT_WEEK
from carelake.reports import absences, covid_changes, ratings, volumes
from carelake.sources.data_folder import read_table, read_tables


def available_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks available for reporting, with the default week flagged."""
    return volumes.available_weeks(read_table(spark, data_dir, "logistics"))


def records_loaded(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK
) -> DataFrame:
    """Return the stored record count for `week` and each earlier week."""
    return volumes.records_loaded(read_table(spark, data_dir, "logistics"), week)


def bed_utilization(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK
) -> DataFrame:
    """Return available and used adult, pediatric and COVID beds for the four weeks up to `week`."""
    return volumes.bed_utilization(read_table(spark, data_dir, "logistics"), week)


def beds_used_trend(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK
) -> DataFrame:
    """Return total, COVID and non-COVID beds in use for each week up to `week`."""
    return volumes.beds_used_trend(read_table(spark, data_dir, "logistics"), week)


def usage_by_rating(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK
) -> DataFrame:
    """Return mean bed occupancy in `week`, grouped by every rating a hospital has ever had."""
    return ratings.usage_by_rating(*_read_logistics_and_quality(spark, data_dir), week)


def usage_by_rating_asof(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK
) -> DataFrame:
    """Return mean bed occupancy in `week`, grouped by each hospital's rating as of that week."""
    return ratings.usage_by_rating_asof(
        *_read_logistics_and_quality(spark, data_dir), week
    )


def usage_by_rating_all_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `usage_by_rating` for all weeks."""
    return ratings.usage_by_rating_all_weeks(
        *_read_logistics_and_quality(spark, data_dir)
    )


def state_covid_increase(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK, k: int = 10
) -> DataFrame:
    """Return the top `k` COVID bed increases between county totals that share a FIPS prefix."""
    return covid_changes.county_pair_increases(
        *_read_logistics_and_hospitals(spark, data_dir), week, k
    )


def state_covid_increase_all_weeks(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compute `state_covid_increase` for all weeks."""
    return covid_changes.county_pair_increases(
        *_read_logistics_and_hospitals(spark, data_dir), None, k
    )


def state_covid_increase_by_state(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK, k: int = 10
) -> DataFrame:
    """Return the top `k` states by increase in COVID beds, using true state totals."""
    return covid_changes.state_increases(
        *_read_logistics_and_hospitals(spark, data_dir), week, k
    )


def hospital_covid_change(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK, k: int = 10
) -> DataFrame:
    """Return the top `k` hospitals (name and city) by absolute weekly change in COVID beds."""
    return covid_changes.hospital_changes(
        *_read_logistics_and_hospitals(spark, data_dir), week, k
    )


def hospital_covid_change_all_weeks(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compute `hospital_covid_change` for all weeks."""
    return covid_changes.hospital_changes(
        *_read_logistics_and_hospitals(spark, data_dir), None, k
    )


def non_reporting_hospitals(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK
) -> DataFrame:
    """Return named hospitals with no record in the previous week, with their last reported week."""
    return absences.non_reporting_hospitals(
        *_read_logistics_and_hospitals(spark, data_dir), week
    )


def missing_in_week(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK
) -> DataFrame:
    """Return named hospitals that reported before `week` but have no record in that week."""
    return absences.missing_in_week(
        *_read_logistics_and_hospitals(spark, data_dir), week
    )


def _read_logistics_and_hospitals(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "logistics", "hospitals")


def _read_logistics_and_quality(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "logistics", "quality")
