"""Entry points that run the analytical queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carelake.analytics import (
    adjusted_trend,
    capacity,
    coverage,
    quality_changes,
    series,
)
from carelake.sources.data_folder import read_table, read_tables


def capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly bed, ICU and COVID totals to county, state and national level."""
    return capacity.capacity_rollup(
        *read_tables(spark, data_dir, "logistics", "hospitals")
    )


def occupancy_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly adult bed occupancy by ownership, with and without emergency services."""
    return capacity.occupancy_by_ownership(
        *read_tables(spark, data_dir, "logistics", "quality")
    )


def covid_peak_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's peak COVID bed usage with its latest week."""
    return capacity.covid_peak_by_county(
        *read_tables(spark, data_dir, "logistics", "hospitals")
    )


def trailing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling four-week occupancy and mean COVID beds, plus the weekly COVID change."""
    return series.trailing_occupancy(read_table(spark, data_dir, "logistics"))


def icu_strain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive weeks in which a hospital's ICU occupancy was at least 90%."""
    return series.icu_strain_episodes(read_table(spark, data_dir, "logistics"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least one week in each hospital's reporting."""
    return series.reporting_gaps(read_table(spark, data_dir, "logistics"))


def fill_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous weekly COVID series for each hospital, interpolating missing values."""
    return series.fill_missing_weeks(read_table(spark, data_dir, "logistics"))


def bed_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bed counts far from the hospital's median, such as misplaced decimal points."""
    return series.bed_count_outliers(read_table(spark, data_dir, "logistics"))


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of hospitals seen so far that reported, by week and state."""
    return coverage.reporting_coverage(
        *read_tables(spark, data_dir, "logistics", "hospitals")
    )


def coverage_adjusted_bed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly occupied adult beds, adjusted for hospitals that did not report."""
    return adjusted_trend.adjusted_bed_trend(read_table(spark, data_dir, "logistics"))


def quality_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospitals added, dropped or changed in each quality release."""
    return quality_changes.release_changes(read_table(spark, data_dir, "quality"))


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quality rating transitions between each hospital's consecutive snapshots."""
    return quality_changes.rating_transitions(read_table(spark, data_dir, "quality"))
