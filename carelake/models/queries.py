"""Entry points that read tables from a data directory and run each model on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.defaults import TRAINING_END
from carelake.models import anomalies, imputation, next_week, profiles, regression
from carelake.sources.data_folder import read_table, read_tables


def forecast_covid_beds(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Forecast each hospital's COVID beds one week ahead, with a backtest on the latest weeks."""
    tables = read_tables(spark, data_dir, "logistics", "hospitals")
    return next_week.forecast_covid_beds(*tables, training_end)


def predict_icu_strain(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the probability that a hospital's ICU is at least 90% full next week."""
    return next_week.predict_icu_strain(
        read_table(spark, data_dir, "logistics"), training_end
    )


def predict_non_reporting(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the probability that a reporting hospital misses next week's report."""
    return next_week.predict_non_reporting(
        read_table(spark, data_dir, "logistics"), training_end
    )


def predict_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a quality rating for every reporting hospital, including unrated ones."""
    return profiles.predict_rating(
        *read_tables(spark, data_dir, "logistics", "quality")
    )


def impute_covid_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return COVID beds for every weekly record, imputing missing values with a model."""
    return imputation.impute_covid_beds(read_table(spark, data_dir, "logistics"))


def cluster_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into six peer groups by size, occupancy, ICU share and COVID load."""
    return profiles.cluster_hospitals(read_table(spark, data_dir, "logistics"))


def covid_icu_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress COVID ICU patients on COVID inpatient beds for each state."""
    return regression.covid_icu_regression(
        *read_tables(spark, data_dir, "logistics", "hospitals")
    )


def unusual_report_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for each weekly record against the hospital's history and peers."""
    return anomalies.compute_anomaly_scores(
        *read_tables(spark, data_dir, "logistics", "hospitals")
    )
