"""Weekly reports on record counts and bed utilization."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, posexplode, sort_array

from carelake.functions.dates import in_trailing_weeks
from carelake.functions.measures import as_double, sum_or_zero
from carelake.schema import (
    ADULT_BEDS,
    ADULT_USED,
    COVID_BEDS,
    PEDIATRIC_BEDS,
    PEDIATRIC_USED,
    WEEK,
)

BED_TOTALS = {
    "total_adult_beds": ADULT_BEDS,
    "adult_beds_used": ADULT_USED,
    "total_pediatric_beds": PEDIATRIC_BEDS,
    "pediatric_beds_used": PEDIATRIC_USED,
    "beds_used_by_covid_patients": COVID_BEDS,
}


def available_weeks(logistics: DataFrame) -> DataFrame:
    """Return the loaded weeks, newest first. The latest week is the default for every report."""
    return (
        logistics.select(WEEK)
        .distinct()
        .agg(sort_array(collect_list(WEEK), asc=False).alias("weeks"))
        .select(posexplode("weeks").alias("place", "week"))
        .selectExpr("week", "place = 0 AS is_default")
        .orderBy(desc("week"))
    )


def records_loaded(logistics: DataFrame, week: date) -> DataFrame:
    """Count the records for each week up to and including `week`, newest first."""
    return (
        logistics.filter(col(WEEK) <= week)
        .groupBy(_week_column())
        .agg(count("*").alias("num_records"))
        .orderBy(desc("week"))
    )


def bed_utilization(logistics: DataFrame, week: date, weeks: int = 4) -> DataFrame:
    """Sum available and used beds for the trailing weeks ending at `week`, newest first.

    Nulls are treated as 0.
    """
    return (
        logistics.filter(in_trailing_weeks(WEEK, week, weeks))
        .groupBy(_week_column())
        .agg(*bed_total_aggregates())
        .orderBy(desc("week"))
    )


def beds_used_trend(logistics: DataFrame, week: date) -> DataFrame:
    """Return total, COVID and non-COVID bed usage for each week up to `week`, oldest first.

    Unlike `bed_utilization`, this propagates nulls: a week with no pediatric data has a null total.
    """
    total_beds_used = F.sum(ADULT_USED) + F.sum(PEDIATRIC_USED)
    covid_beds_used = F.sum(COVID_BEDS)
    return (
        logistics.filter(col(WEEK) <= week)
        .groupBy(_week_column())
        .agg(
            as_double(total_beds_used).alias("total_beds_usage"),
            as_double(covid_beds_used).alias("covid_beds_usage"),
            as_double(total_beds_used - covid_beds_used).alias("non_covid_beds_usage"),
        )
        .orderBy("week")
    )


def bed_total_aggregates() -> list[Column]:
    """Return the five aggregate expressions used by `bed_utilization`."""
    return [sum_or_zero(measure).alias(name) for name, measure in BED_TOTALS.items()]


def _week_column() -> Column:
    return col(WEEK).alias("week")
