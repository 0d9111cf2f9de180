"""Reports on bed occupancy by quality rating.

Each report gives unweighted means of the per-hospital ratios of used to available beds, which may
exceed 1. Null ratings form their own group; hospitals without a quality snapshot are excluded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, avg, col, count, max_by

from carelake.functions.measures import ratio
from carelake.schema import (
    ADULT_BEDS,
    ADULT_USED,
    HOSPITAL_PK,
    PEDIATRIC_BEDS,
    PEDIATRIC_USED,
    RATING,
    RELEASE_DATE,
    WEEK,
)


def usage_by_rating(logistics: DataFrame, quality: DataFrame, week: date) -> DataFrame:
    """Return occupancy in `week` by ascending rating, nulls last.

    See `usage_by_rating_all_weeks` for how hospitals are counted.
    """
    return (
        usage_by_rating_all_weeks(logistics.filter(col(WEEK) == week), quality)
        .drop("week")
        .orderBy(asc_nulls_last("quality_rating"))
    )


def usage_by_rating_all_weeks(logistics: DataFrame, quality: DataFrame) -> DataFrame:
    """Return occupancy by week and rating.

    A hospital is counted once under every rating it has ever had, including later ones. Use
    `usage_by_rating_asof` to count it only under its point-in-time rating.
    """
    ratings = quality.select(
        HOSPITAL_PK, col(RATING).alias("quality_rating")
    ).distinct()
    return (
        logistics.join(ratings, HOSPITAL_PK)
        .groupBy(col(WEEK).alias("week"), "quality_rating")
        .agg(*_mean_usage_aggregates())
    )


def usage_by_rating_asof(
    logistics: DataFrame, quality: DataFrame, week: date
) -> DataFrame:
    """Return occupancy in `week`, grouped by each hospital's rating as of that week."""
    ratings = (
        quality.filter(col(RELEASE_DATE) <= week)
        .groupBy(HOSPITAL_PK)
        .agg(max_by(RATING, RELEASE_DATE).alias("quality_rating"))
    )
    return (
        logistics.filter(col(WEEK) == week)
        .join(ratings, HOSPITAL_PK)
        .groupBy("quality_rating")
        .agg(count("*").alias("num_hospitals"), *_mean_usage_aggregates())
    )


def _mean_usage_aggregates() -> list[Column]:
    return [
        avg(ratio(ADULT_USED, ADULT_BEDS)).alias("average_adult_bed_usage"),
        avg(ratio(PEDIATRIC_USED, PEDIATRIC_BEDS)).alias("average_pediatric_bed_usage"),
    ]
