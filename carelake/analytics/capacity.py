"""Bed capacity and occupancy by geographic area and hospital category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    isnotnull,
    max_by,
    struct,
    trunc,
    unix_date,
    when,
)

from carelake.analytics.enriching import join_hospital_columns, join_quality_asof
from carelake.functions.measures import as_double, has_adult_usage, ratio, total
from carelake.operators.ranking import aggregate_with_median
from carelake.schema import (
    ADULT_BEDS,
    ADULT_USED,
    COVID_BEDS,
    COVID_ICU,
    EMERGENCY,
    HOSPITAL_PK,
    ICU_BEDS,
    ICU_USED,
    OWNERSHIP,
    RELEASE_DATE,
    WEEK,
)

_AREA_TOTALS = {
    "adult_beds": ADULT_BEDS,
    "adult_used": ADULT_USED,
    "icu_beds": ICU_BEDS,
    "icu_used": ICU_USED,
    "covid_beds": COVID_BEDS,
    "covid_icu": COVID_ICU,
}


def capacity_rollup(logistics: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Roll up weekly bed, ICU and COVID totals to county, state and national level.

    Records are pre-aggregated by county, so the three grouping sets expand the county totals rather
    than the raw records.
    """
    county_keys = [WEEK, "state", "fips_code"]
    area_level = (
        when(grouping("state") == 1, "nation")
        .when(grouping("fips_code") == 1, "state")
        .otherwise("county")
    )
    return (
        join_hospital_columns(logistics, hospitals, "state", "fips_code")
        .groupBy(county_keys)
        .agg(
            count("*").alias("records"),
            *(F.sum(m).alias(m) for m in _AREA_TOTALS.values()),
        )
        .groupingSets([county_keys, [WEEK, "state"], [WEEK]], *county_keys)
        .agg(
            area_level.alias("area_level"),
            F.sum("records").alias("num_hospitals"),
            *(total(measure).alias(name) for name, measure in _AREA_TOTALS.items()),
        )
        .select(
            WEEK, "area_level", "state", "fips_code", "num_hospitals", *_AREA_TOTALS
        )
    )


def occupancy_by_ownership(logistics: DataFrame, quality: DataFrame) -> DataFrame:
    """Compute pooled and exact median monthly adult occupancy by ownership and emergency flag."""
    records = join_quality_asof(
        logistics.filter(has_adult_usage()).select(
            HOSPITAL_PK, WEEK, ADULT_BEDS, ADULT_USED
        ),
        quality.select(HOSPITAL_PK, RELEASE_DATE, OWNERSHIP, EMERGENCY),
    ).select(
        trunc(WEEK, "month").alias("month_start"),
        OWNERSHIP,
        EMERGENCY,
        HOSPITAL_PK,
        ADULT_BEDS,
        ADULT_USED,
        ratio(ADULT_USED, ADULT_BEDS).alias("usage"),
    )
    return aggregate_with_median(
        records,
        ["month_start", OWNERSHIP, EMERGENCY],
        [
            count("*").alias("num_records"),
            count_distinct(HOSPITAL_PK).alias("num_hospitals"),
            ratio(F.sum(ADULT_USED), F.sum(ADULT_BEDS)).alias("pooled_usage"),
        ],
        value="usage",
        tie_break=HOSPITAL_PK,
    )


def covid_peak_by_county(logistics: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Return each county's peak and latest COVID bed usage, taking the earliest peak on ties."""
    week_stats = struct(WEEK, "beds", "hospitals")
    return (
        logistics.filter(isnotnull(COVID_BEDS))
        .join(hospitals.filter(isnotnull("fips_code")), HOSPITAL_PK)
        .groupBy("fips_code", WEEK)
        .agg(F.sum(COVID_BEDS).alias("beds"), count("*").alias("hospitals"))
        .groupBy("fips_code")
        .agg(
            max_by(week_stats, struct("beds", -unix_date(WEEK))).alias("peak"),
            max_by(week_stats, WEEK).alias("latest"),
        )
        .select(
            "fips_code",
            col(f"peak.{WEEK}").alias("peak_week"),
            as_double("peak.beds").alias("peak_beds"),
            col("peak.hospitals").alias("peak_hospitals"),
            col(f"latest.{WEEK}").alias("latest_week"),
            as_double("latest.beds").alias("latest_beds"),
            ratio("latest.beds", "peak.beds").alias("share_of_peak"),
        )
    )
