"""Per-hospital time series analyses.

A hospital has at most one record per date, so window partition sizes are bounded by the calendar,
and each analysis needs a single shuffle. Offsets are measured in days rather than rows because the
series have gaps.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    floor,
    isnotnull,
    lead,
    row_number,
    try_divide,
    weekday,
    when,
)

from carelake.functions.dates import day_range_window, friday_on_or_after
from carelake.functions.measures import (
    ICU_STRAIN_THRESHOLD,
    as_double,
    is_icu_strained,
    ratio,
)
from carelake.schema import (
    ADULT_BEDS,
    ADULT_USED,
    COVID_BEDS,
    HOSPITAL_PK,
    ICU_BEDS,
    ICU_USED,
    WEEK,
)


def trailing_occupancy(logistics: DataFrame, weeks: int = 4) -> DataFrame:
    """Compute rolling occupancy and mean COVID beds, plus the week-over-week COVID change."""
    window = day_range_window(7 * weeks - 1, 0)
    is_complete = isnotnull(ADULT_BEDS) & isnotnull(ADULT_USED)
    used, beds = (
        F.sum(when(is_complete, col(m))).over(window) for m in (ADULT_USED, ADULT_BEDS)
    )
    mean_covid = ratio(F.sum(COVID_BEDS).over(window), count(COVID_BEDS).over(window))
    prev_week_covid = first(COVID_BEDS).over(day_range_window(7, 7))
    return logistics.select(
        HOSPITAL_PK,
        WEEK,
        count("*").over(window).alias("num_reports"),
        ratio(used, beds).alias("adult_usage"),
        mean_covid.alias("mean_covid_beds"),
        as_double(col(COVID_BEDS) - prev_week_covid).alias("covid_change"),
    )


def icu_strain_episodes(
    logistics: DataFrame, threshold: Decimal = ICU_STRAIN_THRESHOLD
) -> DataFrame:
    """Find runs of records seven days apart with ICU occupancy at or above `threshold`.

    Uses gaps-and-islands per hospital and weekday: a strained record's date minus seven days times
    its row number is constant within a run, and serves as the grouping key. Records on other
    weekdays neither extend nor end a run.
    """
    row_num = row_number().over(
        Window.partitionBy(HOSPITAL_PK, "weekday").orderBy(WEEK)
    )
    return (
        logistics.filter(is_icu_strained(threshold))
        .withColumn("weekday", weekday(WEEK))
        .withColumn("run", date_sub(WEEK, row_num * 7))
        .groupBy(HOSPITAL_PK, "weekday", "run")
        .agg(
            F.min(WEEK).alias("first_week"),
            F.max(WEEK).alias("last_week"),
            count("*").alias("num_weeks"),
            F.max(ratio(ICU_USED, ICU_BEDS)).alias("peak_usage"),
        )
        .drop("weekday", "run")
    )


def reporting_gaps(logistics: DataFrame) -> DataFrame:
    """Find gaps of at least one week in each hospital's reporting, including ongoing gaps."""
    next_due = date_add(logistics.select(F.max(WEEK)).scalar(), 7)
    gap_days = datediff(coalesce("resumed_on", next_due), "last_reported")
    return (
        logistics.select(
            HOSPITAL_PK,
            col(WEEK).alias("last_reported"),
            lead(WEEK)
            .over(Window.partitionBy(HOSPITAL_PK).orderBy(WEEK))
            .alias("resumed_on"),
        )
        .withColumn("weeks_missed", (floor(gap_days / 7) - 1).cast("int"))
        .filter("weeks_missed >= 1")
    )


def fill_missing_weeks(logistics: DataFrame) -> DataFrame:
    """Resample each hospital's COVID beds to every Friday between its first and last known value.

    Missing Fridays are linearly interpolated from the neighbouring known values. Each known value
    is exploded into the Fridays from its own date up to the day before the next known value.
    """
    window = Window.partitionBy(HOSPITAL_PK).orderBy(WEEK)
    is_filled = col("week") != col(WEEK)
    fraction = try_divide(datediff("week", WEEK), datediff("next_known", WEEK))
    delta = when(is_filled, as_double("rise") * fraction).otherwise(0.0)
    return (
        logistics.filter(isnotnull(COVID_BEDS))
        .withColumns(
            {
                "next_known": lead(WEEK).over(window),
                "rise": lead(COVID_BEDS).over(window) - col(COVID_BEDS),
                "first_friday": friday_on_or_after(WEEK),
            }
        )
        .withColumn("last_day", coalesce(date_sub("next_known", 1), WEEK))
        .filter("first_friday <= last_day")
        .withColumn(
            "days", explode(expr("sequence(0, datediff(last_day, first_friday), 7)"))
        )
        .withColumn("week", date_add("first_friday", "days"))
        .select(
            HOSPITAL_PK,
            "week",
            (as_double(COVID_BEDS) + delta).alias("covid_beds"),
            is_filled.alias("is_filled"),
        )
    )


def bed_count_outliers(logistics: DataFrame, factor: int = 3) -> DataFrame:
    """Find bed counts more than `factor` times above or below the hospital's exact median."""
    window = Window.partitionBy(HOSPITAL_PK).orderBy("beds")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    beds, median = col("beds"), col("median")
    is_median_row = (
        F.abs(2 * row_number().over(window) - count("*").over(full_window) - 1) <= 1
    )
    direction = when(beds > median * factor, "high").when(beds * factor < median, "low")
    return (
        logistics.select(HOSPITAL_PK, WEEK, col(ADULT_BEDS).alias("beds"))
        .filter(beds.isNotNull())
        .withColumn("middle", when(is_median_row, beds))
        .withColumn("median", avg("middle").over(full_window))
        .filter((median > 0) & direction.isNotNull())
        .select(
            HOSPITAL_PK,
            WEEK,
            as_double(beds).alias("adult_beds"),
            as_double(median).alias("median_beds"),
            direction.alias("direction"),
        )
    )
