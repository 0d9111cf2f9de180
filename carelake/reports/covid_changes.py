"""Reports on the largest week-over-week changes in COVID beds.

"Cases" are occupied beds. The previous week is exactly seven days earlier, with no fallback to an
older week. Totals that are null in either week, or 0 in the previous week, are excluded. With
`week=None`, a report covers all weeks and has a leading `week` column.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    substring,
    weekday,
)

from carelake.functions.dates import on_dates, week_before
from carelake.functions.measures import as_double
from carelake.operators.ranking import top_per_group
from carelake.schema import COVID_BEDS, HOSPITAL_PK, WEEK

CASES_THIS_WEEK = "covid_cases_this_week"
CASES_LAST_WEEK = "covid_cases_last_week"
CASES_INCREASE = "increase_in_covid_cases"
CASES_DIFFERENCE = "difference_in_cases"


def county_pair_increases(
    logistics: DataFrame, hospitals: DataFrame, week: date | None, k: int = 10
) -> DataFrame:
    """Return the top `k` increases between any two county totals with the same FIPS prefix.

    This is the dashboard's "state" report: `state` is the first two digits of the unpadded county
    code, and different counties are compared. `state_increases` compares true state totals.

    The top `k` pairs for a prefix must come from its `k` highest totals this week and its `k`
    lowest in the previous week, so the result is exact without a full cross join of counties.
    """
    hospitals_with_fips = hospitals.filter(isnotnull("fips_code"))
    current_and_baseline = expr(
        "stack(2, week, false, date_add(week, 7), true) AS (week, is_baseline)"
    )
    totals = (
        _weekly_totals(logistics, hospitals_with_fips, ["state", "fips_code"], week)
        .select(county_prefix("fips_code").alias("state"), "beds", current_and_baseline)
        .filter("NOT is_baseline OR beds != 0")
    )
    sort_key = expr("IF(is_baseline, beds, -beds)")
    pairs = (
        top_per_group(totals, ["week", "state", "is_baseline"], [sort_key], k)
        .groupBy("week", "state")
        .agg(
            expr("collect_list(beds) FILTER (WHERE NOT is_baseline)").alias("highest"),
            expr("collect_list(beds) FILTER (WHERE is_baseline)").alias("lowest"),
        )
        .withColumn(CASES_THIS_WEEK, explode("highest"))
        .withColumn(CASES_LAST_WEEK, explode("lowest"))
    )
    return _top_k_by_change(
        pairs.withColumn(CASES_INCREASE, _weekly_change()),
        "state",
        CASES_INCREASE,
        week,
        k,
    )


def state_increases(
    logistics: DataFrame, hospitals: DataFrame, week: date | None, k: int = 10
) -> DataFrame:
    """Return the top `k` states by increase; decreases are ranked as negative increases."""
    changes = _week_over_week_totals(logistics, hospitals, ["state"], week)
    return _top_k_by_change(
        changes.withColumn(CASES_INCREASE, _weekly_change()),
        "state",
        CASES_INCREASE,
        week,
        k,
    )


def hospital_changes(
    logistics: DataFrame, hospitals: DataFrame, week: date | None, k: int = 10
) -> DataFrame:
    """Return the top `k` hospitals by absolute change.

    Hospitals are grouped by name and city, so those that share both are combined, even across
    states.
    """
    changes = _week_over_week_totals(
        logistics, hospitals, ["hospital_name", "city"], week
    )
    changes = changes.withColumn(CASES_DIFFERENCE, F.abs(_weekly_change()))
    return _top_k_by_change(changes, "hospital_name", CASES_DIFFERENCE, week, k)


def county_prefix(column: str) -> Column:
    """Return the first two characters of the unpadded code; 1069 and 10001 both give '10'."""
    return substring(col(column).cast("string"), 1, 2)


def _weekly_totals(
    logistics: DataFrame,
    hospitals: DataFrame,
    group_columns: Sequence[str],
    week: date | None,
) -> DataFrame:
    """Sum non-null COVID beds by group for `week` and the previous week, or all weeks if None."""
    if week is not None:
        logistics = logistics.filter(on_dates(WEEK, [week, week_before(week)]))
    return (
        logistics.filter(isnotnull(COVID_BEDS))
        .join(hospitals, HOSPITAL_PK)
        .groupBy(col(WEEK).alias("week"), *group_columns)
        .agg(F.sum(COVID_BEDS).alias("beds"))
    )


def _week_over_week_totals(
    logistics: DataFrame,
    hospitals: DataFrame,
    group_columns: list[str],
    week: date | None,
) -> DataFrame:
    """Pair each group's total with its total seven days earlier, ignoring dates in between."""
    window = Window.partitionBy(*group_columns, weekday("week")).orderBy("week")
    return (
        _weekly_totals(
            logistics, hospitals.dropna(subset=group_columns), group_columns, week
        )
        .withColumnRenamed("beds", CASES_THIS_WEEK)
        .withColumn(CASES_LAST_WEEK, lag(CASES_THIS_WEEK).over(window))
        .withColumn("days_apart", datediff("week", lag("week").over(window)))
        .filter(f"days_apart = 7 AND {CASES_LAST_WEEK} != 0")
    )


def _weekly_change() -> Column:
    return col(CASES_THIS_WEEK) - col(CASES_LAST_WEEK)


def _top_k_by_change(
    changes: DataFrame, label: str, change_column: str, week: date | None, k: int
) -> DataFrame:
    """Return the top `k` rows per week by exact change, breaking ties on other output columns."""
    order_by = [desc(change_column), label, CASES_THIS_WEEK, CASES_LAST_WEEK]
    metrics = [
        as_double(name).alias(name)
        for name in (CASES_THIS_WEEK, CASES_LAST_WEEK, change_column)
    ]
    candidates_df = changes if week is None else changes.orderBy(*order_by).limit(k)
    ranked_df = top_per_group(candidates_df, ["week"], order_by, k).select(
        "week", "row_no", label, *metrics
    )
    return ranked_df if week is None else ranked_df.drop("week").orderBy("row_no")
