"""One-week-ahead predictions, returned alongside the actual outcomes for backtesting.

Models are trained only on records and labels dated up to `training_end`, and score the records
from that date onwards. To avoid leakage, features use only the current and earlier weeks.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    expr,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    struct,
    when,
)

from carelake.analytics.enriching import join_hospital_columns
from carelake.functions.dates import day_range_window, week_before
from carelake.functions.measures import (
    ICU_STRAIN_THRESHOLD,
    as_double,
    is_icu_strained,
    ratio,
)
from carelake.models.fitting import clamp, fit_linear, fit_logistic
from carelake.operators.skew import with_group_totals
from carelake.schema import COVID_BEDS, HOSPITAL_PK, ICU_BEDS, ICU_USED, MEASURES, WEEK
from carelake.sources.scratch import checkpoint

# Additive smoothing for a state's growth rate, so that the rate stays near 0 for small states.
_SMOOTHING_BEDS = 50.0


def forecast_covid_beds(
    logistics_df: DataFrame, hospitals: DataFrame, training_end: date
) -> DataFrame:
    """Forecast each hospital's COVID beds next week from moving averages and state-level growth."""
    windows = {
        f"mean_{weeks}_weeks": day_range_window(7 * weeks - 1, 0) for weeks in (2, 4, 8)
    }
    reported_df = logistics_df.filter(isnotnull(COVID_BEDS))
    series_df = (
        reported_df.select(HOSPITAL_PK, WEEK, as_double(COVID_BEDS).alias("covid_beds"))
        .withColumns(
            {name: avg("covid_beds").over(window) for name, window in windows.items()}
        )
        .withColumn("next_covid_beds", _next_week_value("covid_beds"))
    )
    series_df = join_hospital_columns(series_df, hospitals, "state").withColumn(
        "peers", struct("state", WEEK)
    )

    def growth_rate(avg_col: str) -> Column:
        return (F.sum("covid_beds") - F.sum(avg_col)) / (
            F.sum(F.abs(avg_col)) + _SMOOTHING_BEDS
        )

    features_df = with_group_totals(
        checkpoint(series_df),
        "peers",
        *(growth_rate(name).alias(f"growth_{name}") for name in windows),
    ).withColumns(
        {f"drift_{name}": col(name) * col(f"growth_{name}") for name in windows}
    )
    forecast = fit_linear(
        _filter_training_rows(features_df, training_end),
        ["covid_beds", *windows, *(f"drift_{name}" for name in windows)],
        "next_covid_beds",
        untrained=col("covid_beds"),
        relative=True,
    )
    return features_df.filter(col(WEEK) >= training_end).select(
        HOSPITAL_PK,
        WEEK,
        "covid_beds",
        "next_covid_beds",
        greatest(forecast, lit(0.0)).alias("forecast_beds"),
    )


def predict_icu_strain(
    logistics_df: DataFrame,
    training_end: date,
    threshold: Decimal = ICU_STRAIN_THRESHOLD,
) -> DataFrame:
    """Predict the probability that an ICU is nearly full next week from its occupancy history."""
    strain_indicator = as_double("is_strained")
    features = {
        "usage_now": col("usage"),
        "usage_lately": avg("usage").over(day_range_window(27, 0)),
        "usage_so_far": avg("usage").over(day_range_window(None, 0)),
        "strained_now": strain_indicator,
        "strained_so_far": avg(strain_indicator).over(day_range_window(None, 0)),
    }
    features_df = checkpoint(
        logistics_df.filter((col(ICU_BEDS) > 0) & isnotnull(ICU_USED))
        .select(
            HOSPITAL_PK,
            WEEK,
            is_icu_strained(threshold).alias("is_strained"),
            clamp(ratio(ICU_USED, ICU_BEDS), 0.0, 1.0).alias("usage"),
        )
        .withColumns({**features, "next_strained": _next_week_value("is_strained")})
    )
    train_df = _filter_training_rows(features_df, training_end)
    probability = fit_logistic(
        train_df, list(features), "next_strained", col("strained_so_far")
    )
    return features_df.filter(col(WEEK) >= training_end).select(
        HOSPITAL_PK,
        WEEK,
        "is_strained",
        "next_strained",
        probability.alias("strain_chance"),
    )


def predict_non_reporting(logistics_df: DataFrame, training_end: date) -> DataFrame:
    """Predict the probability that a hospital misses next week's report from its reporting history.

    `missed_next` is null when next week falls after the latest record in the table.
    """
    history_window = day_range_window(None, 0)
    history_weeks = floor(datediff(WEEK, F.min(WEEK).over(history_window)) / 7) + 1

    def count_missed(expected_weeks: Column, window: WindowSpec) -> Column:
        return as_double(greatest(expected_weeks - count("*").over(window), lit(0)))

    # Smooth the miss rate towards a 10% prior for hospitals with little history.
    miss_rate = (count_missed(history_weeks, history_window) + 0.5) / (
        history_weeks + 4
    )
    features = {
        "log_miss_rate": log(miss_rate),
        "miss_rate": miss_rate,
        "missed_lately": count_missed(
            least(history_weeks, lit(8)), day_range_window(55, 0)
        ),
        "missed_last_week": count_missed(
            least(history_weeks, lit(2)), day_range_window(7, 0)
        ),
        "newness": 1 / history_weeks,
    }
    null_count = expr(" + ".join(f"double({name} IS NULL)" for name in MEASURES))
    has_label = date_add(WEEK, 7) <= logistics_df.select(F.max(WEEK)).scalar()
    features_df = checkpoint(
        logistics_df.select(HOSPITAL_PK, WEEK, null_count.alias("blanks"))
        .withColumns({**features, "missed_next": isnull(_next_week_value(WEEK))})
        .withColumn("missed_next", when(has_label, col("missed_next")))
    )
    train_df = _filter_training_rows(features_df, training_end)
    probability = fit_logistic(
        train_df, [*features, "blanks"], "missed_next", col("miss_rate")
    )
    return features_df.filter(col(WEEK) >= training_end).select(
        HOSPITAL_PK, WEEK, "missed_next", probability.alias("miss_chance")
    )


def _next_week_value(column: str) -> Column:
    """Return the hospital's value exactly seven days later, or null if there is no such record."""
    return first(column).over(day_range_window(-7, -7))


def _filter_training_rows(df: DataFrame, training_end: date) -> DataFrame:
    return df.filter(col(WEEK) <= week_before(training_end))
