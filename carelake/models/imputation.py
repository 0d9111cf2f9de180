"""Impute suppressed and missing COVID bed counts so that totals do not undercount."""

from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    nullif,
    try_divide,
    zeroifnull,
)

from carelake.functions.dates import day_range_window
from carelake.functions.measures import as_double
from carelake.models.fitting import (
    with_out_of_fold_predictions,
    fit_linear,
    assign_fold,
)
from carelake.schema import ADULT_USED, COVID_BEDS, COVID_ICU, HOSPITAL_PK, WEEK
from carelake.sources.scratch import checkpoint

_REPORTED_BEDS = "reported_beds"
# From most to least specific: the record's own COVID ICU patients, the hospital's mean within one
# week, three weeks and its full history, and other hospitals' COVID share in the same week.
_BASE_ESTIMATES = ("by_icu", "adjacent", "nearby", "usual", "by_week")


def impute_covid_beds(logistics: DataFrame, num_folds: int = 2) -> DataFrame:
    """Estimate COVID beds for every record, and fill unreported values with the estimate.

    The estimate is a linear blend of base estimates that all exclude the record's own value. The
    blend is trained on hospitals in the other folds, so that value cannot leak in as a label either.
    """
    df = logistics.select(
        HOSPITAL_PK,
        WEEK,
        assign_fold(HOSPITAL_PK, num_folds).alias("fold"),
        as_double(COVID_BEDS).alias(_REPORTED_BEDS),
        as_double(COVID_ICU).alias("icu"),
        as_double(ADULT_USED).alias("used"),
    )
    fit = partial(
        fit_linear,
        features=_BASE_ESTIMATES,
        label=_REPORTED_BEDS,
        untrained=col("adjacent"),
        relative=True,
    )
    estimate = greatest("blend", lit(0.0))
    return with_out_of_fold_predictions(
        checkpoint(_with_base_estimates(df)), num_folds, fit, "blend"
    ).select(
        HOSPITAL_PK,
        WEEK,
        _REPORTED_BEDS,
        estimate.alias("estimated_beds"),
        coalesce(_REPORTED_BEDS, estimate).alias("filled_beds"),
    )


def _with_base_estimates(df: DataFrame) -> DataFrame:
    """Add base estimates, each falling back to the next if null. Only weekly sums are broadcast."""
    covid_beds = _paired_value_or_zero(_REPORTED_BEDS, "used")
    used_beds = _paired_value_or_zero("used", _REPORTED_BEDS)
    weekly_totals = df.groupBy(WEEK, "fold").agg(
        F.sum(covid_beds).alias("week_covid"), F.sum(used_beds).alias("week_used")
    )
    peer_covid_share = (col("week_covid") - covid_beds) / (
        col("week_used") - used_beds + 1
    )
    unbounded_window = day_range_window(None, None)
    beds_per_icu_patient = _leave_one_out_sum(
        _paired_value_or_zero(_REPORTED_BEDS, "icu"), unbounded_window
    ) / (
        _leave_one_out_sum(
            _paired_value_or_zero("icu", _REPORTED_BEDS), unbounded_window
        )
        + 1
    )
    estimates = {
        "by_icu": col("icu") * nullif(beds_per_icu_patient, lit(0.0)),
        "adjacent": _leave_one_out_mean(col(_REPORTED_BEDS), day_range_window(7, -7)),
        "nearby": _leave_one_out_mean(col(_REPORTED_BEDS), day_range_window(21, -21)),
        "usual": _leave_one_out_mean(col(_REPORTED_BEDS), unbounded_window),
        "by_week": coalesce("used", avg("used").over(unbounded_window))
        * peer_covid_share,
    }
    fallbacks = {
        name: coalesce(*_BASE_ESTIMATES[i:], lit(0.0))
        for i, name in enumerate(_BASE_ESTIMATES)
    }
    return (
        df.join(broadcast(weekly_totals), [WEEK, "fold"])
        .withColumns(estimates)
        .withColumns(fallbacks)
        .select(HOSPITAL_PK, WEEK, "fold", _REPORTED_BEDS, *_BASE_ESTIMATES)
    )


def _paired_value_or_zero(value_col: str, paired_col: str) -> Column:
    """Return `value_col` if both columns are non-null and non-negative, otherwise 0."""
    return expr(f"IF({value_col} >= 0 AND {paired_col} >= 0, {value_col}, 0D)")


def _leave_one_out_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - zeroifnull(value)


def _leave_one_out_mean(value: Column, window: WindowSpec) -> Column:
    other_count = count(value).over(window) - value.isNotNull().cast("int")
    return try_divide(_leave_one_out_sum(value, window), other_count)
