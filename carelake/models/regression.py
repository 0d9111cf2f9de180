"""Linear regression of COVID ICU patients on COVID inpatient beds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regr_intercept, regr_r2, regr_slope, when

from carelake.analytics.enriching import join_hospital_columns
from carelake.functions.measures import as_double
from carelake.schema import COVID_BEDS, COVID_ICU


def covid_icu_regression(logistics_df: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Fit a least-squares regression for each state in a single aggregation.

    Constant measures are detected from their exact min and max, not from a floating-point variance.
    """
    beds_vary, icu_varies = (F.min(m) < F.max(m) for m in (COVID_BEDS, COVID_ICU))
    return (
        join_hospital_columns(
            logistics_df.dropna(subset=[COVID_BEDS, COVID_ICU]), hospitals, "state"
        )
        .withColumns({"x": as_double(COVID_BEDS), "y": as_double(COVID_ICU)})
        .groupBy("state")
        .agg(
            count("*").alias("num_records"),
            when(beds_vary, regr_slope("y", "x")).alias("slope"),
            when(beds_vary, regr_intercept("y", "x")).alias("intercept"),
            when(beds_vary & icu_varies, regr_r2("y", "x")).alias("r_squared"),
        )
    )
