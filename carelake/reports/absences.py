"""Reports on non-reporting hospitals, excluding those that have no name or have never reported."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, isnotnull, lit

from carelake.functions.dates import week_before
from carelake.operators.ranking import number_rows
from carelake.schema import HOSPITAL_PK, WEEK

LAST_REPORTED = "last_reported_date"


def non_reporting_hospitals(
    logistics: DataFrame, hospitals: DataFrame, week: date
) -> DataFrame:
    """Return hospitals with no record in the week *before* `week`, numbered in name order.

    The last reported date covers all history and may be after `week`. A single aggregation computes
    both that date and the `reported` flag, so the facts are scanned once. See also
    `missing_in_week`.
    """
    non_reporting_df = (
        logistics.groupBy(HOSPITAL_PK)
        .agg(
            F.max(WEEK).alias(LAST_REPORTED),
            bool_or(col(WEEK) == week_before(week)).alias("reported"),
        )
        .filter("NOT reported")
        .join(_get_named_hospitals(hospitals), HOSPITAL_PK)
    )
    numbered_df = number_rows(
        non_reporting_df, ["hospital_name", LAST_REPORTED, HOSPITAL_PK]
    )
    return numbered_df.select("row_no", "hospital_name", LAST_REPORTED)


def missing_in_week(
    logistics: DataFrame, hospitals: DataFrame, week: date
) -> DataFrame:
    """Return hospitals that reported before `week` but have no record in that week."""
    return (
        logistics.filter(col(WEEK) <= week)
        .groupBy(HOSPITAL_PK)
        .agg(F.max(WEEK).alias(LAST_REPORTED))
        .filter(col(LAST_REPORTED) < week)
        .join(_get_named_hospitals(hospitals), HOSPITAL_PK)
        .select(
            HOSPITAL_PK,
            "hospital_name",
            LAST_REPORTED,
            datediff(lit(week), LAST_REPORTED).alias("days_silent"),
        )
    )


def _get_named_hospitals(hospitals: DataFrame) -> DataFrame:
    return hospitals.select(HOSPITAL_PK, "hospital_name").filter(
        isnotnull("hospital_name")
    )
