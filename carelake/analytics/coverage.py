"""Hospital reporting coverage metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if

from carelake.analytics.enriching import join_hospital_columns
from carelake.schema import HOSPITAL_PK, WEEK
from carelake.sources.scratch import checkpoint


def reporting_coverage(logistics: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute the fraction of expected hospitals that reported, by week and state.

    A hospital is expected in every week from its first report onward. Each state is expanded over
    the full list of weeks, whose size is bounded by the calendar, so that weeks in which none of
    its hospitals reported still get a row.
    """
    is_first = col(WEEK) == F.min(WEEK).over(Window.partitionBy(HOSPITAL_PK))
    records = logistics.select(
        HOSPITAL_PK, col(WEEK).alias("week"), is_first.alias("is_first")
    )
    counts = checkpoint(
        join_hospital_columns(records, hospitals, "state")
        .groupBy("week", "state")
        .agg(count("*").alias("reported"), count_if("is_first").alias("first_time"))
    )
    zero_counts = (
        counts.select("state")
        .distinct()
        .withColumn("weeks", counts.select(collect_set("week")).scalar())
        .selectExpr(
            "explode(weeks) AS week", "state", "0L AS reported", "0L AS first_time"
        )
    )
    num_expected = F.sum("num_first_time").over(
        Window.partitionBy("state").orderBy("week")
    )
    return (
        counts.union(zero_counts)
        .groupBy("week", "state")
        .agg(
            F.sum("reported").alias("num_reported"),
            F.sum("first_time").alias("num_first_time"),
        )
        .withColumn("num_expected", num_expected)
        .filter("num_expected > 0")
        .select("week", "state", "num_expected", "num_reported", "num_first_time")
        .withColumn("coverage", col("num_reported") / col("num_expected"))
    )
