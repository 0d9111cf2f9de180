"""Reconciliation of feed deliveries: loaded, ignored and conflicting data."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    trunc,
    when,
    zeroifnull,
)

from carelake.functions import parsing
from carelake.functions.measures import as_double, ratio
from carelake.functions.text import plain
from carelake.ingest.merging import get_latest_descriptions, select_new_rows
from carelake.operators.keyed import anti_join
from carelake.operators.projection import explode_cases
from carelake.operators.skew import salted_join
from carelake.operators.slicing import filter_to_matching_dates
from carelake.schema import (
    COVID_BEDS,
    DESCRIPTION_COLUMNS,
    HOSPITAL_PK,
    LOGISTICS,
    MEASURES,
    WEEK,
    Layout,
)
from carelake.sources.scratch import materialize


def reconcile_row_counts(
    validated_df: DataFrame, stored_df: DataFrame, layout: Layout
) -> DataFrame:
    """Count the rows each load read, rejected, skipped as duplicates, and inserted.

    Rows are pre-aggregated by load and fact table key, so a key has at most one row per load no
    matter how often it was sent. The insert is attributed to the load with its lowest `row_id`.
    """
    is_accepted = isnull("reject_reason")
    key_columns = [when(is_accepted, col(name)).alias(name) for name in layout.key]
    is_first_load = col("first_id") == F.min("first_id").over(
        Window.partitionBy(*layout.key)
    )
    key_counts_df = materialize(
        validated_df.groupBy("load_id", *key_columns).agg(
            count("*").alias("rows"), F.min("row_id").alias("first_id")
        )
    )
    stored_df = filter_to_matching_dates(stored_df, key_counts_df, layout.date_column)
    stored_keys_df = stored_df.select(*layout.key, lit(True).alias("stored"))
    return (
        key_counts_df.withColumn("claims_key", isnotnull(HOSPITAL_PK) & is_first_load)
        .join(stored_keys_df, list(layout.key), "left")
        .groupBy("load_id")
        .agg(
            F.sum("rows").alias("rows_read"),
            expr(f"sum(IF({HOSPITAL_PK} IS NULL, rows, 0))").alias("rows_rejected"),
            expr("count_if(claims_key AND stored IS NULL)").alias("rows_inserted"),
        )
        .selectExpr(
            "load_id",
            "rows_read",
            "rows_rejected",
            "rows_read - rows_rejected - rows_inserted AS rows_skipped",
            "rows_inserted",
        )
    )


def profile_measures(raw_weekly_df: DataFrame) -> DataFrame:
    """Profile missing, unparseable, suppressed, negative and valid values per load and measure."""
    number = col("number")
    valid_number = parsing.non_negative("number")
    return (
        raw_weekly_df.unpivot("load_id", list(MEASURES), "column_name", "field")
        .withColumn("number", parsing.parse_number("field"))
        .groupBy("load_id", "column_name")
        .agg(
            count_if(number.isNull() & parsing.present("field").isNull()).alias(
                "num_missing"
            ),
            count_if(parsing.is_unparseable("field", "number")).alias("num_unreadable"),
            count_if(number == parsing.SUPPRESSED_SENTINEL).alias("num_suppressed"),
            count_if((number < 0) & (number != parsing.SUPPRESSED_SENTINEL)).alias(
                "num_negative"
            ),
            count(valid_number).alias("num_valid"),
            as_double(F.min(valid_number)).alias("min_value"),
            as_double(F.max(valid_number)).alias("max_value"),
            ratio(F.sum(valid_number), count(valid_number)).alias("mean_value"),
        )
    )


def find_ignored_corrections(weekly_df: DataFrame, logistics: DataFrame) -> DataFrame:
    """Return each cleaned value that differs from the one first-write-wins retains for its key."""
    join_keys = list(LOGISTICS.key)
    incoming_df = materialize(weekly_df.select("row_id", *LOGISTICS.columns))
    logistics = filter_to_matching_dates(logistics, incoming_df, WEEK)
    retained_df = logistics.unionByName(
        select_new_rows(incoming_df, logistics, LOGISTICS).drop("row_id")
    )
    mismatched_df = salted_join(
        incoming_df.select("row_id", *join_keys, struct(*MEASURES).alias("offered")),
        retained_df.select(*join_keys, struct(*MEASURES).alias("kept")),
        join_keys,
    ).filter("kept != offered")
    return _diff_struct_fields(
        mismatched_df, ["row_id", *join_keys], "kept", "offered"
    ).select("row_id", "column_name", *join_keys, "kept_value", "offered_value")


def find_lost_reports(
    validated_weekly_df: DataFrame, logistics: DataFrame, today: date
) -> DataFrame:
    """Return the hospital-weeks that appear only in rejected rows and are not stored.

    These reports are worth requesting again. Rows without a valid key or week are excluded.
    """
    reject_reason = col("reject_reason")
    all_rejected_df = materialize(
        validated_weekly_df.filter(
            ~reject_reason.eqNullSafe("bad_key") & (col(WEEK) <= today)
        )
        .groupBy(HOSPITAL_PK, WEEK)
        .agg(
            bool_and(reject_reason.isNotNull()).alias("all_rejected"),
            count("*").alias("num_attempts"),
            F.max("received_on").alias("last_received"),
            max_by(reject_reason, "row_id").alias("last_reason"),
        )
        .filter("all_rejected")
        .drop("all_rejected")
    )
    return anti_join(
        all_rejected_df,
        filter_to_matching_dates(logistics, all_rejected_df, WEEK),
        LOGISTICS.key,
    )


def compute_delivery_delays(
    weekly_df: DataFrame, logistics: DataFrame, hospitals: DataFrame, due_days: int = 7
) -> DataFrame:
    """Summarize the days from a report's week to its first valid row's arrival, by state and month.

    Rows for reports that are already stored are redeliveries and are excluded.
    """
    delay = datediff(F.min("received_on"), WEEK).alias("delay")
    delays_df = materialize(weekly_df.groupBy(HOSPITAL_PK, WEEK).agg(delay))
    return (
        anti_join(
            delays_df,
            filter_to_matching_dates(logistics, delays_df, WEEK),
            LOGISTICS.key,
        )
        .join(hospitals.select(HOSPITAL_PK, "state"), HOSPITAL_PK, "left")
        .groupBy("state", trunc(WEEK, "month").alias("month_start"))
        .agg(
            count("*").alias("num_reports"),
            count_if(col("delay") > due_days).alias("num_late"),
            avg("delay").alias("mean_days"),
            F.max("delay").alias("longest_days"),
        )
    )


def find_feed_mismatches(weekly_df: DataFrame, quality_df: DataFrame) -> DataFrame:
    """Find and classify mismatches between the two feeds' latest descriptions of each hospital."""
    latest_weekly_df, latest_quality_df = (
        get_latest_descriptions(df).select(
            HOSPITAL_PK, struct(*DESCRIPTION_COLUMNS).alias(name)
        )
        for name, df in (("weekly", weekly_df), ("quality", quality_df))
    )
    mismatch_kind = (
        when(isnull("weekly_value") | isnull("quality_value"), "one_missing")
        .when(plain("weekly_value") == plain("quality_value"), "spelling")
        .otherwise("different")
    )
    joined_df = latest_weekly_df.join(latest_quality_df, HOSPITAL_PK)
    return _diff_struct_fields(
        joined_df, [HOSPITAL_PK], "weekly", "quality"
    ).withColumn("kind", mismatch_kind)


def compute_point_in_time_totals(weekly_df: DataFrame) -> DataFrame:
    """Compute each week's COVID total as of every date on which rows for that week arrived.

    Each hospital contributes its latest row as of that date. Rows are converted to deltas, so the
    totals are running sums and no self-join against earlier dates is needed.
    """
    hospital_window = Window.partitionBy(WEEK, HOSPITAL_PK).orderBy("received_on")
    week_window = Window.partitionBy(WEEK).orderBy("received_on")
    return (
        weekly_df.groupBy(WEEK, HOSPITAL_PK, "received_on")
        .agg(zeroifnull(max_by(COVID_BEDS, "row_id")).alias("beds"))
        .withColumn("beds_before", lag("beds").over(hospital_window))
        .groupBy(WEEK, "received_on")
        .agg(
            count_if(isnull("beds_before")).alias("newcomers"),
            F.sum(col("beds") - zeroifnull("beds_before")).alias("change"),
        )
        .select(
            WEEK,
            "received_on",
            datediff("received_on", WEEK).alias("days_after"),
            F.sum("newcomers").over(week_window).alias("num_hospitals"),
            as_double(F.sum("change").over(week_window)).alias("covid_beds"),
        )
    )


def _diff_struct_fields(
    df: DataFrame, id_columns: list[str], left: str, right: str
) -> DataFrame:
    """Return one row per differing field of two struct columns, with its name and both values."""

    def build_diff_case(name: str) -> tuple[Column, Column]:
        values_sql = ", ".join(
            f"{side}.{name} AS {side}_value" for side in (left, right)
        )
        is_different = expr(f"{left}.{name} IS DISTINCT FROM {right}.{name}")
        return is_different, expr(f"struct('{name}' AS column_name, {values_sql})")

    return explode_cases(
        df, id_columns, map(build_diff_case, df.schema[left].dataType.fieldNames())
    )
