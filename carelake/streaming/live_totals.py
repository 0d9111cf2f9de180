"""Streaming bed aggregates, refreshed after every micro-batch."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, date_add, explode, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from carelake.analytics.enriching import join_hospital_columns
from carelake.functions.dates import friday_on_or_after
from carelake.functions.measures import ratio, total
from carelake.ingest.cleaning import accepted, validate_weekly
from carelake.operators.slicing import collect_distinct_dates
from carelake.plans import summaries
from carelake.plans.upkeep import append_new_rows
from carelake.reports.volumes import BED_TOTALS, bed_total_aggregates
from carelake.schema import (
    ADULT_BEDS,
    ADULT_USED,
    LOGISTICS,
    WEEK,
    WEEKLY_FEED,
    Layout,
    build_schema,
)
from carelake.sources.scratch import checkpoint
from carelake.sources.store import Store
from carelake.streaming.running import StreamRunner, watch

COUNTED_RECORDS = LOGISTICS.narrowed("counted_records", *BED_TOTALS.values())

BED_UTILIZATION = Layout(
    "live_bed_utilization",
    build_schema(
        {
            "week": DateType(),
            "num_records": LongType(),
            **dict.fromkeys(BED_TOTALS, DoubleType()),
        }
    ),
    key=("week",),
    date_column="week",
    partitioned=True,
)

TRAILING_USAGE = Layout(
    "live_trailing_usage",
    build_schema(
        {
            "window_end": DateType(),
            "state": StringType(),
            "num_records": LongType(),
            **dict.fromkeys(("adult_beds", "adult_used", "adult_usage"), DoubleType()),
        }
    ),
    key=("window_end", "state"),
    date_column="window_end",
    partitioned=True,
)


def start_bed_utilization(
    store: Store, landing: str, run: StreamRunner, today: date | None = None
) -> StreamingQuery:
    """Maintain weekly record counts and bed totals from the raw weekly feed.

    Rows are deduplicated by hospital and week, keeping the first accepted row no matter how late
    its duplicates arrive.
    """
    records_table = store.create(COUNTED_RECORDS)
    totals_table = store.create(BED_UTILIZATION)

    def aggregate_by_week(records_df: DataFrame) -> DataFrame:
        by_week = records_df.groupBy(col(WEEK).alias("week"))
        return by_week.agg(count("*").alias("num_records"), *bed_total_aggregates())

    def update_totals(batch_df: DataFrame) -> None:
        append_new_rows(
            records_table, accepted(validate_weekly(batch_df, today or date.today()))
        )
        summaries.refresh_summary(totals_table, records_table, aggregate_by_week)

    return run.start(
        watch(store.spark, landing, WEEKLY_FEED.landed_schema), update_totals
    )


def start_trailing_usage(
    store: Store, landing: str, run: StreamRunner, weeks: int = 4
) -> StreamingQuery:
    """Maintain per-state occupancy from weekly records, over sliding windows ending each Friday.

    The state store holds one row per window and US state. Each batch rewrites only the partitions
    of the windows it changed.
    """
    table = store.create(TRAILING_USAGE)
    records_df = watch(store.spark, landing, LOGISTICS.schema).dropna(
        subset=[ADULT_BEDS, ADULT_USED]
    )
    window_ends = array(
        *(date_add(friday_on_or_after(WEEK), 7 * offset) for offset in range(weeks))
    )
    usage_df = (
        join_hospital_columns(records_df, store.hospitals.read(), "state")
        .withColumn("window_end", explode(window_ends))
        .groupBy("window_end", "state")
        .agg(
            count("*").alias("num_records"),
            total(ADULT_BEDS).alias("adult_beds"),
            total(ADULT_USED).alias("adult_used"),
        )
        .withColumn("adult_usage", ratio("adult_used", "adult_beds"))
    )

    def upsert_batch(updates_df: DataFrame) -> None:
        updates_df = checkpoint(updates_df)
        dates = collect_distinct_dates(updates_df, "window_end")
        if dates:
            join_condition = expr(
                "old.window_end = new.window_end AND old.state <=> new.state"
            )
            existing_df = table.read_dates(dates).alias("old")
            unchanged_df = existing_df.join(
                updates_df.alias("new"), join_condition, "left_anti"
            )
            table.replace_dates(unchanged_df.union(updates_df), dates)

    return run.start(usage_df, upsert_batch, "update")
