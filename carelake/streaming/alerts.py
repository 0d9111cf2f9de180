"""Streaming monitors for rejected rows, hospitals that stop reporting, and sudden changes."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    current_date,
    date_add,
    datediff,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from carelake.functions.dates import week_before
from carelake.functions.measures import as_double
from carelake.ingest.cleaning import validate_feed
from carelake.operators.keyed import anti_join
from carelake.operators.slicing import collect_distinct_dates
from carelake.reports.covid_changes import CASES_LAST_WEEK, CASES_THIS_WEEK
from carelake.schema import (
    COVID_BEDS,
    HOSPITAL_PK,
    LOGISTICS,
    WEEK,
    WEEKLY_FEED,
    Feed,
    Layout,
    build_schema,
)
from carelake.sources.scratch import materialize, staging
from carelake.sources.store import Store
from carelake.streaming.running import StreamRunner, watch

DAILY_OUTCOMES = Layout(
    "daily_outcomes",
    build_schema(
        {
            "feed": StringType(),
            "received_on": DateType(),
            "outcome": StringType(),
            "num_rows": LongType(),
            "share": DoubleType(),
        }
    ),
    key=("feed", "received_on", "outcome"),
)

SILENCE_ALERTS = Layout(
    "silence_alerts",
    build_schema(
        {
            HOSPITAL_PK: StringType(),
            "last_heard": DateType(),
            "resumed_on": DateType(),
            "silent_days": IntegerType(),
        }
    ),
    key=(HOSPITAL_PK, "last_heard"),
    bucket="nvl(string(resumed_on), 'open')",
)

# Rejected rows are not attributed to a hospital; they share a null key and only advance event time.
LAST_SEEN = Layout(
    "last_heard",
    build_schema({HOSPITAL_PK: StringType(), "last_heard": DateType()}),
    key=(HOSPITAL_PK,),
)

COVID_READINGS = LOGISTICS.narrowed("covid_readings", COVID_BEDS)

COVID_CHANGE_ALERTS = Layout(
    "covid_change_alerts",
    build_schema(
        {
            HOSPITAL_PK: StringType(),
            WEEK: DateType(),
            **dict.fromkeys(
                (CASES_THIS_WEEK, CASES_LAST_WEEK, "change_in_cases"), DoubleType()
            ),
        }
    ),
    key=LOGISTICS.key,
    date_column=WEEK,
    partitioned=True,
)


def start_reject_monitor(
    store: Store,
    landings: Mapping[Feed, str],
    run: StreamRunner,
    today: date | None = None,
) -> StreamingQuery:
    """Maintain daily counts per feed of accepted rows and of rejected rows by reason."""
    table = store.create(DAILY_OUTCOMES)
    outcome_streams = (
        _read_validated_stream(store, feed, landing, today).selectExpr(
            f"'{feed.name}' AS feed",
            "received_on",
            "nvl(reject_reason, 'accepted') AS outcome",
        )
        for feed, landing in landings.items()
    )
    counts_df = (
        reduce(DataFrame.union, outcome_streams)
        .groupBy(*DAILY_OUTCOMES.key)
        .agg(count("*").alias("num_rows"))
    )
    share = col("num_rows") / F.sum("num_rows").over(
        Window.partitionBy("feed", "received_on")
    )

    def write_batch(batch_df: DataFrame) -> None:
        table.replace(batch_df.withColumn("share", share))

    return run.start(counts_df, write_batch, "complete")


def start_silence_alerts(
    store: Store,
    landing: str,
    run: StreamRunner,
    today: date | None = None,
    days: int = 14,
) -> StreamingQuery:
    """Open an alert when a hospital sends no valid row for over `days`; close it when one arrives.

    Event time is the latest received date in the feed, so an alert can open without new rows from
    that hospital. Batches must arrive in received-date order: dates before a hospital's last-seen
    date are ignored.

    The state holds one last-seen date per hospital. Each batch overwrites the open alerts and
    appends newly closed ones, which are immutable. The state is saved last, so batches can be
    replayed safely.
    """
    alerts_table = store.create(SILENCE_ALERTS)
    state_table = store.create(LAST_SEEN)
    next_activity_date = lead("last_heard").over(
        Window.partitionBy(HOSPITAL_PK).orderBy("last_heard")
    )

    def update_alerts(batch_df: DataFrame) -> None:
        with staging(store.spark):
            activity_dates_df = _get_activity_dates(state_table.read(), batch_df)
            gaps_df = materialize(
                activity_dates_df.withColumn("resumed_on", next_activity_date)
            )
            gap_end = coalesce(
                "resumed_on", gaps_df.select(F.max("last_heard")).scalar()
            )
            alerts_df = gaps_df.withColumn(
                "silent_days", datediff(gap_end, "last_heard")
            )
            alerts_df = alerts_df.filter(
                isnotnull(HOSPITAL_PK) & (col("silent_days") > days)
            )
            already_closed_df = alerts_table.read_buckets(
                collect_distinct_dates(alerts_df, "resumed_on")
            )
            alerts_table.replace_buckets(
                anti_join(alerts_df, already_closed_df, SILENCE_ALERTS.key), ["open"]
            )
            state_table.replace(gaps_df.filter(isnull("resumed_on")))

    activity_df = _read_validated_stream(store, WEEKLY_FEED, landing, today).selectExpr(
        f"IF(reject_reason IS NULL, {HOSPITAL_PK}, NULL) AS {HOSPITAL_PK}",
        "received_on AS last_heard",
    )
    return run.start(activity_df, update_alerts)


def start_covid_change_alerts(
    store: Store, landing: str, run: StreamRunner, least_change: int = 10
) -> StreamingQuery:
    """Append one alert per large week-over-week change in COVID beds, once both weeks have arrived.

    The two weeks can arrive in either order and arbitrarily far apart, so a stream-stream join
    would need unbounded state. The readings are stored in a table instead.
    """
    readings_table = store.create(COVID_READINGS)
    alerts_table = store.create(COVID_CHANGE_ALERTS)
    key = list(LOGISTICS.key)

    def append_alerts(batch_df: DataFrame) -> None:
        weeks = collect_distinct_dates(batch_df, WEEK)
        if not weeks:
            return
        readings_table.append(
            anti_join(
                batch_df.dropDuplicates(key), readings_table.read_dates(weeks), key
            )
        )
        affected_weeks = weeks | {week + timedelta(weeks=1) for week in weeks}
        previous_df = readings_table.read_dates(map(week_before, affected_weeks))
        changes_df = _detect_large_changes(
            readings_table.read_dates(affected_weeks), previous_df, least_change
        )
        alerts_table.append(
            anti_join(changes_df, alerts_table.read_dates(affected_weeks), key)
        )

    readings_df = watch(store.spark, landing, COVID_READINGS.schema).filter(
        isnotnull(COVID_BEDS)
    )
    return run.start(readings_df, append_alerts)


def _get_activity_dates(state_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Return each hospital's distinct activity dates on or after its saved last-seen date."""
    last_seen_date = F.max(when(col("saved"), col("last_heard"))).over(
        Window.partitionBy(HOSPITAL_PK)
    )
    return (
        state_df.withColumn("saved", lit(True))
        .union(activity_df.withColumn("saved", lit(False)))
        .groupBy(HOSPITAL_PK, "last_heard")
        .agg(bool_or("saved").alias("saved"))
        .withColumn("in_state", last_seen_date)
        .filter("in_state IS NULL OR last_heard >= in_state")
        .select(HOSPITAL_PK, "last_heard")
    )


def _detect_large_changes(
    current_df: DataFrame, previous_df: DataFrame, least_change: int
) -> DataFrame:
    baseline_df = (
        previous_df.filter(col(COVID_BEDS) != 0)
        .withColumn(WEEK, date_add(WEEK, 7))
        .withColumnRenamed(COVID_BEDS, "baseline")
    )
    change = col(COVID_BEDS) - col("baseline")
    return (
        current_df.join(baseline_df, [HOSPITAL_PK, WEEK])
        .filter(F.abs(change) >= least_change)
        .select(
            HOSPITAL_PK,
            WEEK,
            as_double(COVID_BEDS).alias(CASES_THIS_WEEK),
            as_double("baseline").alias(CASES_LAST_WEEK),
            as_double(change).alias("change_in_cases"),
        )
    )


def _read_validated_stream(
    store: Store, feed: Feed, landing: str, today: date | None
) -> DataFrame:
    """Stream a feed, validating against `today` or, if unset, each batch's processing date."""
    return validate_feed(
        watch(store.spark, landing, feed.landed_schema), feed, today or current_date()
    )
