"""Entry points that run the streaming jobs against a data directory.

Each one replays full tables through a landing directory in several deliveries, stopping the stream
and restarting it from its checkpoint between deliveries, and returns the stream's output.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carelake.analytics.enriching import join_hospital_columns
from carelake.defaults import TODAY
from carelake.operators.slicing import split_by_range
from carelake.plans.drills import Stop, stream_with_failures
from carelake.plans.views import hospitals_with_latest_snapshot
from carelake.schema import (
    FEEDS,
    HOSPITALS,
    LOGISTICS,
    QUALITY,
    QUALITY_FEED,
    WEEK,
    WEEKLY_FEED,
    Feed,
)
from carelake.sources.data_folder import read_csv_lines, read_feed, read_table
from carelake.sources.filesystem import HadoopFiles
from carelake.sources.scratch import new_scratch_path
from carelake.sources.store import JOURNAL, create_scratch_store
from carelake.streaming import alerts, live_totals
from carelake.streaming.landing import write_staged_files
from carelake.streaming.loaders import start_file_loader, start_loader
from carelake.streaming.running import StreamRunner, replay_deliveries

NUM_DELIVERIES = 3


def stream_weekly_files(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Stream weekly deliveries and return all resulting records with their hospital names."""
    store = create_scratch_store(spark, data_dir, HOSPITALS, LOGISTICS)
    start_query = partial(start_loader, store, WEEKLY_FEED, today=today)
    _replay(spark, _split_feed_deliveries(spark, data_dir, WEEKLY_FEED), start_query)
    return join_hospital_columns(
        store.logistics.read(), store.hospitals.read(), "hospital_name"
    )


def stream_quality_releases(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Stream quality releases and return each hospital with its latest snapshot."""
    store = create_scratch_store(spark, data_dir, HOSPITALS, QUALITY)
    start_query = partial(start_loader, store, QUALITY_FEED, today=today)
    _replay(spark, _split_feed_deliveries(spark, data_dir, QUALITY_FEED), start_query)
    return hospitals_with_latest_snapshot(store.hospitals.read(), store.quality.read())


def stream_load_journal(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Stream both feeds' CSV files and return the journal of per-file load results.

    A failure is injected into the first batch, after the table writes and before the journal write.
    """
    store = create_scratch_store(spark, data_dir, HOSPITALS, LOGISTICS, QUALITY)
    landing = new_scratch_path(spark, "landing")
    run = StreamRunner(new_scratch_path(spark, "progress"))
    start_query = partial(
        start_file_loader, landing=landing, run=run, today=today, encoded_names=True
    )
    files_by_feed = {feed: read_csv_lines(spark, data_dir, feed) for feed in FEEDS}
    staged_files = write_staged_files(files_by_feed, f"{landing}-pending")
    fs = HadoopFiles(spark)
    boundaries = sorted(
        {len(staged_files) * i // NUM_DELIVERIES for i in range(NUM_DELIVERIES + 1)}
    )
    for start, end in zip(boundaries, boundaries[1:]):
        for file in staged_files[start:end]:
            fs.move(file.location, f"{landing}/{file.destination}")
        stream_with_failures(store, start_query, [Stop(JOURNAL)] if start == 0 else [])
    return store.journal.read().drop("path", "digest")


def stream_bed_utilization(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Stream the raw weekly feed and return record counts and bed totals per week."""
    store = create_scratch_store(spark, data_dir)
    start_query = partial(live_totals.start_bed_utilization, store, today=today)
    _replay(spark, _split_feed_deliveries(spark, data_dir, WEEKLY_FEED), start_query)
    return store.table(live_totals.BED_UTILIZATION).read()


def stream_state_trailing_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weekly records and return trailing four-week bed occupancy per state."""
    store = create_scratch_store(spark, data_dir, HOSPITALS)
    start_query = partial(live_totals.start_trailing_usage, store)
    _replay(spark, _split_logistics_deliveries(spark, data_dir), start_query)
    return store.table(live_totals.TRAILING_USAGE).read()


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Stream both feeds and return daily counts of accepted rows and of rejected rows by reason."""
    store = create_scratch_store(spark, data_dir)
    landings = {feed: new_scratch_path(spark, "landing") for feed in FEEDS}
    deliveries = {
        landings[feed]: _split_feed_deliveries(spark, data_dir, feed) for feed in FEEDS
    }
    run = StreamRunner(new_scratch_path(spark, "progress"))
    replay_deliveries(
        spark,
        deliveries,
        partial(alerts.start_reject_monitor, store, landings, run, today),
    )
    return store.table(alerts.DAILY_OUTCOMES).read()


def stream_silent_hospitals(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return open and closed alerts for hospitals that sent no valid rows for more than 14 days."""
    store = create_scratch_store(spark, data_dir)
    start_query = partial(alerts.start_silence_alerts, store, today=today)
    _replay(
        spark,
        _split_feed_deliveries(spark, data_dir, WEEKLY_FEED, "received_on"),
        start_query,
    )
    return store.table(alerts.SILENCE_ALERTS).read()


def stream_covid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for each hospital's large week-over-week changes in COVID beds."""
    store = create_scratch_store(spark, data_dir)
    start_query = partial(alerts.start_covid_change_alerts, store)
    _replay(spark, _split_logistics_deliveries(spark, data_dir), start_query)
    return store.table(alerts.COVID_CHANGE_ALERTS).read()


def _split_feed_deliveries(
    spark: SparkSession, data_dir: str, feed: Feed, order_by: str = "row_id"
) -> list[DataFrame]:
    return split_by_range(read_feed(spark, data_dir, feed), order_by, NUM_DELIVERIES)


def _split_logistics_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split logistics by week, newest first, so that every subsequent delivery is late data."""
    return split_by_range(
        read_table(spark, data_dir, "logistics"), WEEK, NUM_DELIVERIES
    )[::-1]


def _replay(
    spark: SparkSession,
    deliveries: Sequence[DataFrame],
    start_query: Callable[[str, StreamRunner], StreamingQuery],
) -> None:
    landing = new_scratch_path(spark, "landing")
    run = StreamRunner(new_scratch_path(spark, "progress"))
    replay_deliveries(spark, {landing: deliveries}, partial(start_query, landing, run))
