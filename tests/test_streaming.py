"""Test streaming output per micro-batch, across restarts and replays."""

from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from carelake.defaults import TODAY
from carelake.schema import ADULT_BEDS, HOSPITAL_PK, QUALITY_FEED, WEEKLY_FEED
from carelake.streaming import alerts, live_totals
from carelake.streaming.loaders import start_loader
from carelake.streaming.running import StreamRunner
from tests import building as build
from tests.building import friday, quality_row, row, weekly_row
from tests.comparing import assert_same_rows


class CrashingStreamRunner(StreamRunner):
    """Runner that fails after applying a micro-batch but before committing its checkpoint."""

    def start(self, stream, apply, mode="append"):
        def apply_then_fail(batch_df):
            apply(batch_df)
            raise OSError("power cut")

        return super().start(stream, apply_then_fail, mode)


@pytest.fixture
def deliver(tmp_path: Path):
    """Return a helper that writes rows to the landing directory and restarts a stream over them.

    With `crash`, the first run fails before committing, so the batch is applied twice.
    """
    landing_dir = tmp_path / "landing"
    checkpoint_dir = str(tmp_path / "progress")
    delivery_ids = count()

    def write_and_run(start_query, df, crash: bool = False) -> None:
        df.write.parquet(str(landing_dir / f"delivery-{next(delivery_ids)}"))
        if crash:
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_query(
                    str(landing_dir), CrashingStreamRunner(checkpoint_dir)
                ).awaitTermination()
        start_query(str(landing_dir), StreamRunner(checkpoint_dir)).awaitTermination()

    return write_and_run


def test_loader_is_idempotent_after_crash_and_duplicate_delivery(spark, store, deliver):
    start_query = partial(start_loader, store, WEEKLY_FEED, today=TODAY)
    first_batch = build.weekly_feed(
        spark, [weekly_row(beds="1"), weekly_row(pk="short")]
    )
    late_rows = [weekly_row(beds="2"), weekly_row(week="2020-01-03", beds="3")]

    deliver(start_query, first_batch, crash=True)
    deliver(
        start_query,
        build.weekly_feed(spark, late_rows, first_id=3)
        .union(first_batch)
        .union(first_batch),
    )

    assert_same_rows(store.logistics.read().select(ADULT_BEDS), [(1,), (3,)])
    assert_same_rows(store.hospitals.read().select(HOSPITAL_PK), [("010001",)])
    assert_same_rows(
        store.quarantine(WEEKLY_FEED).read().select("place", HOSPITAL_PK),
        [(2, "short")],
    )
    history = (
        store.history(WEEKLY_FEED)
        .read()
        .select("load_no", "rows_read", "rows_inserted")
    )
    assert_same_rows(history, [(1, 2, 1), (2, 6, 1)])


def test_loader_keeps_running_with_trigger_interval(spark, store, tmp_path):
    (tmp_path / "landing").mkdir()
    runner = StreamRunner(str(tmp_path / "progress"), interval="100 milliseconds")
    query = start_loader(store, QUALITY_FEED, str(tmp_path / "landing"), runner)
    try:
        for i, name in enumerate(["Alpha", "Renamed"]):
            df = build.quality_feed(spark, [quality_row(facility_name=name)], i)
            df.write.parquet(str(tmp_path / name))
            (tmp_path / name).rename(tmp_path / "landing" / name)
            query.processAllAvailable()
            assert_same_rows(store.hospitals.read().select("hospital_name"), [(name,)])
    finally:
        query.stop()


def test_bed_totals_deduplicate_by_hospital_and_week(spark, store, deliver):
    start_query = partial(live_totals.start_bed_utilization, store, today=TODAY)
    totals = store.table(live_totals.BED_UTILIZATION)

    deliver(
        start_query,
        build.weekly_feed(spark, [weekly_row(beds="10"), weekly_row(beds="99")]),
    )
    assert_same_rows(totals.read().select("num_records", "total_adult_beds"), [(1, 10)])

    next_rows = [weekly_row(beds="98"), weekly_row(pk="000002", beds="5")]
    deliver(start_query, build.weekly_feed(spark, next_rows, first_id=3), crash=True)
    assert_same_rows(totals.read().select("num_records", "total_adult_beds"), [(2, 15)])


def test_trailing_usage_rewrites_only_changed_windows(spark, store, deliver):
    store.hospitals.append(build.hospitals(spark, [row(pk="a", state="AL")]))
    start_query = partial(live_totals.start_trailing_usage, store)
    usage_table = store.table(live_totals.TRAILING_USAGE)
    sunday = friday(-4) + timedelta(days=2)

    deliver(
        start_query,
        build.logistics(
            spark, [row(pk=k, week=friday(), beds=8, used=2) for k in "ab"]
        ),
    )
    deliver(
        start_query,
        build.logistics(spark, [row(pk="a", week=sunday, beds=2, used=3)]),
        crash=True,
    )

    assert usage_table.version().changed_dates == [str(friday(n)) for n in range(-3, 1)]
    assert_same_rows(
        usage_table.read_dates([friday(-1), friday(0), friday(3)]).drop(
            "adult_beds", "adult_used"
        ),
        [
            (friday(-1), "AL", 1, 1.5),
            (friday(0), "AL", 2, 0.5),
            (friday(0), None, 1, 0.25),
            (friday(3), "AL", 1, 0.25),
            (friday(3), None, 1, 0.25),
        ],
    )


def test_reject_monitor_does_not_double_count_on_replay(spark, store, deliver):
    def start_query(landing_dir, runner):
        return alerts.start_reject_monitor(store, {WEEKLY_FEED: landing_dir}, runner)

    deliver(start_query, build.weekly_feed(spark, [weekly_row(), weekly_row()]))
    deliver(
        start_query,
        build.weekly_feed(spark, [weekly_row(), weekly_row(week="9999-01-01")]),
        True,
    )

    assert_same_rows(
        store.table(alerts.DAILY_OUTCOMES).read().drop("feed", "received_on"),
        [("accepted", 3, 0.75), ("future_date", 1, 0.25)],
    )


def test_silence_alert_opens_on_event_time_timeout_and_closes_on_next_row(
    spark, store, deliver
):
    start_query = partial(alerts.start_silence_alerts, store, today=TODAY)

    def deliver_and_read_alerts(days: int, key: str, crash: bool = False):
        feed_row = weekly_row(pk=key, received_on=friday() + timedelta(days=days))
        deliver(start_query, build.weekly_feed(spark, [feed_row], days), crash)
        return store.table(alerts.SILENCE_ALERTS).read()

    assert_same_rows(deliver_and_read_alerts(0, "000001"), [])
    assert_same_rows(deliver_and_read_alerts(14, "rejected"), [])
    assert_same_rows(
        deliver_and_read_alerts(15, "rejected"), [("000001", friday(), None, 15)]
    )
    assert_same_rows(
        deliver_and_read_alerts(21, "000001", crash=True),
        [("000001", friday(), friday(3), 21)],
    )


def test_closed_alerts_are_written_once_and_state_has_one_row_per_hospital(
    spark, store, deliver
):
    start_query = partial(alerts.start_silence_alerts, store, today=TODAY)
    alerts_table = store.table(alerts.SILENCE_ALERTS)

    def deliver_weeks(*weeks: int) -> None:
        deliver(
            start_query,
            build.weekly_feed(
                spark, [weekly_row(received_on=friday(n)) for n in weeks]
            ),
        )

    deliver_weeks(0, 0, 3, 4)
    initial_files = set(alerts_table.read().inputFiles())
    deliver_weeks(-9, 1, 8)

    assert initial_files < set(alerts_table.read().inputFiles())
    closed_alerts = [(friday(0), friday(3), 21), (friday(4), friday(8), 28)]
    assert_same_rows(alerts_table.read().drop(HOSPITAL_PK), closed_alerts)
    assert_same_rows(store.table(alerts.LAST_SEEN).read(), [("010001", friday(8))])


def test_covid_change_alert_is_appended_once_regardless_of_arrival_order(
    spark, store, deliver
):
    start_query = partial(alerts.start_covid_change_alerts, store)

    def deliver_and_read_alerts(*weekly_beds: tuple[int, int], crash: bool = False):
        records = [
            row(pk="a", week=friday(week), covid=beds) for week, beds in weekly_beds
        ]
        deliver(start_query, build.logistics(spark, records), crash)
        return store.table(alerts.COVID_CHANGE_ALERTS).read()

    expected = [("a", friday(1), 15, 5, 10), ("a", friday(2), 0, 15, -15)]
    assert_same_rows(deliver_and_read_alerts((0, 5), (2, 0), (3, 50)), [])
    assert_same_rows(deliver_and_read_alerts((1, 15), crash=True), expected)
    assert_same_rows(deliver_and_read_alerts((1, 15), (4, 59)), expected)


def test_state_partitions_setting_is_scoped_to_the_query(spark, store, tmp_path):
    build.weekly_feed(spark, [weekly_row()]).write.parquet(str(tmp_path / "landing"))
    session_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    runner = StreamRunner(str(tmp_path / "progress"), state_partitions=2)

    query = alerts.start_reject_monitor(
        store, {WEEKLY_FEED: str(tmp_path / "landing")}, runner
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == session_partitions
    query.awaitTermination()

    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
