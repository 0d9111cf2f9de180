"""Entry points that run the write jobs against a data folder.

Each job runs on a new store in the shared scratch folder, seeded from the data folder's tables,
and returns a view of what it wrote. The data folder itself is never modified.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carelake.concurrency import run_concurrently
from carelake.defaults import RESUBMISSION_DAY, TODAY, WITHDRAWN_DAYS
from carelake.ingest.cleaning import accepted, rejected, validate_weekly
from carelake.ingest.feeds import union_feed_results
from carelake.ingest.queries import clean_quality, clean_weekly
from carelake.operators.skew import Lookup
from carelake.operators.slicing import split_by_range
from carelake.plans import (
    application,
    dashboard,
    exports,
    loading,
    summaries,
    upkeep,
    views,
)
from carelake.plans.drills import Stop, load_with_failures
from carelake.plans.loading import Batch
from carelake.plans.resubmitting import resubmit
from carelake.plans.withdrawing import initialize_ledger, withdraw
from carelake.schema import (
    FEEDS,
    HOSPITAL_PK,
    HOSPITALS,
    LOGISTICS,
    QUALITY,
    QUALITY_FEED,
    WEEKLY_FEED,
    Feed,
    Layout,
)
from carelake.sources import store as stores
from carelake.sources.data_folder import (
    read_csv_lines,
    read_feed,
    read_table,
    read_tables,
)
from carelake.sources.scratch import materialize, new_scratch_path, staging
from carelake.sources.store import create_scratch_store


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a store, rerun the setup, reset it, and describe its tables.

    Returns one row per column, with the table's row count after the rerun and after the reset.
    """
    root = new_scratch_path(spark, "store")
    store = stores.create_tables(spark, root)
    layouts = (HOSPITALS, LOGISTICS, QUALITY)

    def populate_table(layout: Layout) -> None:
        store.table(layout).append(read_table(spark, data_dir, layout.name))

    run_concurrently(spark, *(partial(populate_table, layout) for layout in layouts))
    after_rerun = stores.create_tables(spark, root).snapshot()
    after_reset = stores.create_tables(spark, root, reset=True).snapshot()

    def describe(layout: Layout) -> DataFrame:
        counts = {
            "rows_after_rerun": after_rerun[layout.name].count(),
            "rows_after_reset": after_reset[layout.name].count(),
        }
        columns_df = views.describe_columns(after_reset[layout.name], layout)
        return columns_df.withColumns(
            {name: lit(n).cast("long") for name, n in counts.items()}
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(describe, t) for t in layouts)),
    )


def load_weekly(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Load the weekly CSV files and return all weekly records joined to their hospitals."""
    store = create_scratch_store(spark, data_dir, HOSPITALS, LOGISTICS)
    loading.load(store, [_read_csv_batch(spark, data_dir, WEEKLY_FEED, today)], today)
    return store.logistics.read().join(store.hospitals.read(), HOSPITAL_PK, "left")


def load_quality(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Load the quality CSV files and return all snapshots joined to their hospitals."""
    store = create_scratch_store(spark, data_dir, HOSPITALS, QUALITY)
    loading.load(store, [_read_csv_batch(spark, data_dir, QUALITY_FEED, today)], today)
    return store.quality.read().join(store.hospitals.read(), HOSPITAL_PK, "left")


def weekly_dashboard(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Publish the seven reports for a week (default: latest) and return them in long format."""
    store = create_scratch_store(spark, data_dir, HOSPITALS, LOGISTICS, QUALITY)
    output_path = new_scratch_path(spark, "dashboard")
    week = dashboard.publish_dashboard(store, output_path, week)
    return dashboard.read_dashboard_long_format(spark, output_path, week)


def files_to_dashboard(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Load both feeds' CSV files into empty tables and return the latest week's reports."""
    batches = run_concurrently(
        spark, *(partial(_read_csv_batch, spark, data_dir, f, today) for f in FEEDS)
    )
    root = new_scratch_path(spark, "store")
    output_path = new_scratch_path(spark, "dashboard")
    result = application.run_pipeline_from_batches(
        spark, batches, root, output_path, today
    )
    return dashboard.read_dashboard_long_format(spark, output_path, result.week)


def replay_loads(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Load the backlog of both feeds in one run and return each hospital with its fact counts."""
    store = create_scratch_store(spark, data_dir, HOSPITALS, LOGISTICS, QUALITY)
    loading.load(
        store, [_read_landed_batch(spark, data_dir, feed) for feed in FEEDS], today
    )
    return views.hospitals_with_fact_counts(**store.snapshot())


def withdraw_deliveries(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    days: Iterable[date] = WITHDRAWN_DAYS,
) -> DataFrame:
    """Load both feeds, roll back rows received on `days`, and return the impact per hospital."""
    store = create_scratch_store(spark, data_dir, HOSPITALS, LOGISTICS, QUALITY)
    initialize_ledger(store)
    loading.load(
        store, [_read_landed_batch(spark, data_dir, feed) for feed in FEEDS], today
    )
    hospitals_before = store.hospitals.read()
    changes = withdraw(store, days)
    affected_facts = [
        views.find_removed_or_changed_facts(facts.before, facts.after, facts.layout)
        for facts in changes
    ]
    return views.hospitals_after_withdrawal(
        hospitals_before,
        store.hospitals.read(),
        DataFrame.union(*affected_facts),
        store.logistics.read(),
    )


def resubmit_quarantine(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    resubmission_date: date = RESUBMISSION_DAY,
) -> DataFrame:
    """Load both feeds, repair and resubmit the rejected rows, and return each row's outcome."""
    store = create_scratch_store(spark, data_dir, HOSPITALS, LOGISTICS, QUALITY)
    loading.load(
        store, [_read_landed_batch(spark, data_dir, feed) for feed in FEEDS], today
    )
    outcomes = (
        resubmit(store, resubmission_date)
        .drop("delivery", "path")
        .withColumnRenamed("place", "row_id")
    )
    name_lookup = Lookup(
        store.hospitals.read().select(HOSPITAL_PK, "hospital_name"), HOSPITAL_PK
    )
    # Exclude rejected rows from the join: their null hospital keys would all land in one task.
    enriched_df = name_lookup.attach_to(
        outcomes.filter("outcome != 'rejected'"), "left"
    )
    return rejected(outcomes).unionByName(enriched_df, allowMissingColumns=True)


def resume_weekly_load(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Fail a weekly load before and during its fact write, resume it, and return weekly growth."""
    store = create_scratch_store(spark, data_dir, HOSPITALS, LOGISTICS)
    before = store.snapshot()
    failure_points = [Stop(LOGISTICS), Stop(LOGISTICS, midway=True)]
    load_with_failures(
        store, [_read_landed_batch(spark, data_dir, WEEKLY_FEED)], today, failure_points
    )
    return views.weekly_growth(
        store.logistics.read(), before["logistics"], before["hospitals"]
    )


def resume_quality_load(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Fail a quality load during and after its hospital update, resume it, and return hospitals."""
    store = create_scratch_store(spark, data_dir, HOSPITALS, QUALITY)
    failure_points = [Stop(HOSPITALS, midway=True), Stop(QUALITY)]
    load_with_failures(
        store,
        [_read_landed_batch(spark, data_dir, QUALITY_FEED)],
        today,
        failure_points,
    )
    hospitals = views.hospitals_with_latest_snapshot(
        store.hospitals.read(), store.quality.read()
    )
    return hospitals.drop("latest_rating")


def rejected_rows(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Quarantine both feeds' invalid rows and return each row's position, raw key and reason."""
    store = create_scratch_store(spark, data_dir)

    def write_quarantine(feed: Feed) -> None:
        with staging(spark):
            validated_df = _read_landed_batch(spark, data_dir, feed).screened(today)
            loading.quarantine(store, feed, materialize(rejected(validated_df)))

    def read_quarantine(feed: Feed) -> DataFrame:
        quarantined_df = store.quarantine(feed).read()
        return quarantined_df.selectExpr(
            "place AS row_id",
            "bigint(delivery) AS load_id",
            f"{feed.key_column} AS raw_key",
            "reject_reason",
        )

    run_concurrently(spark, *(partial(write_quarantine, feed) for feed in FEEDS))
    return union_feed_results(read_quarantine)


def append_logistics(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Append weekly facts with a new (hospital, week) key and return the inserted rows."""
    store = create_scratch_store(spark, data_dir, LOGISTICS)
    return upkeep.append_new_rows(store.logistics, clean_weekly(spark, data_dir, today))


def append_quality(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Append snapshots with a new (hospital, release date) key and return the inserted rows."""
    store = create_scratch_store(spark, data_dir, QUALITY)
    return upkeep.append_new_rows(store.quality, clean_quality(spark, data_dir, today))


def insert_hospitals_weekly(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Insert hospitals first seen in the weekly feed and return the inserted rows."""
    store = create_scratch_store(spark, data_dir, HOSPITALS)
    return upkeep.append_new_rows(store.hospitals, clean_weekly(spark, data_dir, today))


def upsert_hospitals(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Upsert hospitals from the quality feed and return all hospitals with the action taken."""
    store = create_scratch_store(spark, data_dir, HOSPITALS)
    return upkeep.upsert_hospitals(store, clean_quality(spark, data_dir, today))


def backfill_geography(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Backfill missing counties and coordinates from the weekly feed and return all hospitals."""
    store = create_scratch_store(spark, data_dir, HOSPITALS)
    return upkeep.backfill_geography(store, clean_weekly(spark, data_dir, today))


def apply_corrections(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Upsert the latest correction per key and return all weekly records with the action taken."""
    store = create_scratch_store(spark, data_dir, LOGISTICS)
    changes = upkeep.apply_corrections(store, clean_weekly(spark, data_dir, today))
    corrected_df = store.logistics.read().join(changes, list(LOGISTICS.key), "left")
    return corrected_df.fillna({"action": "unchanged"})


def hospital_history(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Write and return the SCD Type 2 history of hospital names and addresses."""
    store = create_scratch_store(spark, data_dir)
    return upkeep.rebuild_hospital_history(store, clean_quality(spark, data_dir, today))


def refresh_weekly_summary(
    spark: SparkSession, data_dir: str, today: date = TODAY, num_increments: int = 2
) -> DataFrame:
    """Build the weekly state summary, refresh it after each feed increment, and return it."""
    store = create_scratch_store(spark, data_dir, HOSPITALS, LOGISTICS)
    summaries.refresh_state_summary(store)
    for increment_df in split_by_range(
        read_feed(spark, data_dir, WEEKLY_FEED), "row_id", num_increments
    ):
        upkeep.append_new_rows(
            store.logistics, accepted(validate_weekly(increment_df, today))
        )
        summaries.refresh_state_summary(store)
    return store.table(summaries.STATE_SUMMARY).read()


def hospital_week_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export weekly records with their hospital and as-of snapshot, and return the export."""
    output_path = new_scratch_path(spark, "export")
    tables = read_tables(spark, data_dir, "logistics", "hospitals", "quality")
    exports.export_hospital_weeks(*tables, output_path)
    return exports.read_hospital_weeks(spark, output_path)


def _read_csv_batch(
    spark: SparkSession, data_dir: str, feed: Feed, today: date
) -> Batch:
    return Batch.of_csv_lines(feed, read_csv_lines(spark, data_dir, feed), today)


def _read_landed_batch(spark: SparkSession, data_dir: str, feed: Feed) -> Batch:
    return Batch.of_landed_rows(feed, read_feed(spark, data_dir, feed))
