"""Reprocess quarantined rows: repair them, revalidate them, and load those that pass.

Rows are removed from quarantine only after they are loaded, so resubmission is idempotent and an
interrupted run can be completed by rerunning it. Malformed lines and rejected files have no fields
to validate and remain in quarantine.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    regexp_replace,
    trim,
)

from carelake.concurrency import run_concurrently
from carelake.ingest.cleaning import accepted, rejected, validate_feed
from carelake.ingest.feeds import union_feed_results
from carelake.operators.keyed import first_per_key
from carelake.operators.slicing import collect_distinct_dates
from carelake.plans.loading import load_validated
from carelake.schema import ARRIVAL, FEEDS, HOSPITAL_PK, WEEKLY_FEED, Feed
from carelake.sources.scratch import materialize
from carelake.sources.store import Store
from carelake.sources.table import TableVersion, collect_buckets


def repair_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Trim spaces from the key and truncate ZIP+4 codes such as `12345-6789` to five digits."""
    zip_column = "zip" if feed is WEEKLY_FEED else "zip_code"
    short_zip = regexp_replace(zip_column, r"^(\d{5})-\d{4}\z", "$1")
    return df.withColumns(
        {feed.key_column: trim(feed.key_column), zip_column: short_zip}
    )


def resubmit(store: Store, today: date) -> DataFrame:
    """Load the quarantined rows that pass validation after repair.

    They are ordered after all previously loaded rows and keep their original relative order. Rows
    that still fail stay in quarantine unmodified, with their original reject reason.

    Returns every revalidated row with its `feed`, `delivery`, `path`, `place` and `first_reason`,
    its `outcome` (inserted, skipped or rejected), and either its new `reject_reason` or its
    `hospital_pk` and `key_date`.
    """
    spark = store.spark

    def for_each_feed(func) -> dict:
        return dict(
            zip(
                FEEDS, run_concurrently(spark, *(partial(func, feed) for feed in FEEDS))
            )
        )

    revalidated = for_each_feed(lambda feed: _revalidate_quarantine(store, feed, today))
    base_versions = {feed: store.table(feed.facts).version() for feed in FEEDS}
    valid_by_feed = {
        feed: df.filter("reject_reason IS NULL") for feed, df in revalidated.items()
    }
    load_validated(store, valid_by_feed, today)
    outcomes = for_each_feed(
        lambda feed: _get_resubmission_outcomes(
            store, feed, revalidated[feed], base_versions[feed]
        )
    )
    for_each_feed(lambda feed: _remove_from_quarantine(store, feed, revalidated[feed]))
    return union_feed_results(outcomes.get)


def _revalidate_quarantine(store: Store, feed: Feed, today: date) -> DataFrame:
    """Repair and revalidate quarantined rows, adding an `entry_id` and the original `entry`."""
    quarantined_df = store.quarantine(feed).read().filter("detail IS NULL")
    df = quarantined_df.selectExpr("*", "struct(*) AS entry").drop("reject_reason")
    revalidated_df = validate_feed(repair_rows(df, feed), feed, today).drop("raw")
    return materialize(
        revalidated_df.withColumn("entry_id", monotonically_increasing_id())
    )


def _get_resubmission_outcomes(
    store: Store, feed: Feed, revalidated_df: DataFrame, base_version: TableVersion
) -> DataFrame:
    """Label each row inserted, skipped or rejected, using the facts appended since `base_version`.

    The load has already checked the rows against the stored keys, so only appended data is read.
    """
    table = store.table(feed.facts)
    key = feed.facts.key
    date_column = feed.facts.date_column
    valid_df = accepted(revalidated_df).select("entry_id", ARRIVAL, *key)
    appended_df = table.read_dates(
        collect_distinct_dates(valid_df, date_column),
        table.appended_since(base_version),
    )
    inserted_df = first_per_key(valid_df, key, ARRIVAL).join(
        appended_df, list(key), "left_semi"
    )
    lineage_columns = (
        "delivery",
        "path",
        "place",
        "entry.reject_reason AS first_reason",
    )
    loaded_df = (
        accepted(revalidated_df)
        .join(inserted_df.selectExpr("entry_id", "true AS adds"), "entry_id", "left")
        .selectExpr(
            *lineage_columns,
            "IF(adds, 'inserted', 'skipped') AS outcome",
            "string(NULL) AS reject_reason",
            HOSPITAL_PK,
            f"{date_column} AS key_date",
        )
    )
    rejected_df = rejected(revalidated_df).selectExpr(
        *lineage_columns, "'rejected' AS outcome", "reject_reason"
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def _remove_from_quarantine(
    store: Store, feed: Feed, revalidated_df: DataFrame
) -> None:
    """Remove loaded rows from quarantine, rewriting only the buckets that contain them."""
    table = store.quarantine(feed)
    if stale_buckets := collect_buckets(accepted(revalidated_df), table.layout):
        rejected_df = rejected(revalidated_df).filter(
            expr(table.layout.bucket).isin(stale_buckets)
        )
        malformed_df = table.read_buckets(stale_buckets).filter("detail IS NOT NULL")
        table.replace_buckets(
            malformed_df.union(rejected_df.select("entry.*")), stale_buckets
        )
