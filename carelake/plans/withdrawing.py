"""Roll back bad deliveries, leaving the store as if they had never been loaded.

The tables alone do not record what a bad row displaced. A store with a ledger therefore retains
every accepted row by receipt date, plus a baseline snapshot from before the first tracked load. A
withdrawal uses these to recompute only the keys that appear in the withdrawn rows. For those keys,
changes made outside a load are lost. The journal and the load history are not modified.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from carelake.concurrency import run_concurrently
from carelake.functions.dates import on_dates
from carelake.ingest.merging import compute_hospital_changes
from carelake.operators.keyed import first_per_key, anti_join
from carelake.operators.slicing import collect_distinct_dates
from carelake.schema import (
    ARRIVAL,
    FEEDS,
    HOSPITAL_PK,
    HOSPITALS,
    LOGISTICS,
    QUALITY,
    RECEIVED_ON,
    Feed,
    Layout,
)
from carelake.sources.scratch import materialize, staging
from carelake.sources.store import Store, opening_layout
from carelake.sources.table import collect_buckets, empty_dataframe


class LedgerNotFoundError(RuntimeError):
    """Raised when the store has no delivery ledger."""


class ChangedFacts(NamedTuple):
    """The rows a withdrawal removed from a fact table and the rows that replaced them."""

    layout: Layout
    before: DataFrame
    after: DataFrame


def initialize_ledger(store: Store) -> None:
    """Enable the ledger so that future loads can be withdrawn. Existing data cannot be withdrawn.

    Takes a one-time baseline snapshot of the hospitals and the fact keys. Does nothing if the
    ledger already exists.
    """
    if store.has_ledger():
        return
    copy_tasks = (
        partial(store.table(opening_layout(layout)).replace, store.table(layout).read())
        for layout in (HOSPITALS, LOGISTICS, QUALITY)
    )
    run_concurrently(store.spark, *copy_tasks)
    for feed in FEEDS:
        store.ledger(feed).clear()


def withdraw(store: Store, days: Iterable[date]) -> list[ChangedFacts]:
    """Roll back the rows of both feeds received on `days`, including rejected rows.

    Previously skipped duplicates replace the withdrawn rows, and overwritten descriptions are
    restored. Hospitals that no other row references are deleted after their facts. Only weeks,
    releases and buckets with changes are rewritten. Rows are removed from the ledger last, so
    withdrawal is idempotent and an interrupted run can be completed by rerunning it.

    Returns the facts changed by this run. They are materialized in scratch space and remain
    available until the caller's `staging` block exits, if there is one.
    """
    if not store.has_ledger():
        raise LedgerNotFoundError(
            f"{store.root} has no ledger, so its deliveries cannot be withdrawn"
        )
    days = set(days)
    changes = run_concurrently(
        store.spark, *(partial(_correct_facts, store, f, days) for f in FEEDS)
    )
    with staging(store.spark):
        hospital_corrections, *_ = run_concurrently(
            store.spark,
            partial(_compute_hospital_corrections, store, days),
            *(partial(_delete_withdrawn_rejects, store, feed, days) for feed in FEEDS),
        )
        if stale_buckets := collect_buckets(hospital_corrections, HOSPITALS):
            existing_df = store.hospitals.read_buckets(stale_buckets)
            corrected_df = _apply_corrections(
                existing_df, hospital_corrections, HOSPITALS
            )
            store.hospitals.replace_buckets(corrected_df, stale_buckets)
    for ledger in map(store.ledger, FEEDS):
        if days_to_delete := days & ledger.dates():
            ledger.replace_dates(
                empty_dataframe(store.spark, ledger.layout.schema), days_to_delete
            )
    return changes


def _correct_facts(store: Store, feed: Feed, days: set[date]) -> ChangedFacts:
    layout = feed.facts
    table = store.table(feed.facts)
    withdrawn_keys = store.ledger(feed).read_dates(days).select(*layout.key)
    dates = collect_distinct_dates(withdrawn_keys, layout.date_column)
    if not dates:
        empty_df = empty_dataframe(store.spark, layout.schema)
        return ChangedFacts(layout, empty_df, empty_df)
    baseline_df = store.table(opening_layout(layout)).read_dates(dates)
    affected_keys = anti_join(withdrawn_keys.distinct(), baseline_df, layout.key)
    remaining_df = _read_remaining_ledger(store, feed, days).filter(
        on_dates(layout.date_column, dates)
    )
    expected_df = first_per_key(remaining_df, layout.key, ARRIVAL)
    corrections = _compute_corrections(
        table.read_dates(dates), affected_keys, expected_df, layout
    )
    if changed_dates := collect_distinct_dates(corrections, layout.date_column):
        table.replace_dates(
            _apply_corrections(table.read_dates(changed_dates), corrections, layout),
            changed_dates,
        )
    return ChangedFacts(
        layout, corrections.select("old.*"), _get_replacement_rows(corrections)
    )


def _compute_hospital_corrections(store: Store, days: set[date]) -> DataFrame:
    """Compute corrections for the hospitals referenced by the withdrawn rows.

    The ledger is reduced to one row per hospital before any join, so hot keys do not cause skew.
    """
    withdrawn_keys = [
        store.ledger(feed).read_dates(days).select(HOSPITAL_PK) for feed in FEEDS
    ]
    affected_keys = DataFrame.union(*withdrawn_keys).distinct()
    buckets = collect_buckets(affected_keys, HOSPITALS)
    in_buckets = expr(HOSPITALS.bucket).isin(buckets)
    weekly_df, quality_df = (
        _read_remaining_ledger(store, feed, days).filter(in_buckets) for feed in FEEDS
    )
    baseline_df = store.table(opening_layout(HOSPITALS)).read_buckets(buckets)
    replayed_df = materialize(
        compute_hospital_changes(baseline_df, quality_df, weekly_df, ARRIVAL).drop(
            "action"
        )
    )
    expected_df = anti_join(baseline_df, replayed_df, HOSPITALS.key).union(replayed_df)
    return _compute_corrections(
        store.hospitals.read_buckets(buckets), affected_keys, expected_df, HOSPITALS
    )


def _delete_withdrawn_rejects(store: Store, feed: Feed, days: set[date]) -> None:
    table = store.quarantine(feed)
    is_withdrawn = on_dates(RECEIVED_ON, days).eqNullSafe(True)
    if stale_buckets := collect_buckets(
        table.read().filter(is_withdrawn), table.layout
    ):
        table.replace_buckets(
            table.read_buckets(stale_buckets).filter(~is_withdrawn), stale_buckets
        )


def _read_remaining_ledger(store: Store, feed: Feed, days: set[date]) -> DataFrame:
    """Read the ledger excluding `days`, with an `arrival` column that orders rows across loads."""
    ledger = store.ledger(feed)
    df = ledger.read_dates(ledger.dates() - days)
    return df.withColumn(ARRIVAL, struct("load_no", ARRIVAL))


def _compute_corrections(
    existing_df: DataFrame,
    affected_keys: DataFrame,
    expected_df: DataFrame,
    layout: Layout,
) -> DataFrame:
    """Return the affected keys whose `old` row differs from the `new` one (null means delete)."""
    key = list(layout.key)
    old_df = existing_df.select(*key, struct(*layout.columns).alias("old"))
    new_df = expected_df.select(*key, struct(*layout.columns).alias("new"))
    joined_df = old_df.join(affected_keys, key, "left_semi").join(new_df, key, "left")
    return materialize(joined_df.filter("old IS DISTINCT FROM new"))


def _get_replacement_rows(corrections: DataFrame) -> DataFrame:
    return corrections.filter("new IS NOT NULL").select("new.*")


def _apply_corrections(
    existing_df: DataFrame, corrections: DataFrame, layout: Layout
) -> DataFrame:
    return anti_join(existing_df, corrections, layout.key).union(
        _get_replacement_rows(corrections)
    )
