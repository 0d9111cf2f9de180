"""Load one or both feeds into a store.

A load validates its rows once, quarantines the invalid ones, upserts the hospitals, only then
appends the facts, and finally records its total and per-file counts. Every step is idempotent and
writes only what is missing from the store, so a load that failed at any point can be completed by
rerunning it, and repeating a load is a no-op. Each step reads only the stored partitions that the
incoming rows belong to.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from carelake.concurrency import run_concurrently
from carelake.ingest import merging
from carelake.ingest.cleaning import accepted, rejected, validate_feed
from carelake.operators.keyed import first_per_key, null_safe_anti_join, anti_join
from carelake.plans import journal
from carelake.schema import (
    ARRIVAL,
    ARRIVAL_TYPE,
    FEEDS,
    HOSPITAL_PK,
    HOSPITALS,
    QUALITY_FEED,
    RECEIVED_ON,
    WEEKLY_FEED,
    Feed,
)
from carelake.sources import csv_files
from carelake.sources.lines import TextFiles, read_feed_lines
from carelake.sources.scratch import materialize, staging
from carelake.sources.store import Store, quarantine_layout

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """Raw rows of one feed, with source `delivery`, position (`place`), `arrival` and received date.

    A row with a non-null `detail` represents a malformed line, and `detail` holds its raw text.
    """

    feed: Feed
    rows: DataFrame
    refused_files: DataFrame | None = None
    # For CSV batches only: the `file_name`, `path` and `status` of each file.
    files: DataFrame | None = None

    @classmethod
    def of_landed_rows(cls, feed: Feed, df: DataFrame) -> "Batch":
        """Create a batch from landed rows, using ascending `row_id` as the arrival order."""
        lineage_exprs = (
            "string(load_id) AS delivery",
            "row_id AS place",
            f"row_id AS {ARRIVAL}",
        )
        null_exprs = ("string(NULL) AS path", "string(NULL) AS detail")
        return cls(
            feed,
            df.selectExpr(*lineage_exprs, RECEIVED_ON, *null_exprs, *feed.raw_types),
        )

    @classmethod
    def of_csv_lines(cls, feed: Feed, lines: TextFiles, today: date) -> "Batch":
        """Create a batch from CSV files, ordered by file name, feed (weekly first), then path."""
        scan = csv_files.scan_csv(lines, feed, today)
        column_renames = {"file_name": "delivery", "line_no": "place"}
        arrival = expr(
            f"struct(file_name, {FEEDS.index(feed)} AS feed, file_no, line_no)"
        )
        records_df = scan.records.withColumns(
            {ARRIVAL: arrival, RECEIVED_ON: expr("date(NULL)")}
        )
        return cls(
            feed,
            records_df.drop("file_no").withColumnsRenamed(column_renames),
            scan.refused_files().withColumnsRenamed(column_renames),
            scan.files.select("file_name", "path", "status"),
        )

    def screened(self, today: date) -> DataFrame:
        """Validate and return all input, with `reject_reason` set on rows that must not be loaded.

        A missing received date, as on all rows read from files, defaults to `today`.
        """
        reject_reason = expr(
            f"IF(detail IS NULL, reject_reason, '{csv_files.MALFORMED_LINE}')"
        )
        validated_df = validate_feed(self.rows, self.feed, today).withColumn(
            "reject_reason", reject_reason
        )
        if self.refused_files is not None:
            validated_df = validated_df.unionByName(
                self.refused_files, allowMissingColumns=True
            )
        return validated_df.withColumn(RECEIVED_ON, coalesce(RECEIVED_ON, lit(today)))


@dataclass(frozen=True)
class LoadCounts:
    """Row counts by load outcome for one feed. A malformed line counts as a rejected row."""

    feed: str
    rows_read: int
    rows_rejected: int
    rows_skipped: int
    rows_inserted: int
    # Reject reason for each file from which no rows were read, keyed by path (or name if no path).
    refused_files: dict[str, str] = field(default_factory=dict)

    def __str__(self) -> str:
        file_errors = (
            f"; refused {name} ({reason})"
            for name, reason in sorted(self.refused_files.items())
        )
        return (
            f"{self.feed}: {self.rows_read} rows read, {self.rows_rejected} rejected, "
            f"{self.rows_skipped} skipped, {self.rows_inserted} inserted{''.join(file_errors)}"
        )


def load_weekly_files(store: Store, paths: Sequence[str], today: date) -> LoadCounts:
    """Load weekly capacity CSV files in file name order."""
    return load_files(store, today, weekly=paths)[0]


def load_quality_files(
    store: Store, release_dates: Mapping[str, str], today: date
) -> LoadCounts:
    """Load quality CSV files, given as a mapping of path to release date, in file name order."""
    return load_files(store, today, quality=release_dates)[0]


def load_files(
    store: Store,
    today: date,
    weekly: Sequence[str] = (),
    quality: Mapping[str, str] | None = None,
) -> list[LoadCounts]:
    """Load CSV files from both feeds as a single sequence, in file name order."""
    with staging(store.spark):
        return load(
            store, build_file_batches(store.spark, today, weekly, quality), today
        )


def build_file_batches(
    spark: SparkSession,
    today: date,
    weekly: Sequence[str] = (),
    quality: Mapping[str, str] | None = None,
) -> list[Batch]:
    """Build one batch for each feed that has input files."""
    lines_by_feed = read_feed_lines(spark, weekly, quality)
    return [
        Batch.of_csv_lines(feed, lines, today) for feed, lines in lines_by_feed.items()
    ]


def load(
    store: Store, batches: Sequence["Batch | Staged"], today: date
) -> list[LoadCounts]:
    """Apply the batches as if row by row in arrival order, and return the row counts per feed.

    Facts are deduplicated by key: the first row wins, and stored rows are never overwritten. Weekly
    rows only insert new hospitals; quality rows upsert the hospital's description. Batches already
    staged by `stage_batch` are not validated again.
    """
    if not batches or len({batch.feed for batch in batches}) < len(batches):
        raise ValueError("a load takes one batch for each feed that it loads")
    with staging(store.spark):

        def ensure_staged(batch: Batch | Staged) -> Staged:
            return batch if isinstance(batch, Staged) else stage_batch(batch, today)

        staged = run_concurrently(
            store.spark, *(partial(ensure_staged, batch) for batch in batches)
        )
        return _write(store, staged, today)


def stage_batch(batch: Batch, today: date) -> "Staged":
    """Validate, materialize and summarize a batch in one pass, without accessing the store."""
    observation = Observation()
    validated_df = materialize(
        batch.screened(today).observe(observation, *_staging_aggregates(batch.feed))
    )
    return Staged.of(batch.feed, validated_df, observation.get, batch.files)


def load_validated(
    store: Store, dfs_by_feed: Mapping[Feed, DataFrame], today: date
) -> list[LoadCounts]:
    """Like `load`, but for rows that are already validated and materialized."""

    def to_staged(feed: Feed, screened: DataFrame) -> Staged:
        return Staged.of(
            feed, screened, screened.select(_staging_aggregates(feed)).first().asDict()
        )

    with staging(store.spark):
        staged = run_concurrently(
            store.spark, *(partial(to_staged, *item) for item in dfs_by_feed.items())
        )
        return _write(store, staged, today)


def quarantine(
    store: Store, feed: Feed, screened: DataFrame, reach: Row | None = None
) -> None:
    """Append rejected rows to the feed's quarantine table, skipping those already there.

    Only the buckets for these deliveries are listed, and within them Parquet statistics skip files
    outside the delivery range. Computing the buckets and range takes an extra pass over the rows,
    unless a staged batch's `reach` supplies them.
    """
    table = store.quarantine(feed)
    metadata_columns = [
        name for name in table.layout.columns if name not in feed.raw_types
    ]
    rejected_df = _normalize_arrival(
        rejected(screened).select(*metadata_columns, "raw.*")
    )
    buckets, min_delivery, max_delivery = (
        reach or rejected_df.selectExpr(_reach(feed)).first()[0]
    )
    stored_df = table.read_buckets(buckets).filter(
        col("delivery").between(min_delivery, max_delivery)
    )
    table.append(
        null_safe_anti_join(
            first_per_key(rejected_df, table.layout.key, RECEIVED_ON),
            stored_df,
            table.layout.key,
        )
    )


@dataclass(frozen=True)
class Staged:
    """A batch validated once and reused by all downstream writes."""

    feed: Feed
    screened: DataFrame
    rejects: DataFrame
    # The accepted rows, or at least the subset that can insert or update a hospital.
    hospital_rows: DataFrame
    files: DataFrame | None
    rows_accepted: int
    rows_rejected: int
    refused_files: dict[str, str]
    dates: list[date]
    days_received: list[date]
    hospital_buckets: list[int]
    reach: Row
    first_delivery: str | None
    last_delivery: str | None
    digest: int | None

    @classmethod
    def of(
        cls,
        feed: Feed,
        screened: DataFrame,
        summary: dict,
        files_df: DataFrame | None = None,
    ) -> "Staged":
        return cls(
            feed, screened, rejected(screened), accepted(screened), files_df, **summary
        )

    def for_reruns(self) -> "Staged":
        """Return a copy with the small quarantine and hospital subsets materialized separately.

        This saves two full scans on each rerun, but is not worth the cost for a single load.
        """
        rejected_df = materialize(self.rejects) if self.rows_rejected else self.rejects
        if self.feed is not WEEKLY_FEED:
            return replace(self, rejects=rejected_df)
        hospitals_df = self.hospital_rows.select(ARRIVAL, *HOSPITALS.columns)
        deduped_df = materialize(first_per_key(hospitals_df, HOSPITALS.key, ARRIVAL))
        return replace(self, rejects=rejected_df, hospital_rows=deduped_df)

    def counts(self, rows_inserted: int) -> LoadCounts:
        return LoadCounts(
            self.feed.name,
            rows_read=self.rows_accepted + self.rows_rejected,
            rows_rejected=self.rows_rejected,
            rows_skipped=self.rows_accepted - rows_inserted,
            rows_inserted=rows_inserted,
            refused_files=self.refused_files,
        )


def _staging_aggregates(feed: Feed) -> list[Column]:
    """Return the aggregates a load needs over validated rows, aliased to `Staged` field names."""
    is_accepted = "reject_reason IS NULL"
    is_file_reject = f"reject_reason IN {csv_files.FILE_REJECT_REASONS}"
    file_error = "struct(nvl(path, delivery), concat_ws(': ', reject_reason, detail))"
    date_column = feed.facts.date_column
    agg_exprs = (
        f"count_if({is_accepted}) AS rows_accepted",
        f"count_if(NOT {is_file_reject}) AS rows_rejected",
        f"map_from_entries(collect_set(IF({is_file_reject}, {file_error}, NULL))) AS refused_files",
        f"collect_set(IF({is_accepted}, {date_column}, NULL)) AS dates",
        f"collect_set({RECEIVED_ON}) AS days_received",
        f"collect_set(IF({is_accepted}, {HOSPITALS.bucket}, NULL)) AS hospital_buckets",
        f"{_reach(feed)} AS reach",
        "min(delivery) AS first_delivery",
        "max(delivery) AS last_delivery",
        f"bit_xor(xxhash64(delivery, path, place, reject_reason, {HOSPITAL_PK}, {date_column})) AS digest",
    )
    return list(map(expr, agg_exprs))


def _reach(feed: Feed) -> str:
    """Return SQL that computes the quarantine buckets and min/max delivery of the rejected rows."""
    bucket_expr = f"IF(reject_reason IS NULL, NULL, {quarantine_layout(feed).bucket})"
    delivery_expr = "IF(reject_reason IS NULL, NULL, delivery)"
    return f"struct(collect_set({bucket_expr}), min({delivery_expr}), max({delivery_expr}))"


def _write(store: Store, staged: Sequence[Staged], today: date) -> list[LoadCounts]:
    """Write the intents, quarantine and ledger, then the hospitals, facts and counts in that order."""
    spark = store.spark
    accepted_batches = [batch for batch in staged if batch.rows_accepted]
    batches_with_rejects = [
        batch for batch in staged if batch.rows_rejected or batch.refused_files
    ]
    hospitals = store.hospitals.read_buckets(
        n for batch in accepted_batches for n in batch.hospital_buckets
    )
    write_hospitals, attempt, *_ = run_concurrently(
        spark,
        partial(_prepare_hospital_upsert, store, hospitals, accepted_batches),
        partial(_write_file_intents, store, hospitals, staged),
        *(
            partial(quarantine, store, batch.feed, batch.rejects, batch.reach)
            for batch in batches_with_rejects
        ),
        *(
            partial(_append_to_ledger, store, batch)
            for batch in accepted_batches
            if store.has_ledger()
        ),
    )
    write_hospitals()
    insert_counts = run_concurrently(
        spark, *(partial(_append_facts, store, batch) for batch in staged)
    )
    counts = [
        batch.counts(rows_inserted)
        for batch, rows_inserted in zip(staged, insert_counts)
    ]
    run_concurrently(
        spark,
        *([partial(journal.confirm, store, attempt)] if attempt else []),
        *(
            partial(_record_load_history, store, *batch_result, today)
            for batch_result in zip(staged, counts)
        ),
    )
    for feed_counts in counts:
        log.log(
            logging.WARNING if feed_counts.refused_files else logging.INFO,
            "%s",
            feed_counts,
        )
    return counts


def _prepare_hospital_upsert(
    store: Store, stored: DataFrame, staged: Sequence[Staged]
) -> Callable[[], object]:
    """Return a callable that appends new hospitals and rewrites only the buckets with updates."""
    table = store.hospitals
    dfs_by_feed = {batch.feed: batch.hospital_rows for batch in staged}
    weekly_df = dfs_by_feed.get(WEEKLY_FEED)
    quality_df = dfs_by_feed.get(QUALITY_FEED)
    if quality_df is not None:
        changes_df = materialize(
            merging.compute_hospital_changes(stored, quality_df, weekly_df, ARRIVAL)
        )
        updated_buckets_expr = (
            f"collect_set(IF(action = 'updated', {HOSPITALS.bucket}, NULL))"
        )
        change_count, updated_buckets = changes_df.selectExpr(
            "count(*)", updated_buckets_expr
        ).first()
        if change_count:
            unchanged_df = anti_join(
                table.read_buckets(updated_buckets), changes_df, HOSPITALS.key
            )
            return partial(
                table.replace_buckets,
                unchanged_df.union(changes_df.drop("action")),
                updated_buckets,
            )
    elif weekly_df is not None:
        return partial(
            table.append, merging.select_new_rows(weekly_df, stored, HOSPITALS, ARRIVAL)
        )
    return lambda: None


def _write_file_intents(
    store: Store, hospitals: DataFrame, staged: Sequence[Staged]
) -> journal.LoadAttempt | None:
    feed_loads = [
        journal.FeedLoad(
            b.feed, b.files, b.screened, store.table(b.feed.facts).read_dates(b.dates)
        )
        for b in staged
        if b.files is not None
    ]
    if not feed_loads:
        return None
    return journal.write_intents(
        store, journal.build_journal_entries(feed_loads, hospitals)
    )


def _append_to_ledger(store: Store, batch: Staged) -> None:
    """Append new accepted rows to the feed's ledger. Reloaded rows keep their original position.

    The load number is derived from the history table versions, which advance only at the end of a
    load. Both feeds in a load therefore get the same number, even if the load is retried.
    """
    table = store.ledger(batch.feed)
    load_no = sum(store.history(feed).version().number for feed in FEEDS)
    accepted_df = _normalize_arrival(accepted(batch.screened))
    new_rows_df = null_safe_anti_join(
        accepted_df, table.read_dates(batch.days_received), table.layout.key
    )
    table.append(new_rows_df.withColumn("load_no", lit(load_no).cast("long")))


def _normalize_arrival(df: DataFrame) -> DataFrame:
    """Cast `arrival` to the struct stored for CSV rows. Landed rows use a plain id to sort faster."""
    is_row_id = dict(df.dtypes)[ARRIVAL] == "bigint"
    arrival_expr = f"struct(string(NULL), 0, 0, {ARRIVAL})" if is_row_id else ARRIVAL
    return df.withColumn(ARRIVAL, expr(arrival_expr).cast(ARRIVAL_TYPE))


def _append_facts(store: Store, batch: Staged) -> int:
    if not batch.rows_accepted:
        return 0
    table = store.table(batch.feed.facts)
    stored_df = table.read_dates(batch.dates)
    return table.append(
        merging.select_new_rows(
            accepted(batch.screened), stored_df, table.layout, ARRIVAL
        )
    )


def _record_load_history(
    store: Store, batch: Staged, counts: LoadCounts, today: date
) -> None:
    """Append the batch to the feed's load history, unless it is empty or already recorded.

    If a run fails after writing its facts but before this step, the retry counts them as skipped.
    """
    if batch.digest is None:
        return
    table = store.history(batch.feed)
    entry = {
        "load_no": table.version().number,
        "loaded_on": today,
        "first_delivery": batch.first_delivery,
        "last_delivery": batch.last_delivery,
        **{
            name: count
            for name, count in vars(counts).items()
            if name.startswith("rows_")
        },
        "files_refused": len(counts.refused_files),
        "digest": batch.digest,
    }
    entry_df = store.spark.createDataFrame(pa.Table.from_pylist([entry]))
    history_df = table.read_buckets(entry_df.selectExpr(table.layout.bucket).first())
    table.append(anti_join(entry_df, history_df, table.layout.key))
