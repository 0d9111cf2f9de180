"""Streaming loaders that ingest deliveries on arrival, replacing manual batch loads."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from carelake.plans.loading import Batch, load
from carelake.schema import Feed
from carelake.sources.filesystem import HadoopFiles
from carelake.sources.scratch import staging
from carelake.sources.store import Store
from carelake.streaming.landing import (
    read_landed_files,
    stream_file_paths,
    decode_file_names,
)
from carelake.streaming.running import StreamRunner, watch


def start_loader(
    store: Store, feed: Feed, landing: str, run: StreamRunner, today: date | None = None
) -> StreamingQuery:
    """Run the batch loader on each micro-batch of landed rows. `today` defaults to the current date.

    Loads are idempotent, so it is safe for a batch to be replayed after a failure or delivered
    twice.
    """

    def load_batch(batch_df: DataFrame) -> None:
        load(store, [Batch.of_landed_rows(feed, batch_df)], today or date.today())

    return run.start(watch(store.spark, landing, feed.landed_schema), load_batch)


def start_file_loader(
    store: Store,
    landing: str,
    run: StreamRunner,
    today: date | None = None,
    encoded_names: bool = False,
) -> StreamingQuery:
    """Load both feeds' CSV files on arrival, with the same results as a manual load.

    The stream contains only paths. Each micro-batch reads its files in splits, ordered by name, and
    records them in the store's journal. Move files into `landing` only once fully written. Spark's
    file source skips empty and hidden files, so the next batch finds and rejects them explicitly.
    If `encoded_names` is set, file names are percent-decoded.
    """
    spark = store.spark

    def load_batch(paths_df: DataFrame) -> None:
        load_date = today or date.today()
        paths = {row.path for row in paths_df.collect()} | _find_skipped_files(
            store, landing
        )
        with staging(spark):
            batches = [
                Batch.of_csv_lines(
                    feed,
                    decode_file_names(text_files) if encoded_names else text_files,
                    load_date,
                )
                for feed, text_files in read_landed_files(
                    spark, landing, sorted(paths)
                ).items()
            ]
            if batches:
                load(store, batches, load_date)

    return run.start(stream_file_paths(spark, landing), load_batch)


def _find_skipped_files(store: Store, landing: str) -> set[str]:
    """Return the paths of empty and hidden files not yet recorded as rejected in the journal."""
    paths = set(HadoopFiles(store.spark).unreadable_in(landing))
    if paths:
        rejected_df = (
            store.journal.read().filter(col("path").isin(paths)).select("path")
        )
        paths -= {row.path for row in rejected_df.collect()}
    return paths
