"""Helpers for streaming from a landing directory and replaying stored tables through one."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carelake.concurrency import run_concurrently
from carelake.sources.filesystem import HadoopFiles

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_stream_start_lock = Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Checkpoint, trigger and state store settings for running a streaming query."""

    progress_folder: str
    # Trigger interval, e.g. "10 minutes". If unset, the query processes available data and stops.
    interval: str | None = None
    # Defaults to the session's shuffle partition count. Each partition writes files for every batch,
    # and the count cannot change after the first run, so about one per core is usually better.
    state_partitions: int | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch. It must be idempotent, as failures replay batches."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(lambda batch_df, _: process_batch(batch_df))
            .option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so the override can be reverted right after.
        conf = stream_df.sparkSession.conf
        with _stream_start_lock:
            original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
            conf.set(
                _SHUFFLE_PARTITIONS_KEY, self.state_partitions or original_partitions
            )
            try:
                return writer.start()
            finally:
                conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def watch(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    """Stream new Parquet files under `landing`. Move deliveries in only once fully written."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )


def replay_deliveries(
    spark: SparkSession,
    deliveries: Mapping[str, Sequence[DataFrame]],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Move one delivery into each landing directory per round, then run the query to completion.

    Every round after the first therefore restarts the query from its checkpoint.
    """
    rounds = [
        list(zip(deliveries, round_dfs))
        for round_dfs in zip(*deliveries.values(), strict=True)
    ]
    write_tasks = (
        partial(df.write.parquet, f"{landing}-pending/{round_index}")
        for round_index, round_deliveries in enumerate(rounds)
        for landing, df in round_deliveries
    )
    run_concurrently(spark, *write_tasks)
    fs = HadoopFiles(spark)
    for round_index in range(len(rounds)):
        for landing in deliveries:
            fs.move(
                f"{landing}-pending/{round_index}", f"{landing}/delivery-{round_index}"
            )
        start_query().awaitTermination()
