"""Recovery drills: inject a failure into a load and rerun it to check that the store recovers.

A drill lets a team verify on its own cluster and file system that restarts need no manual cleanup.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NoReturn

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.streaming import StreamingQuery

from carelake.plans.loading import Batch, LoadCounts, load, stage_batch
from carelake.schema import Layout
from carelake.sources.scratch import staging
from carelake.sources.store import Store
from carelake.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stop:
    """Where to inject a failure: before writing a table, or midway, leaving a partial write."""

    table: Layout
    midway: bool = False


class LoadStopped(RuntimeError):
    """A recovery drill deliberately aborted the load."""


def load_with_failures(
    store: Store, batches: Sequence[Batch], today: date, failure_points: Sequence[Stop]
) -> list[LoadCounts]:
    """Run the load once per failure point, aborting at that point, then once to completion.

    Validation does not depend on the store, so all runs share the staged batches. Each run
    determines what remains to be written from the store alone.
    """
    with staging(store.spark):
        staged = [stage_batch(batch, today).for_reruns() for batch in batches]
        for failure_point in failure_points:
            try:
                load(FaultInjectingStore(store, failure_point), staged, today)
            except LoadStopped as exc:
                log.info("%s; starting again", exc)
        return load(store, staged, today)


def stream_with_failures(
    store: Store,
    start_query: Callable[[Store], StreamingQuery],
    failure_points: Sequence[Stop],
) -> None:
    """Run a streaming load once per failure point, aborting there, then until it catches up."""
    for failure_point in failure_points:
        try:
            start_query(FaultInjectingStore(store, failure_point)).awaitTermination()
        except StreamingQueryException as exc:
            # The JVM propagates only the text of an exception raised in a micro-batch.
            if LoadStopped.__name__ not in str(exc):
                raise
            log.info(
                "stopped at the write of %s; starting again", failure_point.table.name
            )
    start_query(store).awaitTermination()


class FaultInjectingStore(Store):
    """A view of a store in which writes to one table always fail."""

    def __init__(self, store: Store, failure_point: Stop):
        self._stop = failure_point
        super().__init__(store.spark, store.root)

    def table(self, layout: Layout) -> Table:
        table = super().table(layout)
        return (
            _FaultInjectingTable(table, self._stop.midway)
            if layout == self._stop.table
            else table
        )


class _FaultInjectingTable(Table):
    def __init__(self, table: Table, midway: bool):
        super().__init__(table.spark, table.path, table.layout)
        self._midway = midway

    def _write(self, df: DataFrame, observation: Observation | None = None) -> NoReturn:
        """Simulate a killed job, leaving files with only some of the rows if `midway` is set."""
        if self._midway:
            super()._write(df.sample(0.5, seed=0))
        timing = "while" if self._midway else "before"
        raise LoadStopped(f"stopped {timing} writing {self.layout.name}")
