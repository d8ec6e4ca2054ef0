"""Base class for streaming jobs that apply each micro-batch in a single transaction.

Changes can arrive weeks late and must not be dropped, so jobs cannot use a Spark watermark and the
state store would grow unbounded. Jobs keep their state in tables instead. Every job is idempotent:
its result does not depend on batch boundaries, arrival order, or how often a change or an entire
batch is redelivered.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopmart.session import run_concurrently
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.sources.store import Store
from hoopmart.sources.table import Table
from hoopmart.warehouse.control import POLL_INTERVAL_SECONDS

PASS_INTERVAL = f"{POLL_INTERVAL_SECONDS} seconds"


class StreamJob(ABC):
    """Incrementally updates a store's tables from the change feed."""

    name: str

    def __init__(self, store: Store) -> None:
        self.store = store

    def starting_tables(self, source: Scoreboard) -> Mapping[Table, DataFrame]:
        """Return the initial state from a source snapshot; empty if the job only needs the feed."""
        return {}

    def seed(self, source: Scoreboard) -> None:
        """Bootstrap state from the snapshot preceding the feed, unless state already exists."""
        initial_state = self.starting_tables(source)
        with self.store.transaction() as transaction:
            if not any(map(transaction.is_written, initial_state)):
                writes = (
                    partial(transaction.replace, *item)
                    for item in initial_state.items()
                )
                run_concurrently(transaction.spark, *writes)

    def narrow(self, changes: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. This is pushed down to the file scan."""
        return changes

    @abstractmethod
    def apply(self, batch: DataFrame) -> object:
        """Apply one micro-batch of changes already filtered by `narrow`."""

    def start(
        self, changes: DataFrame, every: str | None = PASS_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the job's checkpoint.

        `every` is the trigger interval. If None, the query processes the available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.narrow(changes)
            .writeStream.foreachBatch(lambda batch, _: self.apply(batch))
            .option("checkpointLocation", f"{self.store.root}/streams/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def drain(self, changes: DataFrame) -> None:
        """Process all currently available changes, blocking until done."""
        self.start(changes, every=None).awaitTermination()
