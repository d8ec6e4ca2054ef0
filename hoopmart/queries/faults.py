"""Fault injection helpers for the recovery drills."""

from pyspark.sql import DataFrame

from hoopmart.sources.pointer import Partitions
from hoopmart.sources.store import Store
from hoopmart.sources.table import Table
from hoopmart.streaming.pass_log import TablePassMetrics
from hoopmart.streaming.replicator import Replicator


class InjectedFault(RuntimeError):
    """Raised to simulate a failure."""


class FaultyStore(Store):
    """A view of a store in which every write to `failing_table` fails with `message`."""

    def __init__(
        self, store: Store, failing_table: Table, message: str = "the disk is full"
    ) -> None:
        super().__init__(store.spark, store.root)
        self._broken = failing_table
        self._message = message

    def write(self, table: Table, rows: DataFrame) -> Partitions:
        if table.name == self._broken.name:
            raise InjectedFault(self._message)
        return super().write(table, rows)


class CrashingReplicator(Replicator):
    """A replicator that fails after committing a batch's tables, before the stream checkpoints."""

    def apply(self, batch: DataFrame) -> list[TablePassMetrics]:
        super().apply(batch)
        raise InjectedFault("stopped before the stream's checkpoint")
