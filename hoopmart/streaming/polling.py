"""Polling-based replication for change tables that can't be streamed, such as database tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopmart.operators.rows import union_all
from hoopmart.session import run_concurrently
from hoopmart.sources.catalog import CHANGE_COLUMNS, SourceTable
from hoopmart.sources.files import create_empty_df
from hoopmart.sources.scoreboard import ChangeTables
from hoopmart.sources.scratch import new_scratch_path, scratch_space
from hoopmart.sources.store import Transaction
from hoopmart.streaming.job import PASS_INTERVAL
from hoopmart.streaming.pass_log import TablePassMetrics
from hoopmart.streaming.replicator import Replicator
from hoopmart.warehouse.control import Checkpoints


class ExpiredPosition(RuntimeError):
    """A table's checkpoint is older than the oldest change retained by the source."""


@dataclass(frozen=True)
class ChangeFeedPoller:
    """Sends a replicator each table's changes between its checkpoint and the end of the feed.

    Requires a feed that is appended to in LSN order, such as a database's CDC tables. If changes
    can arrive late with an LSN before the checkpoint, use the replicator's stream instead.
    """

    replicator: Replicator
    feed: ChangeTables

    def poll(self) -> list[TablePassMetrics]:
        """Run and log one replication pass, even if there are no changes.

        A table's checkpoint does not advance if its read fails. A table with an expired checkpoint
        is not fetched again until it has been repaired and its checkpoint reset.
        """
        return self.replicator.commit_pass(self._poll)

    def start(self, every: str = PASS_INTERVAL) -> StreamingQuery:
        """Poll continuously. A rate source is the timer, as Spark can't stream from a database."""
        spark = self.replicator.store.spark
        return (
            spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
            )
            .writeStream.foreachBatch(self._on_tick)
            .option("checkpointLocation", new_scratch_path(spark, "ticks"))
            .trigger(processingTime=every)
            .start()
        )

    def _poll(self, transaction: Transaction) -> list[TablePassMetrics]:
        checkpoints = Checkpoints.of_warehouse(transaction)
        tables = self.replicator.tables
        min_lsn, max_lsn = run_concurrently(
            transaction.spark, self.feed.oldest_position, self.feed.newest_position
        )
        expiry_errors = {
            table: ExpiredPosition(
                f"{lsn.hex()} is before the oldest change, {min_lsn.hex()}"
            )
            for table in tables
            if min_lsn and (lsn := checkpoints.position(table)) and lsn < min_lsn
        }
        for table, error in expiry_errors.items():
            self.replicator.survive(
                error, f"{table.name} needs a repair and a new position"
            )
        with scratch_space(transaction.spark) as materialize:

            def fetch(*source_tables: SourceTable) -> DataFrame:
                positions = {
                    table: checkpoints.position(table) for table in source_tables
                }
                return materialize(self.feed.changes_after(positions, max_lsn))

            unexpired = [table for table in tables if table not in expiry_errors]
            batch, read_errors = (
                self._fetch_readable(fetch, unexpired) if unexpired else (None, {})
            )
            pass_log = self.replicator.make_pass(transaction, batch)
        errors = {**pass_log.errors, **read_errors, **expiry_errors}
        pass_log = replace(pass_log, errors=errors, feed_end=max_lsn, is_poll=True)
        return pass_log.record(transaction, tables)

    def _on_tick(self, tick: DataFrame, batch_id: int) -> None:
        try:
            self.poll()
        except Exception as error:
            self.replicator.survive(error, "the pass failed and is left to the next")

    def _fetch_readable(
        self, fetch: Callable[..., DataFrame], tables: Sequence[SourceTable]
    ) -> tuple[DataFrame, dict[SourceTable, BaseException]]:
        """Fetch changes for all tables. On failure, retry per table and collect the errors."""
        try:
            return fetch(*tables), {}
        except Exception as error:
            self.replicator.survive(error, "reading the tables one by one")
        batches = [create_empty_df(self.replicator.store.spark, CHANGE_COLUMNS)]
        errors = {}
        for table in tables:
            try:
                batches.append(fetch(table))
            except Exception as error:
                errors[table] = error
        return union_all(batches), errors
