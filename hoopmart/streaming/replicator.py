"""CDC replication from the change feed into the star schema."""

import logging
import threading
import time
from collections.abc import Callable, Container, Iterable, Mapping
from datetime import datetime
from functools import partial
from typing import Protocol

from pyspark import InheritableThread
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopmart.functions.times import utc_now
from hoopmart.session import run_concurrently
from hoopmart.sources.catalog import (
    CHANGE_COLUMNS,
    TABLE_NAMES,
    SourceTable,
    resolve_source_tables,
)
from hoopmart.sources.feed import (
    IS_INVALID,
    has_key_sql,
    in_tables_sql,
    case_by_table_sql,
)
from hoopmart.sources.files import create_empty_df
from hoopmart.sources.scratch import scratch_space
from hoopmart.sources.store import Snapshot, Store, Transaction
from hoopmart.streaming.apply import ChangeSet
from hoopmart.streaming.archive import append_new_changes
from hoopmart.streaming.job import PASS_INTERVAL, StreamJob
from hoopmart.streaming.pass_log import (
    PassLog,
    TablePassMetrics,
    ChangeStats,
    compute_change_stats,
)
from hoopmart.warehouse.deletes import IGNORE_DELETES, DeletePolicy
from hoopmart.warehouse.tables import (
    ALL_TABLES,
    CHANGE_LOG,
    DEFERRED_CHANGES,
    DEFERRED_KEYS,
    QUARANTINED_CHANGES,
    ROW_VERSIONS,
)
from hoopmart.warehouse.versions import compute_latest_row_versions

log = logging.getLogger(__name__)


class PostReplicationHook(Protocol):
    """Hook that runs after each replication pass, for example to refresh stale reports."""

    def note(self, transaction: Transaction, changes: DataFrame) -> None:
        """Record the required follow-up work in the same transaction as the changes."""

    def catch_up(self) -> None:
        """Run all recorded work that is still pending."""


class Replicator(StreamJob):
    """Applies changes from the selected tables to the warehouse, dimensions before facts.

    Each pass appends new changes to the change log, applies them per table, and records each
    table's checkpoint and metrics in one atomic commit. If a table fails, the others continue; its
    checkpoint does not advance and its changes are deferred to the next pass. With
    `isolate_errors=False`, the whole pass fails instead.
    """

    def __init__(
        self,
        warehouse: Store,
        tables: Iterable[str] = TABLE_NAMES,
        deletes: DeletePolicy = IGNORE_DELETES,
        *,
        isolate_errors: bool = True,
        clock: Callable[[], datetime] = utc_now,
        follower: PostReplicationHook | None = None,
    ) -> None:
        super().__init__(warehouse)
        self.tables = resolve_source_tables(tables)
        # The name also identifies the streaming checkpoint, which is only valid for these tables.
        self.name = "-".join(["replicator", *(table.name for table in self.tables)])
        self.clock = clock
        self._deletes = deletes
        self._isolate_errors = isolate_errors
        self._follower = follower
        self._one_pass_at_a_time = threading.RLock()
        self._last_pass = time.monotonic()

    def narrow(self, changes: DataFrame) -> DataFrame:
        return changes.filter(in_tables_sql(self.tables))

    def start(
        self, changes: DataFrame, every: str | None = PASS_INTERVAL
    ) -> StreamingQuery:
        """Apply changes deferred by a previous run, then start the streaming query.

        Spark runs no micro-batch unless a file arrives. While the query is active, a heartbeat
        pass runs in each idle interval so the log distinguishes an idle feed from a stopped job.
        """
        self.catch_up()
        query = super().start(changes, every)
        if every:
            interval_sql = f"SELECT double(timestamp_seconds(0) + INTERVAL '{every}')"
            if interval_seconds := self.store.spark.sql(interval_sql).first()[0]:
                heartbeat = partial(self._fill_idle_intervals, query, interval_seconds)
                InheritableThread(
                    heartbeat, session=self.store.spark, daemon=True
                ).start()
        return query

    def catch_up(self) -> list[TablePassMetrics]:
        """Retry the deferred changes of failed tables without waiting for a new batch."""
        return self._apply(None, logs_idle=False)

    def apply(self, batch: DataFrame) -> list[TablePassMetrics]:
        """Run one pass over a batch. A pass with nothing new, such as a replay, is a no-op."""
        return self._apply(batch, logs_idle=False)

    def run_pass(self, batch: DataFrame | None = None) -> list[TablePassMetrics]:
        """Run one pass, with or without a batch, and always log position, lag and backlog."""
        return self._apply(batch, logs_idle=True)

    def commit_pass(
        self, pass_fn: Callable[[Transaction], list[TablePassMetrics]]
    ) -> list[TablePassMetrics]:
        """Run and commit a pass, retrying on write conflicts, then run the post-replication hook."""
        with self._one_pass_at_a_time:
            metrics = self.store.update(pass_fn)
            self._last_pass = time.monotonic()
            if self._follower:
                try:
                    self._follower.catch_up()
                except Exception as error:
                    self.survive(error, "what follows the pass is left to the next")
            return metrics

    def make_pass(self, transaction: Transaction, batch: DataFrame | None) -> PassLog:
        """Apply the batch and any deferred changes, and return the pass log."""
        deferred_tables = self._held_tables(transaction)
        empty_df = create_empty_df(transaction.spark, CHANGE_COLUMNS)
        if batch is None and not deferred_tables:
            return PassLog({}, {}, self.clock(), is_idle=True)
        batch, deferred = self.narrow(empty_df if batch is None else batch), empty_df
        for table in deferred_tables:
            deferred = deferred.union(transaction.read(DEFERRED_CHANGES[table]))
        with scratch_space(transaction.spark) as materialize:
            (new_changes, stats), row_versions = run_concurrently(
                transaction.spark,
                partial(_log_new_changes, transaction, batch, deferred),
                lambda: materialize(
                    compute_latest_row_versions(transaction, batch, deferred)
                ),
            )
            if not stats and not deferred_tables:
                return PassLog({}, {}, self.clock(), is_idle=True)
            transaction.create(*ALL_TABLES)
            changes = new_changes.union(deferred)
            errors, *_ = run_concurrently(
                transaction.spark,
                partial(self._write_tables, transaction, changes, row_versions, stats),
                partial(transaction.upsert, ROW_VERSIONS, row_versions),
                partial(_quarantine_invalid_changes, transaction, new_changes, stats),
                lambda: self._follower and self._follower.note(transaction, changes),
            )
        return PassLog(stats, errors, self.clock())

    def survive(self, error: BaseException, message: str) -> None:
        """Log the error with `message`, or raise it if error isolation is disabled."""
        if not self._isolate_errors:
            raise error
        log.error(message, exc_info=error)

    def _apply(
        self, batch: DataFrame | None, logs_idle: bool
    ) -> list[TablePassMetrics]:
        def apply_and_log(transaction: Transaction) -> list[TablePassMetrics]:
            pass_log = self.make_pass(transaction, batch)
            should_log = logs_idle or not pass_log.is_idle
            return pass_log.record(transaction, self.tables) if should_log else []

        return self.commit_pass(apply_and_log)

    def _fill_idle_intervals(
        self, query: StreamingQuery, interval_seconds: float
    ) -> None:
        while query.isActive:
            time.sleep(max(self._last_pass + interval_seconds - time.monotonic(), 0))
            with self._one_pass_at_a_time:
                if (
                    time.monotonic() >= self._last_pass + interval_seconds
                    and query.isActive
                ):
                    try:
                        self.run_pass()
                    except Exception:
                        log.exception("an idle pass failed and is left to the next")
                        self._last_pass = time.monotonic()

    def _held_tables(self, snapshot: Snapshot) -> list[SourceTable]:
        return [
            table
            for table in self.tables
            if snapshot.partitions(DEFERRED_CHANGES[table])
        ]

    def _write_tables(
        self,
        transaction: Transaction,
        changes: DataFrame,
        row_versions: DataFrame,
        changed_tables: Container[str],
    ) -> dict[SourceTable, BaseException]:
        """Write each affected table, defer the changes of any that fail, and return their errors."""
        deferred_tables = self._held_tables(transaction)
        change_set = ChangeSet(
            changes, row_versions, changed_tables, self.clock(), self._deletes
        )
        affected_tables = [
            table
            for table in self.tables
            if table in deferred_tables or change_set.bears_on(transaction, table)
        ]
        self._deletes.record(transaction, self.tables)
        errors = change_set.apply(transaction, affected_tables)
        for table, error in errors.items():
            self.survive(error, f"holding the changes of {table.name}")
            change_set.hold(transaction, table)
        for table in set(deferred_tables).difference(errors):
            transaction.clear(DEFERRED_CHANGES[table])
            if table in DEFERRED_KEYS:
                transaction.clear(DEFERRED_KEYS[table])
        return errors


def _log_new_changes(
    transaction: Transaction, batch: DataFrame, deferred: DataFrame
) -> tuple[DataFrame, dict[str, ChangeStats]]:
    """Log and return the batch's new changes, with per-table stats for new and deferred changes."""
    new_changes = append_new_changes(transaction, CHANGE_LOG, batch)
    return new_changes, compute_change_stats(new_changes.union(deferred))


def _quarantine_invalid_changes(
    transaction: Transaction, changes: DataFrame, stats: Mapping[str, ChangeStats]
) -> None:
    if not any(table_stats.rows_invalid for table_stats in stats.values()):
        return
    reason_sql = case_by_table_sql(
        lambda table: f"IF({has_key_sql(table)}, 'no_{table.required}', 'no_key')"
    )
    invalid = changes.filter(IS_INVALID).selectExpr("*", f"{reason_sql} AS reason")
    transaction.append(QUARANTINED_CHANGES, invalid)
