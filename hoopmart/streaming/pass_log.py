"""Record each table's checkpoint and metrics for a replication pass."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.times import to_datetime
from hoopmart.operators.changes import IS_UPSERT
from hoopmart.session import run_concurrently
from hoopmart.sources.catalog import SourceTable
from hoopmart.sources.feed import IS_INVALID
from hoopmart.sources.store import Transaction
from hoopmart.warehouse.control import (
    MAX_MESSAGE_LENGTH,
    Checkpoints,
    append_log,
    log_positions,
)
from hoopmart.warehouse.tables import FACT_SOURCES, RUN_LOG

log = logging.getLogger(__name__)

_FEED_PROGRESS_KEY = "feed_progress"


@dataclass(frozen=True)
class TablePassMetrics:
    """Metrics for one table in one pass. `rows_applied` counts inserts and updates, valid or not.

    `feed_lsn` is the highest LSN across all tables. `lag_seconds` is the time since the latest
    commit to any table, so it grows while capture is stalled. `pending_facts` is the backlog size.
    """

    table_name: str
    status: str
    from_lsn: bytes | None = None
    to_lsn: bytes | None = None
    rows_read: int = 0
    rows_applied: int = 0
    message: str = "applied"
    feed_lsn: bytes | None = None
    lag_seconds: float | None = None
    pending_facts: int | None = None


@dataclass(frozen=True)
class ChangeStats:
    """Summary statistics for one table's changes in a pass."""

    rows_read: int = 0
    rows_applied: int = 0
    rows_invalid: int = 0
    lowest_lsn: bytes | None = None
    highest_lsn: bytes | None = None
    last_commit: datetime | None = None


def compute_change_stats(changes: DataFrame) -> dict[str, ChangeStats]:
    """Return statistics for each source table in `changes`, which must already be deduplicated."""
    totals = changes.groupBy("table_name").agg(
        expr("count(*)"),
        expr(f"count_if({IS_UPSERT})"),
        expr(f"count_if({IS_INVALID})"),
        expr("min(lsn)"),
        expr("max(lsn)"),
        expr("max(commit_ts)"),
    )
    return {name: ChangeStats(*values) for name, *values in totals.collect()}


@dataclass(frozen=True)
class PassLog:
    """Builds and writes a pass's log entries. `feed_end` is the LSN that a poll read up to."""

    tallies: Mapping[str, ChangeStats]
    errors: Mapping[SourceTable, BaseException]
    finished_at: datetime
    feed_end: bytes | None = None
    is_poll: bool = False
    is_idle: bool = False

    def record(
        self, transaction: Transaction, tables: Sequence[SourceTable]
    ) -> list[TablePassMetrics]:
        """Append a checkpoint row and a metrics row with a shared id for each table."""
        checkpoints = Checkpoints.of_warehouse(transaction)
        feed_lsn, lag_seconds = self._advance(transaction)
        facts = [FACT_SOURCES[table] for table in tables if table in FACT_SOURCES]
        pending_dfs = (transaction.read(fact.pending) for fact in facts)
        counts = run_concurrently(transaction.spark, *(df.count for df in pending_dfs))
        backlog = {
            fact.source: count for fact, count in zip(facts, counts, strict=True)
        }

        results, checkpoint_rows, metric_rows = [], [], []
        for entry_id, table in enumerate(tables, start=checkpoints.next_id):
            result = replace(
                self._outcome(table, checkpoints),
                feed_lsn=feed_lsn,
                lag_seconds=lag_seconds,
                pending_facts=backlog.get(table),
            )
            candidate_lsns = [
                lsn for lsn in (checkpoints.position(table), result.to_lsn) if lsn
            ]
            # Late data never rewinds a stream's checkpoint; a poll checkpoints at the feed's end.
            is_successful_poll = self.is_poll and result.status == "OK"
            results.append(result)
            metric_rows.append(
                {"id": entry_id, "run_at": self.finished_at, **asdict(result)}
            )
            checkpoint_rows.append(
                {
                    "id": entry_id,
                    "process_name": table.name,
                    "last_run_ts": self.finished_at,
                    "last_lsn": (
                        self.feed_end
                        if is_successful_poll
                        else max(candidate_lsns, default=None)
                    ),
                    "processed": result.rows_applied,
                    "note": result.status,
                }
            )
        run_concurrently(
            transaction.spark,
            partial(log_positions, transaction, checkpoint_rows),
            partial(append_log, transaction, RUN_LOG, metric_rows),
        )
        read_counts = {result.table_name: result.rows_read for result in results}
        log.info("read %s, lag in seconds: %s", read_counts, lag_seconds)
        return results

    def _advance(self, transaction: Transaction) -> tuple[bytes | None, float | None]:
        """Update the feed's high-water mark and return the highest LSN and the lag in seconds."""
        high_water_marks = [
            (stats.highest_lsn, stats.last_commit) for stats in self.tallies.values()
        ]
        if previous := transaction.notes.get(_FEED_PROGRESS_KEY):
            high_water_marks.append(
                (bytes.fromhex(previous["lsn"]), to_datetime(previous["commit"]))
            )
        if not high_water_marks:
            return None, None
        lsn, commit_ts = map(max, zip(*high_water_marks, strict=True))
        transaction.notes[_FEED_PROGRESS_KEY] = {
            "lsn": lsn.hex(),
            "commit": commit_ts.isoformat(),
        }
        return lsn, max((self.finished_at - commit_ts).total_seconds(), 0.0)

    def _outcome(
        self, table: SourceTable, checkpoints: Checkpoints
    ) -> TablePassMetrics:
        if table in self.errors:
            return TablePassMetrics(
                table.name,
                "ERROR",
                message=str(self.errors[table])[:MAX_MESSAGE_LENGTH],
            )
        stats = self.tallies.get(table.name, ChangeStats())
        return TablePassMetrics(
            table.name,
            "OK",
            from_lsn=checkpoints.position(table) or stats.lowest_lsn,
            to_lsn=self.feed_end or stats.highest_lsn,
            rows_read=stats.rows_read,
            rows_applied=stats.rows_applied,
        )
