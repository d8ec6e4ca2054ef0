"""Batch load: extract a source window, merge dimensions, upsert facts and log the run."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from hoopmart.functions.times import TimestampLike, to_datetime
from hoopmart.operators.rows import row_counts, union_all
from hoopmart.plans.extract import DEFAULT_LOOKBACK_DAYS, Extract, LoadMode, LoadWindow
from hoopmart.session import in_background, run_concurrently
from hoopmart.sources.catalog import (
    MATCH,
    PERIOD,
    PLAYER,
    TABLE_NAMES,
    TEAM,
    VENUE,
    SourceTable,
    resolve_source_tables,
)
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.sources.scratch import Materializer, scratch_space
from hoopmart.sources.store import Snapshot, Store, Transaction
from hoopmart.warehouse.control import BATCH_PROCESS, Checkpoints, log_positions
from hoopmart.warehouse.deletes import deletes_are_honoured
from hoopmart.warehouse.dimensions import (
    extend_time_dimension,
    merge_dimension,
    merge_venues,
    reject_unscheduled,
)
from hoopmart.warehouse.facts import (
    ChangedKeys,
    Context,
    build_candidate_plays,
    extract_changed_keys,
    store_facts,
)
from hoopmart.warehouse.tables import (
    ALL_TABLES,
    DIM_MATCH,
    DIM_PLAYER,
    DIM_TEAM,
    FACT_SOURCES,
    PERIODS,
    ROW_VERSIONS,
    Fact,
)
from hoopmart.warehouse.versions import flag_superseded_rows, merge_replicated_rows

log = logging.getLogger(__name__)

_PROGRESS_NOTE = "unfinished_load"
_ErrorsByTable = Mapping[SourceTable, BaseException]


@dataclass(frozen=True)
class LoadReport:
    """A load's window, extracted row count per source table and resulting watermark."""

    window: LoadWindow
    rows_taken: Mapping[str, int]
    watermark: datetime | None


def run_load(
    source: Scoreboard,
    warehouse: Store,
    run_at: TimestampLike,
    mode: LoadMode | str = LoadMode.WATERMARK,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    *,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    tables: Iterable[str] = TABLE_NAMES,
) -> LoadReport:
    """Load the source as of `run_at` into the warehouse, creating any missing tables.

    Each table is committed atomically, dimensions before facts, and the watermark is committed
    last. Rerunning a window is idempotent, and an interrupted run resumes after its last committed
    table. The replicator may run concurrently: its changes are never reverted, and a step is
    retried if the replicator modifies that step's partitions.

    The watermark advances to the end of the window only if no rows would be skipped: never after a
    backfill (an explicit `start` or `end`), a load of a subset of `tables`, or a lookback that does
    not reach the previous watermark.
    """
    selected_tables = resolve_source_tables(tables)
    watermark = Checkpoints.of_warehouse(warehouse.snapshot()).watermark
    window = LoadWindow.choose(run_at, mode, watermark, start, end, lookback_days)
    load = _LoadRun(source, warehouse, window, to_datetime(run_at))

    with in_background(warehouse.spark, partial(load.count, selected_tables)) as (
        counts_future,
    ):
        dimensions = [table for table in selected_tables if table not in FACT_SOURCES]
        if window.start:
            dimensions = [
                table for table in dimensions if counts_future.result()[table.name]
            ]
        load.write_dimensions(dimensions)
        load.write_facts([table for table in selected_tables if table in FACT_SOURCES])

    is_whole_source = len(selected_tables) == len(TABLE_NAMES) and not (start or end)
    has_no_gap = window.start is None or bool(watermark and window.start <= watermark)
    should_advance = (
        is_whole_source and has_no_gap and (not watermark or watermark <= window.end)
    )
    report = LoadReport(
        window, counts_future.result(), window.end if should_advance else watermark
    )
    load.finish(report, should_advance)
    log.info("loaded %s", report)
    return report


class _ReplicatedExtract(Extract):
    """An extract for a warehouse where replication may be ahead of the source snapshot.

    Rows replicated after the snapshot are excluded so the load cannot overwrite them with stale
    values. Lookups use their latest versions.
    """

    def __init__(
        self,
        source: Scoreboard,
        window: LoadWindow,
        snapshot: Snapshot,
        extracted_at: datetime,
    ) -> None:
        super().__init__(source, window)
        self._snapshot = snapshot
        self._taken_at = extracted_at

    def all_rows(self, table: SourceTable) -> DataFrame:
        return merge_replicated_rows(
            self._snapshot, table, super().all_rows(table), self._taken_at
        )

    def taken(self, table: SourceTable) -> DataFrame:
        df = flag_superseded_rows(
            self._snapshot, table, super().taken(table), self._taken_at
        )
        flag_columns = (
            ["is_deleted"] if deletes_are_honoured(self._snapshot, table) else []
        )
        return df.filter("NOT is_outdated").select(*table.columns, *flag_columns)


@dataclass(frozen=True)
class _LoadRun:
    """A single load run. Progress is stored in warehouse metadata and committed with the tables."""

    source: Scoreboard
    warehouse: Store
    window: LoadWindow
    run_at: datetime

    def count(self, tables: Sequence[SourceTable]) -> dict[str, int]:
        """Count the rows extracted from each table for the load window."""
        extract = Extract(self.source, self.window)
        return dict(
            row_counts({table.name: extract.taken(table) for table in tables}).collect()
        )

    def write_dimensions(self, tables: Sequence[SourceTable]) -> None:
        """Merge the tables that facts reference, looking up their names in the source."""
        writers = {
            VENUE: self._write_venues,
            TEAM: self._write_teams,
            PLAYER: self._write_players,
            MATCH: self._write_matches,
            PERIOD: self._write_periods,
        }

        def write(
            transaction: Transaction, remaining: Sequence[SourceTable]
        ) -> _ErrorsByTable:
            transaction.create(*ALL_TABLES)
            extract = self._extract(transaction)
            return transaction.attempt_each(
                {t: partial(writers[t], extract) for t in remaining}
            )

        self._step(tables, write)

    def write_facts(self, tables: Sequence[SourceTable]) -> None:
        """Upsert facts, retry pending ones, and re-resolve those affected by dimension changes."""

        def write(
            transaction: Transaction, remaining: Sequence[SourceTable]
        ) -> _ErrorsByTable:
            if not remaining:
                return {}
            extract = self._extract(transaction)
            facts = [FACT_SOURCES[t] for t in remaining]
            with scratch_space(transaction.spark) as materialize:
                plays = _gather_plays(transaction, extract, facts, materialize)
                periods = extract.all_rows(PERIOD)
                matches = extract.all_rows(MATCH)
                context = Context.of_source(
                    transaction, union_all(plays), periods, matches, materialize
                )
                writers = {
                    fact.source: partial(
                        store_facts, fact=fact, plays=df, context=context
                    )
                    for fact, df in zip(facts, plays, strict=True)
                }
                return transaction.attempt_each(writers)

        self._step(tables, write)

    def finish(self, report: LoadReport, advance_watermark: bool) -> None:
        """Clear the run's progress and, if requested, log the new watermark in the same commit."""

        def finalize(transaction: Transaction) -> None:
            transaction.notes[_PROGRESS_NOTE] = {}
            if advance_watermark:
                entry = {
                    "id": Checkpoints.of_warehouse(transaction).next_id,
                    "process_name": BATCH_PROCESS,
                    "last_run_ts": report.watermark,
                    "processed": sum(report.rows_taken.values()),
                    "note": "OK",
                }
                log_positions(transaction, [entry])

        self.warehouse.update(finalize)

    def _step(
        self,
        tables: Sequence[SourceTable],
        write: Callable[[Transaction, Sequence[SourceTable]], _ErrorsByTable],
    ) -> None:
        """Write this run's remaining tables. Successful writes are committed even if one fails."""
        run_key = f"{self.window} as of {self.run_at}"

        def write_remaining(transaction: Transaction) -> _ErrorsByTable:
            completed = transaction.notes.get(_PROGRESS_NOTE, {}).get(run_key, [])
            remaining = [table for table in tables if table.name not in completed]
            errors = write(transaction, remaining)
            written = [table.name for table in remaining if table not in errors]
            transaction.notes[_PROGRESS_NOTE] = {run_key: completed + written}
            return errors

        for error in self.warehouse.update(write_remaining).values():
            raise error

    def _extract(self, snapshot: Snapshot) -> Extract:
        if snapshot.partitions(ROW_VERSIONS):
            return _ReplicatedExtract(self.source, self.window, snapshot, self.run_at)
        return Extract(self.source, self.window)

    def _write_venues(self, extract: Extract, transaction: Transaction) -> None:
        venues = extract.taken(VENUE)
        merge_venues(transaction, seen=venues, latest=venues)

    def _write_teams(self, extract: Extract, transaction: Transaction) -> None:
        merge_dimension(
            transaction, DIM_TEAM, extract.teams(), self.run_at, whole_rows=True
        )

    def _write_players(self, extract: Extract, transaction: Transaction) -> None:
        merge_dimension(
            transaction, DIM_PLAYER, extract.players(), self.run_at, whole_rows=True
        )

    def _write_matches(self, extract: Extract, transaction: Transaction) -> None:
        matches = extract.matches().filter("starts_at IS NOT NULL")
        run_concurrently(
            transaction.spark,
            partial(
                merge_dimension,
                transaction,
                DIM_MATCH,
                matches,
                self.run_at,
                whole_rows=True,
            ),
            partial(extend_time_dimension, transaction, extract.taken(MATCH)),
            partial(reject_unscheduled, transaction, extract.taken(MATCH)),
        )

    def _write_periods(self, extract: Extract, transaction: Transaction) -> None:
        transaction.upsert(PERIODS, extract.taken(PERIOD))


def _gather_plays(
    warehouse: Snapshot, extract: Extract, facts: Sequence[Fact], keep: Materializer
) -> list[DataFrame]:
    """Return each fact type's extracted and pending plays, plus loaded ones affected by changes."""
    if not any(warehouse.is_written(table) for fact in facts for table in fact.tables):
        return [
            build_candidate_plays(fact, extract.taken(fact.source)) for fact in facts
        ]
    keys = extract_changed_keys(
        {table: extract.taken(table) for table in (PLAYER, MATCH, PERIOD)}
    )
    changed_keys = ChangedKeys.of(keep(keys), warehouse)

    def build_candidates(fact: Fact) -> DataFrame:
        to_reprocess = changed_keys.affected(warehouse, fact, keep), warehouse.read(
            fact.pending
        )
        return keep(
            build_candidate_plays(fact, extract.taken(fact.source), *to_reprocess)
        )

    return run_concurrently(
        warehouse.spark, *(partial(build_candidates, fact) for fact in facts)
    )
