"""Keep the materialized reports and the report cache listing in sync with the warehouse."""

import hashlib
import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from hoopmart.functions.times import TimestampLike, to_datetime
from hoopmart.operators.changes import IS_WRITE
from hoopmart.plans import cache, reports
from hoopmart.plans.load import LoadReport, run_load
from hoopmart.session import run_concurrently
from hoopmart.sources.catalog import CACHE_COLUMNS, FOUL, SCORE
from hoopmart.sources.feed import in_tables_sql
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.sources.store import Snapshot, Store, Transaction
from hoopmart.sources.table import Table
from hoopmart.warehouse.star import StoredStarSchema
from hoopmart.warehouse.tables import DIM_MATCH, DIM_PLAYER, DIM_TEAM, FOULS, SCORES

CACHE_LISTING = Table(cache.CACHE_LISTING, CACHE_COLUMNS)

REPORT_INPUTS = {
    "active_teams": (DIM_TEAM,),
    "players_by_team": (DIM_TEAM, DIM_PLAYER),
    "match_history": (DIM_TEAM, DIM_MATCH, SCORES.loaded),
    "match_roster": (DIM_TEAM, DIM_PLAYER, SCORES.loaded, FOULS.loaded),
    "top_scorers": (DIM_PLAYER, DIM_MATCH, SCORES.loaded),
    "team_fouls_30d": (DIM_TEAM, FOULS.loaded),
}
_DATE_DEPENDENT_REPORTS = ("team_fouls_30d",)
_MATCHES_TO_REFRESH = Table("matches_to_refresh", {"match_id": "bigint"}, ["match_id"])


@dataclass(frozen=True)
class ReportTables:
    """Reports over `warehouse`, materialized as tables in `store` alongside the cache listing.

    Cache keys are invalidated only after the new reports are committed, so the cache is never
    repopulated with stale data. As a replicator's `follower`, this refreshes the matches whose
    scores or fouls changed in each pass.
    """

    warehouse: Store
    store: Store

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a report."""
        snapshot = self.store.snapshot()
        return snapshot.read(snapshot.tables[name])

    def adopt_cache_listing(self, listing: DataFrame) -> None:
        """Save the listing of keys currently in the cache."""
        self.store.save(CACHE_LISTING.name, listing)

    def refresh(
        self, today: TimestampLike, names: Iterable[str] = REPORT_INPUTS
    ) -> list[str]:
        """Rebuild the reports whose input tables or date have changed, and return their names.

        The reports are built from a single warehouse snapshot and replaced atomically.
        """
        snapshot = self.warehouse.snapshot()
        builders = reports.get_report_builders(StoredStarSchema(snapshot), today)

        def rebuild_report(transaction: Transaction, name: str) -> None:
            df = builders[name]()
            transaction.replace(_define_report_table(name, df), df)
            transaction.notes[name] = _compute_input_fingerprint(snapshot, name, today)

        with self.store.transaction() as transaction:
            stale_names = [
                name
                for name in names
                if transaction.notes.get(name)
                != _compute_input_fingerprint(snapshot, name, today)
            ]
            run_concurrently(
                snapshot.spark,
                *(partial(rebuild_report, transaction, name) for name in stale_names),
            )
        return stale_names

    def register_views(self) -> Mapping[str, DataFrame]:
        """Register the published reports as Spark SQL views and return them, keyed by name."""
        snapshot = self.store.snapshot()
        return snapshot.register_views(
            [name for name in REPORT_INPUTS if name in snapshot.tables]
        )

    def load(
        self, source: Scoreboard, run_at: TimestampLike, **options: Any
    ) -> LoadReport:
        """Run a batch load, refresh the affected reports, and invalidate all cached reports.

        `options` are passed to `run_load`, except for `today`, which defaults to `run_at`. If the
        load fails, the remaining steps are skipped. The next call completes any interrupted work.
        """
        today = options.pop("today", run_at)
        load_report = run_load(source, self.warehouse, run_at, **options)
        self.refresh(today)
        cache.invalidate_prefix(self.store, self.store.read(CACHE_LISTING))
        return load_report

    def note(self, transaction: Transaction, changes: DataFrame) -> None:
        """Add matches whose scores or fouls changed in a pass to the warehouse's refresh queue."""
        changed_plays = changes.filter(
            f"{in_tables_sql([SCORE, FOUL])} AND {IS_WRITE} AND match_id IS NOT NULL"
        )
        if not changed_plays.isEmpty():
            transaction.append(
                _MATCHES_TO_REFRESH, changed_plays.select("match_id").distinct()
            )

    def catch_up(self) -> None:
        """Republish the history and queued matches' rosters, then invalidate their cache keys."""
        self.warehouse.update(self._refresh_closed)

    def _refresh_closed(self, warehouse: Transaction) -> None:
        if not warehouse.is_written(_MATCHES_TO_REFRESH):
            return
        match_ids = warehouse.read(_MATCHES_TO_REFRESH)
        star = StoredStarSchema(self.warehouse.snapshot(warehouse.version))
        is_published = "match_roster" in self.store.snapshot().tables
        history = reports.match_history(star)
        rosters = reports.match_roster(star, match_ids if is_published else None)
        roster_table = _define_report_table("match_roster", rosters)
        with self.store.transaction() as transaction:
            run_concurrently(
                warehouse.spark,
                partial(
                    transaction.replace,
                    _define_report_table("match_history", history),
                    history,
                ),
                partial(transaction.replace_keys, roster_table, match_ids, rosters),
            )
        cache.invalidate_matches(self.store, self.store.read(CACHE_LISTING), match_ids)
        warehouse.clear(_MATCHES_TO_REFRESH)


def _define_report_table(name: str, df: DataFrame) -> Table:
    """Define a report's table. Rosters are replaced per match, and other reports in full."""
    if name == "match_roster":
        return Table.like(name, df, ["match_id"], range_by="match_id")
    return Table.like(name, df)


def _compute_input_fingerprint(
    warehouse: Snapshot, name: str, today: TimestampLike
) -> str:
    """Hash a report's input partition metadata, plus the date if the report depends on it."""
    input_partitions = [warehouse.partitions(table) for table in REPORT_INPUTS[name]]
    report_date = (
        to_datetime(today).date().isoformat()
        if name in _DATE_DEPENDENT_REPORTS
        else None
    )
    return hashlib.sha256(
        json.dumps([input_partitions, report_date], sort_keys=True).encode()
    ).hexdigest()
