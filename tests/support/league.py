"""A synthetic league dataset small enough to verify by hand.

Scores 1 and 2 differ only by id. Score 4 has no player, score 5 has no period row, score 6 has a
player from an unknown team, and score 7 references a missing match. Foul 3 has no period row, so
it is attributed to the home team even though its player is on the away team.
"""

import shutil
import uuid
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from hoopmart.plans import reports
from hoopmart.plans.load import run_load
from hoopmart.sources.catalog import (
    FOUL,
    MATCH,
    PERIOD,
    PLAYER,
    SCORE,
    TEAM,
    VENUE,
    SourceTable,
)
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.store import Store
from hoopmart.sources.table import Table
from hoopmart.streaming.pass_log import TablePassMetrics
from hoopmart.streaming.replicator import Replicator
from hoopmart.warehouse.star import StoredStarSchema
from hoopmart.warehouse.tables import DIMENSION_TABLES, FOULS, PERIODS, SCORES
from tests.support.compare import sorted_values, values
from tests.support.tables import Record, make_change_batch, write_export

CREATED_AT = datetime(2025, 9, 1)
LOADED_AT = datetime(2025, 11, 1)
REPLICATED_AT = datetime(2025, 11, 2)

ROWS = {
    VENUE: [(1, "North Hall"), (2, "South Dome")],
    TEAM: [
        (10, "Owls", 1, "Alba"),
        (20, "Foxes", 2, "Brea"),
        (30, "Bears", None, None),
    ],
    PLAYER: [
        (100, "Ana", "Ruiz", 0, 24, Decimal("180.60"), "GT", 10),
        (101, "Bo", None, 7, None, None, None, 10),
        (200, "Cy", "Diaz", 9, 30, Decimal("201.00"), "MX", 20),
        (900, "Di", "Lee", 4, 22, Decimal("190.00"), "US", 99),
    ],
    MATCH: [
        (1, datetime(2025, 10, 1, 18), 10, 20, 1),
        (2, datetime(2025, 10, 31, 20, 30, 59, 600_000), 20, 10, 2),
        (3, datetime(2025, 9, 30, 12), 30, 10, None),
    ],
    PERIOD: [(1, 1, 1, 10), (1, 2, 1, 20), (2, 1, 1, 20), (2, 2, 1, 10)],
    SCORE: [
        (1, 1, 100, 1, 2),
        (2, 1, 100, 1, 2),
        (3, 1, 200, 2, 3),
        (4, 1, None, 2, 1),
        (5, 2, 200, 9, 2),
        (6, 2, 900, 2, 3),
        (7, 99, 100, 1, 2),
    ],
    FOUL: [(1, 1, 101, 1, 2), (2, 2, 200, 1, 1), (3, 3, 100, 1, 1), (4, 1, 100, 1, 3)],
}


def source_rows(table: SourceTable) -> list[Record]:
    """Return the league's records for a source table, including audit columns."""
    return [_make_record(table, row, CREATED_AT) for row in ROWS[table]]


def _make_record(table: SourceTable, row: tuple, updated_at: datetime) -> Record:
    return dict(zip(table.columns, (*row, CREATED_AT, updated_at), strict=True))


@dataclass(frozen=True)
class League:
    """Test harness that keeps the league's source export and warehouse under one directory."""

    spark: SparkSession
    folder: Path

    @classmethod
    def load(cls, spark: SparkSession, folder: Path) -> "League":
        league = cls(spark, folder)
        write_export(
            folder / "source", **{f"src_{t.name}": source_rows(t) for t in ROWS}
        )
        run_load(league.source, league.warehouse, LOADED_AT)
        return league

    def copy(self, folder: Path) -> "League":
        shutil.copytree(self.folder, folder)
        return League(self.spark, folder)

    @property
    def source(self) -> ScoreboardFolder:
        return ScoreboardFolder(self.spark, str(self.folder / "source"))

    @property
    def warehouse(self) -> Store:
        return Store(self.spark, str(self.folder / "warehouse"))

    @property
    def star(self) -> StoredStarSchema:
        return StoredStarSchema(self.warehouse.snapshot())

    def edited_source(
        self,
        updated_at: datetime,
        without: dict[str, list[int]] | None = None,
        **upserts: list[tuple],
    ) -> ScoreboardFolder:
        """Return a new source export with `upserts` applied and the ids in `without` deleted."""
        tables = {}
        for table in ROWS:
            upsert_rows = (
                _make_record(table, row, updated_at)
                for row in upserts.get(table.name, [])
            )
            rows_by_key = {
                tuple(map(row.get, table.key)): row
                for row in (*source_rows(table), *upsert_rows)
            }
            deleted_ids = (without or {}).get(table.name, [])
            tables[f"src_{table.name}"] = [
                row for key, row in rows_by_key.items() if key[0] not in deleted_ids
            ]
        return ScoreboardFolder(
            self.spark, write_export(self.folder / uuid.uuid4().hex, **tables)
        )

    def replicator(self, warehouse: Store | None = None, **options: Any) -> Replicator:
        options = {"isolate_errors": False, "clock": lambda: REPLICATED_AT, **options}
        return Replicator(warehouse or self.warehouse, **options)

    def replicate(self, *changes: Record, **options: Any) -> list[TablePassMetrics]:
        """Apply the CDC records as a single batch."""
        return self.replicator(**options).apply(make_change_batch(self.spark, *changes))

    def row(self, table: Table, key: int) -> dict | None:
        """Return the unique warehouse row whose first key column equals `key`, or None."""
        rows = self.warehouse.read(table).filter(f"{table.key[0]} = {key}").collect()
        assert len(rows) <= 1
        return rows[0].asDict() if rows else None

    def contents(self) -> dict[str, list[tuple]]:
        """Return all rows of the dimension, period and fact tables, keyed by table name."""
        snapshot, tables = self.warehouse.snapshot(), (*DIMENSION_TABLES, PERIODS)
        tables += (*SCORES.tables, *FOULS.tables)
        return {table.name: sorted_values(snapshot.read(table)) for table in tables}

    def results(self) -> dict[int, tuple[int, int]]:
        """Return each match's home and away points from the match history report."""
        history = values(
            reports.match_history(self.star), "match_id", "home_points", "away_points"
        )
        return {match_id: (home, away) for match_id, home, away in history}
