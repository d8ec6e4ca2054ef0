"""Load windows and source extraction for batch loads."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame

from hoopmart.functions.times import TimestampLike, to_datetime, within
from hoopmart.operators.rows import union_all
from hoopmart.sources.catalog import (
    AUDIT_COLUMNS,
    MATCH,
    PERIOD,
    PLAYER,
    SOURCE_TABLES,
    TEAM,
    VENUE,
    SourceTable,
)
from hoopmart.sources.feed import key_text
from hoopmart.sources.scoreboard import Scoreboard, TimeSpan
from hoopmart.warehouse.dimensions import (
    conform_matches,
    conform_players,
    conform_teams,
)
from hoopmart.warehouse.plays import assign_teams
from hoopmart.warehouse.tables import FACTS, Fact

DEFAULT_LOOKBACK_DAYS = 30


class LoadMode(StrEnum):
    """How the load window is determined when no explicit start is given."""

    WATERMARK = "watermark"
    """Incremental load from the saved watermark, or a full load if there is none."""

    LOOKBACK = "lookback"
    """Load a fixed number of days before the run, ignoring the watermark."""

    SEED = "seed"
    """Initial load of rows created before the run time, as the baseline for later loads."""


@dataclass(frozen=True)
class LoadWindow:
    """The inclusive time range in which a row must have been created or updated to be extracted.

    Matches that start in the range are also extracted. Without a start, all rows are extracted,
    or, for a seed load, all rows created before the end.
    """

    start: datetime | None
    end: datetime
    is_seed: bool = False

    @classmethod
    def choose(
        cls,
        run_at: TimestampLike,
        mode: LoadMode | str = LoadMode.WATERMARK,
        watermark: datetime | None = None,
        start: TimestampLike | None = None,
        end: TimestampLike | None = None,
        lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    ) -> "LoadWindow":
        """Return the load window for a run. An explicit `start` or `end` overrides the mode's."""
        mode, run_at = LoadMode(mode), to_datetime(run_at)
        end = to_datetime(end or run_at)
        if start:
            if to_datetime(start) > end:
                raise ValueError(
                    f"the window starts at {start}, after its end at {end}"
                )
            return cls(to_datetime(start), end)
        if mode is LoadMode.LOOKBACK:
            return cls(run_at - timedelta(days=lookback_days), end)
        return (
            cls(None, end, is_seed=True)
            if mode is LoadMode.SEED
            else cls(watermark, end)
        )

    def span(self, table: SourceTable) -> TimeSpan | None:
        """Return the time range filter for `table`, or None for a full load."""
        if self.is_seed:
            return TimeSpan(("created_at",), None, self.end - datetime.resolution)
        if self.start is None:
            return None
        columns = (
            (*AUDIT_COLUMNS, "starts_at") if table is MATCH else tuple(AUDIT_COLUMNS)
        )
        return TimeSpan(columns, self.start, self.end)


def audit_scan(source: Scoreboard, window: LoadWindow) -> DataFrame:
    """Return the key of each source row in the window, with the first `reason` it qualifies."""

    def scan_table(table: SourceTable) -> DataFrame:
        reason = "'first_run'"
        if span := window.span(table):
            when_clauses = (
                f"WHEN {within(column, span.start, span.end)} THEN '{column.removesuffix('_at')}'"
                for column in span.columns
            )
            reason = f"CASE {' '.join(when_clauses)} END"
        return source.read(table, span).selectExpr(
            f"'{table.name}' AS table_name",
            f"{key_text(table)} AS row_key",
            "created_at",
            "updated_at",
            f"{reason} AS reason",
        )

    return union_all(map(scan_table, SOURCE_TABLES))


class Extract:
    """Source rows in a load window, enriched by lookups against the unfiltered source tables."""

    def __init__(self, source: Scoreboard, window: LoadWindow) -> None:
        self._source = source
        self._window = window

    def all_rows(self, table: SourceTable) -> DataFrame:
        """Read the full table, for name and period lookups."""
        return self._source.read(table)

    def taken(self, table: SourceTable) -> DataFrame:
        """Read the table's rows in the load window, including any the warehouse can't store."""
        return self._source.read(table, self._window.span(table))

    def teams(self) -> DataFrame:
        """Extract teams, using the venue name as the city."""
        return conform_teams(self.taken(TEAM), self.all_rows(VENUE))

    def players(self) -> DataFrame:
        """Extract players of known teams, with the team name."""
        return conform_players(
            self.taken(PLAYER), self.all_rows(TEAM), require_team=True
        )

    def matches(self) -> DataFrame:
        """Extract matches, with their team and venue names."""
        return conform_matches(
            self.taken(MATCH), self.all_rows(TEAM), self.all_rows(VENUE)
        )

    def plays(self, fact: Fact) -> DataFrame:
        """Extract scores or fouls of known matches, with their team, period number and time."""
        matches_df = self.all_rows(MATCH).selectExpr(
            "match_id", "home_team_id", "starts_at AS event_ts", "true AS has_match"
        )
        teams_df = self.all_rows(TEAM).selectExpr("team_id", "team_id AS team_sk")
        plays_df = assign_teams(
            self.taken(fact.source), self.all_rows(PERIOD), matches_df, teams_df
        )
        return plays_df.filter("has_match").selectExpr(
            "id",
            "match_id",
            "team_id",
            "player_id",
            "period_no",
            fact.measure,
            "event_ts",
        )

    def with_lookups(self) -> dict[str, DataFrame]:
        """Return the five enriched extracts, keyed by table name."""
        dimensions = {
            "team": self.teams(),
            "player": self.players(),
            "match": self.matches(),
        }
        return {**dimensions, **{fact.kind: self.plays(fact) for fact in FACTS}}
