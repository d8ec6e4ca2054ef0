"""Read interface to the star schema, backed by the stored warehouse or directly by the source."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.times import truncate_to_month
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.rows import union_all
from hoopmart.sources.catalog import MATCH, PERIOD, PLAYER, TEAM, VENUE
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.sources.store import Snapshot
from hoopmart.warehouse.dimensions import (
    add_missing_attributes,
    conform_matches,
    conform_players,
    conform_teams,
)
from hoopmart.warehouse.facts import get_current_facts
from hoopmart.warehouse.plays import PERIOD_KEY, conform_plays, assign_teams
from hoopmart.warehouse.tables import (
    DIM_MATCH,
    DIM_PLAYER,
    DIM_TEAM,
    FACTS,
    SCORES,
    Dimension,
    Fact,
)

_TIME_COLUMNS = ("event_ts", "match_month", "event_month")
_CONTEXT_COLUMNS = (
    "match_sk",
    "match_id",
    "team_sk",
    "team_id",
    "period_no",
    *_TIME_COLUMNS,
)
_IS_LOADABLE = "measure IS NOT NULL AND match_sk IS NOT NULL AND team_sk IS NOT NULL"


class StarSchema(ABC):
    """The team, player and match dimensions, and the loaded facts."""

    teams: DataFrame
    players: DataFrame
    matches: DataFrame

    @abstractmethod
    def facts(self, fact: Fact) -> DataFrame:
        """Return each loaded fact's `kind`, `id`, match, team, time, `player_sk` and `measure`."""

    @abstractmethod
    def subtotals(self, fact: Fact) -> DataFrame:
        """Return facts without players, possibly pre-aggregated; `entries` is the fact count."""

    @abstractmethod
    def credited_points(self) -> DataFrame:
        """Return points (`measure`) by `match_id` and `team_id`, including those pending a team."""

    def join(
        self, df: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join fact-derived rows to a dimension, salting the keys that are skewed in the facts."""
        fact_keys = union_all(self._keys(fact, key) for fact in FACTS)
        return lookup(df, Lookup(dimension, [key], how), keys_like=fact_keys)

    @abstractmethod
    def _keys(self, fact: Fact, key: str) -> DataFrame:
        """Return a cheap-to-scan surrogate key column with the same distribution as the facts."""


class StoredStarSchema(StarSchema):
    """A star schema backed by a warehouse snapshot."""

    def __init__(self, snapshot: Snapshot) -> None:
        self._snapshot = snapshot
        self.teams = snapshot.read(DIM_TEAM)
        self.players = snapshot.read(DIM_PLAYER)
        self.matches = snapshot.read(DIM_MATCH)

    def facts(self, fact: Fact) -> DataFrame:
        return self._snapshot.read(fact.loaded).selectExpr(
            f"'{fact.kind}' AS kind",
            "id",
            *_CONTEXT_COLUMNS,
            "player_sk",
            f"{fact.measure} AS measure",
        )

    def subtotals(self, fact: Fact) -> DataFrame:
        return self.facts(fact).selectExpr(
            *_CONTEXT_COLUMNS, "measure", "1L AS entries"
        )

    def credited_points(self) -> DataFrame:
        scores = get_current_facts(self._snapshot, SCORES).filter("points IS NOT NULL")
        return scores.selectExpr("match_id", "team_id", "points AS measure")

    def _keys(self, fact: Fact, key: str) -> DataFrame:
        return self._snapshot.read(fact.loaded).select(key)


class SourceStarSchema(StarSchema):
    """The star schema that a full load would build, as views over the source. Nothing is written.

    Intended for analyses that do not expose surrogate keys. Natural keys are used as placeholders,
    so a fact's `player_sk` may reference a player missing from `players`. Reports and checks use
    `StoredStarSchema`.
    """

    def __init__(self, source: Scoreboard) -> None:
        self._source = source

    @cached_property
    def teams(self) -> DataFrame:
        return _add_placeholder_surrogate_key(
            DIM_TEAM, conform_teams(self._source.read(TEAM), self._source.read(VENUE))
        )

    @cached_property
    def players(self) -> DataFrame:
        players = self._source.read(PLAYER)
        teams = self._source.read(TEAM)
        return _add_placeholder_surrogate_key(
            DIM_PLAYER, conform_players(players, teams, require_team=True)
        )

    @cached_property
    def matches(self) -> DataFrame:
        teams = self._source.read(TEAM)
        venues = self._source.read(VENUE)
        return _add_placeholder_surrogate_key(
            DIM_MATCH, conform_matches(self._scheduled(), teams, venues)
        )

    def facts(self, fact: Fact) -> DataFrame:
        plays = self.loadable(conform_plays(self._source.read(fact.source), fact))
        return plays.selectExpr(
            "kind", "id", *_CONTEXT_COLUMNS, "player_id AS player_sk", "measure"
        )

    def subtotals(self, fact: Fact) -> DataFrame:
        period_totals = self._period_sums(fact).filter(_IS_LOADABLE)
        return period_totals.selectExpr(*_CONTEXT_COLUMNS, "measure", "entries")

    def credited_points(self) -> DataFrame:
        return self._period_sums(SCORES).selectExpr("match_id", "team_id", "measure")

    def loadable(self, plays: DataFrame) -> DataFrame:
        """Return the plays that a load would accept, with their assigned, home and away teams."""
        return self._credit(plays).filter(_IS_LOADABLE)

    def _keys(self, fact: Fact, key: str) -> DataFrame:
        df = self._source.read(PERIOD if key == "team_sk" else fact.source)
        return df.selectExpr(f"{key.removesuffix('_sk')}_id AS {key}")

    def _period_sums(self, fact: Fact) -> DataFrame:
        """Pre-aggregate plays by period before joining them to any other table."""
        plays = self._source.read(fact.source).filter(f"{fact.measure} IS NOT NULL")
        period_totals = plays.groupBy(*PERIOD_KEY).agg(
            expr(f"sum({fact.measure}) AS measure"), expr("count(*) AS entries")
        )
        return self._credit(period_totals, keys_like=self._source.read(PERIOD))

    def _credit(
        self, plays: DataFrame, keys_like: DataFrame | None = None
    ) -> DataFrame:
        matches = self._scheduled().selectExpr(
            "match_id",
            "match_id AS match_sk",
            "home_team_id",
            "away_team_id",
            "starts_at AS event_ts",
            f"{truncate_to_month('starts_at')} AS match_month",
            f"{truncate_to_month('starts_at')} AS event_month",
        )
        teams = self._source.read(TEAM).selectExpr("team_id", "team_id AS team_sk")
        return assign_teams(
            plays, self._source.read(PERIOD), matches, teams, keys_like=keys_like
        )

    def _scheduled(self) -> DataFrame:
        return self._source.read(MATCH).filter("starts_at IS NOT NULL")


def _add_placeholder_surrogate_key(dimension: Dimension, df: DataFrame) -> DataFrame:
    complete_df = add_missing_attributes(dimension, df)
    return complete_df.selectExpr(
        f"{dimension.key[0]} AS {dimension.surrogate_key}", "*"
    )
