"""Data quality checks that validate the source against warehouse and reporting assumptions."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.times import micros_between, truncate_to_month
from hoopmart.operators.changes import INSERT, POSITION
from hoopmart.operators.constraints import (
    ColumnRules,
    find_rule_violations,
    find_violations,
    find_duplicate_keys,
)
from hoopmart.operators.joins import Lookup
from hoopmart.operators.ordered import OrderedGroups
from hoopmart.operators.rows import union_all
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
from hoopmart.sources.feed import changes_of
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.warehouse.plays import assign_teams, read_source_plays
from hoopmart.warehouse.star import SourceStarSchema

# NOT NULL and length constraints of the relational warehouse that the tables are published to.
WAREHOUSE_RULES = {
    VENUE: ColumnRules(["venue_name"], {"venue_name": 120}),
    TEAM: ColumnRules(["team_name"], {"team_name": 120, "city": 120}),
    PLAYER: ColumnRules(
        ["first_name"], {"first_name": 120, "last_name": 120, "nationality": 80}
    ),
    MATCH: ColumnRules(["starts_at"]),
    SCORE: ColumnRules(["match_id", "points"]),
    FOUL: ColumnRules(["match_id", "foul_count"]),
}

DUPLICATE_ENTRY_MAX_GAP = timedelta(seconds=2)


def find_column_violations(
    source: Scoreboard, rules: Mapping[SourceTable, ColumnRules] = WAREHOUSE_RULES
) -> DataFrame:
    """Return one row for each source value that violates one of its table's rules."""
    return union_all(
        find_rule_violations(
            source.read(table),
            [f"'{table.name}' AS table_name", f"{table.key[0]} AS row_id"],
            table_rules,
        )
        for table, table_rules in rules.items()
    )


def find_key_violations(source: Scoreboard, changes: DataFrame) -> DataFrame:
    """Find duplicates in keys that loads and reports assume are unique.

    Checks for periods assigned to multiple teams, duplicate team names, and ids that would be
    duplicated by appending the change feed's inserts to the snapshot.
    """
    checks = {
        "period": find_duplicate_keys(source.read(PERIOD), ["match_id", "period_id"]),
        "team_name": find_duplicate_keys(source.read(TEAM), ["team_name"]),
    }
    for table in (TEAM, PLAYER, MATCH, SCORE, FOUL):
        inserts = changes_of(changes, table).filter(f"op = {INSERT}")
        inserted_keys = (
            inserts.selectExpr(*POSITION, *table.key).distinct().selectExpr(*table.key)
        )
        all_keys = source.read(table).selectExpr(*table.key).union(inserted_keys)
        checks[table.name] = find_duplicate_keys(all_keys, table.key)
    return union_all(
        duplicates.selectExpr(f"'{name}' AS check_name", "*")
        for name, duplicates in checks.items()
    )


def find_orphaned_facts(source: Scoreboard) -> DataFrame:
    """Return one row for each unresolvable match, time, team or player reference in a fact."""
    players = SourceStarSchema(source).players.selectExpr("player_id", "player_sk")
    plays = _with_team_and_match(
        source, read_source_plays(source), Lookup(players, ["player_id"])
    )
    checks = {
        "has_match IS NULL": ["'match'", "match_id"],
        "has_match AND starts_at IS NULL": ["'time'", "match_id"],
        "has_match AND team_sk IS NULL": ["'team'", "team_id"],
        "player_id IS NOT NULL AND player_sk IS NULL": ["'player'", "player_id"],
    }
    return find_violations(
        plays, ["kind", "id"], ["reference_name", "missing_id"], checks
    )


def attribution_by_month(source: Scoreboard) -> DataFrame:
    """Count facts with unreliable team attribution and late-arriving facts, by kind and month."""
    is_other_team = "team_id IS DISTINCT FROM home_team_id AND team_id IS DISTINCT FROM away_team_id"
    return (
        _with_team_and_match(source, read_source_plays(source, "created_at"))
        .filter("starts_at IS NOT NULL")
        .groupBy("kind", expr(f"{truncate_to_month('starts_at')} AS event_month"))
        .agg(
            expr("count(*) AS facts"),
            expr("count_if(period_rows IS NULL) AS home_fallback"),
            expr("count_if(period_rows > 1) AS ambiguous"),
            expr(f"count_if(period_rows > 0 AND {is_other_team}) AS outside_team"),
            expr("count_if(created_at - starts_at > INTERVAL 1 DAY) AS late_1d"),
            expr("count_if(created_at - starts_at > INTERVAL 30 DAYS) AS late_30d"),
        )
    )


def find_duplicate_entries(
    source: Scoreboard, max_gap: timedelta = DUPLICATE_ENTRY_MAX_GAP
) -> DataFrame:
    """Find facts created within `max_gap` of an otherwise identical one, with the previous id."""
    plays = read_source_plays(source, "created_at").filter("match_id IS NOT NULL")
    group_columns = ["kind", "match_id", "player_id", "period_id", "measure"]
    return (
        OrderedGroups.of(plays, group_columns, ["created_at", "id"])
        .with_previous(previous_id="id", previous_at="created_at")
        .rows()
        .selectExpr(
            "kind",
            "id",
            "match_id",
            "previous_id",
            f"{micros_between('previous_at', 'created_at')} AS gap_micros",
        )
        .filter(f"gap_micros <= {max_gap // timedelta(microseconds=1)}")
    )


def _with_team_and_match(
    source: Scoreboard, plays: DataFrame, *extra_lookups: Lookup
) -> DataFrame:
    """Join plays to their team and match, retaining plays that could not be loaded."""
    matches = source.read(MATCH).selectExpr(
        "match_id", "starts_at", "home_team_id", "away_team_id", "true AS has_match"
    )
    teams = source.read(TEAM).selectExpr("team_id", "team_id AS team_sk")
    return assign_teams(plays, source.read(PERIOD), matches, teams, *extra_lookups)
