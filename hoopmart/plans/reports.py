"""The report views, the two KPIs and the post-load checks.

Reports join on the team names stored in the dimensions: teams that share a name are aggregated
together, and a renamed team no longer matches rows that still have its old name.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from hoopmart.functions.times import TimestampLike, timestamp, to_datetime, within
from hoopmart.operators.joins import Lookup, lookup, size_aware_join
from hoopmart.operators.rows import union_all
from hoopmart.sources.store import Snapshot
from hoopmart.warehouse.facts import build_month_filter
from hoopmart.warehouse.star import StarSchema, StoredStarSchema
from hoopmart.warehouse.tables import FACTS, FOULS, SCORES

RECENT_FOUL_DAYS = 30

_MATCH_COLUMNS = (
    "match_sk",
    "match_id",
    "starts_at",
    "home_team",
    "away_team",
    "venue",
    "tournament",
    "season",
)


def active_teams(star: StarSchema) -> DataFrame:
    """Return the teams that have not been deleted in the source."""
    return star.teams.filter("active").selectExpr(
        "team_sk", "team_id", "team_name", "city", "code", "active"
    )


def players_by_team(star: StarSchema) -> DataFrame:
    """Join players to active teams on team name, returning one row per player and matching team."""
    teams = active_teams(star).selectExpr("team_name AS current_team", "team_id")
    return lookup(star.players, Lookup(teams, ["current_team"], "inner")).selectExpr(
        "player_sk",
        "player_id",
        "first_name",
        "last_name",
        "jersey",
        "court_position",
        "age",
        "height_cm",
        "nationality",
        "current_team",
        "team_id",
    )


def match_history(
    star: StarSchema,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Return the matches from `start` to `end` inclusive with their final scores, newest first.

    When a range is given, the fact scan is pruned to the month partitions of those matches.
    """
    matches = star.matches
    scores = star.subtotals(SCORES)
    if start or end:
        matches = matches.filter(within("starts_at", start, end))
        scores = _filter_to_match_months(scores, matches)
    history = _with_home_away_points(
        matches.selectExpr(*_MATCH_COLUMNS),
        _sum_points_with_team_names(star, scores),
        "left",
    )
    return history.orderBy(desc("starts_at"), desc("match_id"))


def match_roster(star: StarSchema, match_ids: DataFrame | None = None) -> DataFrame:
    """Return the players who scored or fouled in each match, with the credited team's name.

    When `match_ids` is given, only the month partitions of those matches are read.
    """
    facts = union_all(star.facts(fact) for fact in FACTS).filter(
        "player_sk IS NOT NULL"
    )
    if match_ids is not None:
        match_filter = Lookup(match_ids, ["match_id"], "left_semi")
        facts = lookup(
            _filter_to_match_months(facts, lookup(star.matches, match_filter)),
            match_filter,
        )
    appearances = facts.select("match_id", "team_sk", "player_sk").distinct()
    roster = _with_team_names(star, appearances).selectExpr(
        "match_id", "player_sk", "team_name"
    )
    return (
        star.join(roster.distinct(), star.players, "player_sk")
        .selectExpr(
            "match_id", "player_sk", "player_id", "first_name", "last_name", "team_name"
        )
        .orderBy(
            "match_id",
            "team_name",
            asc_nulls_last("last_name"),
            "first_name",
            "player_id",
        )
    )


def top_scorers(star: StarSchema) -> DataFrame:
    """Return each player's total points per season, highest first."""
    scores = star.facts(SCORES).filter("player_sk IS NOT NULL")
    seasons = star.matches.filter("season IS NOT NULL").selectExpr("match_sk", "season")
    # Loads never populate season, so skip the join unless it has been set externally.
    if seasons.isEmpty():
        scores = scores.selectExpr("*", "string(NULL) AS season")
    else:
        scores = star.join(scores, seasons, "match_sk", "left")
    totals = scores.groupBy("season", "player_sk").agg(
        expr("sum(measure) AS total_points")
    )
    player_names = star.players.select(
        "player_sk", "player_id", "first_name", "last_name"
    )
    return (
        size_aware_join(totals, player_names, "player_sk")
        .selectExpr("season", "player_id", "first_name", "last_name", "total_points")
        .orderBy(asc_nulls_last("season"), desc("total_points"), "player_id")
    )


def recent_team_fouls(
    star: StarSchema, today: TimestampLike, days: int = RECENT_FOUL_DAYS
) -> DataFrame:
    """Count foul entries per team name from `days` days before `today` onwards, highest first.

    Earlier months are pruned from the fact scan.
    """
    start_date = to_datetime(today).date() - timedelta(days=days)
    foul_counts = (
        star.subtotals(FOULS)
        .filter(f"event_month >= DATE '{start_date.replace(day=1)}'")
        .filter(f"event_ts >= {timestamp(start_date)}")
        .groupBy("team_sk")
        .agg(expr("sum(entries) AS entries"))
    )
    return (
        size_aware_join(
            foul_counts, star.teams.select("team_sk", "team_name"), "team_sk"
        )
        .groupBy("team_name")
        .agg(expr(f"sum(entries) AS fouls_{days}d"))
        .orderBy(desc(f"fouls_{days}d"), "team_name")
    )


def compute_match_totals(star: StarSchema) -> DataFrame:
    """Post-load check: sum the home and away points of every match that has scores."""
    matches = star.matches.selectExpr("match_sk", "match_id", "home_team", "away_team")
    totals = _with_home_away_points(
        matches, _sum_points_with_team_names(star, star.subtotals(SCORES)), "inner"
    )
    return totals.selectExpr("match_id", "home_points", "away_points").orderBy(
        desc("match_id")
    )


def count_players_per_team(star: StarSchema) -> DataFrame:
    """Post-load check: count player-team pairs per team name, pre-aggregating to avoid fan-out."""
    player_counts = star.players.groupBy(expr("current_team AS team_name")).count()
    team_counts = star.teams.groupBy("team_name").agg(expr("count(*) AS teams"))
    pair_counts = player_counts.join(team_counts, "team_name").selectExpr(
        "team_name", "count * teams AS players"
    )
    return pair_counts.orderBy(desc("players"), "team_name")


def compute_rename_impact(star: StarSchema, new_names: DataFrame) -> DataFrame:
    """Return the matches whose reported score would change if teams were renamed to `new_names`."""
    renames = new_names.selectExpr("team_id", "team_name AS new_name")
    team_names = star.teams.join(renames, "team_id", "left").selectExpr(
        "team_sk",
        "team_name AS name_before",
        "coalesce(new_name, team_name) AS name_after",
    )
    agg_exprs = (
        expr(f"{_side_points_sql(side, f'name_{phase}')} AS {side}_{phase}")
        for phase in ("before", "after")
        for side in ("home", "away")
    )
    return (
        star.join(_sum_team_points(star.subtotals(SCORES)), team_names, "team_sk")
        .join(star.matches, "match_sk")
        .groupBy("match_id")
        .agg(*agg_exprs)
        .filter("home_before <> home_after OR away_before <> away_after")
    )


def key_lookups(star: StarSchema) -> DataFrame:
    """Map natural keys to surrogate keys for all teams (active or not), players and matches."""
    dimensions = {"team": star.teams, "player": star.players, "match": star.matches}
    return union_all(
        df.selectExpr(
            f"'{name}' AS dimension_name",
            f"{name}_id AS natural_key",
            f"{name}_sk AS surrogate_key",
        )
        for name, df in dimensions.items()
    )


def get_report_builders(
    star: StarSchema, today: TimestampLike
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the report service's four reports and two KPIs, keyed by name."""
    return {
        "active_teams": partial(active_teams, star),
        "players_by_team": partial(players_by_team, star),
        "match_history": partial(match_history, star),
        "match_roster": partial(match_roster, star),
        "top_scorers": partial(top_scorers, star),
        "team_fouls_30d": partial(recent_team_fouls, star, today),
    }


def register_views(warehouse: Snapshot, today: TimestampLike) -> None:
    """Register the reports and key lookups as Spark SQL temp views over the warehouse."""
    star = StoredStarSchema(warehouse)
    for name, build in get_report_builders(star, today).items():
        build().createOrReplaceTempView(name)
    key_lookups(star).createOrReplaceTempView("key_lookups")


def _filter_to_match_months(facts: DataFrame, matches: DataFrame) -> DataFrame:
    month_literals = ", ".join(
        f"DATE '{month}'"
        for month in sorted(build_month_filter(matches)["match_month"])
    )
    return facts.filter(
        f"match_month IN ({month_literals})" if month_literals else "false"
    )


def _with_team_names(star: StarSchema, df: DataFrame) -> DataFrame:
    return star.join(df, star.teams.selectExpr("team_sk", "team_name"), "team_sk")


def _sum_team_points(scores: DataFrame) -> DataFrame:
    return scores.groupBy("match_sk", "team_sk").agg(expr("sum(measure) AS points"))


def _sum_points_with_team_names(star: StarSchema, scores: DataFrame) -> DataFrame:
    return _with_team_names(star, _sum_team_points(scores))


def _side_points_sql(side: str, team_name_column: str = "team_name") -> str:
    return f"sum(IF({team_name_column} = {side}_team, points, 0))"


def _with_home_away_points(
    matches: DataFrame, team_points: DataFrame, how: str
) -> DataFrame:
    """Add `home_points` and `away_points`, attributing points to each side by team name."""
    agg_exprs = (
        expr(f"{_side_points_sql(side)} AS {side}_points") for side in ("home", "away")
    )
    return (
        size_aware_join(matches, team_points, "match_sk", how)
        .groupBy(*matches.columns)
        .agg(*agg_exprs)
    )
