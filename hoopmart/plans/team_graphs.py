"""Team graph analytics: connected components by shared name or fixture, and strength ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.operators.graph import propagate_values, connected_components
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.plans.statistics import get_fixtures, team_games
from hoopmart.sources.scratch import materialize
from hoopmart.warehouse.star import StarSchema

OPPONENT_WEIGHT = 0.5
RATING_TOLERANCE = 1e-9


def group_teams_by_shared_name(team_versions: DataFrame) -> DataFrame:
    """Group the teams that have ever shared a name, directly or transitively.

    Reports join on team name, so they can conflate these teams. Each team is linked only to the
    lowest team id that used the same name, rather than to every team that did.
    """
    team_names = materialize(
        team_versions.selectExpr(
            "team_id", "nullif(team_name, '') AS team_name"
        ).distinct()
    )
    min_id_by_name = team_names.groupBy("team_name").agg(expr("min(team_id) AS other"))
    edges = lookup(team_names, Lookup(min_id_by_name, ["team_name"]))
    # Attribute each name to its lowest team id, so it is counted once per group.
    teams = edges.groupBy("team_id").agg(expr("count_if(team_id = other) AS share"))
    return _assign_team_groups(
        teams, edges.selectExpr("team_id AS node", "other"), [], "group_names"
    )


def group_teams_by_competition(star: StarSchema) -> DataFrame:
    """Group the teams connected by matches, played or not, within each calendar year."""
    edges = materialize(
        get_fixtures(star)
        .groupBy(
            expr("year(starts_at) AS season"),
            expr("home_team_id AS node"),
            expr("away_team_id AS other"),
        )
        .count()
    )
    # Attribute each match to its home team, so it is counted once per group.
    teams = (
        edges.selectExpr(
            "season", "explode(map(node, count, other, 0)) AS (team_id, share)"
        )
        .groupBy("season", "team_id")
        .agg(expr("sum(share) AS share"))
    )
    return _assign_team_groups(teams, edges, ["season"], "group_matches")


def compute_strength_ratings(
    played_games: DataFrame, tolerance: float = RATING_TOLERANCE
) -> DataFrame:
    """Rate each team by its smoothed win rate and its opponents' ratings, weighted equally."""
    matchups = materialize(
        team_games(played_games)
        .groupBy(expr("team_id AS node"), expr("opponent_id AS other"))
        .agg(
            expr("count(*) AS weight"),
            expr("sum(sign(points_for - points_against) + 1) / 2 AS wins"),
        )
    )
    team_stats = matchups.groupBy("node").agg(
        expr("sum(weight) AS games"),
        expr("(sum(wins) + 1) / (sum(weight) + 2) AS win_share"),
    )
    base_ratings = team_stats.selectExpr("node", "win_share AS value")
    ratings = propagate_values(base_ratings, matchups, OPPONENT_WEIGHT, tolerance)
    return team_stats.join(ratings, "node").selectExpr(
        "node AS team_id", "games", "win_share", "value AS rating"
    )


def _assign_team_groups(
    teams: DataFrame, edges: DataFrame, partition_keys: Sequence[str], total_column: str
) -> DataFrame:
    """Return each team's `group_id`, group size and group sum of `share` (as `total_column`)."""
    components = connected_components(edges, partition_keys).withColumnRenamed(
        "node", "team_id"
    )
    members = materialize(
        teams.join(components, [*partition_keys, "team_id"], "left").selectExpr(
            *partition_keys, "team_id", "coalesce(root, team_id) AS group_id", "share"
        )
    )
    group_keys = [*partition_keys, "group_id"]
    group_totals = members.groupBy(*group_keys).agg(
        expr("count(*) AS group_teams"), expr(f"sum(share) AS {total_column}")
    )
    return lookup(members, Lookup(group_totals, group_keys)).selectExpr(
        *partition_keys, "team_id", "group_id", "group_teams", total_column
    )
