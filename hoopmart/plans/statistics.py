"""Basketball statistics on the star schema: box scores, line scores, standings and time series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.ordered import OrderedGroups
from hoopmart.operators.rows import union_all
from hoopmart.plans.reports import RECENT_FOUL_DAYS
from hoopmart.sources.catalog import SCORE
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.sources.scratch import materialize
from hoopmart.warehouse.plays import conform_plays
from hoopmart.warehouse.star import SourceStarSchema, StarSchema
from hoopmart.warehouse.tables import FOULS, SCORES

QUARTERS = 4

_TEAM_ID_COLUMNS = ("home_team_id", "away_team_id")


def compute_box_scores(star: StarSchema) -> DataFrame:
    """Aggregate points, one-, two- and three-point baskets, and fouls per match and player."""
    scores = star.facts(SCORES).selectExpr("match_id", "player_sk", "measure AS points")
    fouls = star.facts(FOULS).selectExpr("match_id", "player_sk", "measure AS fouls")
    player_stats = (
        union_all([scores, fouls])
        .filter("player_sk IS NOT NULL")
        .groupBy("match_id", "player_sk")
        .agg(
            expr("coalesce(sum(points), 0) AS points"),
            expr("count_if(points = 1) AS free_throws"),
            expr("count_if(points = 2) AS two_pointers"),
            expr("count_if(points = 3) AS three_pointers"),
            expr("coalesce(sum(fouls), 0) AS fouls"),
        )
    )
    players = star.players.selectExpr("player_sk", "player_id")
    return star.join(player_stats, players, "player_sk").selectExpr(
        "match_id", "player_id", "* EXCEPT (match_id, player_id, player_sk)"
    )


def compute_line_scores(star: StarSchema) -> DataFrame:
    """Sum points per match and team for each quarter, overtime and unknown periods."""
    period_conditions = {
        **{
            f"q{quarter}": f"period_no = {quarter}"
            for quarter in range(1, QUARTERS + 1)
        },
        "overtime": f"period_no > {QUARTERS}",
        "unassigned": "period_no IS NULL OR period_no < 1",
        "total_points": "true",
    }
    agg_exprs = (
        expr(f"sum(IF({condition}, measure, 0)) AS {name}")
        for name, condition in period_conditions.items()
    )
    return star.subtotals(SCORES).groupBy("match_id", "team_id").agg(*agg_exprs)


def get_fixtures(star: StarSchema) -> DataFrame:
    """Return the matches between two different known teams, whether played or not."""
    known_team_ids = star.teams.select("team_id")
    return lookup(
        star.matches.filter("home_team_id <> away_team_id"),
        *(
            Lookup(known_team_ids.toDF(column), [column], "left_semi")
            for column in _TEAM_ID_COLUMNS
        ),
    ).selectExpr("match_id", "starts_at", *_TEAM_ID_COLUMNS)


def games(star: StarSchema) -> DataFrame:
    """Return the fixtures that have a score, with home and away points attributed by team id."""
    return (
        star.credited_points()
        .groupBy("match_id", "team_id")
        .agg(expr("sum(measure) AS points"))
        .join(get_fixtures(star), "match_id")
        .groupBy("match_id", "starts_at", *_TEAM_ID_COLUMNS)
        .agg(
            expr("sum(IF(team_id = home_team_id, points, 0)) AS home_points"),
            expr("sum(IF(team_id = away_team_id, points, 0)) AS away_points"),
        )
    )


def team_games(played_games: DataFrame) -> DataFrame:
    """Unpivot the output of `games` into two rows per game, one for each team."""

    def build_side_struct(side: str, opponent_side: str) -> str:
        return f"""struct({side}_team_id AS team_id, {opponent_side}_team_id AS opponent_id,
                          {side}_points AS points_for, {opponent_side}_points AS points_against)"""

    unpivot_expr = f"inline(array({build_side_struct('home', 'away')}, {build_side_struct('away', 'home')}))"
    return played_games.selectExpr("match_id", "starts_at", unpivot_expr)


def compute_standings(played_games: DataFrame) -> DataFrame:
    """Compute results, points and longest win streak per calendar year and team from `games`."""
    results = team_games(materialize(played_games)).selectExpr(
        "*", "year(starts_at) AS season", "points_for > points_against AS is_win"
    )
    # Gaps and islands: each draw or loss starts a new group that includes the wins following it.
    streaks = (
        OrderedGroups.of(results, ["season", "team_id"], ["starts_at", "match_id"])
        .with_running_sum(run_no="int(NOT is_win)")
        .rows()
        .groupBy("season", "team_id", "run_no")
        .agg(
            expr("count(*) AS games"),
            expr("count_if(is_win) AS wins"),
            expr("count_if(points_for = points_against) AS draws"),
            expr("count_if(points_for < points_against) AS losses"),
            expr("sum(points_for) AS points_for"),
            expr("sum(points_against) AS points_against"),
        )
    )
    sum_columns = ("games", "wins", "draws", "losses", "points_for", "points_against")
    return streaks.groupBy("season", "team_id").agg(
        *(expr(f"sum({column}) AS {column}") for column in sum_columns),
        expr("max(wins) AS longest_win_streak"),
    )


def rank_season_scorers(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the `top_n` scorers per calendar year, including ties.

    Spark applies the rank limit in every task before the shuffle, so no task gets a whole season.
    """
    return (
        star.facts(SCORES)
        .filter("player_sk IS NOT NULL")
        .groupBy(expr("year(event_ts) AS season"), "player_sk")
        .agg(
            expr("sum(measure) AS total_points"),
            expr("count(DISTINCT match_sk) AS matches_scored"),
        )
        .join(star.players.selectExpr("player_sk", "player_id"), "player_sk")
        .selectExpr(
            "season",
            "player_id",
            "rank() OVER (PARTITION BY season ORDER BY total_points DESC) AS season_rank",
            "total_points",
            "matches_scored",
            "total_points / matches_scored AS points_per_match",
        )
        .filter(f"season_rank <= {top_n}")
    )


def build_calendar_rollup(star: StarSchema) -> DataFrame:
    """Roll up matches, teams, points and fouls by day, month, quarter and year.

    A grand total row is always included, even when there are no facts.
    """
    key_columns = ("date(event_ts) AS day", "match_id", "team_id")
    scores = star.subtotals(SCORES).selectExpr(*key_columns, "measure AS points")
    fouls = star.subtotals(FOULS).selectExpr(*key_columns, "measure AS fouls")
    year_expr = "format_string('%04d', year(day))"
    periods_expr = f"""explode(map('day', string(day),
                              'month', format_string('%04d-%02d', year(day), month(day)),
                              'quarter', {year_expr} || '-Q' || quarter(day),
                              'year', {year_expr},
                              'all', 'all')) AS (grain, period_label)"""
    period_rows = (
        union_all([scores, fouls])
        .groupBy("day", "match_id", "team_id")
        .agg(expr("sum(points) AS points"), expr("sum(fouls) AS fouls"))
        .selectExpr("* EXCEPT (day)", periods_expr)
    )
    grand_total_placeholder = period_rows.sparkSession.sql(
        "SELECT 'all' AS grain, 'all' AS period_label"
    )
    return (
        union_all([period_rows, grand_total_placeholder])
        .groupBy("grain", "period_label")
        .agg(
            expr("count(DISTINCT match_id) AS match_count"),
            expr("count(DISTINCT team_id) AS team_count"),
            expr("coalesce(sum(points), 0) AS points"),
            expr("coalesce(sum(fouls), 0) AS fouls"),
        )
    )


def compute_rolling_team_fouls(
    star: StarSchema, days: int = RECENT_FOUL_DAYS
) -> DataFrame:
    """Compute daily and rolling counts of foul entries per team, for each day that has fouls.

    The rolling window covers the current day and the preceding `days` days.
    """
    rolling_window = f"""OVER (PARTITION BY team_id ORDER BY unix_date(foul_date)
                       RANGE BETWEEN {days} PRECEDING AND CURRENT ROW)"""
    return (
        star.subtotals(FOULS)
        .groupBy("team_id", expr("date(event_ts) AS foul_date"))
        .agg(expr("sum(entries) AS fouls_on_day"))
        .selectExpr("*", f"sum(fouls_on_day) {rolling_window} AS fouls_{days}d")
    )


def lead_changes(source: Scoreboard) -> DataFrame:
    """Compute each match's margin, largest leads and lead changes from scores in creation order."""
    scores = conform_plays(source.read(SCORE), SCORES, "created_at")
    margin_delta_expr = """CASE team_id WHEN home_team_id THEN bigint(measure)
                            WHEN away_team_id THEN -bigint(measure) ELSE 0 END AS swing"""
    margin_deltas = (
        SourceStarSchema(source)
        .loadable(scores)
        .selectExpr("match_id", "created_at", "id", margin_delta_expr)
    )
    return (
        OrderedGroups.of(materialize(margin_deltas), ["match_id"], ["created_at", "id"])
        .with_running_sum(margin="swing")
        .with_previous(earlier_lead="nullif(margin, 0)")
        .rows()
        .groupBy("match_id")
        .agg(
            expr("count(*) AS scores"),
            expr("sum(swing) AS final_margin"),
            expr("greatest(max(margin), 0) AS max_home_lead"),
            expr("greatest(-min(margin), 0) AS max_away_lead"),
            expr("count_if(sign(margin) = -sign(earlier_lead)) AS lead_changes"),
        )
    )
