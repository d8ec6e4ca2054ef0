"""Basketball statistics computed from the source snapshot."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.plans import sketches, statistics
from hoopmart.queries.inputs import create_scratch_store, build_source_star
from hoopmart.queries.shared_sql import GAMES_CTES, LOADED_CTES
from hoopmart.sources.scoreboard import ScoreboardFolder


def player_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points, baskets by type and fouls per match and player.

    This is the post-game box score. Scores worth anything other than 1, 2 or 3 count toward total
    points but not toward any basket type.
    """
    return statistics.compute_box_scores(build_source_star(spark, data_dir))


PLAYER_BOX_SCORES_SQL = f"""{LOADED_CTES}
SELECT match_id, player_id, coalesce(sum(measure) FILTER (kind = 'score'), 0)::BIGINT AS points,
       count(*) FILTER (kind = 'score' AND measure = 1) AS free_throws,
       count(*) FILTER (kind = 'score' AND measure = 2) AS two_pointers,
       count(*) FILTER (kind = 'score' AND measure = 3) AS three_pointers,
       coalesce(sum(measure) FILTER (kind = 'foul'), 0)::BIGINT AS fouls
FROM facts JOIN players USING (player_id) GROUP BY ALL
"""


def period_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points by quarter and overtime per match and team.

    Points with an unknown period are reported as `unassigned`, so each row still sums to its total.
    """
    return statistics.compute_line_scores(build_source_star(spark, data_dir))


PERIOD_SCORES_SQL = f"""{LOADED_CTES}
SELECT match_id, team_id,
       coalesce(sum(measure) FILTER (period_no = 1), 0)::BIGINT AS q1,
       coalesce(sum(measure) FILTER (period_no = 2), 0)::BIGINT AS q2,
       coalesce(sum(measure) FILTER (period_no = 3), 0)::BIGINT AS q3,
       coalesce(sum(measure) FILTER (period_no = 4), 0)::BIGINT AS q4,
       coalesce(sum(measure) FILTER (period_no > 4), 0)::BIGINT AS overtime,
       coalesce(sum(measure) FILTER (coalesce(period_no, 0) < 1), 0)::BIGINT AS unassigned,
       sum(measure)::BIGINT AS total_points
FROM facts WHERE kind = 'score' GROUP BY ALL
"""


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league standings: each team's results, points and longest winning streak per season.

    A season is a calendar year. Only matches with a recorded score and two distinct, known teams
    are included.
    """
    return statistics.compute_standings(
        statistics.games(build_source_star(spark, data_dir))
    )


SEASON_STANDINGS_SQL = f"""{GAMES_CTES}, numbered AS (
    SELECT *, year(starts_at)::INT AS season,
           row_number() OVER (PARTITION BY season, team_id ORDER BY starts_at, match_id) AS game_no
    FROM team_games
), streaks AS (
    SELECT *, game_no - max(if(own > other, 0, game_no))
                            OVER (PARTITION BY season, team_id ORDER BY game_no) AS streak
    FROM numbered
)
SELECT season, team_id, count(*) AS games, count(*) FILTER (own > other) AS wins,
       count(*) FILTER (own = other) AS draws, count(*) FILTER (own < other) AS losses,
       sum(own)::BIGINT AS points_for, sum(other)::BIGINT AS points_against,
       max(streak) AS longest_win_streak
FROM streaks GROUP BY ALL
"""


def season_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scorers per season, including ties.

    No load populates seasons, so the calendar year is used instead. Points per match is averaged
    over the matches in which the player scored.
    """
    return statistics.rank_season_scorers(build_source_star(spark, data_dir))


SEASON_TOP_SCORERS_SQL = f"""{LOADED_CTES}
SELECT season, player_id,
       (rank() OVER (PARTITION BY season ORDER BY total_points DESC))::INT AS season_rank,
       total_points, matches_scored, total_points / matches_scored AS points_per_match
FROM (SELECT year(starts_at)::INT AS season, player_id, sum(measure)::BIGINT AS total_points,
             count(DISTINCT match_id) AS matches_scored
      FROM facts JOIN players USING (player_id) WHERE kind = 'score' GROUP BY ALL)
QUALIFY season_rank <= 10
"""


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up matches, teams, points and fouls by day, month, quarter, year and overall.

    Dashboards can drill down without scanning the fact tables. Distinct team counts are not
    additive, so they are recomputed at each grain.
    """
    return statistics.build_calendar_rollup(build_source_star(spark, data_dir))


CALENDAR_ROLLUP_SQL = f"""{LOADED_CTES}
SELECT CASE WHEN d IS NOT NULL THEN 'day' WHEN m IS NOT NULL THEN 'month'
            WHEN q IS NOT NULL THEN 'quarter' WHEN y IS NOT NULL THEN 'year'
            ELSE 'all' END AS grain,
       coalesce(d, m, q, y, 'all') AS period_label,
       count(DISTINCT match_id) AS match_count, count(DISTINCT team_id) AS team_count,
       coalesce(sum(measure) FILTER (kind = 'score'), 0)::BIGINT AS points,
       coalesce(sum(measure) FILTER (kind = 'foul'), 0)::BIGINT AS fouls
FROM (SELECT *, strftime(starts_at, '%Y') AS y, y || '-Q' || quarter(starts_at) AS q,
             strftime(starts_at, '%Y-%m') AS m, strftime(starts_at, '%Y-%m-%d') AS d
      FROM facts)
GROUP BY ROLLUP (y, q, m, d)
"""


def match_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lead changes and the largest leads per match.

    These show how close a game was. Plays have no game clock, so they are ordered by creation time.
    """
    return statistics.lead_changes(ScoreboardFolder(spark, data_dir))


MATCH_LEAD_CHANGES_SQL = f"""{LOADED_CTES}, margins AS (
    SELECT match_id, created_at, id,
           (sum(CASE WHEN team_id = home_team_id THEN measure
                     WHEN team_id = away_team_id THEN -measure::BIGINT ELSE 0 END)
                OVER (PARTITION BY match_id ORDER BY created_at, id))::BIGINT AS margin
    FROM facts WHERE kind = 'score'
), turns AS (
    SELECT *, sign(margin) * sign(lag(margin) OVER (PARTITION BY match_id, margin = 0
                                                    ORDER BY created_at, id)) < 0 AS is_turn
    FROM margins
)
SELECT match_id, count(*) AS scores, last(margin ORDER BY created_at, id) AS final_margin,
       greatest(max(margin), 0) AS max_home_lead, greatest(-min(margin), 0) AS max_away_lead,
       count(*) FILTER (is_turn) AS lead_changes
FROM turns GROUP BY match_id
"""


def team_fouls_rolling_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling 30-day foul count for every day on which it fouled.

    The KPI only shows the current value; this provides its history for trend analysis.
    """
    return statistics.compute_rolling_team_fouls(build_source_star(spark, data_dir))


TEAM_FOULS_ROLLING_30D_SQL = f"""{LOADED_CTES}, days AS (
    SELECT team_id, starts_at::DATE AS foul_date, count(*) AS fouls_on_day
    FROM facts WHERE kind = 'foul' GROUP BY ALL
)
SELECT d.*, sum(earlier.fouls_on_day)::BIGINT AS fouls_30d
FROM days d
JOIN days earlier
  ON earlier.team_id = d.team_id AND earlier.foul_date BETWEEN d.foul_date - 30 AND d.foul_date
GROUP BY ALL
"""


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly sketches and use them to estimate distinct players by month, year and overall.

    Unlike distinct counts, sketches can be merged, so adding a month needs no rescan of history.
    """
    monthly_sketches = sketches.build_monthly_player_sketches(
        ScoreboardFolder(spark, data_dir)
    )
    return sketches.active_players(
        create_scratch_store(spark, "sketches").save(
            "monthly_players", monthly_sketches
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the matches and players that account for at least 1% of scores or fouls.

    These hot keys are placeholders, such as a practice match, that distort rankings and cause skew.
    """
    return sketches.find_hot_keys(ScoreboardFolder(spark, data_dir))
