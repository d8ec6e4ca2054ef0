"""Reports over the stored warehouse, and report cache invalidation."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.times import TimestampLike
from hoopmart.operators.changes import IS_WRITE
from hoopmart.plans import cache, reports
from hoopmart.queries.inputs import (
    RANGE_END,
    RANGE_START,
    SNAPSHOT_AT,
    build_loaded_star,
    create_scratch_store,
    build_replicated_warehouse,
)
from hoopmart.queries.shared_sql import LOADED_CTES, REPLICATED_CTES
from hoopmart.sources.catalog import FOUL, SCORE
from hoopmart.sources.feed import in_tables_sql
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.warehouse.deletes import DeletePolicy
from hoopmart.warehouse.star import StoredStarSchema


def match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match with its teams, venue and final score, newest first.

    This is the main report. Points are attributed to the home or away side by team name, and a
    match without scores shows 0 to 0.
    """
    return reports.match_history(
        build_loaded_star(spark, data_dir, "team", "match", "score")
    )


MATCH_HISTORY_SQL = f"""{LOADED_CTES}
SELECT m.*, NULL::TEXT AS tournament, NULL::TEXT AS season,
       coalesce(sum(measure) FILTER (team_name = home_team), 0)::BIGINT AS home_points,
       coalesce(sum(measure) FILTER (team_name = away_team), 0)::BIGINT AS away_points
FROM matches m LEFT JOIN facts f ON f.match_id = m.match_id AND f.kind = 'score'
GROUP BY ALL
"""


def match_history_range(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike | None = RANGE_START,
    end: TimestampLike | None = RANGE_END,
) -> DataFrame:
    """Return the match history for a date range from a stored warehouse.

    The report service runs this for date filters. Reads are pruned to the months that contain
    matches in the range, and either bound may be None.
    """
    return reports.match_history(
        build_loaded_star(spark, data_dir, "team", "match", "score"), start, end
    )


MATCH_HISTORY_RANGE_SQL = f"""
SELECT * FROM ({MATCH_HISTORY_SQL})
WHERE starts_at BETWEEN '2025-10-01' AND '2025-10-29'
"""


def match_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players who scored or fouled in each match, with their teams.

    The source records no line-ups, so they are inferred from the plays. The team comes from the
    play, which keeps historical rosters correct after a transfer.
    """
    star = build_loaded_star(
        spark, data_dir, "team", "player", "match", "score", "foul"
    )
    return reports.match_roster(star)


MATCH_ROSTER_SQL = f"""{LOADED_CTES}
SELECT DISTINCT match_id, player_id, first_name, last_name, team_name
FROM facts JOIN players USING (player_id)
"""


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total points per player, highest first.

    No row limit is applied, so the report service can paginate the ranking. Totals are also grouped
    by season, although no load currently populates that column.
    """
    return reports.top_scorers(
        build_loaded_star(spark, data_dir, "team", "player", "match", "score")
    )


TOP_SCORERS_SQL = f"""{LOADED_CTES}
SELECT NULL::TEXT AS season, player_id, first_name, last_name, sum(measure)::BIGINT AS total_points
FROM facts JOIN players USING (player_id) WHERE kind = 'score' GROUP BY ALL
"""


def team_fouls_30d(
    spark: SparkSession, data_dir: str, today: TimestampLike = SNAPSHOT_AT
) -> DataFrame:
    """Count foul records per team name over the last 30 days, highest first.

    This discipline metric counts rows rather than summing `foul_count`. Teams with the same name
    are grouped together.
    """
    return reports.recent_team_fouls(
        build_loaded_star(spark, data_dir, "team", "match", "foul"), today
    )


TEAM_FOULS_30D_SQL = f"""{LOADED_CTES}
SELECT team_name, count(*) AS fouls_30d
FROM facts WHERE kind = 'foul' AND starts_at >= '2025-10-02' GROUP BY ALL
"""


def _build_star_with_replicated_teams(
    spark: SparkSession, data_dir: str, *tables: str
) -> StoredStarSchema:
    delete_policy = DeletePolicy(teams="deactivate")
    return StoredStarSchema(
        build_replicated_warehouse(
            spark, data_dir, tables, ["team"], delete_policy
        ).snapshot()
    )


def active_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that are still active after replicating team changes and deletes.

    Teams are soft-deleted in the dimension because historical facts still reference them. Use this
    query for user-facing team lists.
    """
    return reports.active_teams(
        _build_star_with_replicated_teams(spark, data_dir, "team")
    )


ACTIVE_TEAMS_SQL = f"""{REPLICATED_CTES}
SELECT team_id, team_name, city, NULL::TEXT AS code, active FROM teams_now WHERE active
"""


def players_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active team's players after replicating only the team table.

    The join key is the team name stored on each player, so teams with the same name share their
    players and a renamed team has none until the players are reloaded.
    """
    return reports.players_by_team(
        _build_star_with_replicated_teams(spark, data_dir, "team", "player")
    )


PLAYERS_BY_TEAM_SQL = f"""{REPLICATED_CTES}
SELECT player_id, first_name, last_name, jersey, NULL::TEXT AS court_position, age, height_cm,
       nationality, current_team, team_id
FROM players JOIN teams_now ON team_name = current_team WHERE active
"""


def key_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key of every stored team, player and match, including inactive teams.

    Other systems use this to map natural keys to the surrogate keys in the fact tables.
    """
    return reports.key_lookups(
        _build_star_with_replicated_teams(spark, data_dir, "team", "player", "match")
    )


KEY_LOOKUPS_SQL = f"""{REPLICATED_CTES}
SELECT 'team' AS dimension_name, team_id AS natural_key FROM teams_now
UNION ALL SELECT 'player', player_id FROM players
UNION ALL SELECT 'match', match_id FROM matches
"""


def invalidate_after_load(
    spark: SparkSession, data_dir: str, prefix: str = cache.REPORT_PREFIX
) -> DataFrame:
    """Remove every report under the key prefix from the cache listing and return the stale keys.

    A load can change any report, so all are invalidated. Other applications' keys are unaffected.
    """
    cache_entries = ScoreboardFolder(spark, data_dir).report_cache()
    return cache.invalidate_prefix(
        create_scratch_store(spark, "cache"), cache_entries, prefix
    )


INVALIDATE_AFTER_LOAD_SQL = """
SELECT cache_key, count(*) AS listings, max(size_bytes) AS size_bytes
FROM report_cache WHERE starts_with(cache_key, 'api:v1:') GROUP BY cache_key
"""


def invalidate_closed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalidate cached reports for matches whose plays have changed and return the stale keys.

    A finished match only affects its own roster and the unfiltered history, so the rest of the
    cache stays warm.
    """
    source = ScoreboardFolder(spark, data_dir)
    play_changes = source.changes().filter(
        f"{in_tables_sql([SCORE, FOUL])} AND {IS_WRITE}"
    )
    return cache.invalidate_matches(
        create_scratch_store(spark, "cache"), source.report_cache(), play_changes
    )


INVALIDATE_CLOSED_MATCHES_SQL = """
WITH closed AS (
    SELECT match_id FROM cdc_changes
    WHERE table_name IN ('score', 'foul') AND op IN (1, 2, 4) AND match_id IS NOT NULL
)
SELECT *, cache_key IN (SELECT cache_key FROM report_cache) AS was_cached
FROM (SELECT 'api:v1:roster_partido:' || sha256('{"nk_partido_id": ' || match_id || '}')
                 AS cache_key, match_id
      FROM closed
      UNION
      SELECT 'api:v1:historial_partidos:' || sha256('{"desde": null, "hasta": null}'), NULL
      FROM closed)
"""
