"""Point-in-time and latest states of the source, rebuilt from its snapshot and CDC feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.times import TimestampLike
from hoopmart.operators.audit import apply_audit_timestamps
from hoopmart.plans import history
from hoopmart.queries.inputs import FEED_ENDS_AT, create_scratch_store, with_hex_lsn
from hoopmart.queries.shared_sql import REPLICATED_CTES
from hoopmart.sources.catalog import SCORE
from hoopmart.sources.feed import changes_of
from hoopmart.sources.scoreboard import ScoreboardFolder

DEFAULT_AS_OF = datetime(2025, 12, 15)


def facts_as_of(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = DEFAULT_AS_OF
) -> DataFrame:
    """Return the source's scores and fouls as of the given timestamp.

    Shows what a report should have contained at that time. Changes are selected by commit
    timestamp, so late-arriving changes are included.
    """
    source = ScoreboardFolder(spark, data_dir)
    return history.plays_as_of(source, source.changes(), as_of)


FACTS_AS_OF_SQL = f"""{REPLICATED_CTES}
SELECT kind, id, match_id, player_id, period_id, measure,
       if(lsn IS NULL, 'snapshot', 'feed') AS origin
FROM (FROM plays
      UNION ALL BY NAME
      SELECT table_name AS kind, * FROM changes
      WHERE table_name IN ('score', 'foul') AND op IN (1, 2, 4) AND id IS NOT NULL
        AND commit_ts <= '2025-12-15')
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY lsn IS NULL, lsn DESC, seq DESC) = 1
    AND op IS DISTINCT FROM 1
"""


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team history as validity intervals (SCD Type 2).

    The player dimension stores only the current team, so transfers are derived from the CDC feed.
    """
    source = ScoreboardFolder(spark, data_dir)
    return history.build_player_team_history(source, source.changes())


PLAYER_TEAM_HISTORY_SQL = f"""{REPLICATED_CTES}, boundaries AS (
    SELECT player_id, team_id, lsn, seq, coalesce(op, 2) AS op,
           coalesce(commit_ts, created_at) AS event_at
    FROM (FROM src_player
          UNION ALL BY NAME
          FROM changes WHERE table_name = 'player' AND op IN (1, 2, 4) AND player_id IS NOT NULL)
    WINDOW career AS (PARTITION BY player_id ORDER BY lsn NULLS FIRST, seq)
    QUALIFY op = 1 OR row_number() OVER career = 1 OR lag(op) OVER career = 1
         OR lag(team_id) OVER career IS DISTINCT FROM team_id
)
SELECT player_id, (count(*) FILTER (op <> 1) OVER career)::INT AS spell_no, team_id,
       event_at AS valid_from, lead(event_at) OVER career AS valid_to
FROM boundaries
WINDOW career AS (PARTITION BY player_id ORDER BY lsn NULLS FIRST, seq)
QUALIFY op <> 1
"""


def score_team_at_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inserted score with the player's team at insert time and their current team.

    Shows which points would be misattributed if they were credited to the player's current
    team.
    """
    source = ScoreboardFolder(spark, data_dir)
    return with_hex_lsn(
        history.attribute_scores_point_in_time(source, source.changes())
    )


SCORE_TEAM_AT_ENTRY_SQL = f"""{REPLICATED_CTES}, numbered AS (
    SELECT *, row_number() OVER (ORDER BY lsn, seq) AS place FROM changes
), memberships AS (
    SELECT player_id, team_id, 0 AS place FROM src_player
    UNION ALL
    SELECT player_id, team_id, place FROM numbered WHERE table_name = 'player' AND op IN (2, 4)
), latest AS (
    SELECT * FROM memberships QUALIFY place = max(place) OVER (PARTITION BY player_id)
)
SELECT hex(s.lsn) AS lsn_hex, s.seq, s.id, s.player_id, s.points, m.team_id AS team_then,
       l.team_id AS team_now, m.team_id IS DISTINCT FROM l.team_id AS has_moved
FROM (FROM numbered WHERE table_name = 'score' AND op = 2) s
ASOF LEFT JOIN memberships m ON m.player_id = s.player_id AND m.place < s.place
LEFT JOIN latest l ON l.player_id = s.player_id
"""


def stage_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest version of each team and player, and return the staged players.

    Staging is deduplicated to one row per id, ready to be merged. The latest version is chosen by
    `updated_at`, which takes precedence over log order.
    """
    source = ScoreboardFolder(spark, data_dir)
    return history.stage_latest_versions(
        source, source.changes(), create_scratch_store(spark, "staging")
    )


STAGE_LATEST_ROWS_SQL = f"""{REPLICATED_CTES}, staged_teams AS (
    SELECT team_id, team_name
    FROM (FROM src_team UNION ALL BY NAME FROM images WHERE table_name = 'team')
    QUALIFY row_number() OVER (PARTITION BY team_id
                               ORDER BY updated_at DESC, lsn IS NULL, lsn DESC, seq DESC) = 1
)
SELECT player_id, first_name, last_name, jersey, age, trunc(height)::INT AS height_cm, nationality,
       t.team_name AS current_team, updated_at
FROM (FROM src_player UNION ALL BY NAME FROM images WHERE table_name = 'player')
LEFT JOIN staged_teams t USING (team_id)
QUALIFY row_number() OVER (PARTITION BY player_id
                           ORDER BY updated_at DESC, lsn IS NULL, lsn DESC, seq DESC) = 1
"""


def stamp_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CDC inserts and updates to the scores, setting audit columns from commit timestamps.

    Incremental loads rely on `created_at` and `updated_at`. This maintains them on a replica
    table that has no triggers to do so.
    """
    source = ScoreboardFolder(spark, data_dir)
    changes = changes_of(source.changes(), SCORE)
    return apply_audit_timestamps(source.read(SCORE), changes, SCORE.key, FEED_ENDS_AT)


STAMP_AUDIT_COLUMNS_SQL = f"""{REPLICATED_CTES}
SELECT id, match_id, player_id, period_id, points,
       first_value(coalesce(commit_ts, created_at)) OVER versions AS created_at,
       coalesce(commit_ts, updated_at) AS updated_at
FROM (FROM src_score UNION ALL BY NAME FROM images WHERE table_name = 'score')
WINDOW versions AS (PARTITION BY id ORDER BY lsn NULLS FIRST, seq)
QUALIFY lead(id) OVER versions IS NULL
"""
