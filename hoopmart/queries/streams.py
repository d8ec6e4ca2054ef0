"""Streaming jobs run against a replay of the archived CDC feed. Each returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.queries.inputs import create_scratch_store
from hoopmart.queries.shared_sql import REPLICATED_CTES
from hoopmart.session import run_concurrently
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.store import Store
from hoopmart.streaming.early_facts import EarlyFactBuffer
from hoopmart.streaming.job import StreamJob
from hoopmart.streaming.live_scorers import LiveScorers
from hoopmart.streaming.live_scores import LiveScores
from hoopmart.streaming.match_close import MatchCloser
from hoopmart.streaming.monitors import LagMonitor, PassMonitor
from hoopmart.streaming.replay import FeedReplay


def _replay_with_restart[Job: StreamJob](
    spark: SparkSession, data_dir: str, job_class: type[Job]
) -> Job:
    """Replay the feed through a job, restarting it once from its persisted state."""
    source = ScoreboardFolder(spark, data_dir)
    job = job_class(create_scratch_store(spark, job_class.name))
    changes = job.narrow(source.changes())
    _, replay = run_concurrently(
        spark, lambda: job.seed(source), lambda: FeedReplay(changes)
    )
    replay.deliver()
    job.drain(replay.stream())
    restarted_job = job_class(Store(spark, job.store.root))
    replay.play(restarted_job)
    return restarted_job


def stream_replication_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSN range and rows read, applied and deleted per table and 15-second window.

    This tracks incoming feed volume. Redelivered changes are deduplicated.
    """
    return _replay_with_restart(spark, data_dir, PassMonitor).metrics()


STREAM_REPLICATION_METRICS_SQL = f"""{REPLICATED_CTES}
SELECT table_name, time_bucket(INTERVAL 15 SECONDS, captured_at) AS window_start,
       hex(min(lsn)) AS from_lsn, hex(max(lsn)) AS to_lsn, count(*) AS rows_read,
       count(*) FILTER (op IN (2, 4)) AS rows_applied, count(*) FILTER (op = 1) AS rows_deleted
FROM changes GROUP BY ALL
"""


def stream_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit-to-capture lag and alert status per table and hour.

    The status is 'alert' if any change lags by more than five minutes, or else 'slow' if the
    average lag is at least a minute. Late-arriving changes count toward their commit hour.
    """
    return _replay_with_restart(spark, data_dir, LagMonitor).lags()


STREAM_REPLICATION_LAG_SQL = f"""{REPLICATED_CTES}
SELECT table_name, date_trunc('hour', commit_ts) AS hour_start, count(*) AS changes,
       sum(lag) / 1e6 / count(*) AS avg_lag_seconds, max(lag) / 1e6 AS max_lag_seconds,
       count(*) FILTER (lag > 300e6) AS late_changes,
       CASE WHEN late_changes > 0 THEN 'alert' WHEN avg(lag) >= 60e6 THEN 'slow' ELSE 'ok' END
           AS status
FROM (SELECT *, greatest(epoch_us(captured_at) - epoch_us(commit_ts), 0) AS lag FROM changes)
GROUP BY table_name, hour_start
"""


def stream_retry_early_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival time, release time and retry status of each new fact.

    Facts can arrive before their match in the feed. They are buffered with no timeout until the
    match arrives, and this shows how long they wait.
    """
    return _replay_with_restart(spark, data_dir, EarlyFactBuffer).waits()


STREAM_RETRY_EARLY_FACTS_SQL = f"""{REPLICATED_CTES}, known AS (
    SELECT match_id, min(captured_at) AS known_at
    FROM (SELECT match_id, '-infinity'::TIMESTAMP AS captured_at FROM matches
          UNION ALL
          SELECT match_id, captured_at FROM images WHERE table_name = 'match' AND is_complete)
    GROUP BY match_id
)
SELECT table_name AS kind, id, match_id, captured_at AS arrived_at,
       if(known_at IS NULL, NULL, greatest(known_at, captured_at)) AS released_at,
       CASE WHEN known_at <= captured_at THEN 'direct' WHEN known_at > captured_at THEN 'retried'
            ELSE 'pending' END AS status
FROM images LEFT JOIN known USING (match_id)
WHERE table_name IN ('score', 'foul') AND op = 2
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY lsn, seq) = 1
"""


def stream_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's score after applying the snapshot, corrections and late-arriving periods.

    The scoreboard is updated every micro-batch, so live pages don't need to aggregate the facts.
    """
    return _replay_with_restart(spark, data_dir, LiveScores).scoreboard()


STREAM_LIVE_SCORES_SQL = f"""{REPLICATED_CTES}
SELECT m.*,
       coalesce(sum(measure) FILTER (team_id = home_team_id), 0)::BIGINT AS home_points,
       coalesce(sum(measure) FILTER (team_id = away_team_id), 0)::BIGINT AS away_points
FROM matches_now m LEFT JOIN credited_now c ON c.match_id = m.match_id AND c.kind = 'score'
WHERE m.starts_at IS NOT NULL GROUP BY ALL
"""


def stream_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's total points, adjusted for corrected and deleted scores.

    Totals are updated incrementally, so live rankings don't need to aggregate the facts.
    """
    return _replay_with_restart(spark, data_dir, LiveScorers).totals()


STREAM_TOP_SCORERS_SQL = f"""{REPLICATED_CTES}
SELECT p.player_id, count(*) AS scores, sum(if(d.id IS NULL, p.measure, 0))::BIGINT AS total_points
FROM plays_now p LEFT JOIN deleted d ON d.table_name = p.kind AND d.id = p.id
WHERE p.kind = 'score' AND p.player_id IS NOT NULL GROUP BY p.player_id
"""


def stream_match_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's session windows and their close times.

    The source has no end-of-match event, so a match closes after 30 minutes without a play.
    Closed matches are written out for cache invalidation.
    """
    closer = _replay_with_restart(spark, data_dir, MatchCloser)
    closer.close_all()
    return closer.sessions()


STREAM_MATCH_CLOSE_SQL = f"""{REPLICATED_CTES}, activity AS (
    SELECT match_id, commit_ts,
           commit_ts > lag(commit_ts) OVER (PARTITION BY match_id ORDER BY commit_ts)
                       + INTERVAL 30 MINUTES AS follows_gap
    FROM changes WHERE table_name IN ('score', 'foul') AND op IN (1, 2, 4) AND match_id IS NOT NULL
)
SELECT match_id, min(commit_ts) AS first_commit, max(commit_ts) AS last_commit, count(*) AS changes,
       max(commit_ts) + INTERVAL 30 MINUTES AS closes_at
FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY match_id ORDER BY commit_ts)
                    AS session_no
      FROM activity)
GROUP BY match_id, session_no
"""
