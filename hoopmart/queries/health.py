"""Replication health monitoring: throughput, outages, lag and volume anomalies."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.plans import replication_health, sketches
from hoopmart.queries.inputs import FEED_ENDS_AT, SNAPSHOT_AT
from hoopmart.sources.scoreboard import ScoreboardFolder


def replication_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and running totals of rows read, rows applied and errors per table.

    These counters, along with each day's last error, are intended for a replication dashboard.
    """
    return replication_health.compute_daily_totals(
        ScoreboardFolder(spark, data_dir).run_log()
    )


REPLICATION_METRIC_TOTALS_SQL = """
SELECT * EXCLUDE (last_error), (sum(rows_read) OVER so_far)::BIGINT AS total_read,
       (sum(rows_applied) OVER so_far)::BIGINT AS total_applied,
       (sum(errors) OVER so_far)::BIGINT AS total_errors, last_error
FROM (SELECT table_name, run_at::DATE AS run_date, count(*) AS passes,
             coalesce(sum(rows_read), 0)::BIGINT AS rows_read,
             coalesce(sum(rows_applied), 0)::BIGINT AS rows_applied,
             count(*) FILTER (status = 'ERROR') AS errors,
             left(last(message ORDER BY id) FILTER (status = 'ERROR'), 800) AS last_error
      FROM cdc_metrics WHERE table_name IS NOT NULL AND run_at IS NOT NULL GROUP BY ALL)
WINDOW so_far AS (PARTITION BY table_name ORDER BY run_date)
"""


def replication_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's replication outages and their recovery times.

    Consecutive failed passes count as one outage. An outage is flagged as an alert if it lasted
    over five minutes or is still ongoing.
    """
    return replication_health.find_outages(ScoreboardFolder(spark, data_dir).run_log())


REPLICATION_OUTAGES_SQL = """
SELECT table_name, min(id) AS first_id, first(run_at ORDER BY id) AS started_at,
       count(*) AS failed_passes, last(next_run_at ORDER BY id) AS recovered_at,
       coalesce(recovered_at > started_at + INTERVAL 300 SECONDS, true) AS is_alert
FROM (SELECT *, lead(run_at) OVER passes AS next_run_at,
             count(*) FILTER (status = 'OK') OVER passes AS good_so_far
      FROM cdc_metrics
      WHERE table_name IS NOT NULL AND run_at IS NOT NULL AND status IN ('OK', 'ERROR')
      WINDOW passes AS (PARTITION BY table_name ORDER BY id))
WHERE status = 'ERROR' GROUP BY table_name, good_so_far
"""


def replication_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct replication lag over the full feed and compare each day with the lag targets.

    The target is an average under one minute, and the alert threshold is five minutes. The reported
    lag also grows while the source is idle.
    """
    changes = ScoreboardFolder(spark, data_dir).changes()
    return replication_health.compute_lag_history(changes, SNAPSHOT_AT, FEED_ENDS_AT)


REPLICATION_LAG_HISTORY_SQL = """
WITH seen AS (
    SELECT DISTINCT captured_at, max(commit_ts) OVER (ORDER BY captured_at) AS newest
    FROM cdc_changes
), lags AS (
    SELECT pass_at::DATE AS pass_date, greatest(epoch_us(pass_at) - epoch_us(newest), 0) AS lag
    FROM range(TIMESTAMP '2025-11-01', TIMESTAMP '2026-02-01', INTERVAL 15 SECONDS) p(pass_at)
    ASOF JOIN seen ON captured_at <= pass_at
)
SELECT pass_date, count(*) AS passes, sum(lag)::DOUBLE / count(*) / 1e6 AS avg_lag_seconds,
       max(lag) / 1e6 AS max_lag_seconds, count(*) FILTER (lag > 300e6) AS alert_passes,
       avg_lag_seconds < 60 AS on_target
FROM lags GROUP BY pass_date
"""


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of capture lag per table and day.

    Averages hide tail latency. The estimates use quantile sketches to avoid sorting each day's lag
    values.
    """
    return sketches.estimate_lag_percentiles(
        ScoreboardFolder(spark, data_dir).changes()
    )


def replication_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passes whose volume deviates sharply from the table's baseline for that time of day.

    A spike suggests a bulk update and a drop suggests stalled change capture, neither of which
    raises an error.
    """
    return replication_health.detect_volume_anomalies(
        ScoreboardFolder(spark, data_dir).run_log()
    )
