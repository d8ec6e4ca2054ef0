"""Replication health metrics computed from the run log and change feed timestamps."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.times import (
    TimestampLike,
    micros_between,
    timestamp,
    to_datetime,
)
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.ordered import OrderedGroups
from hoopmart.operators.rows import union_all
from hoopmart.sources.scratch import materialize
from hoopmart.warehouse.control import (
    LAG_ALERT_SECONDS,
    LAG_TARGET_SECONDS,
    MAX_MESSAGE_LENGTH,
    POLL_INTERVAL_SECONDS,
)

ANOMALY_THRESHOLD = 5.0

_MICROS_PER_SECOND = 1_000_000
_PASSES_PER_DAY = timedelta(days=1) // timedelta(seconds=POLL_INTERVAL_SECONDS)
_HAS_TABLE_AND_RUN_AT = "table_name IS NOT NULL AND run_at IS NOT NULL"


def compute_daily_totals(run_log: DataFrame) -> DataFrame:
    """Count passes, rows and errors per table and day, with running totals and the last error."""
    is_error = "status = 'ERROR'"
    daily_totals = (
        run_log.filter(_HAS_TABLE_AND_RUN_AT)
        .groupBy("table_name", expr("date(run_at) AS run_date"))
        .agg(
            expr("count(*) AS passes"),
            expr("coalesce(sum(rows_read), 0) AS rows_read"),
            expr("coalesce(sum(rows_applied), 0) AS rows_applied"),
            expr(f"count_if({is_error}) AS errors"),
            expr(f"max_by(message, id) FILTER (WHERE {is_error}) AS message"),
        )
    )
    cumulative_window = "OVER (PARTITION BY table_name ORDER BY run_date)"
    return daily_totals.selectExpr(
        "* EXCEPT (message)",
        f"sum(rows_read) {cumulative_window} AS total_read",
        f"sum(rows_applied) {cumulative_window} AS total_applied",
        f"sum(errors) {cumulative_window} AS total_errors",
        f"left(message, {MAX_MESSAGE_LENGTH}) AS last_error",
    )


def find_outages(run_log: DataFrame) -> DataFrame:
    """Return each sequence of consecutive failed passes per table, with its recovery time."""
    passes = run_log.filter(
        f"{_HAS_TABLE_AND_RUN_AT} AND status IN ('OK', 'ERROR')"
    ).selectExpr("table_name", "id", "run_at", "status")
    # Failures belong to the same outage exactly when they share the next successful pass.
    return (
        OrderedGroups.of(passes, ["table_name"], ["id"])
        .with_next(recovery="IF(status = 'OK', struct(id, run_at), NULL)")
        .rows()
        .filter("status = 'ERROR'")
        .groupBy("table_name", "recovery")
        .agg(
            expr("min(id) AS first_id"),
            expr("min_by(run_at, id) AS started_at"),
            expr("count(*) AS failed_passes"),
        )
        .selectExpr(
            "* EXCEPT (recovery)",
            "recovery.run_at AS recovered_at",
            f"""(recovery.run_at - started_at > INTERVAL {LAG_ALERT_SECONDS} SECONDS) IS NOT FALSE
                AS is_alert""",
        )
    )


def compute_lag_history(
    changes: DataFrame, start_date: TimestampLike, end_date: TimestampLike
) -> DataFrame:
    """Compute daily lag statistics for the passes from `start_date` to `end_date` (exclusive).

    The lag of a pass is the time since the latest commit captured so far. The feed is first
    aggregated to one row per pass, so later stages are bounded by the length of the date range.
    """
    start_date = to_datetime(start_date).date()
    end_date = to_datetime(end_date).date()
    num_days = (end_date - start_date).days
    interval_micros = POLL_INTERVAL_SECONDS * _MICROS_PER_SECOND
    capture_offset = micros_between(timestamp(start_date), "captured_at")
    first_pass_expr = f"greatest(({capture_offset} + {interval_micros - 1}) DIV {interval_micros}, 0) AS pass_no"
    commits_by_pass = (
        changes.selectExpr(first_pass_expr, "commit_ts")
        .filter(f"pass_no < {num_days * _PASSES_PER_DAY}")
        .groupBy("pass_no")
        .agg(expr("max(commit_ts) AS commit_ts"))
    )
    # Carry each day's latest commit forward to the first pass of every later day, so that the
    # window can be partitioned by day.
    carried_commits = (
        commits_by_pass.groupBy(expr(f"pass_no DIV {_PASSES_PER_DAY} AS day_no"))
        .agg(expr("max(commit_ts) AS commit_ts"))
        .filter(f"day_no < {num_days - 1}")
        .selectExpr(
            f"explode(sequence(day_no + 1, {num_days - 1})) AS day_no", "commit_ts"
        )
        .selectExpr(f"day_no * {_PASSES_PER_DAY} AS pass_no", "commit_ts")
    )
    passes = changes.sparkSession.range(num_days * _PASSES_PER_DAY).selectExpr(
        "id AS pass_no"
    )
    latest_commit_offset = micros_between(timestamp(start_date), "newest_commit")
    return (
        union_all([passes, commits_by_pass, carried_commits])
        .selectExpr("*", f"int(pass_no DIV {_PASSES_PER_DAY}) AS day_no")
        .selectExpr(
            "*",
            "max(commit_ts) OVER (PARTITION BY day_no ORDER BY pass_no) AS newest_commit",
        )
        .filter("commit_ts IS NULL AND newest_commit IS NOT NULL")
        .selectExpr(
            "day_no",
            f"greatest(pass_no * {interval_micros} - {latest_commit_offset}, 0) AS lag",
        )
        .groupBy("day_no")
        .agg(
            expr("count(*) AS passes"),
            expr(f"avg(lag) / {_MICROS_PER_SECOND} AS avg_lag_seconds"),
            expr(f"max(lag) / {_MICROS_PER_SECOND} AS max_lag_seconds"),
            expr(
                f"count_if(lag > {LAG_ALERT_SECONDS * _MICROS_PER_SECOND}) AS alert_passes"
            ),
            expr(f"avg(lag) < {LAG_TARGET_SECONDS * _MICROS_PER_SECOND} AS on_target"),
        )
        .selectExpr(
            f"date_add(DATE '{start_date}', day_no) AS pass_date", "* EXCEPT (day_no)"
        )
    )


def detect_volume_anomalies(
    run_log: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return successful passes whose row count is an outlier for that table and hour of day.

    A square-root transform stabilizes the variance across small and large counts. The baseline
    and spread are estimated from quartiles, so the outliers being detected don't inflate them.
    """
    passes = run_log.filter(
        f"{_HAS_TABLE_AND_RUN_AT} AND status = 'OK' AND rows_read >= 0"
    ).selectExpr(
        "id",
        "table_name",
        "run_at",
        "hour(run_at) AS hour_no",
        "rows_read",
        "2 * sqrt(rows_read + 0.375) AS level",
    )
    # Include each pass in the adjacent hours too, to stabilize the baseline when the log is short.
    hourly_baseline = (
        passes.selectExpr(
            "table_name",
            "level",
            "explode(sequence(hour_no + 23, hour_no + 25)) AS near",
        )
        .groupBy("table_name", expr("near % 24 AS hour_no"))
        .agg(expr("approx_percentile(level, array(0.25, 0.5, 0.75)) AS quartiles"))
        .selectExpr(
            "table_name",
            "hour_no",
            "quartiles[1] AS usual_level",
            # A normal distribution's IQR is 1.349 standard deviations; Poisson noise alone gives 1.
            "greatest((quartiles[2] - quartiles[0]) / 1.349, 1) AS spread",
        )
    )
    return (
        lookup(passes, Lookup(materialize(hourly_baseline), ["table_name", "hour_no"]))
        .selectExpr(
            "id",
            "table_name",
            "run_at",
            "rows_read",
            "bigint(pow(usual_level / 2, 2)) AS usual_rows",
            "(level - usual_level) / spread AS deviation",
            "IF(level > usual_level, 'burst', 'drop') AS anomaly",
        )
        .filter(f"abs(deviation) > {threshold}")
    )
