"""Load and replication monitoring queries for a stored warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from hoopmart.functions.times import TimestampLike, timestamp
from hoopmart.operators.rows import get_latest_by_key, union_all
from hoopmart.sources.catalog import SOURCE_TABLES
from hoopmart.sources.feed import IS_VALID, in_tables_sql, key_text, case_by_table_sql
from hoopmart.sources.store import Snapshot
from hoopmart.warehouse.control import (
    LAG_ALERT_SECONDS,
    LAG_TARGET_SECONDS,
    get_latest_checkpoints,
)
from hoopmart.warehouse.facts import get_current_facts
from hoopmart.warehouse.plays import conform_plays
from hoopmart.warehouse.star import StoredStarSchema
from hoopmart.warehouse.tables import CHANGE_LOG, CONTROL_LOG, FACTS, RUN_LOG


def summarize_facts_by_month(warehouse: Snapshot) -> DataFrame:
    """Summarize loaded facts per kind and month. More rows than ids indicates duplicates."""
    star = StoredStarSchema(warehouse)
    return (
        union_all(star.facts(fact) for fact in FACTS)
        .groupBy("kind", "event_month")
        .agg(
            expr("count(*) AS fact_rows"),
            expr("count(DISTINCT id) AS distinct_ids"),
            expr("count(DISTINCT match_sk) AS distinct_matches"),
            expr("sum(measure) AS measure_total"),
        )
    )


def summarize_pending_facts(warehouse: Snapshot) -> DataFrame:
    """Summarize pending facts by the missing match or team that blocks them from loading."""
    missing_id_expr = "IF(reason = 'no_match', match_id, team_id) AS awaited_id"
    return (
        union_all(
            conform_plays(warehouse.read(fact.pending), fact, "reason", missing_id_expr)
            for fact in FACTS
        )
        .groupBy("kind", "reason", "awaited_id")
        .agg(expr("count(*) AS facts"), expr("sum(measure) AS measure_total"))
        .orderBy(desc("facts"), "kind", "reason", "awaited_id")
    )


def get_replication_status(warehouse: Snapshot) -> DataFrame:
    """Return valid change and key counts, checkpoint LSN and measure total per source table."""
    change_counts = (
        warehouse.read(CHANGE_LOG)
        .filter(IS_VALID)
        .groupBy("table_name")
        .agg(
            expr("count(*) AS changes_applied"),
            expr(f"count(DISTINCT {case_by_table_sql(key_text)}) AS keys_changed"),
        )
    )
    measure_totals = union_all(
        get_current_facts(warehouse, fact).selectExpr(
            f"'{fact.kind}' AS table_name",
            f"coalesce(sum({fact.measure}), 0) AS measure_total",
        )
        for fact in FACTS
    )
    return (
        union_all([_get_checkpoint_lsns(warehouse), change_counts, measure_totals])
        .groupBy("table_name")
        .agg(
            expr("coalesce(max(changes_applied), 0) AS changes_applied"),
            expr("coalesce(max(keys_changed), 0) AS keys_changed"),
            expr("max(last_lsn) AS last_lsn"),
            expr("max(measure_total) AS measure_total"),
        )
    )


def compute_pass_totals(warehouse: Snapshot, from_id: int | None = None) -> DataFrame:
    """Return the latest pass status, checkpoint LSN and total rows applied per source table.

    If `from_id` is given, only passes logged with that id or a later one are included.
    """
    passes = warehouse.read(RUN_LOG)
    if from_id is not None:
        passes = passes.filter(f"id >= {from_id}")
    return (
        union_all([_get_checkpoint_lsns(warehouse), passes])
        .groupBy("table_name")
        .agg(
            expr("coalesce(max_by(status, id), 'OK') AS status"),
            expr("coalesce(sum(rows_applied), 0) AS rows_applied"),
            expr("max(last_lsn) AS last_lsn"),
        )
    )


def get_heartbeats(warehouse: Snapshot) -> DataFrame:
    """Return the row counts, feed LSN, lag and backlog for each logged pass and table."""
    return warehouse.read(RUN_LOG).selectExpr(
        "run_at AS pass_at",
        "table_name",
        "rows_read",
        "rows_applied",
        "hex(feed_lsn) AS to_lsn",
        "lag_seconds",
        f"(lag_seconds > {LAG_ALERT_SECONDS}) IS TRUE AS lag_alert",
        "pending_facts",
    )


def compute_freshness(warehouse: Snapshot) -> DataFrame:
    """Return changes and lag per pass, and whether the day's running average lag is on target."""
    running_avg_expr = (
        "avg(lag_seconds) OVER (PARTITION BY date(pass_at) ORDER BY pass_at)"
    )
    return (
        get_heartbeats(warehouse)
        .groupBy("pass_at")
        .agg(
            expr("sum(rows_read) AS changes"),
            expr("max(to_lsn) AS to_lsn"),
            expr("sum(pending_facts) AS pending_facts"),
            expr("max(lag_seconds) AS lag_seconds"),
        )
        .selectExpr("*", f"{running_avg_expr} AS avg_lag_seconds")
        .selectExpr("*", f"avg_lag_seconds < {LAG_TARGET_SECONDS} AS on_target")
        .orderBy("pass_at")
    )


def find_replication_alerts(
    warehouse: Snapshot, now: TimestampLike, timeout_seconds: int = LAG_ALERT_SECONDS
) -> DataFrame:
    """Return the tables whose latest pass triggers an alert: 'silent', 'failing' or 'lagging'.

    Idle passes are logged too, so no pass within `timeout_seconds` means no replicator is running
    for that table.
    """
    heartbeat_cutoff = f"{timestamp(now)} - INTERVAL {timeout_seconds} SECONDS"
    alert_expr = f"""CASE WHEN run_at < {heartbeat_cutoff} THEN 'silent'
                     WHEN status <> 'OK' THEN 'failing'
                     WHEN lag_seconds > {LAG_ALERT_SECONDS} THEN 'lagging' END AS alert"""
    latest_passes = get_latest_by_key(
        warehouse.read(RUN_LOG), ["table_name"], ["run_at", "id"]
    )
    return latest_passes.selectExpr("table_name", "run_at", alert_expr).filter(
        "alert IS NOT NULL"
    )


def _get_checkpoint_lsns(warehouse: Snapshot) -> DataFrame:
    return (
        get_latest_checkpoints(warehouse.read(CONTROL_LOG))
        .selectExpr(
            "process_name AS table_name", "nullif(hex(last_lsn), '') AS last_lsn"
        )
        .filter(in_tables_sql(SOURCE_TABLES))
    )
