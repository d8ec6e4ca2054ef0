"""Warehouse batch loads and their source extracts."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.times import TimestampLike, truncate_to_second
from hoopmart.operators.joins import size_aware_join
from hoopmart.operators.rows import row_counts, union_all
from hoopmart.plans.extract import (
    DEFAULT_LOOKBACK_DAYS,
    Extract,
    LoadMode,
    LoadWindow,
    audit_scan,
)
from hoopmart.plans.load import run_load
from hoopmart.plans.reconcile import COUNTED_TABLES
from hoopmart.queries.inputs import (
    RANGE_END,
    RANGE_START,
    SNAPSHOT_AT,
    build_loaded_warehouse,
    create_scratch_store,
)
from hoopmart.queries.shared_sql import CHECKPOINTS_CTE, LOADED_CTES
from hoopmart.sources.files import create_literal_df
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.store import Snapshot
from hoopmart.warehouse.control import (
    Checkpoints,
    import_control_log,
    get_latest_checkpoints,
)
from hoopmart.warehouse.dimensions import build_time_dimension_rows
from hoopmart.warehouse.facts import get_current_facts
from hoopmart.warehouse.plays import conform_plays
from hoopmart.warehouse.tables import DIMENSION_TABLES, FACTS, FOULS, SCORES, Fact


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full star schema from the snapshot and return per-table counts and measure totals.

    This is the initial load. Every score and foul is loaded, pending (unknown match or team) or
    rejected (null measure), so the three counts reconcile with the source.
    """
    warehouse = build_loaded_warehouse(spark, data_dir).snapshot()
    total_exprs = dict.fromkeys(DIMENSION_TABLES, "bigint(NULL)")
    for fact in FACTS:
        total_expr = f"coalesce(sum({fact.measure}), 0)"
        total_exprs |= {
            fact.loaded: total_expr,
            fact.pending: total_expr,
            fact.rejected: "bigint(NULL)",
        }
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"{total_expr} AS measure_total",
        )
        for table, total_expr in total_exprs.items()
    )


WAREHOUSE_FULL_LOAD_SQL = f"""{LOADED_CTES}, routed AS (
    SELECT p.measure,
           CASE WHEN p.measure IS NULL THEN 'rejected_' WHEN f.id IS NULL THEN 'pending_'
                ELSE 'fact_' END || p.kind AS table_name
    FROM plays p LEFT JOIN facts f ON f.kind = p.kind AND f.id = p.id
)
SELECT table_name, count(routed.table_name) AS row_count,
       if(table_name LIKE 'rejected%', NULL, coalesce(sum(measure), 0))::BIGINT AS measure_total
FROM (SELECT unnest(['fact_score', 'pending_score', 'rejected_score',
                     'fact_foul', 'pending_foul', 'rejected_foul']) AS table_name)
LEFT JOIN routed USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'dim_venue', count(*), NULL FROM src_venue WHERE venue_name <> ''
UNION ALL SELECT 'dim_team', count(*), NULL FROM teams
UNION ALL SELECT 'dim_player', count(*), NULL FROM players
UNION ALL SELECT 'dim_match', count(*), NULL FROM matches
UNION ALL SELECT 'dim_time', count(DISTINCT date_trunc('second', starts_at)), NULL FROM matches
"""


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a warehouse up to the logged watermark, load incrementally, and return fact statuses.

    The incremental load reads only rows changed since the previous load. Each fact is returned
    with its status after each run, which shows the pending facts that the second run resolved.
    """
    source = ScoreboardFolder(spark, data_dir)
    warehouse = create_scratch_store(spark)
    import_control_log(warehouse, source.control_log())
    if watermark := Checkpoints.of_warehouse(warehouse.snapshot()).watermark:
        run_load(source, warehouse, watermark, LoadMode.SEED)
    seed_snapshot = warehouse.snapshot()
    extract = Extract(source, run_load(source, warehouse, SNAPSHOT_AT).window)

    def compare_statuses(fact: Fact) -> DataFrame:
        """Join current and seeded statuses. All joins use `id`, so the facts are shuffled once."""
        extracted_ids = extract.taken(fact.source).selectExpr("id", "true AS is_taken")
        previous = get_current_facts(seed_snapshot, fact).selectExpr(
            "id", "status AS earlier_status"
        )
        current = conform_plays(
            get_current_facts(warehouse.snapshot(), fact), fact, "team_id", "status"
        )
        return size_aware_join(
            size_aware_join(current, extracted_ids, "id", "left"),
            previous,
            "id",
            "left",
        )

    return union_all(map(compare_statuses, FACTS)).selectExpr(
        "kind",
        "id",
        "match_id",
        "measure",
        "team_id",
        "is_taken IS TRUE AS in_window",
        "status",
        "earlier_status",
    )


WAREHOUSE_INCREMENTAL_LOAD_SQL = f"""{LOADED_CTES}, {CHECKPOINTS_CTE}, stamps AS (
    SELECT *, (SELECT last_run_ts FROM checkpoints WHERE process_name = 'main') AS w,
           TIMESTAMP '2025-11-01' AS run_at
    FROM (SELECT kind, id, created_at, updated_at, NULL AS starts_at FROM plays
          UNION ALL SELECT 'team', team_id, created_at, updated_at, NULL FROM src_team
          UNION ALL SELECT 'match', match_id, created_at, updated_at, starts_at FROM src_match
                    WHERE starts_at IS NOT NULL)
), taken AS (
    SELECT kind, id, coalesce(created_at < w, false) AS earlier,
           coalesce(w IS NULL OR created_at BETWEEN w AND run_at OR updated_at BETWEEN w AND run_at
                    OR starts_at BETWEEN w AND run_at, false) AS in_window
    FROM stamps WHERE earlier OR in_window
)
SELECT c.kind, c.id, c.match_id, c.measure, c.team_id, f.in_window,
       CASE WHEN c.measure IS NULL THEN 'rejected'
            WHEN m.id IS NOT NULL AND t.id IS NOT NULL THEN 'loaded' ELSE 'pending' END AS status,
       CASE WHEN NOT f.earlier THEN NULL WHEN c.measure IS NULL THEN 'rejected'
            WHEN m.earlier AND t.earlier THEN 'loaded' ELSE 'pending' END AS earlier_status
FROM credited c
JOIN taken f ON f.kind = c.kind AND f.id = c.id
LEFT JOIN taken m ON m.kind = 'match' AND m.id = c.match_id
LEFT JOIN taken t ON t.kind = 'team' AND t.id = c.team_id
"""


def warehouse_backfill_load(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = RANGE_START,
    end: TimestampLike = RANGE_END,
) -> DataFrame:
    """Seed a warehouse up to `start`, backfill to `end`, and return row counts before and after.

    A backfill manually reloads a range, e.g. after an outage. It upserts, so it can overlap earlier
    loads, and it does not advance the watermark, so the next incremental load skips nothing.
    """
    source = ScoreboardFolder(spark, data_dir)
    warehouse = create_scratch_store(spark)
    run_load(source, warehouse, start, LoadMode.SEED)
    before = warehouse.snapshot()
    report = run_load(source, warehouse, SNAPSHOT_AT, start=start, end=end)
    after = warehouse.snapshot()

    def count_stored_rows(snapshot: Snapshot, count_column: str) -> DataFrame:
        tables = {
            table.name: snapshot.read(target)
            for table, target in COUNTED_TABLES.items()
        }
        return row_counts(tables).toDF("table_name", count_column)

    watermark = Checkpoints.of_warehouse(after).watermark
    extract_counts = create_literal_df(
        spark,
        {"table_name": "string", "rows_taken": "bigint", "watermark": "timestamp_ntz"},
        [
            {"table_name": name, "rows_taken": row_count, "watermark": watermark}
            for name, row_count in report.rows_taken.items()
        ],
    )
    return (
        extract_counts.join(count_stored_rows(before, "rows_before"), "table_name")
        .join(count_stored_rows(after, "rows_after"), "table_name")
        .selectExpr("* EXCEPT (watermark)", "watermark")
    )


WAREHOUSE_BACKFILL_LOAD_SQL = f"""{LOADED_CTES}, taken AS (
    SELECT *, created_at < '2025-10-01' AS earlier,
           coalesce(created_at BETWEEN '2025-10-01' AND '2025-10-29'
                    OR updated_at BETWEEN '2025-10-01' AND '2025-10-29'
                    OR starts_at BETWEEN '2025-10-01' AND '2025-10-29', false) AS in_range
    FROM (SELECT kind AS table_name, id, created_at, updated_at, NULL AS starts_at FROM plays
          UNION ALL SELECT 'team', team_id, created_at, updated_at, NULL FROM src_team
          UNION ALL SELECT 'player', player_id, created_at, updated_at, NULL FROM src_player
          UNION ALL SELECT 'match', match_id, created_at, updated_at, starts_at FROM src_match)
), stored AS (
    SELECT table_name, earlier AS was_stored, earlier OR in_range AS is_stored FROM taken
    WHERE table_name = 'team'
       OR table_name = 'player' AND id IN (SELECT player_id FROM players)
       OR table_name = 'match' AND starts_at IS NOT NULL
    UNION ALL
    SELECT f.kind, p.earlier AND m.earlier AND t.earlier,
           (p.earlier OR p.in_range) AND (m.earlier OR m.in_range) AND (t.earlier OR t.in_range)
    FROM facts f
    JOIN taken p ON p.table_name = f.kind AND p.id = f.id
    JOIN taken m ON m.table_name = 'match' AND m.id = f.match_id
    JOIN taken t ON t.table_name = 'team' AND t.id = f.team_id
)
SELECT n.table_name,
       (SELECT count(*) FROM taken WHERE table_name = n.table_name AND in_range) AS rows_taken,
       (SELECT count(*) FROM stored WHERE table_name = n.table_name AND was_stored) AS rows_before,
       (SELECT count(*) FROM stored WHERE table_name = n.table_name AND is_stored) AS rows_after,
       TIMESTAMP '2025-10-01' AS watermark
FROM (SELECT unnest(['team', 'player', 'match', 'score', 'foul']) AS table_name) n
"""


def lookback_extract(
    spark: SparkSession,
    data_dir: str,
    run_at: TimestampLike = SNAPSHOT_AT,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Write the five extracts for the last `days` days and count rows and distinct event seconds.

    A lookback ignores the watermark, so it catches rows whose audit timestamps were set late. The
    counts show how large such a load would be.
    """
    window = LoadWindow.choose(run_at, LoadMode.LOOKBACK, lookback_days=days)
    extract = Extract(ScoreboardFolder(spark, data_dir), window)
    saved_extracts = create_scratch_store(spark, "extracts").save_all(
        extract.with_lookups()
    )
    timestamps = union_all(
        saved_extracts[name].selectExpr(f"{column} AS starts_at")
        for name, column in (
            ("match", "starts_at"),
            ("score", "event_ts"),
            ("foul", "event_ts"),
        )
    )
    return row_counts(
        {**saved_extracts, "time": build_time_dimension_rows(timestamps)},
        "extract_name",
    )


LOOKBACK_EXTRACT_SQL = f"""{LOADED_CTES}, extracted AS (
    SELECT * FROM (
        SELECT kind AS extract_name, created_at, updated_at, starts_at FROM credited WHERE has_match
        UNION ALL SELECT 'team', created_at, updated_at, NULL FROM src_team
        UNION ALL SELECT 'player', created_at, updated_at, NULL
                  FROM src_player SEMI JOIN src_team USING (team_id)
        UNION ALL SELECT 'match', created_at, updated_at, starts_at FROM src_match)
    WHERE created_at BETWEEN '2025-10-02' AND '2025-11-01'
       OR updated_at BETWEEN '2025-10-02' AND '2025-11-01'
       OR extract_name = 'match' AND starts_at BETWEEN '2025-10-02' AND '2025-11-01'
)
SELECT extract_name, count(created_at) AS row_count
FROM (SELECT unnest(['team', 'player', 'match', 'score', 'foul']) AS extract_name)
LEFT JOIN extracted USING (extract_name)
GROUP BY extract_name
UNION ALL SELECT 'time', count(DISTINCT date_trunc('second', starts_at)) FROM extracted
"""


def incremental_audit_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of every source table created or updated since the logged watermark.

    This previews the next incremental load, with the reason each row is selected. Matches that
    start in the window are also selected. Without a watermark, all rows are selected.
    """
    source = ScoreboardFolder(spark, data_dir)
    watermark = Checkpoints.of_log(source.control_log()).watermark
    return audit_scan(source, LoadWindow.choose(SNAPSHOT_AT, watermark=watermark))


INCREMENTAL_AUDIT_SCAN_SQL = f"""{LOADED_CTES}, {CHECKPOINTS_CTE}, stamps AS (
    SELECT *, (SELECT last_run_ts FROM checkpoints WHERE process_name = 'main') AS w
    FROM (SELECT 'match' AS table_name, match_id::TEXT AS row_key, created_at, updated_at, starts_at
          FROM src_match
          UNION ALL SELECT 'venue', venue_id::TEXT, created_at, updated_at, NULL FROM src_venue
          UNION ALL SELECT 'team', team_id::TEXT, created_at, updated_at, NULL FROM src_team
          UNION ALL SELECT 'player', player_id::TEXT, created_at, updated_at, NULL FROM src_player
          UNION ALL SELECT 'period', concat_ws(':', match_id, period_id, team_id),
                           created_at, updated_at, NULL FROM src_period
          UNION ALL SELECT kind, id::TEXT, created_at, updated_at, NULL FROM plays)
)
SELECT table_name, row_key, created_at, updated_at,
       CASE WHEN w IS NULL THEN 'first_run'
            WHEN created_at BETWEEN w AND '2025-11-01' THEN 'created'
            WHEN updated_at BETWEEN w AND '2025-11-01' THEN 'updated'
            WHEN starts_at BETWEEN w AND '2025-11-01' THEN 'starts' END AS reason
FROM stamps WHERE reason IS NOT NULL
"""


def latest_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest checkpoint (watermark or LSN) for each process.

    Shows where each job would resume. The latest row is used even if it rewinds the position,
    because that is how a replay is requested.
    """
    return get_latest_checkpoints(
        ScoreboardFolder(spark, data_dir).control_log()
    ).selectExpr(
        "process_name",
        "id",
        "last_run_ts",
        "nullif(hex(last_lsn), '') AS last_lsn",
        "processed",
        "note",
    )


LATEST_CHECKPOINT_SQL = f"""
WITH {CHECKPOINTS_CTE}
SELECT process_name, id, last_run_ts, nullif(hex(last_lsn), '') AS last_lsn, processed, note
FROM checkpoints
FULL JOIN (SELECT unnest(['main', 'venue', 'team', 'player', 'match', 'period', 'score', 'foul'])
                  AS process_name) USING (process_name)
"""


def _load_resolved_facts(spark: SparkSession, data_dir: str, fact: Fact) -> DataFrame:
    warehouse = build_loaded_warehouse(
        spark, data_dir, ["team", "player", "match", fact.kind]
    )
    return get_current_facts(warehouse.snapshot(), fact).selectExpr(
        "id",
        "match_id",
        "team_id",
        "IF(player_sk IS NULL, NULL, player_id) AS player_id",
        "period_no",
        fact.measure,
        fact.type_column,
        "event_ts",
        f"{truncate_to_second('event_ts')} AS event_second",
        "IF(status = 'pending', reason, status) AS status",
    )


_RESOLVED_FACTS_SQL = f"""{LOADED_CTES}
SELECT id, match_id, c.team_id, p.player_id, period_no, measure AS {{measure}},
       NULL::TEXT AS {{type_column}}, starts_at AS event_ts,
       date_trunc('second', starts_at) AS event_second,
       CASE WHEN measure IS NULL THEN 'rejected' WHEN starts_at IS NULL THEN 'no_match'
            WHEN t.team_id IS NULL THEN 'no_team' ELSE 'loaded' END AS status
FROM credited c
LEFT JOIN players p ON p.player_id = c.player_id
LEFT JOIN src_team t ON t.team_id = c.team_id
WHERE kind = '{{kind}}'
"""


def load_score_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each score to loaded, pending or rejected, and return its resolved attributes.

    The team and period number come from the score's period, with the home team as the fallback.
    The event time comes from its match. `status` explains why a score is not in the star schema.
    """
    return _load_resolved_facts(spark, data_dir, SCORES)


LOAD_SCORE_FACTS_SQL = _RESOLVED_FACTS_SQL.format(
    kind="score", measure="points", type_column="shot_type"
)


def load_foul_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each foul to loaded, pending or rejected, and return its resolved attributes.

    The team and period number come from the foul's period, with the home team as the fallback.
    The event time comes from its match. `status` explains why a foul is not in the star schema.
    """
    return _load_resolved_facts(spark, data_dir, FOULS)


LOAD_FOUL_FACTS_SQL = _RESOLVED_FACTS_SQL.format(
    kind="foul", measure="foul_count", type_column="foul_type"
)
