"""Batch loads and CDC replication that refresh report tables and invalidate the report cache."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hoopmart.operators.joins import size_aware_join
from hoopmart.operators.rows import row_counts, union_all
from hoopmart.plans import cache
from hoopmart.plans.extract import LoadMode
from hoopmart.plans.serving import CACHE_LISTING, REPORT_INPUTS, ReportTables
from hoopmart.queries.dimensions import CDC_MERGE_MATCH_SQL
from hoopmart.queries.inputs import (
    FEED_ENDS_AT,
    SNAPSHOT_AT,
    build_loaded_warehouse,
    create_scratch_store,
)
from hoopmart.queries.reports import INVALIDATE_CLOSED_MATCHES_SQL, MATCH_ROSTER_SQL
from hoopmart.queries.shared_sql import CHECKPOINTS_CTE, LOADED_CTES, REPLICATED_CTES
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.table import Table
from hoopmart.streaming.replicator import Replicator
from hoopmart.warehouse.control import Checkpoints

_REPORT_TOTAL_EXPRS = {
    "match_history": "home_points + away_points",
    "top_scorers": "total_points",
    "team_fouls_30d": "fouls_30d",
}
_STALE_KEYS = Table(cache.STALE_KEYS, {"match_id": "bigint", "was_cached": "boolean"})


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, materialize its six reports, and return their row counts.

    This lets the report service read small tables instead of the fact tables. All six are built
    from the same warehouse snapshot and published together.
    """
    reports = ReportTables(
        build_loaded_warehouse(spark, data_dir), create_scratch_store(spark, "reports")
    )
    reports.refresh(SNAPSHOT_AT)
    return row_counts(reports.register_views(), "report_name")


REFRESH_REPORTS_SQL = f"""{LOADED_CTES}
SELECT 'active_teams' AS report_name, count(*) AS row_count FROM teams
UNION ALL SELECT 'players_by_team', count(*) FROM players JOIN teams ON team_name = current_team
UNION ALL SELECT 'match_history', count(*) FROM matches
UNION ALL SELECT 'match_roster', count(*) FROM ({MATCH_ROSTER_SQL})
UNION ALL SELECT 'top_scorers', count(DISTINCT player_id)
          FROM facts JOIN players USING (player_id) WHERE kind = 'score'
UNION ALL SELECT 'team_fouls_30d', count(DISTINCT team_name)
          FROM facts WHERE kind = 'foul' AND starts_at >= '2025-10-02'
"""


def _measure_output_sizes(reports: ReportTables, suffix: str) -> DataFrame:
    def measure_output(name: str, df: DataFrame) -> DataFrame:
        total_expr = (
            f"coalesce(sum({_REPORT_TOTAL_EXPRS[name]}), 0)"
            if name in _REPORT_TOTAL_EXPRS
            else "bigint(NULL)"
        )
        return df.selectExpr(
            f"'{name}' AS output_name",
            f"count(*) AS rows_{suffix}",
            f"{total_expr} AS total_{suffix}",
        )

    cache_keys = reports.store.read(CACHE_LISTING).select("cache_key").distinct()
    outputs = {name: reports.read(name) for name in REPORT_INPUTS} | {
        CACHE_LISTING.name: cache_keys
    }
    return union_all(measure_output(name, df) for name, df in outputs.items())


def load_refresh_invalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline and return each output's row count and total before and after.

    The incremental load, report refresh and cache invalidation run in a single call, so a
    scheduler cannot skip or reorder them.
    """
    source = ScoreboardFolder(spark, data_dir)
    reports = ReportTables(
        create_scratch_store(spark), create_scratch_store(spark, "reports")
    )
    if watermark := Checkpoints.of_log(source.control_log()).watermark:
        reports.load(source, watermark, mode=LoadMode.SEED, today=SNAPSHOT_AT)
    else:
        reports.refresh(SNAPSHOT_AT)
    reports.adopt_cache_listing(source.report_cache())
    sizes_before = _measure_output_sizes(reports, "before")
    reports.load(source, SNAPSHOT_AT)
    return sizes_before.join(
        _measure_output_sizes(reports, "after"), "output_name"
    ).select("output_name", "rows_before", "rows_after", "total_before", "total_after")


LOAD_REFRESH_INVALIDATE_SQL = f"""{LOADED_CTES}, {CHECKPOINTS_CTE}, runs(run) AS (
    VALUES ('before'), ('after')
), taken AS (
    SELECT run, kind, id
    FROM runs, (SELECT max(last_run_ts) AS w FROM checkpoints WHERE process_name = 'main'),
         (SELECT kind, id, created_at, updated_at, NULL AS starts_at FROM plays
          UNION ALL SELECT 'team', team_id, created_at, updated_at, NULL FROM src_team
          UNION ALL SELECT 'player', player_id, created_at, updated_at, NULL FROM src_player
          UNION ALL SELECT 'match', match_id, created_at, updated_at, starts_at FROM src_match)
    WHERE created_at < w OR run = 'after' AND (
        w IS NULL OR created_at BETWEEN w AND '2025-11-01' OR updated_at BETWEEN w AND '2025-11-01'
        OR starts_at BETWEEN w AND '2025-11-01')
), stored_teams AS (
    SELECT run, teams.* FROM teams JOIN taken ON kind = 'team' AND id = team_id
), stored_players AS (
    SELECT run, players.* FROM players JOIN taken ON kind = 'player' AND id = player_id
), stored_matches AS (
    SELECT run, match_id, home_team, away_team
    FROM matches JOIN taken ON kind = 'match' AND id = match_id
), stored_facts AS (
    SELECT * FROM facts JOIN taken USING (kind, id) JOIN stored_matches USING (run, match_id)
    SEMI JOIN stored_teams USING (run, team_id)
), outputs(output_name, run, n, total) AS (
    SELECT 'active_teams', run, 1, 0 FROM stored_teams
    UNION ALL SELECT 'players_by_team', p.run, 1, 0
              FROM stored_players p JOIN stored_teams t USING (run) WHERE team_name = current_team
    UNION ALL SELECT 'match_history', run, 1, 0 FROM stored_matches
    UNION ALL SELECT 'match_history', run, 0, measure
              FROM stored_facts, unnest([home_team, away_team]) s(side)
              WHERE kind = 'score' AND team_name = side
    UNION ALL SELECT 'match_roster', run, count(DISTINCT (match_id, player_id, team_name)), 0
              FROM stored_facts JOIN stored_players USING (run, player_id) GROUP BY run
    UNION ALL SELECT 'top_scorers', run, count(DISTINCT player_id), sum(measure)
              FROM stored_facts JOIN stored_players USING (run, player_id)
              WHERE kind = 'score' GROUP BY run
    UNION ALL SELECT 'team_fouls_30d', run, count(DISTINCT team_name), count(*)
              FROM stored_facts WHERE kind = 'foul' AND starts_at >= '2025-10-02' GROUP BY run
    UNION ALL SELECT 'report_cache', run, count(DISTINCT cache_key), 0 FROM report_cache, runs
              WHERE run = 'before' OR NOT starts_with(cache_key, 'api:v1:') GROUP BY run
), names(output_name, has_total) AS (
    VALUES ('active_teams', NULL), ('players_by_team', NULL), ('match_history', 1),
           ('match_roster', NULL), ('top_scorers', 1), ('team_fouls_30d', 1), ('report_cache', NULL)
)
SELECT output_name,
       coalesce(sum(n) FILTER (run = 'before'), 0)::BIGINT AS rows_before,
       coalesce(sum(n) FILTER (run = 'after'), 0)::BIGINT AS rows_after,
       (has_total * coalesce(sum(total) FILTER (run = 'before'), 0))::BIGINT AS total_before,
       (has_total * coalesce(sum(total) FILTER (run = 'after'), 0))::BIGINT AS total_after
FROM names LEFT JOIN outputs USING (output_name) GROUP BY output_name, has_total
"""


def refresh_closed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the CDC feed, refresh the affected reports, and return each match as published.

    When a replication pass changes a match's plays, it republishes the match history and that
    match's roster and invalidates their cache keys, so users see results before the nightly run.
    """
    source = ScoreboardFolder(spark, data_dir)
    reports = ReportTables(
        build_loaded_warehouse(spark, data_dir), create_scratch_store(spark, "reports")
    )
    reports.refresh(SNAPSHOT_AT, ["match_history", "match_roster"])
    reports.adopt_cache_listing(source.report_cache())
    options = {
        "isolate_errors": False,
        "clock": lambda: FEED_ENDS_AT,
        "follower": reports,
    }
    Replicator(reports.warehouse, **options).apply(source.changes())

    roster_counts = (
        reports.read("match_roster").groupBy("match_id").agg(expr("count(*) AS listed"))
    )
    stale_keys = reports.store.read(_STALE_KEYS)
    history = size_aware_join(
        reports.read("match_history"), stale_keys, "match_id", "left"
    )
    return size_aware_join(history, roster_counts, "match_id", "left").selectExpr(
        "match_id",
        "starts_at",
        "home_team",
        "away_team",
        "home_points",
        "away_points",
        "was_cached IS NOT NULL AS is_closed",
        "coalesce(listed, 0) AS roster_rows",
        "was_cached IS TRUE AS key_dropped",
    )


REFRESH_CLOSED_MATCHES_SQL = f"""{REPLICATED_CTES}, stale AS (
    {INVALIDATE_CLOSED_MATCHES_SQL}
), facts_now AS (
    SELECT c.*, team_name FROM credited_now c JOIN teams_now USING (team_id)
    WHERE starts_at IS NOT NULL
), shown_matches AS (
    SELECT match_id, starts_at, home_team, away_team FROM ({CDC_MERGE_MATCH_SQL})
    WHERE EXISTS (FROM stale)
    UNION ALL
    SELECT match_id, starts_at, home_team, away_team FROM matches WHERE NOT EXISTS (FROM stale)
), shown_facts AS (
    SELECT kind, match_id, team_name, measure FROM facts_now WHERE EXISTS (FROM stale)
    UNION ALL SELECT kind, match_id, team_name, measure FROM facts WHERE NOT EXISTS (FROM stale)
), rosters AS (
    SELECT match_id, player_id, team_name FROM facts_now SEMI JOIN stale USING (match_id)
    WHERE player_id IN (SELECT player_id FROM players
                        UNION SELECT player_id FROM last_valid WHERE table_name = 'player')
    UNION
    SELECT match_id, player_id, team_name
    FROM facts SEMI JOIN players USING (player_id) ANTI JOIN stale USING (match_id)
)
SELECT m.*,
       coalesce(sum(measure) FILTER (team_name = home_team), 0)::BIGINT AS home_points,
       coalesce(sum(measure) FILTER (team_name = away_team), 0)::BIGINT AS away_points,
       was_cached IS NOT NULL AS is_closed, coalesce(listed, 0) AS roster_rows,
       coalesce(was_cached, false) AS key_dropped
FROM shown_matches m
LEFT JOIN stale s ON s.match_id = m.match_id
LEFT JOIN (SELECT match_id, count(*) AS listed FROM rosters GROUP BY ALL) r
    ON r.match_id = m.match_id
LEFT JOIN shown_facts f ON f.match_id = m.match_id AND f.kind = 'score'
GROUP BY ALL
"""
