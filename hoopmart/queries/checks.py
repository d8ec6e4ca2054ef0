"""Reconciliation, post-load checks and data quality."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.operators.changes import last_images
from hoopmart.operators.rows import union_all
from hoopmart.plans import quality, reconcile, reports
from hoopmart.plans.history import plays_as_of
from hoopmart.queries.inputs import (
    SNAPSHOT_AT,
    build_loaded_star,
    build_loaded_warehouse,
    create_scratch_store,
    build_source_star,
)
from hoopmart.queries.shared_sql import LIVE_FACTS_CTES, LOADED_CTES, REPLICATED_CTES
from hoopmart.sources.catalog import TEAM
from hoopmart.sources.feed import filter_valid_changes
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.warehouse.facts import get_current_plays
from hoopmart.warehouse.plays import read_source_plays
from hoopmart.warehouse.tables import FACTS

_FACT_AND_TEAM_TABLES = ("team", "match", "score", "foul")


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and reconcile the row counts of five tables against the source.

    This daily check detects missing or duplicate rows: `mismatch_total` should be 0. The result is
    recorded without modifying the source or the warehouse.
    """
    tables = [table.name for table in reconcile.COUNTED_TABLES]
    warehouse = build_loaded_warehouse(spark, data_dir, tables).snapshot()
    results_store = create_scratch_store(spark, "reconciliation")
    return reconcile.reconcile(
        ScoreboardFolder(spark, data_dir), warehouse, results_store, SNAPSHOT_AT
    )


RECONCILE_COUNTS_SQL = f"""{LOADED_CTES}, counts(table_name, source_rows, warehouse_rows) AS (
    SELECT 'team', count(*), (SELECT count(*) FROM teams) FROM src_team
    UNION ALL SELECT 'player', count(*), (SELECT count(*) FROM players) FROM src_player
    UNION ALL SELECT 'match', count(*), (SELECT count(*) FROM matches) FROM src_match
    UNION ALL SELECT 'score', count(*), (SELECT count(*) FROM facts WHERE kind = 'score')
              FROM src_score
    UNION ALL SELECT 'foul', count(*), (SELECT count(*) FROM facts WHERE kind = 'foul')
              FROM src_foul
)
SELECT *, source_rows = warehouse_rows AS is_equal,
       count(*) FILTER (source_rows <> warehouse_rows) OVER () AS mismatch_total
FROM counts
"""


def reconcile_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and reconcile its facts against the source using a checksum per id block.

    Checksums detect an incorrect match, player, period or measure, which row counts miss, without a
    row-level join. Pending and rejected facts are included, so all blocks match after a correct load.
    """
    warehouse = build_loaded_warehouse(
        spark, data_dir, _FACT_AND_TEAM_TABLES
    ).snapshot()
    source_plays = read_source_plays(ScoreboardFolder(spark, data_dir))
    return reconcile.compare_block_checksums(source_plays, get_current_plays(warehouse))


RECONCILE_CHECKSUMS_SQL = f"""{LOADED_CTES}
SELECT kind, id - id % 1000 AS block_id, count(*) AS source_rows, count(*) AS warehouse_rows,
       true AS is_equal
FROM plays GROUP BY ALL
"""


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts that differ between the snapshot load and the source after the full change feed.

    Row counts only show that a mismatch exists. This identifies the facts to repair, labeling each
    as 'missing', 'extra' or 'different'.
    """
    source = ScoreboardFolder(spark, data_dir)
    star = build_loaded_star(spark, data_dir, *_FACT_AND_TEAM_TABLES)
    warehouse_facts = union_all(star.facts(fact) for fact in FACTS)
    return reconcile.compare_fact_rows(
        plays_as_of(source, source.changes()), warehouse_facts
    )


RECONCILE_ROWS_SQL = f"""{LIVE_FACTS_CTES}
SELECT kind, id,
       CASE WHEN w.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'different' END
           AS problem,
       s.match_id AS source_match_id, s.measure AS source_measure,
       w.match_id AS warehouse_match_id, w.measure AS warehouse_measure
FROM live s FULL JOIN facts w USING (kind, id)
WHERE (s.id, s.match_id, s.measure) IS DISTINCT FROM (w.id, w.match_id, w.measure)
"""


def check_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home and away point totals for every match that has scores.

    Compare these with known results after a load. They are consistent with the match history.
    """
    return reports.compute_match_totals(
        build_loaded_star(spark, data_dir, "team", "match", "score")
    )


CHECK_MATCH_TOTALS_SQL = f"""{LOADED_CTES}
SELECT match_id,
       coalesce(sum(measure) FILTER (team_name = home_team), 0)::BIGINT AS home_points,
       coalesce(sum(measure) FILTER (team_name = away_team), 0)::BIGINT AS away_points
FROM matches JOIN facts USING (match_id) WHERE kind = 'score' GROUP BY match_id
"""


def check_players_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players per team name, in descending order of count.

    After a load, an unusually high count suggests that multiple teams share a name.
    """
    return reports.count_players_per_team(
        build_loaded_star(spark, data_dir, "team", "player")
    )


CHECK_PLAYERS_PER_TEAM_SQL = f"""{LOADED_CTES}
SELECT team_name, count(*) AS players
FROM players JOIN teams ON team_name = current_team GROUP BY team_name
"""


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source values that violate a not-null or maximum length constraint.

    Parquet does not enforce these constraints, but a relational copy of the warehouse would.
    """
    return quality.find_column_violations(ScoreboardFolder(spark, data_dir))


CHECK_COLUMN_RULES_SQL = """
WITH cells(table_name, row_id, column_name, cell, is_required, most) AS (
    SELECT 'venue', venue_id, 'venue_name', venue_name, true, 120 FROM src_venue
    UNION ALL SELECT 'team', team_id, 'team_name', team_name, true, 120 FROM src_team
    UNION ALL SELECT 'team', team_id, 'city', city, false, 120 FROM src_team
    UNION ALL SELECT 'player', player_id, 'first_name', first_name, true, 120 FROM src_player
    UNION ALL SELECT 'player', player_id, 'last_name', last_name, false, 120 FROM src_player
    UNION ALL SELECT 'player', player_id, 'nationality', nationality, false, 80 FROM src_player
    UNION ALL SELECT 'match', match_id, 'starts_at', starts_at::TEXT, true, NULL FROM src_match
    UNION ALL SELECT 'score', id, 'match_id', match_id::TEXT, true, NULL FROM src_score
    UNION ALL SELECT 'score', id, 'points', points::TEXT, true, NULL FROM src_score
    UNION ALL SELECT 'foul', id, 'match_id', match_id::TEXT, true, NULL FROM src_foul
    UNION ALL SELECT 'foul', id, 'foul_count', foul_count::TEXT, true, NULL FROM src_foul
)
SELECT table_name, row_id, column_name, if(cell IS NULL, 'not_null', 'max_length') AS rule_name,
       length(cell)::INT AS text_length
FROM cells WHERE is_required AND cell IS NULL OR length(cell) > most
"""


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates in the keys that loads and reports assume to be unique.

    A period assigned to two teams makes attribution ambiguous, a duplicate team name merges teams
    in reports, and a reinserted id overwrites an earlier row.
    """
    source = ScoreboardFolder(spark, data_dir)
    return quality.find_key_violations(source, source.changes())


CHECK_UNIQUE_KEYS_SQL = f"""{REPLICATED_CTES}
SELECT check_name, key_value, count(*) AS occurrences
FROM (SELECT kind AS check_name, id::TEXT AS key_value FROM plays
      UNION ALL SELECT 'team', team_id::TEXT FROM src_team
      UNION ALL SELECT 'player', player_id::TEXT FROM src_player
      UNION ALL SELECT 'match', match_id::TEXT FROM src_match
      UNION ALL SELECT 'period', match_id || ':' || period_id FROM src_period
      UNION ALL SELECT 'team_name', team_name FROM src_team
      UNION ALL SELECT table_name, row_key FROM changes
                WHERE op = 2 AND table_name NOT IN ('venue', 'period'))
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scores and fouls whose match, time, team or player would not resolve in the star schema.

    Run this before a load to see which facts will be pending or lack a player, and the missing ids.
    """
    return quality.find_orphaned_facts(ScoreboardFolder(spark, data_dir))


CHECK_FOREIGN_KEYS_SQL = f"""{LOADED_CTES}
SELECT kind, id, 'match' AS reference_name, match_id AS missing_id FROM credited WHERE NOT has_match
UNION ALL SELECT kind, id, 'time', match_id FROM credited WHERE has_match AND starts_at IS NULL
UNION ALL SELECT kind, id, 'team', team_id FROM credited ANTI JOIN teams USING (team_id)
          WHERE has_match
UNION ALL SELECT kind, id, 'player', player_id FROM plays ANTI JOIN players USING (player_id)
          WHERE player_id IS NOT NULL
"""


def rename_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose reported score changes when the feed's team renames are applied.

    A match retains the team names it was stored with, and points are attributed by name, so a
    rename silently changes historical results.
    """
    changes = filter_valid_changes(ScoreboardFolder(spark, data_dir).changes(), TEAM)
    return reports.compute_rename_impact(
        build_source_star(spark, data_dir), last_images(changes, TEAM.key)
    )


RENAME_IMPACT_SQL = f"""{REPLICATED_CTES}
SELECT match_id,
       coalesce(sum(measure) FILTER (f.team_name = home_team), 0)::BIGINT AS home_before,
       coalesce(sum(measure) FILTER (f.team_name = away_team), 0)::BIGINT AS away_before,
       coalesce(sum(measure) FILTER (t.team_name = home_team), 0)::BIGINT AS home_after,
       coalesce(sum(measure) FILTER (t.team_name = away_team), 0)::BIGINT AS away_after
FROM facts f JOIN matches USING (match_id) JOIN teams_now t USING (team_id)
WHERE kind = 'score'
GROUP BY match_id HAVING home_before <> home_after OR away_before <> away_after
"""


def find_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate scores and fouls entered under different ids.

    Key checks cannot detect a scorer submitting the same play twice. A fact is flagged if an
    otherwise identical one was entered at most two seconds earlier.
    """
    return quality.find_duplicate_entries(ScoreboardFolder(spark, data_dir))


FIND_DOUBLE_ENTRIES_SQL = f"""{LOADED_CTES}
SELECT kind, id, match_id, lag(id) OVER alike AS previous_id,
       epoch_us(created_at) - lag(epoch_us(created_at)) OVER alike AS gap_micros
FROM plays WHERE match_id IS NOT NULL
WINDOW alike AS (PARTITION BY kind, match_id, player_id, period_id, measure ORDER BY created_at, id)
QUALIFY gap_micros <= 2000000
"""


def fact_attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts with uncertain team attribution and late-arriving facts per month.

    This shows how reliable team totals are and how long a load's lookback window must be.
    """
    return quality.attribution_by_month(ScoreboardFolder(spark, data_dir))


FACT_ATTRIBUTION_AUDIT_SQL = f"""{LOADED_CTES}
SELECT kind, date_trunc('month', starts_at)::DATE AS event_month, count(*) AS facts,
       count(*) FILTER (period_rows IS NULL) AS home_fallback,
       count(*) FILTER (period_rows > 1) AS ambiguous,
       count(period_rows) FILTER ((team_id IN (home_team_id, away_team_id)) IS NOT TRUE)
           AS outside_team,
       count(*) FILTER (created_at > starts_at + INTERVAL 24 HOURS) AS late_1d,
       count(*) FILTER (created_at > starts_at + INTERVAL 720 HOURS) AS late_30d
FROM credited WHERE starts_at IS NOT NULL GROUP BY ALL
"""
