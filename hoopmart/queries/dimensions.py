"""Dimension maintenance: batch merges, CDC merges, surrogate keys and the time dimension.

Surrogate key values are implementation-defined, so the SQL statements here omit those columns.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopmart.operators.changes import IS_UPSERT, last_images
from hoopmart.operators.merge import merge_outcomes
from hoopmart.operators.rows import union_all
from hoopmart.queries.inputs import (
    FEED_ENDS_AT,
    build_loaded_warehouse,
    create_scratch_store,
    build_replicated_warehouse,
)
from hoopmart.queries.shared_sql import REPLICATED_CTES
from hoopmart.session import run_concurrently
from hoopmart.sources.catalog import MATCH, PLAYER, TEAM, VENUE
from hoopmart.sources.feed import changes_of, in_tables_sql, filter_valid_changes
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.store import Store
from hoopmart.warehouse.deletes import DeletePolicy
from hoopmart.warehouse.dimensions import (
    conform_matches,
    conform_players,
    conform_teams,
    extend_key_map,
    extend_time_dimension,
    build_key_map,
    merge_dimension,
    reject_unscheduled,
)
from hoopmart.warehouse.tables import (
    DIM_MATCH,
    DIM_PLAYER,
    DIM_TEAM,
    DIM_TIME,
    DIM_VENUE,
    Dimension,
)

_PLAYER_COMPARE_COLUMNS = (
    "first_name",
    "last_name",
    "jersey",
    "age",
    "height_cm",
    "nationality",
)
_MATCH_COMPARE_COLUMNS = ("starts_at", "home_team", "away_team", "venue")


def _merge_later_extract(
    warehouse: Store,
    dimension: Dimension,
    updates: DataFrame,
    compare_columns: Sequence[str],
) -> DataFrame:
    with warehouse.transaction() as transaction:
        before_merge = transaction.read(dimension)
        merge_dimension(transaction, dimension, updates, FEED_ENDS_AT, whole_rows=True)
    return merge_outcomes(
        before_merge, warehouse.read(dimension), dimension.key, compare_columns
    )


def merge_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the teams, merge a later extract, and return each row with its merge outcome.

    The dimension is SCD Type 1: values are overwritten under the same surrogate key, so facts
    stay linked, and `valid_from` is reset only if the name or city changed.
    """
    source = ScoreboardFolder(spark, data_dir)
    latest_images = last_images(changes_of(source.changes(), TEAM), TEAM.key)
    warehouse = build_loaded_warehouse(spark, data_dir, ["team"])
    teams = conform_teams(latest_images, source.read(VENUE))
    return _merge_later_extract(warehouse, DIM_TEAM, teams, ["team_name", "city"])


MERGE_TEAM_SQL = f"""{REPLICATED_CTES}, later AS (
    SELECT team_id, coalesce(team_name, '') AS team_name, nullif(v.venue_name, '') AS city
    FROM last_images LEFT JOIN src_venue v USING (venue_id) WHERE table_name = 'team'
), merged AS (
    SELECT n.*, CASE WHEN o.team_id IS NULL THEN 'inserted' WHEN n IS DISTINCT FROM o THEN 'updated'
                     ELSE 'unchanged' END AS outcome
    FROM later n LEFT JOIN teams o USING (team_id)
    UNION ALL SELECT *, 'unchanged' FROM teams ANTI JOIN later USING (team_id)
)
SELECT team_id, team_name, city, NULL::TEXT AS code, true AS active,
       if(outcome = 'unchanged', '2025-11-01', '2026-02-01')::TIMESTAMP AS valid_from,
       NULL::TIMESTAMP AS valid_to, outcome
FROM merged
"""


def merge_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the players, merge a later extract, and return each row with its merge outcome.

    A change of name, jersey or team resets `valid_from`; a change of age or height does not.
    Players with an unknown team are excluded.
    """
    source = ScoreboardFolder(spark, data_dir)
    latest_images = last_images(changes_of(source.changes(), PLAYER), PLAYER.key)
    warehouse = build_loaded_warehouse(spark, data_dir, ["player"])
    players = conform_players(latest_images, source.read(TEAM), require_team=True)
    compare_columns = [*_PLAYER_COMPARE_COLUMNS, "current_team"]
    return _merge_later_extract(warehouse, DIM_PLAYER, players, compare_columns).drop(
        "valid_to"
    )


MERGE_PLAYER_SQL = f"""{REPLICATED_CTES}, later AS (
    SELECT player_id, coalesce(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
           jersey, age, trunc(height)::INT AS height_cm, nationality,
           nullif(t.team_name, '') AS current_team
    FROM last_images JOIN src_team t USING (team_id) WHERE table_name = 'player'
), merged AS (
    SELECT n.*,
           CASE WHEN o.player_id IS NULL THEN 'inserted' WHEN n IS DISTINCT FROM o THEN 'updated'
                ELSE 'unchanged' END AS outcome,
           (n.first_name, n.last_name, n.jersey, n.current_team)
               IS DISTINCT FROM (o.first_name, o.last_name, o.jersey, o.current_team) AS is_reset
    FROM later n LEFT JOIN players o USING (player_id)
    UNION ALL SELECT *, 'unchanged', false FROM players ANTI JOIN later USING (player_id)
)
SELECT player_id, first_name, last_name, jersey, NULL::TEXT AS court_position, age, height_cm,
       nationality, current_team, if(is_reset, '2026-02-01', '2025-11-01')::TIMESTAMP AS valid_from,
       outcome
FROM merged
"""


def merge_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the matches, merge a later extract, and return each row with its merge outcome.

    Team and venue names are denormalized onto the match, so reports need no further lookup. Matches
    without a start time are quarantined, and `valid_from` is never reset.
    """
    source = ScoreboardFolder(spark, data_dir)
    warehouse = build_loaded_warehouse(spark, data_dir, ["match"])
    with warehouse.transaction() as transaction:
        reject_unscheduled(
            transaction, last_images(changes_of(source.changes(), MATCH), MATCH.key)
        )
    latest_images = last_images(
        filter_valid_changes(source.changes(), MATCH), MATCH.key
    )
    matches = conform_matches(latest_images, source.read(TEAM), source.read(VENUE))
    return _merge_later_extract(
        warehouse, DIM_MATCH, matches, _MATCH_COMPARE_COLUMNS
    ).selectExpr(
        "match_sk",
        "match_id",
        *_MATCH_COMPARE_COLUMNS,
        "tournament",
        "season",
        "valid_from",
        "outcome",
    )


MERGE_MATCH_SQL = f"""{REPLICATED_CTES}, later AS (
    SELECT match_id, starts_at, h.team_name AS home_team, a.team_name AS away_team,
           v.venue_name AS venue
    FROM last_valid m
    LEFT JOIN src_team h ON h.team_id = m.home_team_id
    LEFT JOIN src_team a ON a.team_id = m.away_team_id
    LEFT JOIN src_venue v ON v.venue_id = m.venue_id
    WHERE table_name = 'match'
), merged AS (
    SELECT n.*,
           CASE WHEN o.match_id IS NULL THEN 'inserted' WHEN n IS DISTINCT FROM o THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM later n LEFT JOIN matches o USING (match_id)
    UNION ALL SELECT *, 'unchanged' FROM matches ANTI JOIN later USING (match_id)
)
SELECT * EXCLUDE (outcome), NULL::TEXT AS tournament, NULL::TEXT AS season,
       if(outcome = 'inserted', '2026-02-01', '2025-11-01')::TIMESTAMP AS valid_from, outcome
FROM merged
"""


def cdc_insert_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the venues and return each venue's name history, flagging the current name.

    Venue rows are never overwritten, so a rename inserts a new row. `is_new` flags names that were
    not in the snapshot.
    """
    warehouse = build_replicated_warehouse(spark, data_dir, ["venue"], ["venue"])
    snapshot = ScoreboardFolder(spark, data_dir).read(VENUE)
    snapshot_keys = snapshot.selectExpr(*DIM_VENUE.key, "true AS known")
    return (
        warehouse.read(DIM_VENUE)
        .join(snapshot_keys, list(DIM_VENUE.key), "left")
        .selectExpr(
            "venue_sk",
            *DIM_VENUE.key,
            "city",
            "country",
            "known IS NULL AS is_new",
            "is_current",
        )
    )


CDC_INSERT_VENUES_SQL = f"""{REPLICATED_CTES}, sightings AS (
    SELECT venue_id, venue_name, lsn,
           row_number() OVER (PARTITION BY venue_id ORDER BY lsn IS NULL, lsn DESC, seq DESC) AS age
    FROM (FROM src_venue UNION ALL BY NAME FROM images WHERE table_name = 'venue')
    WHERE venue_name <> ''
)
SELECT venue_id, venue_name, NULL::TEXT AS city, NULL::TEXT AS country,
       bool_and(lsn IS NOT NULL) AS is_new, min(age) = 1 AS is_current
FROM sightings GROUP BY venue_id, venue_name
"""


def cdc_merge_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the teams, marking those deleted in the source as inactive.

    Teams are soft-deleted because historical facts still reference them. Changes without an id or a
    name are quarantined.
    """
    delete_policy = DeletePolicy(teams="deactivate")
    warehouse = build_replicated_warehouse(
        spark, data_dir, ["team"], ["team"], delete_policy
    )
    return warehouse.read(DIM_TEAM).drop("valid_to")


CDC_MERGE_TEAM_SQL = f"""{REPLICATED_CTES}
SELECT team_id, team_name, city, NULL::TEXT AS code, active,
       if(team_id IN (SELECT team_id FROM teams), '2025-11-01', '2026-02-01')::TIMESTAMP
           AS valid_from
FROM teams_now
"""


def cdc_merge_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate teams and then players, resolving team names as of the end of the pass.

    Unlike the batch load, this keeps players with an unknown team, since the team may arrive late.
    A player transfer does not rewrite any facts.
    """
    tables = ["team", "player"]
    warehouse = build_replicated_warehouse(spark, data_dir, tables, tables)
    return warehouse.read(DIM_PLAYER).drop("court_position", "valid_to")


CDC_MERGE_PLAYER_SQL = f"""{REPLICATED_CTES}, changed AS (
    SELECT player_id, first_name, nullif(last_name, '') AS last_name, jersey, age,
           trunc(height)::INT AS height_cm, nationality, nullif(t.team_name, '') AS current_team
    FROM last_valid LEFT JOIN teams_now t USING (team_id) WHERE table_name = 'player'
)
SELECT *, if(player_id IN (SELECT player_id FROM players), '2025-11-01', '2026-02-01')::TIMESTAMP
              AS valid_from
FROM (FROM changed UNION ALL FROM players ANTI JOIN changed USING (player_id))
"""


def cdc_merge_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate venues, teams and then matches, resolving names as of the end of the pass.

    A rescheduled match keeps its surrogate key, so none of its facts is rewritten.
    """
    tables = ["venue", "team", "match"]
    matches = build_replicated_warehouse(spark, data_dir, tables, tables).read(
        DIM_MATCH
    )
    return matches.selectExpr(
        "match_sk", "match_id", *_MATCH_COMPARE_COLUMNS, "valid_from"
    )


CDC_MERGE_MATCH_SQL = f"""{REPLICATED_CTES}, venues_now AS (
    SELECT venue_id, nullif(venue_name, '') AS venue_name
    FROM (FROM src_venue UNION ALL BY NAME FROM last_valid WHERE table_name = 'venue')
    QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY lsn IS NULL) = 1
), changed AS (
    SELECT match_id, starts_at, h.team_name AS home_team, a.team_name AS away_team,
           v.venue_name AS venue
    FROM last_valid m
    LEFT JOIN teams_now h ON h.team_id = m.home_team_id
    LEFT JOIN teams_now a ON a.team_id = m.away_team_id
    LEFT JOIN venues_now v ON v.venue_id = m.venue_id
    WHERE table_name = 'match'
)
SELECT *, if(match_id IN (SELECT match_id FROM matches), '2025-11-01', '2026-02-01')::TIMESTAMP
              AS valid_from
FROM (FROM changed UNION ALL FROM matches ANTI JOIN changed USING (match_id))
"""


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the snapshot's matches, then add new timestamps from the feed.

    It contains only match start times, at one-second grain, with their calendar attributes. The key
    is derived from the timestamp, so facts can compute it without a join.
    """
    source = ScoreboardFolder(spark, data_dir)
    warehouse = create_scratch_store(spark)
    match_upserts = source.changes().filter(f"{in_tables_sql([MATCH])} AND {IS_UPSERT}")
    for matches in (source.read(MATCH), match_upserts):
        with warehouse.transaction() as transaction:
            extend_time_dimension(transaction, matches)
    return warehouse.read(DIM_TIME)


LOAD_DIM_TIME_SQL = """
SELECT strftime(ts, '%Y%m%d%H%M%S')::BIGINT AS time_sk, ts AS second_ts, ts::DATE AS calendar_date,
       year(ts)::INT AS year_no, month(ts)::INT AS month_no, day(ts)::INT AS day_no,
       quarter(ts)::INT AS quarter_no, hour(ts)::INT AS hour_no, minute(ts)::INT AS minute_no,
       second(ts)::INT AS second_no, strftime(ts, '%b') AS month_name,
       strftime(ts, '%a') AS day_name
FROM (SELECT date_trunc('second', starts_at) AS ts FROM src_match
      UNION
      SELECT date_trunc('second', starts_at) FROM cdc_changes
      WHERE table_name = 'match' AND op IN (2, 4))
WHERE ts IS NOT NULL
"""


def surrogate_key_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team, player and match surrogate key maps after the snapshot and feed loads.

    Facts reference surrogate keys, so a key must never change once assigned. Comparing the maps
    from both loads shows that existing keys are stable and that new keys are higher.
    """
    source = ScoreboardFolder(spark, data_dir)
    key_map_store = create_scratch_store(spark, "key-maps")
    tables = (TEAM, PLAYER, MATCH)
    upserts = source.changes().filter(IS_UPSERT)
    snapshots = []
    for read_rows in (source.read, partial(changes_of, upserts)):
        with key_map_store.transaction() as transaction:
            assign_keys = partial(extend_key_map, transaction)
            run_concurrently(
                spark,
                *(partial(assign_keys, table, read_rows(table)) for table in tables),
            )
        snapshots.append(key_map_store.snapshot())
    first_snapshot, second_snapshot = snapshots
    return union_all(
        second_snapshot.read(build_key_map(table))
        .join(
            first_snapshot.read(build_key_map(table)).toDF("natural_key", "first_sk"),
            "natural_key",
            "left",
        )
        .selectExpr(
            f"'{table.name}' AS dimension_name",
            "natural_key",
            "IF(first_sk IS NULL, 2, 1) AS load_no",
            "first_sk",
            "surrogate_key",
        )
        for table in tables
    )


SURROGATE_KEY_MAPS_SQL = f"""{REPLICATED_CTES}
SELECT dimension_name, natural_key, min(load_no) AS load_no
FROM (SELECT 'team' AS dimension_name, team_id AS natural_key, 1 AS load_no FROM src_team
      UNION ALL SELECT 'player', player_id, 1 FROM src_player
      UNION ALL SELECT 'match', match_id, 1 FROM src_match
      UNION ALL SELECT table_name, row_key::BIGINT, 2 FROM images
                WHERE table_name IN ('team', 'player', 'match'))
GROUP BY ALL
"""
