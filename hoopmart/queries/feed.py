"""Reading, auditing and compacting the archived change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.times import TimestampLike
from hoopmart.plans import feed_audit
from hoopmart.queries.inputs import create_scratch_store, with_hex_lsn
from hoopmart.queries.shared_sql import CHECKPOINTS_CTE, REPLICATED_CTES
from hoopmart.sources.catalog import IMAGE_COLUMNS, SCORE
from hoopmart.sources.feed import scan_lsn_range
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.warehouse.control import Checkpoints

COMPACTION_CUTOFF = datetime(2026, 1, 25)


def cdc_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score table's changes from its checkpoint to the end of the feed.

    This is what the next polling pass would read: all operation types, deduplicated, starting
    strictly after the checkpoint LSN.
    """
    source = ScoreboardFolder(spark, data_dir)
    checkpoint_lsn = Checkpoints.of_log(source.control_log()).position(SCORE)
    return with_hex_lsn(scan_lsn_range(source.changes(), SCORE, after=checkpoint_lsn))


CDC_RANGE_SCAN_SQL = f"""{REPLICATED_CTES}, {CHECKPOINTS_CTE}
SELECT hex(lsn) AS lsn_hex, seq, op, commit_ts, id, match_id, player_id, period_id, points
FROM changes
WHERE table_name = 'score'
  AND lsn > coalesce((SELECT last_lsn FROM checkpoints WHERE process_name = 'score'), ''::BLOB)
"""


def cdc_lsn_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's minimum and maximum LSN and its number of unread changes.

    This shows the replication backlog and whether the retained feed still covers each table's
    checkpoint.
    """
    source = ScoreboardFolder(spark, data_dir)
    return feed_audit.feed_bounds(source.changes(), source.control_log())


CDC_LSN_BOUNDS_SQL = f"""{REPLICATED_CTES}, {CHECKPOINTS_CTE}
SELECT table_name, hex(min(lsn)) AS min_lsn, hex(max(lsn)) AS max_lsn,
       min(commit_ts) AS first_commit, max(commit_ts) AS last_commit, count(*) AS changes,
       count(*) FILTER (lsn > coalesce(last_lsn, ''::BLOB)) AS unread_changes
FROM changes LEFT JOIN checkpoints ON process_name = table_name GROUP BY table_name
"""


def cdc_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's net changes: the latest insert or update image for each key.

    Consumers that only need the final state apply one row per key. `is_deleted` is true if a delete
    follows the image.
    """
    net_changes = feed_audit.net_images(ScoreboardFolder(spark, data_dir).changes())
    metadata_columns = (
        "table_name",
        "row_key",
        "hex(lsn) AS lsn_hex",
        "seq",
        "images",
        "is_deleted",
    )
    return net_changes.selectExpr(*metadata_columns, *IMAGE_COLUMNS)


CDC_NET_CHANGES_SQL = f"""{REPLICATED_CTES}
SELECT table_name, row_key, hex(lsn) AS lsn_hex, seq,
       (SELECT count(*) FROM images i WHERE (i.table_name, i.row_key) = (l.table_name, l.row_key))
           AS images,
       EXISTS (FROM changes d WHERE d.table_name = l.table_name AND d.row_key = l.row_key
                                AND d.op = 1 AND (d.lsn, d.seq) > (l.lsn, l.seq)) AS is_deleted,
       * EXCLUDE (table_name, row_key, lsn, seq, op, commit_ts, captured_at, measure, is_complete)
FROM last_images l
"""


def detect_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each column value changed by an update.

    This audit trail compares each update's before and after images and classifies the change as
    'set', 'cleared' or 'altered'.
    """
    return with_hex_lsn(
        feed_audit.column_changes(ScoreboardFolder(spark, data_dir).changes())
    )


DETECT_COLUMN_CHANGES_SQL = """
WITH owned(table_name, column_name) AS (
    SELECT 'venue', unnest(['venue_id', 'venue_name'])
    UNION ALL SELECT 'team', unnest(['team_id', 'team_name', 'venue_id', 'city'])
    UNION ALL SELECT 'player', unnest(['player_id', 'first_name', 'last_name', 'jersey', 'age',
                                       'height', 'nationality', 'team_id'])
    UNION ALL SELECT 'match', unnest(['match_id', 'starts_at', 'home_team_id', 'away_team_id',
                                      'venue_id'])
    UNION ALL SELECT 'period', unnest(['match_id', 'period_id', 'period_no', 'team_id'])
    UNION ALL SELECT 'score', unnest(['id', 'match_id', 'player_id', 'period_id', 'points'])
    UNION ALL SELECT 'foul', unnest(['id', 'match_id', 'player_id', 'period_id', 'foul_count'])
), cells AS (
    SELECT * FROM (
        SELECT DISTINCT lsn, seq, op, table_name,
               COLUMNS(* EXCLUDE (lsn, seq, op, table_name))::TEXT
        FROM cdc_changes WHERE op IN (3, 4)
    ) UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (lsn, seq, op, table_name)))
    ) SEMI JOIN owned USING (table_name, column_name)
)
SELECT hex(lsn) AS lsn_hex, n.seq, table_name, column_name,
       CASE WHEN o.cell IS NULL THEN 'set' WHEN n.cell IS NULL THEN 'cleared' ELSE 'altered' END
           AS change_kind
FROM cells n JOIN cells o USING (lsn, table_name, column_name)
WHERE n.op = 4 AND o.op = 3 AND o.seq = n.seq - 1 AND n.cell IS DISTINCT FROM o.cell
"""


def cdc_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are inconsistent with a row's history, which indicates missing events.

    Examples are an update to a nonexistent row and an update missing its before or after image. The
    reported rows need a backfill.
    """
    source = ScoreboardFolder(spark, data_dir)
    return with_hex_lsn(feed_audit.find_sequence_errors(source, source.changes()))


CDC_SEQUENCE_AUDIT_SQL = f"""{REPLICATED_CTES}, snapshot(table_name, row_key, in_snapshot) AS (
    SELECT kind, id::TEXT, true FROM plays
    UNION ALL SELECT 'venue', venue_id::TEXT, true FROM src_venue
    UNION ALL SELECT 'team', team_id::TEXT, true FROM src_team
    UNION ALL SELECT 'player', player_id::TEXT, true FROM src_player
    UNION ALL SELECT 'match', match_id::TEXT, true FROM src_match
    UNION ALL SELECT 'period', concat_ws(':', match_id, period_id, team_id), true FROM src_period
), followed AS (
    SELECT lsn, seq, table_name, row_key, op,
           coalesce(lag(CASE WHEN op IN (1, 2, 4) THEN op <> 1 END IGNORE NULLS)
                        OVER (PARTITION BY table_name, row_key ORDER BY lsn, seq),
                    in_snapshot, false) AS existed
    FROM changes LEFT JOIN snapshot USING (table_name, row_key) WHERE row_key IS NOT NULL
)
SELECT hex(c.lsn) AS lsn_hex, c.seq, c.table_name, c.row_key,
       CASE WHEN c.op = 2 AND c.existed THEN 'insert_of_existing'
            WHEN c.op = 4 AND NOT c.existed THEN 'update_of_missing'
            WHEN c.op = 1 AND NOT c.existed THEN 'delete_of_missing'
            WHEN c.op = 4 AND mate.op IS NULL THEN 'no_before_image'
            WHEN c.op = 3 AND mate.op IS NULL THEN 'no_after_image' END AS problem
FROM followed c
LEFT JOIN followed mate
       ON mate.table_name = c.table_name AND mate.row_key = c.row_key AND mate.lsn = c.lsn
      AND mate.op = 7 - c.op AND mate.seq = c.seq + if(c.op = 3, 1, -1)
WHERE problem IS NOT NULL
"""


def compact_change_log(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = COMPACTION_CUTOFF
) -> DataFrame:
    """Write a copy of the feed, compacting changes before the cutoff to those needed for replay.

    Compaction retains each key's latest image and any subsequent delete, so the archive no longer
    grows with the number of updates. The input is not modified.
    """
    compacted_changes = feed_audit.compact_feed(
        ScoreboardFolder(spark, data_dir).changes(), cutoff
    )
    saved_changes = create_scratch_store(spark, "compacted").save(
        "cdc_changes", compacted_changes
    )
    return with_hex_lsn(
        saved_changes.selectExpr("lsn", "seq", "table_name", "op", "commit_ts")
    )


COMPACT_CHANGE_LOG_SQL = f"""{REPLICATED_CTES}
SELECT hex(lsn) AS lsn_hex, seq, table_name, op, commit_ts FROM changes
WHERE commit_ts >= '2026-01-25'
UNION ALL
SELECT hex(lsn), seq, table_name, op, commit_ts FROM changes
WHERE commit_ts < '2026-01-25' AND op IN (1, 2, 4) AND row_key IS NOT NULL
QUALIFY 1 = if(op = 1,
               row_number() OVER (PARTITION BY table_name, row_key ORDER BY lsn DESC, seq DESC),
               row_number() OVER (PARTITION BY table_name, row_key, op = 1
                                  ORDER BY lsn DESC, seq DESC))
"""
