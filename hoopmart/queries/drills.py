"""Recovery drills that inject faults to verify failure recovery on a new cluster or file system."""

from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from hoopmart.operators.rows import union_all
from hoopmart.plans.load import run_load
from hoopmart.plans.warehouse_status import (
    summarize_facts_by_month,
    compute_pass_totals,
    get_replication_status,
)
from hoopmart.queries.faults import CrashingReplicator, FaultyStore, InjectedFault
from hoopmart.queries.inputs import (
    FEED_ENDS_AT,
    SNAPSHOT_AT,
    build_feed_replicator,
    create_scratch_store,
    build_warehouse_and_feed,
)
from hoopmart.queries.shared_sql import LOADED_CTES, REPLICATED_CTES
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.store import Store
from hoopmart.streaming.replicator import Replicator
from hoopmart.warehouse.control import Checkpoints
from hoopmart.warehouse.tables import DIM_PLAYER, FOULS


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the initial load between scores and fouls, rerun it, and summarize the facts by month.

    The rerun resumes from warehouse state alone. Row and distinct id counts must match each month.
    """
    source = ScoreboardFolder(spark, data_dir)
    warehouse = create_scratch_store(spark)
    with suppress(InjectedFault):
        run_load(source, FaultyStore(warehouse, FOULS.loaded), SNAPSHOT_AT)
    run_load(source, warehouse, SNAPSHOT_AT)
    return summarize_facts_by_month(warehouse.snapshot())


WAREHOUSE_LOAD_RESTART_SQL = f"""{LOADED_CTES}
SELECT kind, date_trunc('month', starts_at)::DATE AS event_month, count(*) AS fact_rows,
       count(DISTINCT id) AS distinct_ids, count(DISTINCT match_id) AS distinct_matches,
       sum(measure)::BIGINT AS measure_total
FROM facts GROUP BY ALL
"""


def cdc_replicate_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the replicator in its second batch, restart it, and report each table's state.

    The crash occurs after the batch's tables are written, so the batch is replayed on restart. The
    results must match those of an uninterrupted run.
    """
    warehouse, feed = build_warehouse_and_feed(spark, data_dir)
    feed.deliver()
    build_feed_replicator(warehouse).drain(feed.stream())
    feed.deliver()
    try:
        CrashingReplicator(warehouse, clock=lambda: FEED_ENDS_AT).drain(feed.stream())
    except StreamingQueryException as exc:
        if InjectedFault.__name__ not in str(exc):
            raise
    feed.play(build_feed_replicator(Store(spark, warehouse.root)))
    return get_replication_status(warehouse.snapshot())


CDC_REPLICATE_RESTART_SQL = f"""{REPLICATED_CTES}
SELECT n.table_name, count(i.lsn) AS changes_applied, count(DISTINCT i.row_key) AS keys_changed,
       (SELECT hex(max(lsn)) FROM changes WHERE table_name = n.table_name) AS last_lsn,
       if(n.table_name IN ('score', 'foul'),
          (SELECT coalesce(sum(measure), 0) FROM plays_now WHERE kind = n.table_name),
          NULL)::BIGINT AS measure_total
FROM table_names n LEFT JOIN images i ON i.table_name = n.table_name AND i.is_complete
GROUP BY n.table_name
"""


def cdc_isolate_table_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate with writes to the player table failing, then rerun without the fault.

    The other tables must complete in the first run. The player table must catch up from its
    buffered changes in the second, without redelivery.
    """
    warehouse, feed = build_warehouse_and_feed(spark, data_dir)
    feed.play(
        Replicator(FaultyStore(warehouse, DIM_PLAYER), clock=lambda: FEED_ENDS_AT)
    )
    first_snapshot = warehouse.snapshot()
    build_feed_replicator(warehouse).drain(feed.stream())
    run_totals = (
        compute_pass_totals(first_snapshot),
        compute_pass_totals(
            warehouse.snapshot(),
            from_id=Checkpoints.of_warehouse(first_snapshot).next_id,
        ),
    )
    return union_all(
        totals.selectExpr(f"{run_no} AS run_no", "*")
        for run_no, totals in enumerate(run_totals, start=1)
    )


CDC_ISOLATE_TABLE_ERRORS_SQL = f"""{REPLICATED_CTES}, totals AS (
    SELECT table_name, count(*) FILTER (op IN (2, 4)) AS upserts, hex(max(lsn)) AS last_lsn,
           table_name = 'player' AND count(lsn) > 0 AS is_held
    FROM table_names LEFT JOIN changes USING (table_name) GROUP BY table_name
)
SELECT 1 AS run_no, table_name, if(is_held, 'ERROR', 'OK') AS status,
       if(is_held, 0, upserts) AS rows_applied, if(is_held, NULL, last_lsn) AS last_lsn
FROM totals
UNION ALL SELECT 2, table_name, 'OK', if(is_held, upserts, 0), last_lsn FROM totals
"""
