"""Reference dates for the exported data, and setup and output helpers shared by the queries."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoopmart.plans.load import run_load
from hoopmart.session import run_concurrently
from hoopmart.sources.catalog import SOURCE_TABLES, TABLE_NAMES
from hoopmart.sources.feed import in_lsn_range_sql
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.scratch import new_scratch_path
from hoopmart.sources.store import Store
from hoopmart.streaming.replay import FeedReplay
from hoopmart.streaming.replicator import Replicator
from hoopmart.warehouse.control import Checkpoints, import_control_log
from hoopmart.warehouse.deletes import IGNORE_DELETES, DeletePolicy
from hoopmart.warehouse.star import SourceStarSchema, StoredStarSchema
from hoopmart.warehouse.tables import RUN_LOG

# Timestamp of the source snapshot, end of the CDC feed that follows it, and the default date range
# for backfills and range reports.
SNAPSHOT_AT = datetime(2025, 11, 1)
FEED_ENDS_AT = datetime(2026, 2, 1)
RANGE_START = datetime(2025, 10, 1)
RANGE_END = datetime(2025, 10, 29)


def build_source_star(spark: SparkSession, data_dir: str) -> SourceStarSchema:
    """Build a star schema directly over the source snapshot, without loading a warehouse."""
    return SourceStarSchema(ScoreboardFolder(spark, data_dir))


def create_scratch_store(spark: SparkSession, label: str = "warehouse") -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, label))


def build_loaded_warehouse(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = TABLE_NAMES
) -> Store:
    """Create a warehouse and run a full load of the given tables from the snapshot."""
    warehouse = create_scratch_store(spark)
    run_load(ScoreboardFolder(spark, data_dir), warehouse, SNAPSHOT_AT, tables=tables)
    return warehouse


def build_loaded_star(
    spark: SparkSession, data_dir: str, *tables: str
) -> StoredStarSchema:
    """Run a full load of the tables a report needs and return the stored star schema."""
    return StoredStarSchema(build_loaded_warehouse(spark, data_dir, tables).snapshot())


def build_warehouse_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[Store, FeedReplay]:
    """Load a new warehouse from the snapshot and prepare the subsequent CDC feed for replay."""
    warehouse, feed = run_concurrently(
        spark,
        lambda: build_loaded_warehouse(spark, data_dir),
        lambda: FeedReplay(ScoreboardFolder(spark, data_dir).changes()),
    )
    return warehouse, feed


def build_feed_replicator(
    warehouse: Store,
    tables: Iterable[str] = TABLE_NAMES,
    delete_policy: DeletePolicy = IGNORE_DELETES,
) -> Replicator:
    """Build a fail-fast replicator with its clock fixed at the end of the CDC feed."""
    return Replicator(
        warehouse,
        tables,
        delete_policy,
        isolate_errors=False,
        clock=lambda: FEED_ENDS_AT,
    )


def build_replicated_warehouse(
    spark: SparkSession,
    data_dir: str,
    tables_to_load: Iterable[str],
    tables_to_replicate: Iterable[str],
    delete_policy: DeletePolicy = IGNORE_DELETES,
) -> Store:
    """Build a warehouse from a full load of the given tables and one pass over the whole feed."""
    warehouse = build_loaded_warehouse(spark, data_dir, tables_to_load)
    changes = ScoreboardFolder(spark, data_dir).changes()
    build_feed_replicator(warehouse, tables_to_replicate, delete_policy).apply(changes)
    return warehouse


def build_checkpointed_warehouse(spark: SparkSession, data_dir: str) -> Store:
    """Build a warehouse from the snapshot, exported control log and changes up to its checkpoints."""
    source = ScoreboardFolder(spark, data_dir)
    checkpoints = Checkpoints.of_log(source.control_log())
    lsn_predicates = [
        in_lsn_range_sql(table, None, checkpoints.position(table))
        for table in SOURCE_TABLES
        if checkpoints.position(table)
    ]
    warehouse = build_loaded_warehouse(spark, data_dir)
    build_feed_replicator(warehouse).apply(
        source.changes().filter(" OR ".join(lsn_predicates) or "false")
    )
    # Metric rows share their ids with the control log, so clear them when the log is replaced.
    warehouse.update(lambda transaction: transaction.clear(RUN_LOG))
    import_control_log(warehouse, source.control_log())
    return warehouse


def with_hex_lsn(changes: DataFrame) -> DataFrame:
    """Replace the binary `lsn` column with a leading hex string column, `lsn_hex`."""
    return changes.selectExpr("hex(lsn) AS lsn_hex", "* EXCEPT (lsn)")
