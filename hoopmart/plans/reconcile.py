"""Reconcile the warehouse against its source without modifying either."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.times import TimestampLike, timestamp
from hoopmart.operators.rows import row_counts, union_all
from hoopmart.sources.catalog import MATCH, PLAYER, TEAM
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.sources.store import Snapshot, Store
from hoopmart.sources.table import Table
from hoopmart.warehouse.tables import DIM_MATCH, DIM_PLAYER, DIM_TEAM, FACTS

IDS_PER_BLOCK = 1000
_VALUE_COLUMNS = ("match_id", "player_id", "period_id", "measure")

COUNTED_TABLES = {
    TEAM: DIM_TEAM,
    PLAYER: DIM_PLAYER,
    MATCH: DIM_MATCH,
    **{fact.source: fact.loaded for fact in FACTS},
}
RECONCILIATIONS = Table(
    "reconciliations",
    {
        "run_at": "timestamp_ntz",
        "table_name": "string",
        "source_rows": "bigint",
        "warehouse_rows": "bigint",
        "is_equal": "boolean",
        "mismatch_total": "bigint",
    },
)


def compare_counts(source: Scoreboard, warehouse: Snapshot) -> DataFrame:
    """Return each table's source and warehouse row counts, with the number of mismatched tables."""
    source_counts = row_counts(
        {table.name: source.read(table) for table in COUNTED_TABLES}
    )
    warehouse_counts = row_counts(
        {table.name: warehouse.read(target) for table, target in COUNTED_TABLES.items()}
    )
    counts = [
        source_counts.toDF("table_name", "source"),
        warehouse_counts.toDF("table_name", "warehouse"),
    ]
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(
            expr("max(source) AS source_rows"),
            expr("max(warehouse) AS warehouse_rows"),
            expr("max(source) = max(warehouse) AS is_equal"),
        )
        .selectExpr(
            "collect_list(struct(*)) AS five_tables", "count_if(NOT is_equal) AS total"
        )
        .selectExpr("inline(five_tables)", "total AS mismatch_total")
    )


def reconcile(
    source: Scoreboard, warehouse: Snapshot, results: Store, run_at: TimestampLike
) -> DataFrame:
    """Compare row counts, append the comparison to the history in `results`, and return it."""
    comparison = compare_counts(source, warehouse).selectExpr(
        f"{timestamp(run_at)} AS run_at", "*"
    )
    with results.transaction() as transaction:
        return transaction.append(RECONCILIATIONS, comparison).drop("run_at")


def compare_block_checksums(
    source_plays: DataFrame,
    warehouse_plays: DataFrame,
    ids_per_block: int = IDS_PER_BLOCK,
) -> DataFrame:
    """Compare source and warehouse row counts and checksums per fact kind and block of ids.

    Equal counts can hide incorrect values, and `compare_fact_rows` shuffles every fact. This
    shuffles one checksum per block to cheaply identify the blocks that need a row-level comparison.
    """

    def hash_rows(plays: DataFrame, sign: int) -> DataFrame:
        return plays.selectExpr(
            "kind",
            f"id DIV {ids_per_block} * {ids_per_block} AS block_id",
            f"{sign} AS sign",
            f"xxhash64(id, {', '.join(f'{name} IS NULL, {name}' for name in _VALUE_COLUMNS)}) AS row_hash",
        )

    return (
        hash_rows(source_plays, 1)
        .union(hash_rows(warehouse_plays, -1))
        .groupBy("kind", "block_id")
        .agg(
            expr("count_if(sign > 0) AS source_rows"),
            expr("count_if(sign < 0) AS warehouse_rows"),
            expr("sum(sign) = 0 AND bit_xor(row_hash) = 0 AS is_equal"),
        )
    )


def compare_fact_rows(source_plays: DataFrame, warehouse_plays: DataFrame) -> DataFrame:
    """Return the facts that are 'missing', 'extra' or 'different' in the warehouse."""

    def prefix_columns(plays: DataFrame, prefix: str) -> DataFrame:
        return plays.selectExpr(
            "kind",
            "id",
            f"true AS in_{prefix}",
            f"match_id AS {prefix}_match_id",
            f"measure AS {prefix}_measure",
        )

    mismatch = """CASE WHEN in_warehouse IS NULL THEN 'missing'
                      WHEN in_source IS NULL THEN 'extra'
                      WHEN source_match_id IS DISTINCT FROM warehouse_match_id
                        OR source_measure IS DISTINCT FROM warehouse_measure THEN 'different' END"""
    return (
        prefix_columns(source_plays, "source")
        .join(prefix_columns(warehouse_plays, "warehouse"), ["kind", "id"], "full")
        .selectExpr(
            "kind",
            "id",
            f"{mismatch} AS problem",
            "* EXCEPT (kind, id, in_source, in_warehouse)",
        )
        .filter("problem IS NOT NULL")
    )
