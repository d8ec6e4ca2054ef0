"""Helpers for reading the scoreboard database's CDC feed and filtering it by table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopmart.operators.changes import IS_DELETE, IS_UPSERT, POSITION
from hoopmart.sources.catalog import CHANGE_COLUMNS, SOURCE_TABLES, SourceTable, to_ddl

CAPTURE_LAG = "greatest(CAST(captured_at - commit_ts AS DECIMAL(18, 6)), 0)"
"""SQL expression for the exact commit-to-capture lag in seconds, clamped to 0 on clock skew."""


def stream_changes(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that a CDC process writes to `path` or its subdirectories."""
    reader = spark.readStream.schema(to_ddl(CHANGE_COLUMNS)).option(
        "recursiveFileLookup", True
    )
    # By default Spark ignores files over a week older than the newest, so it could miss restored
    # files. This value is large enough to disable the age limit.
    reader = reader.option("maxFileAge", f"{1 << 62}ms")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def in_tables_sql(tables: Sequence[SourceTable]) -> str:
    """Build a SQL predicate that matches changes to any of the given tables."""
    return f"table_name IN ({', '.join(repr(table.name) for table in tables)})"


def case_by_table_sql(build_expr: Callable[[SourceTable], str]) -> str:
    """Build a SQL CASE expression on `table_name`, with one branch per source table."""
    cases = (f"WHEN '{table.name}' THEN {build_expr(table)}" for table in SOURCE_TABLES)
    return f"CASE table_name {' '.join(cases)} END"


def key_text(table: SourceTable) -> str:
    """Build a SQL expression that concatenates the key columns with ':'; null if any is null."""
    return " || ':' || ".join(f"string({column})" for column in table.key)


def has_key_sql(table: SourceTable) -> str:
    """Build a SQL predicate that checks that all key columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in table.key)


def is_complete(table: SourceTable) -> str:
    """Build a SQL predicate for a non-null key and a non-null, non-empty required column."""
    conditions = [has_key_sql(table)]
    if table.required:
        conditions.append(f"{table.required} IS NOT NULL")
        if table.fields[table.required] == "string":
            conditions.append(f"{table.required} <> ''")
    return f"({' AND '.join(conditions)})"


# Valid upserts can be replicated; invalid ones must be quarantined.
IS_VALID = f"({IS_UPSERT} AND {case_by_table_sql(is_complete)})"
IS_INVALID = f"({IS_UPSERT} AND NOT {case_by_table_sql(is_complete)})"


def lsn_literal(lsn: bytes) -> str:
    """Format an LSN as a SQL binary literal. LSNs compare as unsigned bytes."""
    return f"X'{lsn.hex()}'"


def changes_of(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Return a table's changes that have a non-null key, with its columns and CDC metadata."""
    table_changes = changes.filter(f"{in_tables_sql([table])} AND {has_key_sql(table)}")
    return table_changes.selectExpr(
        *POSITION, "op", "commit_ts", "captured_at", *table.columns
    )


def filter_valid_changes(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Return a table's deletes and the upserts that pass the completeness check."""
    return changes_of(changes, table).filter(
        f"{IS_DELETE} OR {IS_UPSERT} AND {is_complete(table)}"
    )


def in_lsn_range_sql(
    table: SourceTable, after: bytes | None, through: bytes | None
) -> str:
    """Build a SQL predicate for a table's changes with `after < lsn <= through`.

    A bound of None is unbounded. Adjacent ranges have no overlap or gap, and a transaction is never
    split across ranges.
    """
    bounds = [
        f"lsn {operator} {lsn_literal(lsn)}"
        for operator, lsn in ((">", after), ("<=", through))
        if lsn
    ]
    return f"({' AND '.join([in_tables_sql([table]), *bounds])})"


def scan_lsn_range(
    changes: DataFrame,
    table: SourceTable,
    after: bytes | None,
    through: bytes | None = None,
) -> DataFrame:
    """Return a table's deduplicated changes in an LSN range, for all operation types."""
    changes_in_range = changes.filter(in_lsn_range_sql(table, after, through))
    return changes_in_range.selectExpr(
        *POSITION, "op", "commit_ts", *table.fields
    ).distinct()
