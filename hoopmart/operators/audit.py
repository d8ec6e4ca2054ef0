"""Maintain the `created_at` and `updated_at` audit columns when upserting into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.times import TimestampLike, timestamp
from hoopmart.operators.changes import IS_UPSERT, POSITION
from hoopmart.operators.rows import struct_of
from hoopmart.sources.catalog import AUDIT_COLUMNS


def with_audit_columns(table: DataFrame, run_at: TimestampLike) -> DataFrame:
    """Add any missing audit columns, set to the run timestamp."""
    missing_columns = (
        column for column in AUDIT_COLUMNS if column not in table.columns
    )
    return table.selectExpr(
        "*", *(f"{timestamp(run_at)} AS {column}" for column in missing_columns)
    )


def apply_audit_timestamps(
    table: DataFrame,
    changes_df: DataFrame,
    key_columns: Sequence[str],
    run_at: TimestampLike,
) -> DataFrame:
    """Upsert the changes into the table, setting audit columns from their commit timestamps.

    A key's first change sets `created_at` if the row is new, and its last one sets `updated_at`,
    even if no value differs. Audit columns in the change records themselves are ignored.
    """
    table = with_audit_columns(table, run_at)
    value_columns = [
        column
        for column in table.columns
        if column not in (*key_columns, *AUDIT_COLUMNS)
    ]
    position = struct_of(POSITION)
    updated_image = struct_of([*value_columns, "commit_ts AS updated_at"])
    net_changes_df = (
        changes_df.filter(IS_UPSERT)
        .groupBy(*key_columns)
        .agg(
            expr(f"min_by(commit_ts, {position}) AS first_commit"),
            expr(f"max_by({updated_image}, {position}) AS changed"),
        )
    )
    return (
        table.join(net_changes_df, list(key_columns), "full")
        .selectExpr(
            *key_columns,
            "coalesce(created_at, first_commit) AS created_at",
            f"coalesce(changed, {struct_of([*value_columns, 'updated_at'])}) AS image",
        )
        .selectExpr(*key_columns, "created_at", "image.*")
        .selectExpr(*table.columns)
    )
