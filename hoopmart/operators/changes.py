"""Operators over a CDC log: row images with an `op`, identified and ordered by (lsn, seq)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.rows import get_latest_by_key, struct_of, union_shuffled

# Operation codes of the CDC feed.
DELETE = 1
INSERT = 2
BEFORE_UPDATE = 3
AFTER_UPDATE = 4

POSITION = ("lsn", "seq")
IS_DELETE = f"op = {DELETE}"
IS_UPSERT = f"op IN ({INSERT}, {AFTER_UPDATE})"
IS_WRITE = f"op IN ({DELETE}, {INSERT}, {AFTER_UPDATE})"


def as_inserts(snapshot_df: DataFrame) -> DataFrame:
    """Convert snapshot rows to inserts at a null log position, which sorts before real changes."""
    return snapshot_df.selectExpr(
        "binary(NULL) AS lsn", "int(NULL) AS seq", f"{INSERT} AS op", "*"
    )


def last_images(changes_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest upserted row image for each key. Deletes are ignored."""
    return get_latest_by_key(changes_df.filter(IS_UPSERT), key_columns, POSITION)


def net_changes(
    changes_df: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with its latest upserted image and whether it was later deleted.

    A key with only deletes has a null `op` and a null image. Duplicate rows have no effect.
    """
    image = struct_of(
        column for column in changes_df.columns if column not in key_columns
    )
    position = struct_of(POSITION)
    net_changes_df = (
        changes_df.filter(IS_WRITE)
        .groupBy(*key_columns)
        .agg(
            expr(f"max_by({image}, {position}) FILTER (WHERE {IS_UPSERT}) AS image"),
            expr(f"max_by({IS_DELETE}, {position}) AS is_deleted"),
            *aggregates,
        )
    )
    return net_changes_df.selectExpr("* EXCEPT (image)", "image.*")


def apply_changes(
    snapshot_df: DataFrame, changes_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Merge the changes into the snapshot, adding the flags `is_changed` and `is_deleted`.

    Deletes are soft: the row keeps its last image, and the caller decides how to handle it. Deleting
    a key that never had an image creates no row. The snapshot is not shuffled if the log is small.
    """
    net_changes_df = net_changes(
        changes_df.selectExpr(*POSITION, "op", *snapshot_df.columns), key_columns
    )
    flags_df = net_changes_df.selectExpr(
        *key_columns, "op IS NOT NULL AS is_changed", "is_deleted"
    )
    retained_df = lookup(
        snapshot_df, Lookup(flags_df, key_columns, may_be_hot=False)
    ).filter("is_changed IS NOT TRUE")
    unchanged_df = retained_df.selectExpr(
        *snapshot_df.columns, "false AS is_changed", "is_deleted IS TRUE AS is_deleted"
    )
    changed_df = net_changes_df.filter("op IS NOT NULL").selectExpr(
        *snapshot_df.columns, "true AS is_changed", "is_deleted"
    )
    return union_shuffled(unchanged_df, changed_df)
