"""Track the latest replicated version of each source row so stale data cannot overwrite it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.times import timestamp
from hoopmart.operators.changes import IS_DELETE, IS_UPSERT
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.merge import with_stored_row
from hoopmart.operators.rows import struct_of
from hoopmart.sources.catalog import SourceTable
from hoopmart.sources.feed import IS_VALID, key_text, case_by_table_sql
from hoopmart.sources.store import Snapshot
from hoopmart.warehouse.tables import ROW_VERSIONS, VERSION_COLUMNS

_IS_DELETED = "struct(deletion.lsn, deletion.seq) > struct(image.lsn, image.seq)"


def compute_latest_row_versions(
    snapshot: Snapshot, batch: DataFrame, deferred: DataFrame
) -> DataFrame:
    """Return updated `ROW_VERSIONS` rows for the keys affected by the batch or deferred changes.

    `has_image` is false if the key was only deleted, or if an earlier run applied an equal or newer
    row image, so a late or duplicate change never overwrites a newer one. The row's values are
    appended as top-level columns.
    """
    changes = (
        batch.selectExpr("*", "false AS is_held")
        .unionByName(
            deferred.selectExpr("*", "true AS is_held"), allowMissingColumns=True
        )
        .filter(f"{IS_DELETE} OR {IS_VALID}")
        .selectExpr(
            "table_name",
            f"{case_by_table_sql(lambda table: table.key[0])} AS row_id",
            f"{case_by_table_sql(key_text)} AS row_key",
            f"{struct_of(VERSION_COLUMNS)} AS version",
            "op",
            "is_held",
        )
        .filter("row_key IS NOT NULL")
    )
    latest_changes = changes.groupBy(*ROW_VERSIONS.key).agg(
        expr(f"max(struct(version, is_held)) FILTER (WHERE {IS_UPSERT}) AS sent"),
        expr(f"max(version) FILTER (WHERE {IS_DELETE}) AS sent_deletion"),
    )
    # A deferred image is already recorded as the latest version, but still needs to be applied.
    is_new = "stored.image IS NULL OR sent > struct(stored.image AS version, false AS is_held)"
    return (
        with_stored_row(
            latest_changes, snapshot.read_for(ROW_VERSIONS, changes), ROW_VERSIONS.key
        )
        .selectExpr(
            *ROW_VERSIONS.key,
            "greatest(sent.version, stored.image) AS image",
            "greatest(sent_deletion, stored.deletion) AS deletion",
            f"sent IS NOT NULL AND ({is_new}) AS has_image",
            "sent_deletion",
        )
        .filter("has_image OR sent_deletion IS NOT NULL")
        .selectExpr(
            "*",
            f"{_IS_DELETED} AS is_deleted",
            "IF(has_image, image, deletion) AS newest",
        )
        .selectExpr("* EXCEPT (newest, sent_deletion)", "newest.*")
    )


def flag_superseded_rows(
    snapshot: Snapshot, table: SourceTable, source_df: DataFrame, extracted_at: datetime
) -> DataFrame:
    """Flag source rows superseded by a replicated change as `is_outdated` or `is_deleted`.

    A source row has no log position. It counts as newer than a change only if it was both written
    and extracted after that change's commit, so loading a stale export never reverts a change.
    """
    as_of_ts = f"least({timestamp(extracted_at)}, greatest(created_at, updated_at))"
    versions = _read_row_versions(snapshot, table).select(
        "row_key", "image", "deletion"
    )
    return lookup(
        source_df.selectExpr("*", f"{key_text(table)} AS row_key"),
        Lookup(versions, ["row_key"], may_be_hot=False),
    ).selectExpr(
        *source_df.columns,
        "image IS NOT NULL AS is_replicated",
        f"(image.commit_ts >= {as_of_ts}) IS TRUE AS is_outdated",
        f"(deletion.commit_ts >= {as_of_ts} AND {_IS_DELETED}) IS TRUE AS is_deleted",
    )


def merge_replicated_rows(
    snapshot: Snapshot, table: SourceTable, source_df: DataFrame, extracted_at: datetime
) -> DataFrame:
    """Return a source table's fields, with missing or outdated rows taken from replication."""
    current = flag_superseded_rows(snapshot, table, source_df, extracted_at).filter(
        "NOT is_outdated"
    )
    images = (
        _read_row_versions(snapshot, table)
        .filter("image IS NOT NULL")
        .select("image.*")
    )
    anti_join = Lookup(
        current.filter("is_replicated"), table.key, "left_anti", may_be_hot=False
    )
    return current.select(*table.fields).union(
        lookup(images, anti_join).select(*table.fields)
    )


def _read_row_versions(snapshot: Snapshot, table: SourceTable) -> DataFrame:
    return snapshot.read(ROW_VERSIONS, {"table_name": [table.name]})
