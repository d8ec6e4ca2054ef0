"""Batch jobs on the archived CDC feed: bounds, net changes, sequence validation and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.times import TimestampLike, timestamp
from hoopmart.operators.changes import (
    AFTER_UPDATE,
    BEFORE_UPDATE,
    DELETE,
    INSERT,
    IS_DELETE,
    IS_UPSERT,
    IS_WRITE,
    POSITION,
    as_inserts,
    net_changes,
)
from hoopmart.operators.constraints import find_violations
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.ordered import OrderedGroups
from hoopmart.operators.rows import struct_of, union_all
from hoopmart.sources.catalog import AUDIT_COLUMNS, IMAGE_COLUMNS, SOURCE_TABLES
from hoopmart.sources.feed import in_tables_sql, key_text, case_by_table_sql
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.warehouse.control import get_latest_checkpoints

_ROW_KEY_COLUMNS = ["table_name", "row_key"]
# Give an update's before image the sequence number of its after image so the two can be paired.
_PAIRED_SEQ = f"bigint(seq) + int(op = {BEFORE_UPDATE})"


def with_row_keys(changes_df: DataFrame) -> DataFrame:
    """Add the key as the string `row_key`, dropping unknown tables and incomplete keys."""
    keyed_df = changes_df.selectExpr("*", f"{case_by_table_sql(key_text)} AS row_key")
    return keyed_df.filter("row_key IS NOT NULL")


def feed_bounds(changes_df: DataFrame, control_log_df: DataFrame) -> DataFrame:
    """Return each table's LSN range, commit time range, and total and unread change counts."""
    checkpoints_df = get_latest_checkpoints(control_log_df).selectExpr(
        "process_name AS table_name", "last_lsn"
    )
    deduped_df = changes_df.selectExpr("table_name", *POSITION, "commit_ts").distinct()
    return (
        lookup(deduped_df, Lookup(checkpoints_df, ["table_name"]), keys_like=changes_df)
        .groupBy("table_name")
        .agg(
            expr("hex(min(lsn)) AS min_lsn"),
            expr("hex(max(lsn)) AS max_lsn"),
            expr("min(commit_ts) AS first_commit"),
            expr("max(commit_ts) AS last_commit"),
            expr("count(*) AS changes"),
            expr("count_if(last_lsn IS NULL OR lsn > last_lsn) AS unread_changes"),
        )
    )


def net_images(changes_df: DataFrame) -> DataFrame:
    """Return each row's latest upsert image, its upsert count (`images`) and `is_deleted`."""
    writes_df = with_row_keys(changes_df.filter(IS_WRITE))
    deduped_df = writes_df.selectExpr(
        *_ROW_KEY_COLUMNS, *POSITION, "op", *IMAGE_COLUMNS
    ).distinct()
    net_df = net_changes(
        deduped_df, _ROW_KEY_COLUMNS, expr(f"count_if({IS_UPSERT}) AS images")
    )
    return net_df.filter("images > 0").drop("op")


def column_changes(changes_df: DataFrame) -> DataFrame:
    """Return one row per column changed by an update, labeled 'set', 'cleared' or 'altered'."""
    compare_columns = [
        column for column in IMAGE_COLUMNS if column not in AUDIT_COLUMNS
    ]
    image = struct_of(compare_columns)
    updates_df = (
        changes_df.filter(f"op IN ({BEFORE_UPDATE}, {AFTER_UPDATE})")
        .groupBy("table_name", "lsn", expr(f"{_PAIRED_SEQ} AS pair"))
        .agg(
            expr(f"any_value({image}) FILTER (WHERE op = {BEFORE_UPDATE}) AS old"),
            expr(f"any_value({image}) FILTER (WHERE op = {AFTER_UPDATE}) AS new"),
        )
        .filter("old IS NOT NULL AND new IS NOT NULL")
    )
    checks = {}
    for column in compare_columns:
        tables = [table for table in SOURCE_TABLES if column in table.fields]
        checks[
            f"{in_tables_sql(tables)} AND old.{column} IS DISTINCT FROM new.{column}"
        ] = [
            f"'{column}'",
            f"""CASE WHEN old.{column} IS NULL THEN 'set'
                     WHEN new.{column} IS NULL THEN 'cleared'
                     ELSE 'altered' END""",
        ]
    id_columns = ["lsn", "int(pair) AS seq", "table_name"]
    return find_violations(
        updates_df, id_columns, ["column_name", "change_kind"], checks
    )


def find_sequence_errors(source: Scoreboard, changes_df: DataFrame) -> DataFrame:
    """Return changes inconsistent with the snapshot and prior changes, indicating a lost event."""
    keyed_df = with_row_keys(changes_df).selectExpr(*_ROW_KEY_COLUMNS, *POSITION, "op")
    snapshot_df = union_all(
        source.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"{key_text(table)} AS row_key"
        )
        for table in SOURCE_TABLES
    )
    baseline_df = lookup(
        snapshot_df, Lookup(keyed_df, _ROW_KEY_COLUMNS, "left_semi", may_be_hot=False)
    )
    events_df = (
        keyed_df.selectExpr(*_ROW_KEY_COLUMNS, "lsn", f"{_PAIRED_SEQ} AS seq", "op")
        .groupBy(*_ROW_KEY_COLUMNS, *POSITION)
        .agg(
            expr(f"max(nullif(op, {BEFORE_UPDATE})) AS op"),
            expr(f"bool_or(op = {BEFORE_UPDATE}) AS has_before"),
        )
    )
    error_type = f"""CASE
        WHEN op = {INSERT} AND existed THEN 'insert_of_existing'
        WHEN op = {AFTER_UPDATE} AND existed IS NOT TRUE THEN 'update_of_missing'
        WHEN op = {DELETE} AND existed IS NOT TRUE THEN 'delete_of_missing'
        WHEN op = {AFTER_UPDATE} AND NOT has_before THEN 'no_before_image' END"""
    checks = {
        f"{error_type} IS NOT NULL": ["int(seq)", error_type],
        f"has_before AND op IS DISTINCT FROM {AFTER_UPDATE}": [
            "int(seq - 1)",
            "'no_after_image'",
        ],
    }
    history_df = (
        OrderedGroups.of(
            union_all([events_df, as_inserts(baseline_df)]),
            _ROW_KEY_COLUMNS,
            POSITION,
            keys_like=keyed_df,
        )
        .with_previous(existed=f"IF({IS_WRITE}, {IS_UPSERT}, NULL)")
        .rows()
    )
    errors_df = find_violations(
        history_df, ["lsn", *_ROW_KEY_COLUMNS], ["seq", "problem"], checks
    )
    return errors_df.selectExpr(*POSITION, *_ROW_KEY_COLUMNS, "problem")


def compact_feed(changes_df: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Deduplicate the feed and compact changes before `cutoff` to those needed for replay.

    Compaction retains each key's latest image, plus its latest delete if that follows the image.
    """
    is_recent = f"commit_ts >= {timestamp(cutoff)}"
    latest_change = f"max_by({struct_of(changes_df.columns)}, {struct_of(POSITION)})"
    compacted_df = (
        with_row_keys(changes_df.filter(f"NOT {is_recent} AND {IS_WRITE}"))
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            expr(f"{latest_change} FILTER (WHERE {IS_UPSERT}) AS image"),
            expr(f"{latest_change} AS ending"),
        )
        .selectExpr(
            f"explode(array(image, IF(ending.{IS_DELETE}, ending, NULL))) AS kept"
        )
        .filter("kept IS NOT NULL")
        .select("kept.*")
    )
    return changes_df.filter(is_recent).distinct().unionByName(compacted_df)
