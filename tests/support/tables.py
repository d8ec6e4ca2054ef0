"""Helpers for building source table exports and CDC records from Python rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hoopmart.sources import catalog
from hoopmart.sources.catalog import (
    CHANGE_COLUMNS,
    SOURCE_TABLES,
    Columns,
    SourceTable,
    to_ddl,
)
from hoopmart.sources.scratch import materialize

FEED_STARTS_AT = datetime(2025, 11, 1)

Record = Mapping[str, Any]

_EXPORT_SCHEMAS = {
    **{f"src_{table.name}": table.columns for table in SOURCE_TABLES},
    "cdc_changes": CHANGE_COLUMNS,
    "raw_payloads": catalog.PAYLOAD_COLUMNS,
    "control_log": catalog.CONTROL_COLUMNS,
    "cdc_metrics": catalog.METRIC_COLUMNS,
    "report_cache": catalog.CACHE_COLUMNS,
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "decimal(5,2)": pa.decimal128(5, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def _make_arrow_table(columns: Columns, rows: Sequence[Record]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def write_export(folder: Path, **tables: Sequence[Record]) -> str:
    """Write every export table as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in _EXPORT_SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def lsn(position: int) -> bytes:
    """Encode a log position as a 10-byte log sequence number (LSN)."""
    return position.to_bytes(10)


def make_change(
    position: int, op: int, table: SourceTable, *values: Any, **overrides: Any
) -> Record:
    """Build a CDC record from `values`, committed `position` minutes after the feed starts."""
    commit_ts = FEED_STARTS_AT + timedelta(minutes=position)
    timestamps = dict.fromkeys(
        ("commit_ts", "captured_at", "created_at", "updated_at"), commit_ts
    )
    row_image = dict(zip(table.fields, values, strict=True))
    metadata = {"lsn": lsn(position), "seq": 1, "table_name": table.name, "op": op}
    return {**metadata, **timestamps, **row_image, **overrides}


def make_change_batch(spark: SparkSession, *changes: Record) -> DataFrame:
    """Build a file-backed DataFrame of CDC records to mimic a streaming micro-batch."""
    df = spark.createDataFrame(
        _make_arrow_table(CHANGE_COLUMNS, changes), to_ddl(CHANGE_COLUMNS)
    )
    return materialize(df.coalesce(1))


def deliver(folder: Path, *changes: Record) -> None:
    """Write CDC records to a new Parquet file in a stream's input directory."""
    folder.mkdir(exist_ok=True)
    filename = f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(_make_arrow_table(CHANGE_COLUMNS, changes), folder / filename)
