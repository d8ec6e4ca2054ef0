"""Source interfaces for the scoreboard database, and a reader for its Parquet export."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.times import timestamp, within
from hoopmart.sources.catalog import (
    CACHE_COLUMNS,
    CHANGE_COLUMNS,
    CONTROL_COLUMNS,
    METRIC_COLUMNS,
    PAYLOAD_COLUMNS,
    Columns,
    SourceTable,
)
from hoopmart.sources.feed import in_lsn_range_sql
from hoopmart.sources.files import read_parquet

LsnByTable = Mapping[SourceTable, bytes | None]
"""The last log sequence number (LSN) read for each table, or None if it has not been read yet."""


@dataclass(frozen=True)
class TimeSpan:
    """Time range filter: any of `columns` lies between an optional `start` and `end`, inclusive."""

    columns: tuple[str, ...]
    start: datetime | None
    end: datetime

    def condition(self, to_literal: Callable[[datetime], str] = timestamp) -> str:
        """Build the SQL predicate for this range, formatting its bounds with `to_literal`."""
        predicates = (
            within(column, self.start, self.end, to_literal) for column in self.columns
        )
        return " OR ".join(predicates)


class Scoreboard(Protocol):
    """Interface for reading the seven source tables."""

    def read(self, table: SourceTable, span: TimeSpan | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally filtered to `span`."""


class ChangeTables(Protocol):
    """Interface for polling the source tables' change data capture (CDC) feed."""

    def oldest_position(self) -> bytes | None:
        """Return the LSN before which changes have been purged, or None if none have been."""

    def newest_position(self) -> bytes | None:
        """Return the highest LSN across all tables."""

    def changes_after(self, last_lsns: LsnByTable, end_lsn: bytes | None) -> DataFrame:
        """Read each given table's changes after its last LSN, up to and including `end_lsn`."""


class ScoreboardFolder:
    """Reader for a folder with one `src_<table>.parquet` per table, plus the CDC feed and logs.

    Each `.parquet` path may be a file or a folder. Only the paths that are read need to exist.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def read(self, table: SourceTable, span: TimeSpan | None = None) -> DataFrame:
        """Read a source table, pushing the optional `span` filter down to the file scan."""
        df = self._read(f"src_{table.name}", table.columns)
        return df.filter(span.condition()) if span else df

    def changes(self) -> DataFrame:
        """Read the archived CDC feed for all source tables."""
        return self._read("cdc_changes", CHANGE_COLUMNS)

    def oldest_position(self) -> bytes | None:
        """Return None, because an archived feed is never purged."""
        return None

    def newest_position(self) -> bytes | None:
        """Return the highest LSN in the feed."""
        return self.changes().selectExpr("max(lsn)").first()[0]

    def changes_after(self, last_lsns: LsnByTable, end_lsn: bytes | None) -> DataFrame:
        """Read each given table's changes after its last LSN through `end_lsn`, in one scan."""
        predicates = (
            in_lsn_range_sql(table, lsn, end_lsn) for table, lsn in last_lsns.items()
        )
        return self.changes().filter(" OR ".join(predicates))

    def payloads(self) -> DataFrame:
        """Read the raw single-row payloads sent by loosely typed clients."""
        return self._read("raw_payloads", PAYLOAD_COLUMNS)

    def control_log(self) -> DataFrame:
        """Read the log of saved watermarks and CDC offsets."""
        return self._read("control_log", CONTROL_COLUMNS)

    def run_log(self) -> DataFrame:
        """Read the replication metrics, one row per table per run."""
        return self._read("cdc_metrics", METRIC_COLUMNS)

    def report_cache(self) -> DataFrame:
        """Read the index of cached reports."""
        return self._read("report_cache", CACHE_COLUMNS)

    def _read(self, name: str, columns: Columns) -> DataFrame:
        return read_parquet(self._spark, columns, f"{self._folder}/{name}.parquet")
