"""Transactional tables on plain partitioned Parquet, published through a single commit pointer.

Parquet supports neither row updates nor atomic writes. Each write therefore goes to a new folder,
`<table>/write_id=<id>/<partition>`, and the pointer, written last, lists the current folders.
Upserts are copy-on-write and rewrite only partitions with matching rows, so reading a table is
always a single scan. Data files are never overwritten or deleted, and writers use optimistic
concurrency control instead of locks.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hoopmart.memory import MemoryReclaimer
from hoopmart.operators.joins import fits_broadcast, split_by_keys
from hoopmart.session import in_background, run_concurrently
from hoopmart.sources.files import (
    FileSystem,
    create_empty_df,
    read_parquet,
    write_parquet,
)
from hoopmart.sources.pointer import Partitions, Pointer, CommitLog
from hoopmart.sources.scratch import materialized
from hoopmart.sources.table import (
    PartitionFilter,
    Table,
    matches_partition_filter,
    collect_partition_values,
)

log = logging.getLogger(__name__)

# Files below this size are compacted whenever their partition is rewritten.
_LARGE_FILE_BYTES = 1 << 20


class CommitConflict(RuntimeError):
    """A concurrent writer changed data that this transaction read. Nothing was committed."""


class Snapshot:
    """A view of all tables as of one commit, isolated from later commits."""

    def __init__(self, store: "Store", pointer: Pointer) -> None:
        self.spark = store.spark
        self._store = store
        self._pointer = pointer

    @property
    def version(self) -> int:
        """The commit version, equal to the number of commits up to this snapshot."""
        return self._pointer.version

    @property
    def tables(self) -> Mapping[str, Table]:
        """The existing tables, keyed by name."""
        return self._pointer.tables

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata: small JSON values that jobs commit along with their tables."""
        return self._pointer.notes

    def partitions(
        self, table: Table, filters: PartitionFilter | None = None
    ) -> Partitions:
        """Return the table's partitions matching `filters`. Writing to them changes the result."""
        return _select_partitions(self._pointer, table.name, filters)

    def is_written(self, table: Table) -> bool:
        """Return whether the table has any data files, without running a Spark job."""
        return bool(self._pointer.partitions.get(table.name))

    def read(self, table: Table, filters: PartitionFilter | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions matching `filters`."""
        df = self._scan(table, self.partitions(table, filters))
        for column in sorted(table.layout.keys() & (filters or {}).keys()):
            df = df.filter(col(column).isin(sorted(filters[column])))
        return df.selectExpr(*table.columns)

    def read_for(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that may contain the given keys."""
        return self.read(table, self._homes_of(table, keys_df))

    def written_since(self, previous: "Snapshot", table: Table) -> DataFrame:
        """Read the files added since a previous snapshot: a superset of the changed rows."""
        added = _subtract_partitions(self.partitions(table), previous.partitions(table))
        return self._scan(table, added).selectExpr(*table.columns)

    def register_views(
        self, names: Iterable[str] | None = None
    ) -> dict[str, DataFrame]:
        """Register the named tables (all by default) as Spark SQL temporary views."""
        views = {name: self.read(self.tables[name]) for name in names or self.tables}
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views

    def _homes_of(self, table: Table, keys_df: DataFrame) -> PartitionFilter:
        """Build a partition filter for the keys, skipping columns constant across partitions."""
        values = _get_key_partition_values(
            self._pointer.partitions.get(table.name, {}), table
        )
        pruning_exprs = {
            name: expr
            for name, expr in table.key_layout.items()
            if len(values[name]) > 1
        }
        return collect_partition_values(keys_df, pruning_exprs)

    def _scan(self, table: Table, partitions: Partitions) -> DataFrame:
        columns = {
            **dict.fromkeys(table.layout, "int"),
            **table.columns,
            "write_id": "string",
        }
        if not partitions:
            return create_empty_df(self.spark, columns)
        folders = self._store.folders(table.name, partitions)
        return read_parquet(
            self.spark, columns, *folders, basePath=self._store.home(table.name)
        )


class Transaction(Snapshot):
    """A snapshot that reads its own writes, which stay invisible to others until `commit`."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base._store, base._pointer.copy())
        self._base = base._pointer.copy()
        self._relied_on = base._relied_on if isinstance(base, Transaction) else []

    def partitions(
        self, table: Table, filters: PartitionFilter | None = None
    ) -> Partitions:
        self._relied_on.append((table.name, filters))
        return super().partitions(table, filters)

    def create(self, *tables: Table) -> None:
        """Create each table as an empty table if it doesn't exist."""
        for table in tables:
            _swap_partitions(self._pointer, table, {}, {})

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        _swap_partitions(self._pointer, table, self.partitions(table), {})

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        _swap_partitions(
            self._pointer, table, self.partitions(table), self._write(table, rows)
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table and return them, read back from the new files."""
        added = self._write(table, rows)
        _swap_partitions(self._pointer, table, {}, added)
        return self._scan(table, added).selectExpr(*table.columns)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert `rows` on the table's key, using null-safe equality.

        Returns the upserted rows, read back from the new files.
        """
        added = self._write(table, rows)
        written_df = self._scan(table, added).selectExpr(*table.columns)
        _swap_partitions(
            self._pointer,
            table,
            *self._take_out(table, written_df, _get_key_partition_values(added, table)),
            added,
        )
        return written_df

    def replace_keys(self, table: Table, keys_df: DataFrame, rows: DataFrame) -> None:
        """Delete the rows matching `keys_df` and insert `rows`, which may omit some keys."""
        added, delete_result = run_concurrently(
            self.spark,
            partial(self._write, table, rows),
            lambda: self._take_out(table, keys_df, self._homes_of(table, keys_df)),
        )
        _swap_partitions(self._pointer, table, *delete_result, added)

    def consolidate(self, table: Table) -> list[str]:
        """Compact the partitions that span multiple writes and return their names."""
        fragmented = {
            name: ids for name, ids in self.partitions(table).items() if len(ids) > 1
        }
        if fragmented:
            compacted = self._write(table, self._scan(table, fragmented))
            _swap_partitions(self._pointer, table, fragmented, compacted)
        return sorted(fragmented)

    def attempt_each[Step](
        self, writers: Mapping[Step, Callable[["Transaction"], object]]
    ) -> dict[Step, BaseException]:
        """Run writers for different tables concurrently and return any errors, keyed by step.

        A failed writer's changes are discarded without affecting the other writers.
        """
        child_txns = {step: Transaction(self) for step in writers}
        errors = {}
        actions = (partial(writers[step], txn) for step, txn in child_txns.items())
        with in_background(self.spark, *actions) as futures:
            for (step, txn), future in zip(child_txns.items(), futures, strict=True):
                if error := future.exception():
                    errors[step] = error
                else:
                    txn._carry_over(self._pointer)
        return errors

    def commit(self) -> None:
        """Commit all writes atomically, or raise `CommitConflict` on a conflicting commit."""
        while self._pointer != self._base:
            latest = self._store.snapshot()._pointer
            has_conflict = any(
                _select_partitions(latest, *read)
                != _select_partitions(self._base, *read)
                for read in self._relied_on
            ) or any(
                latest.notes.get(key) != self._base.notes.get(key)
                for key in self._new_notes()
            )
            if has_conflict:
                raise CommitConflict(
                    f"commit {latest.version} of {self._store.root} came first"
                )
            self._carry_over(latest)
            latest.version += 1
            if self._store.pointers.publish(latest):
                self._pointer, self._base = latest, latest.copy()

    def _take_out(
        self, table: Table, keys_df: DataFrame, filters: PartitionFilter
    ) -> tuple[Partitions, ...]:
        """Rewrite the partitions that contain any of the keys, dropping the matching rows.

        Returns the affected partitions, followed by the writes that hold their remaining rows.
        """
        if not (partitions := self.partitions(table, filters)):
            return {}, {}
        # Reuse one scan for both steps, because the driver retains each scan's file listing.
        target_df = self._scan(table, partitions)
        delete_keys_df = keys_df.select(*table.key)
        key_locations_df = target_df.selectExpr(
            *dict.fromkeys([*table.key, *table.layout]),
            "write_id",
            "_metadata.file_size",
        )
        matched_df, *_ = split_by_keys(key_locations_df, delete_keys_df, table.key)
        with ExitStack() as stack:
            if not fits_broadcast(delete_keys_df):
                # The matched keys may be few enough to broadcast, avoiding a shuffle of full rows.
                delete_keys_df = matched_df = stack.enter_context(
                    materialized(matched_df)
                )
            by_partition = matched_df.groupBy(F.expr(_partition_name_sql(table)))
            largest_files = by_partition.agg(
                F.max(struct("file_size", "write_id"))
            ).collect()
            if not (affected := {name: partitions[name] for name, _ in largest_files}):
                return {}, {}
            large_writes = {
                name: [write_id]
                for name, (size, write_id) in largest_files
                if size >= _LARGE_FILE_BYTES
            }
            _, *unmatched_dfs = split_by_keys(
                target_df.filter(_build_partition_predicate(table, affected)),
                delete_keys_df,
                table.key,
            )
            return affected, *self._rewrite(table, large_writes, *unmatched_dfs)

    def _rewrite(
        self,
        table: Table,
        large_writes: Partitions,
        unshuffled_df: DataFrame,
        shuffled_df: DataFrame,
    ) -> list[Partitions]:
        """Write the remaining rows of the affected partitions.

        `large_writes` lists at most one write per partition, which is copied file by file without
        a shuffle. All other rows are compacted into a second write.
        """
        if not (large_writes and table.layout):
            return [self._write(table, unshuffled_df.union(shuffled_df))]
        in_large_write = _build_partition_predicate(table, large_writes)
        return run_concurrently(
            self.spark,
            partial(self._store.write, table, unshuffled_df.filter(in_large_write)),
            partial(
                self._write,
                table,
                unshuffled_df.filter(~in_large_write).union(shuffled_df),
            ),
        )

    def _write(self, table: Table, rows: DataFrame) -> Partitions:
        if table.layout:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = _with_partition_columns(table, rows).hint("rebalance", *table.layout)
        return self._store.write(table, rows)

    def _new_notes(self) -> dict[str, Any]:
        return {
            key: note
            for key, note in self.notes.items()
            if self._base.notes.get(key) != note
        }

    def _carry_over(self, pointer: Pointer) -> None:
        for name, current in self._pointer.partitions.items():
            if current != (base := self._base.partitions.get(name)):
                removed = _subtract_partitions(base or {}, current)
                added = _subtract_partitions(current, base or {})
                _swap_partitions(pointer, self.tables[name], removed, added)
        pointer.notes.update(self._new_notes())


def _select_partitions(
    pointer: Pointer, table_name: str, filters: PartitionFilter | None
) -> Partitions:
    partitions = pointer.partitions.get(table_name, {})
    return {
        name: ids
        for name, ids in partitions.items()
        if matches_partition_filter(name, filters or {})
    }


def _subtract_partitions(partitions: Partitions, excluded: Partitions) -> Partitions:
    return {
        name: remaining_ids
        for name, ids in partitions.items()
        if (remaining_ids := sorted(set(ids).difference(excluded.get(name, ()))))
    }


def _swap_partitions(
    pointer: Pointer, table: Table, removed: Partitions, *added: Partitions
) -> None:
    partitions = _subtract_partitions(pointer.partitions.get(table.name, {}), removed)
    for new_partitions in added:
        for name, ids in new_partitions.items():
            partitions[name] = sorted([*partitions.get(name, ()), *ids])
    pointer.tables[table.name], pointer.partitions[table.name] = table, partitions


def _get_key_partition_values(partitions: Partitions, table: Table) -> PartitionFilter:
    """Return the distinct values of each key-derived partition column in `partitions`."""
    parts = [part.partition("=") for name in partitions for part in name.split("/")]
    return {
        key: {value for name, _, value in parts if name == key}
        for key in table.key_layout
    }


def _with_partition_columns(table: Table, rows: DataFrame) -> DataFrame:
    derived_exprs = (
        f"{expr} AS {name}" for name, expr in table.layout.items() if name != expr
    )
    return rows.selectExpr(*table.columns, *derived_exprs)


def _partition_name_sql(table: Table) -> str:
    return (
        " || '/' || ".join(f"'{column}=' || {column}" for column in table.layout)
        or "''"
    )


def _build_partition_predicate(table: Table, partitions: Partitions) -> Column:
    """Build a predicate that prunes a scan to the given partitions and write IDs."""
    paths = [
        f"{write_id}/{name}" for name, ids in partitions.items() for write_id in ids
    ]
    return F.expr(f"write_id || '/' || {_partition_name_sql(table)}").isin(paths)


class Store:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._release = MemoryReclaimer(spark)
        self.pointers = CommitLog(self._files, f"{self.root}/commits")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest commit."""
        version = self.pointers.newest_version() if version is None else version
        return Snapshot(self, self.pointers.read(version))

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the named table with `rows` and return the stored result."""
        return self.save_all({name: rows})[name]

    def save_all(self, dfs_by_name: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Atomically overwrite multiple tables and return the stored results."""
        dfs_by_table = {Table.like(name, df): df for name, df in dfs_by_name.items()}
        with self.transaction() as transaction:
            writes = (
                partial(transaction.replace, *item) for item in dfs_by_table.items()
            )
            run_concurrently(self.spark, *writes)
        return {table.name: transaction.read(table) for table in dfs_by_table}

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits on success. Assumes one writer, so it never retries."""
        transaction = Transaction(self.snapshot())
        with self._release.throughout():
            yield transaction
        transaction.commit()

    def update[Result](self, operation: Callable[[Transaction], Result]) -> Result:
        """Run `operation` in a transaction, retrying on commit conflicts."""
        while True:
            try:
                with self.transaction() as transaction:
                    return operation(transaction)
            except CommitConflict as conflict:
                log.warning("%s, so this step is done again", conflict)

    def write(self, table: Table, rows: DataFrame) -> Partitions:
        """Write `rows` to a new, uncommitted folder without a shuffle."""
        write_id, layout = uuid.uuid4().hex, table.layout
        rows = _with_partition_columns(table, rows)
        if sort_columns := [*layout, *table.sort_by]:
            rows = rows.sortWithinPartitions(*sort_columns)
        (folder,) = self.folders(table.name, {"": [write_id]})
        write_parquet(rows, folder, list(layout))
        self._release.run_if_due()
        return {
            name: [write_id]
            for name in self._files.partition_folders(folder, len(layout))
        }

    def home(self, table_name: str) -> str:
        """Return the base path for all of a table's writes."""
        return f"{self.root}/{table_name}"

    def folders(self, table_name: str, partitions: Partitions) -> list[str]:
        """Return the folders that contain the data files of the given partitions."""
        return [
            f"{self.home(table_name)}/write_id={write_id}/{name}".rstrip("/")
            for name, write_ids in partitions.items()
            for write_id in write_ids
        ]

    def unused_folders(self, keep_commits: int, lookback: int = 100_000) -> list[str]:
        """List folders referenced by `lookback` older commits but not by the last `keep_commits`.

        Deletion is left to the caller, who knows how long readers retain a snapshot. Uncommitted
        writes may still be in progress, so they are never returned.
        """
        latest_version = self.pointers.newest_version()
        expired = set()
        retained = set()
        cutoff_version = latest_version - max(keep_commits, 1)
        for version in range(max(cutoff_version - lookback, 0) + 1, latest_version + 1):
            referenced = retained if version > cutoff_version else expired
            for table_name, partitions in self.pointers.read(
                version
            ).partitions.items():
                referenced.update(self.folders(table_name, partitions))
        return sorted(filter(self._files.exists, expired - retained))
