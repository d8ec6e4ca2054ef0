"""Parquet I/O and small-file utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hoopmart.memory import get_write_semaphore
from hoopmart.session import configured, shared
from hoopmart.sources.catalog import Columns, to_ddl

_GLOB_METACHAR_PATTERN = re.compile(r"[][{}*?\\]")


def get_column_types(df: DataFrame) -> Columns:
    """Return a mapping of the DataFrame's column names to their data types."""
    return dict(df.dtypes)


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins against it are optimized away."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def create_literal_df(
    spark: SparkSession, columns: Columns, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame, e.g. of log entries, via Arrow to avoid starting Python workers."""
    if not rows:
        return create_empty_df(spark, columns)
    values = {name: [row.get(name) for row in rows] for name in columns}
    return spark.createDataFrame(pa.table(values), to_ddl(columns)).coalesce(1)


def disable_file_listing_cache(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable the file listing cache and cap listing parallelism for scans in this context.

    Otherwise Spark retains each listing in a 250 MB cache that later path-based scans never use,
    along with the metadata of one listing task per folder.
    """
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
    }
    return shared(
        ("listings", spark._jsparkSession.sessionUUID()), configured(spark, settings)
    )


def read_parquet(
    spark: SparkSession, columns: Columns, *paths: str, **options: Any
) -> DataFrame:
    """Read Parquet with an explicit schema, which also avoids a schema inference job."""
    with disable_file_listing_cache(spark):
        return spark.read.schema(to_ddl(columns)).options(**options).parquet(*paths)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as Parquet to a path that must not already exist."""
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    with get_write_semaphore(df.sparkSession):
        writer.parquet(path, partitionBy=list(partition_by) or None)


class FileSystem:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers don't offer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._hadoop.exists(self._path(path))

    def partition_folders(self, folder: str, depth: int) -> list[str]:
        """List the relative paths of the `column=value` folders `depth` levels below `folder`."""
        if not depth:
            return [""]
        pattern = _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", folder) + "/*=*" * depth
        statuses = self._hadoop.globStatus(self._path(pattern))
        paths = (status.getPath().toString() for status in statuses)
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they don't exist."""
        self._hadoop.mkdirs(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        """Rename `path`, raising `FileExistsError` if `new_path` exists or the rename fails."""
        if self.exists(new_path) or not self._hadoop.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, folder: str, file_name: str, text: str) -> bool:
        """Atomically create a folder with one file. Return False if another writer did so first.

        A rename can overwrite a file but never a non-empty folder, so only one writer succeeds.
        `text` must be unique per writer, because it is read back to check for success.
        """
        staging_path = f"{folder}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(f"{staging_path}/{file_name}"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._hadoop.rename(self._path(staging_path), self._path(folder))
        return self.read_text(f"{folder}/{file_name}") == text

    @contextmanager
    def temporary_path(self, folder: str, prefix: str) -> Iterator[str]:
        """Yield a unique path in `folder` and delete it recursively on exit."""
        temp_path = f"{folder}/{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_path
        finally:
            self._hadoop.delete(self._path(temp_path), True)
