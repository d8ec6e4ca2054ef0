"""Intermediate results in the shared folder that `spark.checkpoint.dir` names.

Lineage is cut by writing Parquet there, so a lost executor costs a re-read and nothing more. A
process writes below a folder of its own making, and removes that folder when it ends.
"""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from hoopmart.sources.files import FileSystem, disable_file_listing_cache, write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_cleanup_stack = ExitStack()


@atexit.register
def _release_run_folders() -> None:
    # Cleanup is best effort: it needs the JVM, and shutdown shouldn't fail if the JVM has died.
    with suppress(Py4JError, ConnectionError):
        _cleanup_stack.close()


@cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared folder, kept until the process exits."""
    return tempfile.TemporaryDirectory(prefix="hoopmart-", ignore_cleanup_errors=True)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{_get_local_folder().name}"


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    with _run_folders_lock:
        if shared_folder not in _run_folders:
            run_folder = FileSystem(spark, shared_folder).temporary_path(
                shared_folder, "run"
            )
            _run_folders[shared_folder] = _cleanup_stack.enter_context(run_folder)
        return _run_folders[shared_folder]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path whose contents are deleted when the process exits."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving a known size.

    The files are kept until the process exits, so use this for results that a job returns. Use
    `scratch_space` for intermediate steps.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose files are deleted when the context exits."""
    folder = _get_run_folder(spark)
    with FileSystem(spark, folder).temporary_path(folder, "step") as path:
        yield lambda rows: _materialize_to_parquet(rows, f"{path}/{uuid.uuid4().hex}")


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` until the context exits, so long-running jobs don't accumulate files."""
    with scratch_space(rows.sparkSession) as materializer:
        yield materializer(rows)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    write_parquet(rows, path)
    with disable_file_listing_cache(rows.sparkSession):
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
