"""SparkSession defaults and helpers for running independent Spark jobs concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Tuning only: job results do not depend on these settings.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A replication pass reuses more codegen stages than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a pass's few dozen directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

_shared_lock = threading.Lock()
_shared_ref_counts: Counter[Hashable] = Counter()
_shared_exit_stacks: dict[Hashable, ExitStack] = {}


def build_session(
    app_name: str = "hoopmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action.

    A multi-step job then only needs enough disk space for its largest step.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    with ExitStack() as stack:
        for conf_key, value in settings.items():
            stack.callback(spark.conf.set, conf_key, spark.conf.get(conf_key))
            spark.conf.set(conf_key, value)
        yield


@contextmanager
def shared(key: Hashable, context: AbstractContextManager) -> Iterator[None]:
    """Share a reference-counted context between overlapping blocks with the same key.

    The first block enters its context and the last to finish exits it. This stops threads from
    overwriting each other's changes when they restore a setting.
    """
    with _shared_lock:
        if not _shared_ref_counts[key]:
            stack = ExitStack()
            stack.enter_context(context)
            _shared_exit_stacks[key] = stack
        _shared_ref_counts[key] += 1
    try:
        yield
    finally:
        with _shared_lock:
            _shared_ref_counts[key] -= 1
            if not _shared_ref_counts[key]:
                del _shared_ref_counts[key]
                _shared_exit_stacks.pop(key).close()


@contextmanager
def in_background(
    spark: SparkSession, *actions: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Submit independent actions to a thread pool, yield their futures, and wait for all on exit.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results, or raise the first error."""
    with in_background(spark, *actions) as futures:
        return [future.result() for future in futures]
