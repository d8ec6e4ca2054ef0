"""Tests for driver JVM memory usage in jobs that run many Spark actions."""

import gc
import threading
import time
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from hoopmart.memory import MemoryReclaimer, get_jvm_diagnostic_bean, trim_native_heap
from hoopmart.sources.scratch import materialize
from hoopmart.sources.store import Store
from hoopmart.sources.table import IDS_PER_RANGE, Table


@pytest.fixture
def as_if_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")


def make_old_gen_garbage(spark):
    """Return a weak reference to an unused old-generation object that survives a minor GC."""
    java = spark._jvm.java
    strong_ref = java.lang.Object()
    weak_ref = java.lang.ref.WeakReference(strong_ref)
    java.lang.System.gc()
    del strong_ref
    gc.collect()
    return weak_ref


def test_write_frees_memory_from_earlier_actions(
    spark, store, tmp_path, as_if_on_a_cluster
):
    # Python releases JVM references only once a second, so the write must be slow.
    df = spark.range(1).selectExpr(
        "id", "reflect('java.lang.Thread', 'sleep', 2000L) AS waited"
    )
    Store(spark, str(tmp_path / "earlier")).save("slow", df)
    garbage_ref = make_old_gen_garbage(spark)
    saved = store.save("slow", df)
    assert garbage_ref.get() is None
    assert saved.count() == 1


def test_memory_reclaimer_is_throttled(spark, as_if_on_a_cluster):
    reclaimer = MemoryReclaimer(spark)
    assert [reclaimer.run_if_due(), reclaimer.run_if_due()] == [True, False]


def test_memory_reclaimer_is_skipped_in_local_mode(spark):
    assert not MemoryReclaimer(spark).run_if_due()


def test_native_heap_is_trimmed(spark):
    assert trim_native_heap(spark)


def get_heap_usage_ratio(spark):
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    runtime.gc()
    return 1 - runtime.freeMemory() / runtime.totalMemory()


def get_heap_free_percents(spark):
    names = ("MinHeapFreeRatio", "MaxHeapFreeRatio")
    return [
        int(get_jvm_diagnostic_bean(spark).getVMOption(name).getValue())
        for name in names
    ]


def test_heap_shrinks_further_during_transaction(spark, store, as_if_on_a_cluster):
    # Grow the heap by allocating a 256 MB list that immediately becomes garbage.
    spark._jvm.java.util.ArrayList(1 << 26).trimToSize()
    with store.transaction():
        assert get_heap_usage_ratio(spark) > 0.4


def test_last_transaction_to_exit_restores_heap_options(
    spark, store, as_if_on_a_cluster
):
    original_percents = get_heap_free_percents(spark)
    with pytest.raises(ZeroDivisionError), ExitStack() as stack:
        stack.enter_context(store.transaction())
        with store.transaction():
            stack.close()
            assert get_heap_free_percents(spark) == [10, 40]
            raise ZeroDivisionError
    assert get_heap_free_percents(spark) == original_percents


def test_heap_options_are_unchanged_in_local_mode(spark, store):
    original_percents = get_heap_free_percents(spark)
    with store.transaction():
        assert get_heap_free_percents(spark) == original_percents


def wait_until(condition, seconds=10):
    deadline = time.monotonic() + seconds
    while not (is_met := condition()) and time.monotonic() < deadline:
        time.sleep(0.2)
    return is_met


def test_transaction_frees_memory_between_writes(spark, store, as_if_on_a_cluster):
    garbage_ref = make_old_gen_garbage(spark)
    # Wait for Python to release its reference to the JVM object.
    time.sleep(2)
    threads_before = set(threading.enumerate())
    with store.transaction():
        assert wait_until(lambda: garbage_ref.refersTo(None))
    assert set(threading.enumerate()) <= threads_before


def get_file_status_weakref(df):
    """Return a weak reference to the FileStatus of one of the files scanned by `df`."""
    scan = df._jdf.queryExecution().analyzed().collectLeaves().head()
    file_status = scan.relation().location().allFiles().head()
    return df.sparkSession._jvm.java.lang.ref.WeakReference(file_status)


@pytest.mark.parametrize("kind", ["table", "scratch"])
def test_file_listing_is_garbage_collected_with_its_scan(spark, store, kind):
    df = spark.range(3)
    file_ref = get_file_status_weakref(
        store.save("ids", df) if kind == "table" else materialize(df)
    )

    def is_freed():
        gc.collect()
        spark._jvm.java.lang.System.gc()
        return file_ref.refersTo(None)

    assert wait_until(is_freed)


def test_partition_discovery_tasks_are_capped_at_default_parallelism(
    spark, store, configure
):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_partitions = 5 * sc.defaultParallelism
    df = spark.range(0, num_partitions * IDS_PER_RANGE, IDS_PER_RANGE)
    table = Table.like("scattered", df, ["id"], range_by="id")
    store.update(lambda transaction: transaction.replace(table, df))
    configure("spark.sql.sources.parallelPartitionDiscovery.threshold", 1)
    configure("spark.sql.sources.parallelPartitionDiscovery.parallelism", 9_999)

    stored = store.read(table)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (listing_stage_id,) = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks == sc.defaultParallelism
    assert stored.count() == num_partitions
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
        == "9999"
    )


@pytest.mark.parametrize(("threshold", "at_once"), [("1g", 2), ("1m", 6), ("-1", 6)])
def test_write_concurrency_is_limited_by_broadcast_memory(
    spark, store, configure, monkeypatch, threshold, at_once
):
    active_paths = set()
    concurrency_samples = []
    original_parquet = DataFrameWriter.parquet

    def track_write(writer, path, **options):
        active_paths.add(path)
        concurrency_samples.append(len(active_paths))
        wait_until(lambda: len(concurrency_samples) == 6, seconds=2)
        original_parquet(writer, path, **options)
        active_paths.remove(path)

    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(DataFrameWriter, "parquet", track_write)
    saved = store.save_all({f"ids_{size}": spark.range(size) for size in range(6)})
    assert max(concurrency_samples) == at_once
    assert [df.count() for df in saved.values()] == list(range(6))
