"""Limit the driver JVM's memory footprint while a job runs hundreds of Spark actions.

Each action leaves plans, broadcasts and generated classes behind. The JVM tends to grow its heap
rather than garbage-collect them, and it retains native memory freed by the JIT compiler and
terminated threads. It can therefore exceed its container limit while little memory is in use.
"""

import gc
import threading
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from functools import cache

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from hoopmart.session import in_background, shared

# Wait this multiple of the last pause before reclaiming again, so a large heap is collected rarely.
_WORK_TO_PAUSE_RATIO = 30
_SECONDS_BETWEEN_TRIMS = 2
# By default up to 70% of the heap stays free, so the committed heap can be over 3x the used heap.
_FREE_HEAP_PERCENT = {"MinHeapFreeRatio": 10, "MaxHeapFreeRatio": 40}
# A write can have about five broadcasts, each held as rows, a hash table and serialised blocks.
_BROADCAST_COPIES_PER_WRITE = 16

_cached_write_semaphore = cache(threading.BoundedSemaphore)
_write_semaphore_lock = threading.Lock()


class MemoryReclaimer:
    """Returns unused JVM memory to the OS, taking at most about 3% of wall-clock time."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._lock = threading.Lock()
        self._due_at = time.monotonic()

    def run_if_due(self) -> bool:
        """Run GC if due and return whether it ran. Skipped in local mode, as it would pause tasks."""
        if self._is_local():
            return False
        with self._lock:
            if (start_time := time.monotonic()) < self._due_at:
                return False
            # Py4J proxies form reference cycles and pin their JVM objects until Python collects them.
            gc.collect()
            self._spark._jvm.java.lang.System.gc()
            trim_native_heap(self._spark)
            end_time = time.monotonic()
            self._due_at = end_time + _WORK_TO_PAUSE_RATIO * (end_time - start_time)
            return True

    @contextmanager
    def throughout(self) -> Iterator[None]:
        """Reclaim memory in the background during a block, unless tasks share the JVM (local mode).

        Lookups and scratch tables create the most garbage, and many can run between table writes.
        """
        if self._is_local():
            yield
            return
        stop_event = threading.Event()

        def reclaim_periodically() -> None:
            while not stop_event.wait(_SECONDS_BETWEEN_TRIMS):
                if not self.run_if_due():
                    trim_native_heap(self._spark)

        with shared("heap", _aggressive_heap_shrinking(self._spark)), in_background(
            self._spark, reclaim_periodically
        ):
            try:
                yield
            finally:
                stop_event.set()

    def _is_local(self) -> bool:
        return self._spark.sparkContext.master.partition("[")[0] == "local"


def get_write_semaphore(spark: SparkSession) -> threading.Semaphore:
    """Return the semaphore that limits concurrent writes so their broadcasts fit in the heap.

    Each broadcast is bounded in size, but a write retains its broadcasts even while awaiting cores.
    """
    broadcast_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    with _write_semaphore_lock:
        return _cached_write_semaphore(
            max(
                max_heap_bytes
                // (_BROADCAST_COPIES_PER_WRITE * max(broadcast_threshold, 1)),
                2,
            )
        )


def get_jvm_diagnostic_bean(spark: SparkSession) -> JavaObject:
    """Return the HotSpot diagnostic MXBean, used to read and set JVM options at runtime."""
    java_lang = spark._jvm.java.lang
    management_factory = java_lang.management.ManagementFactory
    return management_factory.newPlatformMXBeanProxy(
        management_factory.getPlatformMBeanServer(),
        "com.sun.management:type=HotSpotDiagnostic",
        java_lang.Class.forName("com.sun.management.HotSpotDiagnosticMXBean"),
    )


@contextmanager
def _aggressive_heap_shrinking(spark: SparkSession) -> Iterator[None]:
    """Temporarily make GC shrink the heap close to its used size, if the JVM supports it."""
    with ExitStack() as stack:
        with suppress(Py4JJavaError):
            diagnostic_bean = get_jvm_diagnostic_bean(spark)
            for name, percent in _FREE_HEAP_PERCENT.items():
                if (
                    int(original_value := diagnostic_bean.getVMOption(name).getValue())
                    > percent
                ):
                    diagnostic_bean.setVMOption(name, str(percent))
                    stack.callback(diagnostic_bean.setVMOption, name, original_value)
        yield


def trim_native_heap(spark: SparkSession) -> bool:
    """Run the equivalent of `jcmd System.trim_native_heap`. Return False if it is unsupported."""
    jvm = spark._jvm
    with suppress(Py4JJavaError):
        # Py4J can't access the JDK's internal MBeanServer class, so call it through its interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
        args[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        args[1] = "systemTrimNativeHeap"
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
        )
        return True
    return False
