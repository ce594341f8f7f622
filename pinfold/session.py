"""Helpers for configuring a SparkSession and running actions concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from pinfold.sources.filesystems import TRANSFER_BYTES

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per session: the ``small_batches`` reference count and the stack that restores the original limit.
_active_block_counts: Counter[SparkSession] = Counter()
_restore_stacks: dict[SparkSession, ExitStack] = {}
_COUNTING = threading.Lock()

# The minimum amortises task overhead; the maximum makes the task count scale with the data.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 20_000, 200_000

# These settings only tune speed and resource usage; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming aggregation state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("pinfold").config(map=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_rows(spark: SparkSession, total: int) -> int:
    """Return the target row count for a task that sorts its input twice.

    The target is half a shuffle partition's share of ``total``, clamped to the task row limits.
    """
    return min(
        max(total // (2 * shuffle_partitions(spark)), _MIN_TASK_ROWS), _MAX_TASK_ROWS
    )


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size so Python workers receive only a few files at a time.

    Concurrent jobs share the session, so the original limit is restored when the last one exits.
    """
    with _COUNTING:
        if not _active_block_counts[spark]:
            restore_stack = ExitStack()
            restore_stack.enter_context(
                configured(spark, {_ARROW_BATCH_SETTING: TRANSFER_BYTES})
            )
            _restore_stacks[spark] = restore_stack
        _active_block_counts[spark] += 1
    try:
        yield
    finally:
        with _COUNTING:
            _active_block_counts[spark] -= 1
            if not _active_block_counts[spark]:
                del _active_block_counts[spark]
                _restore_stacks.pop(spark).close()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small writes, such as quarantined rows or a report, use cores that a large write
    leaves idle. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
