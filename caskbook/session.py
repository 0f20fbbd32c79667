"""SparkSession defaults, scoped configuration overrides and a helper for running Spark jobs concurrently."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if it introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An invoice line compresses to a few dozen bytes, so 1 MB holds enough rows to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording a call site for every column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_WIDE_ROW_SETTINGS = {
    # An invoice line is 20x larger in memory than in Parquet. A task can sort a partition this size without spilling.
    "spark.sql.files.maxPartitionBytes": "12m",
    "parquet.block.size": str(8 * 2**20),
    "spark.sql.parquet.compression.codec": "zstd",
    # Avoid reshuffling join inputs that are already partitioned by a subset of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

_tuning_lock = threading.Lock()
_tuning_ref_counts: Counter[SparkSession] = Counter()
_tuning_exit_stacks: dict[SparkSession, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under spark-submit; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("caskbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    with ExitStack() as stack:
        for name, value in settings.items():
            if (previous_value := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield


@contextmanager
def tuned_for_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Tune the session for sorting and joining full invoice lines until the last overlapping context exits."""
    with _tuning_lock:
        if not _tuning_ref_counts[spark]:
            _tuning_exit_stacks[spark] = ExitStack()
            _tuning_exit_stacks[spark].enter_context(
                configured(spark, _WIDE_ROW_SETTINGS)
            )
        _tuning_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _tuning_lock:
            _tuning_ref_counts[spark] -= 1
            if not _tuning_ref_counts[spark]:
                del _tuning_ref_counts[spark]
                _tuning_exit_stacks.pop(spark).close()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, used as a proxy for cluster scale."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, action: Callable, items: Collection) -> list:
    """Run ``action`` on each item concurrently and return the results. Wait for all calls before raising any error."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
