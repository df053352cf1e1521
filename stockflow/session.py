"""Spark session configuration and a helper for running independent jobs concurrently.

These settings affect only performance and housekeeping, never results.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Configuration that can only be set at session startup.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Configuration that can be set on a running session.
RUNTIME_CONF = {
    # Feeds compress to a few bytes per row, so even a file of a few MB is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Each shuffled series explodes into hundreds of daily rows, so even small partitions are expensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split join partitions skewed by a hot SKU or store, even if this adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Stable class names let stages common to several queries, such as feed scans, hit the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
}


def get_session(
    app_name: str = "stockflow", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. The master and cluster sizing come from ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**STARTUP_CONF, **(overrides or {})}.items()))
    )
    return apply_runtime_conf(SparkSession.builder.config(conf=conf).getOrCreate())


def apply_runtime_conf(spark: SparkSession) -> SparkSession:
    """Apply any unset ``RUNTIME_CONF`` entries and return the session. Call this on externally created sessions."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession,
    action: Callable[[str], T],
    names: Iterable[str],
    max_workers: int = 8,
) -> dict[str, T]:
    """Run a Spark action for each name concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
