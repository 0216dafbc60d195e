"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings that Spark reads only at application startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Enlarge the codegen cache: a job compiles hundreds of plans, many of them similar.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Rule sets build thousands of column expressions; capturing each call site is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Defaults, applied only when not set by the cluster, `spark-submit` or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Lookup tables too large to broadcast need a shuffle join, so skewed partitions must be split.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Omit the stage ID from generated class names so that equivalent stages reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile methods above this size, so several small ones perform better.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A task can write up to this many table partitions concurrently without sorting its rows.
    OPEN_FILES_SETTING: "24",
    # Streaming state never expires, so use RocksDB to keep it on disk and off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("erario")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    return with_defaults(spark)


def with_defaults(
    spark: SparkSession, keys: Iterable[str] = DEFAULT_SETTINGS
) -> SparkSession:
    """Apply defaults for any unset config keys to an existing session, such as a notebook's."""
    for key in keys:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, DEFAULT_SETTINGS[key])
    return spark


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently to use otherwise idle cores.

    Returns results in submission order. Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
