"""SparkSession setup for the CLI and tests. Jobs also run on any caller-provided session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_QUERIES = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions at 2x the median size instead of the default 5x.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Above 2,000 shuffle partitions Spark tracks only average block sizes, which would hide key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Report definitions are plain SQL, so let AQE optimize their skewed joins even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reduce per-query overhead: a migration runs hundreds of short queries, and the Spark UI plan text is unused.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

# Startup costs dominate in local mode, so use the throughput GC and a small page size for hash tables.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "4m",
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    local_settings = LOCAL_SETTINGS if (master or "").startswith("local") else {}
    builder = SparkSession.builder.appName("tablemend").config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def parallel_map(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Map ``func`` over ``items`` in a thread pool so that small Spark queries do not leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
