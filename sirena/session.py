"""SparkSession creation, temporary config overrides and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

# Results never depend on these settings; the library also works with a caller-provided session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_COALESCE_SIZE_CONFIG_KEYS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_partition_size_lock = Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("sirena").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each query, so disk usage doesn't accumulate across phases."""
    return settings_applied(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def half_size_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily halve the advisory and minimum sizes that AQE uses to coalesce shuffle partitions."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    # Without the lock, concurrent callers would halve the sizes twice and restore the wrong values.
    with _partition_size_lock:
        overrides = {
            key: str(max(1, parse_bytes(spark.conf.get(key)) // 2))
            for key in _COALESCE_SIZE_CONFIG_KEYS
        }
        with settings_applied(spark, overrides):
            yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions in a thread pool, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
