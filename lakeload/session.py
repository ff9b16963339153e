"""SparkSession setup and helpers for working with an externally managed session."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.executorEnv.TZ": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Both add planning overhead and are meant for notebooks and shared servers, not scheduled jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# A task can join and aggregate this many narrow rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000
SHUFFLED_BYTES_PER_ROW = 16


def build_session(
    app_name: str = "lakeload",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the default settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    set_jvm_timezone_utc(spark)
    return spark


def set_jvm_timezone_utc(spark: SparkSession) -> None:
    """Set the driver JVM's default time zone to UTC.

    JDBC converts timestamps using the JVM time zone, not the session time zone. With any zone other
    than UTC, Spark shifts timestamps from most databases by the zone's offset.
    """
    timezone_class = spark._jvm.java.util.TimeZone
    timezone_class.setDefault(timezone_class.getTimeZone("UTC"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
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


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_task_settings(df: DataFrame) -> dict[str, str]:
    """Return settings that bound task size by scaling the task count with the size of ``df``.

    Spark uses a fixed number of shuffle partitions and sizes tasks by compressed bytes, but narrow
    numeric rows take over ten times that space in a sort or hash table. Triggers a count of ``df``
    and returns no settings if it fits in one task.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(df.count() / ROWS_PER_TASK)
    if num_tasks <= 1:
        return {}
    num_partitions = max(num_tasks, get_shuffle_partitions(spark))
    task_bytes = ROWS_PER_TASK * SHUFFLED_BYTES_PER_ROW
    settings = {
        "spark.sql.files.minPartitionNum": max(
            num_tasks, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    return {name: str(value) for name, value in settings.items()}


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run one independent Spark job per item concurrently and return the results in input order.

    This lets small jobs use the cores that a large one leaves idle. The jobs inherit the caller's
    job group, so cancelling that group cancels them too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
