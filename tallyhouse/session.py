"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# These settings don't affect results, so the library produces the same output on an externally created session.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A full build compiles several times more stages than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column increases model definition time by a third.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and rows that share a key compress far better than other rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
TUNING_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The plan description is regenerated after every stage, which in verbose form takes longer than a small stage.
    "spark.sql.ui.explainMode": "simple",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Settings from `conf` or spark-submit take precedence over `TUNING_CONF`."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in TUNING_CONF.items():
        set_if_unset(spark, key, value)
    return spark


def set_if_unset(spark: SparkSession, key: str, value: str | int) -> None:
    """Set a Spark config value unless it is already set on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(value))


@contextmanager
def tuned(spark: SparkSession, key: str, value: str | bool) -> Iterator[None]:
    """Set a Spark config value for the duration of a `with` block unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def configure_skew_handling(spark: SparkSession) -> None:
    """Configure AQE to split skewed join partitions on any session, including an externally created one."""
    for key, value in SKEW_JOIN_CONF.items():
        set_if_unset(spark, key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item in a thread pool, so that one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
