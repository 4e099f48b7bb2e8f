"""Spark session defaults, temporary config overrides and parallelism helpers."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, Spark rejects Parquet files with nanosecond timestamps, such as those written by pandas.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Every batch runs the same plans, and their generated code exceeds the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the library's defaults. Master and sizing come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName("tripmart")
        .config(map={**_SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: int | str
) -> Iterator[None]:
    """Override a session setting and restore it on exit. Keep the block short, as it blocks other threads' overrides."""
    with _SETTINGS_LOCK:
        previous = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan before expensive per-row work if its partition count would leave most cores idle.

    Rows with equal ``keys`` go to the same partition. A large input already has enough splits and is never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Every action is allowed to finish before the first failure is raised, so no write is left running.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
