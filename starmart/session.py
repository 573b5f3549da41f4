"""Helpers for building a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load has more stages than the default 100 cache entries, so a stream would recompile them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording Python line numbers takes eight extra calls to the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "starmart", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's default settings. Master, memory and scratch location come from spark-submit."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session setting within the ``with`` block. Streaming queries started in the block keep the override."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` concurrently for a few items, so that one job's straggler tasks don't leave the cluster idle.

    Waits for all jobs to finish before returning or raising.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
