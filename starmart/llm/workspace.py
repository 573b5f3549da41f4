"""Scratch storage and skew-aware joins for the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import CHUNK_BYTES
from starmart.session import changed_setting
from starmart.sources.scratch import Scratch

MAX_HOT_KEYS = 20_000


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Scratch]:
    """Open a scratch area for one operator, temporarily configuring the session to limit disk and memory use.

    Shuffle files are deleted as soon as a step's table is written, and texts are sent to Python in small Arrow batches.
    """
    with (
        changed_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        changed_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", 4 * CHUNK_BYTES
        ),
        Scratch(spark, label) as scratch,
    ):
        yield scratch


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    scratch: Scratch,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner-join ``df`` to its own ``summary``, which has one row and a ``count`` per key.

    A key is hot if it has more than ``1 / max_hot_keys`` of the rows, so there are fewer than ``max_hot_keys`` of them.
    Hot keys use a broadcast join, so their rows aren't shuffled and can't skew the join on the remaining keys.
    """
    summary, metrics = scratch.keep_measured(summary, total=F.sum("count"))
    hot_threshold = (metrics["total"] or 0) // max_hot_keys
    hot_summary = F.broadcast(
        summary.filter(F.col("count") > hot_threshold).drop("count")
    )
    if hot_threshold == 0:
        return df.join(hot_summary, key)
    cold_summary = summary.filter(F.col("count") <= hot_threshold).drop("count")
    return df.join(hot_summary, key).unionByName(
        df.join(hot_summary, key, "anti").join(cold_summary, key)
    )
