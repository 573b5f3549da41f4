"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.sources.buckets import Buckets
from starmart.sources.filesystem import FreshFolder

# Output file layout: partitioned by a column, bucketed, or left as is.
PartitionSpec = Column | Buckets | None

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode may fall back to a temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return context.getCheckpointDir()


def write_measured(
    rows: DataFrame,
    path: str,
    measures: dict[str, Column],
    split_by: PartitionSpec = None,
) -> dict:
    """Write rows to a new Parquet folder and return the aggregates in ``measures``, observed during the write.

    The output is partitioned or bucketed according to ``split_by``.
    """
    if isinstance(split_by, Column):
        rows = rows.withColumn("part", split_by).hint("rebalance", "part")
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in measures.items()]
    )
    # Nothing reads the folder before this call has returned, so it needs no _SUCCESS file.
    writer = observed_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    if isinstance(split_by, Buckets):
        split_by.write(rows.sparkSession, writer, path)
    else:
        writer.parquet(path, partitionBy=None if split_by is None else "part")
    return observation.get


class Scratch(FreshFolder):
    """Temporary storage for a job's intermediate tables that survives executor loss.

    It is deleted when its ``with`` block or the enclosing ``scratch_scope`` exits, or otherwise at application exit.
    """

    def __init__(self, spark: SparkSession, label: str = "work"):
        super().__init__(spark, shared_root(spark), f"starmart-{label}")
        self.spark = spark
        self.create()
        self.remove_at_exit()
        if scope := _SCOPE.get():
            scope.callback(self.remove)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet, which truncates lineage, gives a known size and allows column pruning."""
        return self.keep_counted(rows)[0]

    def keep_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like ``keep``, but also return the row count."""
        materialized_df, metrics = self.keep_measured(rows, row_count=F.count("*"))
        return materialized_df, metrics["row_count"]

    def keep_measured(
        self, rows: DataFrame, /, **measures: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``keep``, but also return aggregate metrics computed in the same pass."""
        path = self.path(uuid4().hex)
        metrics = write_measured(rows, path, measures)
        return self.spark.read.schema(rows.schema).parquet(path), metrics


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch tables and working copies created in the ``with`` block when it exits.

    Query results read these tables lazily, so write or collect them within the block.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in scratch storage until the ``scratch_scope`` or the application ends."""
    return Scratch(rows.sparkSession).keep(rows)
