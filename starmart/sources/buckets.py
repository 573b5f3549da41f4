"""Read and write identically bucketed Parquet folders, so that joins on the bucket key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so folders are registered temporarily while being written or opened.
"""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from starmart.operators.sizing import estimate_size_bytes
from starmart.session import changed_setting

_BYTES_PER_BUCKET = 256 << 20
# Limit rows too: a join task sorts its bucket's rows from all tables at once, however well the files compress.
ROWS_PER_BUCKET = 400_000
_MAX_BUCKETS = 100_000


class Buckets(NamedTuple):
    key: str
    count: int

    @classmethod
    def fitting(cls, rows: DataFrame, key: str, row_count: int = 0) -> "Buckets":
        """Choose a bucket count from the estimated size and optional ``row_count``, with at least one bucket per core."""
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_buckets = max(
            num_cores,
            estimate_size_bytes(rows) // _BYTES_PER_BUCKET,
            math.ceil(row_count / ROWS_PER_BUCKET),
        )
        return cls(key, min(num_buckets, _MAX_BUCKETS))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` into one partition per bucket, for a bucketed write or a join with a bucketed table."""
        return rows.repartition(self.count, self.key)

    def scanned_apart(self, spark: SparkSession) -> AbstractContextManager[None]:
        """Return a context in which data written from ``deal`` is scanned with roughly one bucket per partition."""
        return changed_setting(spark, "spark.sql.files.minPartitionNum", self.count)

    def write(self, spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
        with _temp_table_name(spark) as table_name:
            writer.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
                table_name, "parquet", path=folder
            )

    def read(
        self, spark: SparkSession, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        """Read folders that share a parent directory as a single bucketed table."""
        escaped_parent = re.sub(
            r"[\\*?\[\]{}]", r"\\\g<0>", folders[0].rpartition("/")[0]
        )
        glob_pattern = f"{escaped_parent}/{{{','.join(folder.rpartition('/')[2] for folder in folders)}}}"
        escaped_pattern = glob_pattern.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            bucket_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION '{escaped_pattern}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"starmart_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        # The table is external, so dropping it does not delete its data files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
