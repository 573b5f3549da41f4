"""Size-based broadcast and repartitioning decisions. These use plan statistics and never read data."""

from pyspark.sql import Column, DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate from the underlying files. It doesn't account for filters or aggregations."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_small_scan(
    df: DataFrame, *partition_cols: Column | str, bytes_per_core: int = 4 << 20
) -> DataFrame:
    """Repartition a small scan across all cores to parallelise expensive per-row work.

    A scan with at least ``bytes_per_core`` for each core is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if estimate_size_bytes(df) >= cores * bytes_per_core
        else df.repartition(cores, *partition_cols)
    )
