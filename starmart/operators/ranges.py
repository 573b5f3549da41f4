"""Range partitioning on a string key, so that each output file covers a contiguous key range."""

import json
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.dedup import keep_first
from starmart.session import get_shuffle_parallelism

MIN_RANGE_ROWS = 10_000
MAX_RANGE_ROWS = 4_000_000
# Caps the sample size and the number of boundaries. Past this limit, ranges grow and their sorts spill to disk.
MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 32


class KeyRanges:
    """Ranges of roughly equal size, estimated by sampling ``keys``, a single-column table of ``row_count`` rows."""

    def __init__(self, keys: DataFrame, row_count: int):
        (self.key,) = keys.columns
        parallelism = min(
            row_count // MIN_RANGE_ROWS, get_shuffle_parallelism(keys.sparkSession)
        )
        range_count = min(max(parallelism, row_count // MAX_RANGE_ROWS), MAX_RANGES)
        sample = []
        if range_count > 1:
            sample_df = keys.sample(
                min(range_count * _SAMPLES_PER_RANGE / row_count, 1.0), seed=0
            ).dropna()
            sample = sorted(key for (key,) in sample_df.collect())
        step = len(sample) // max(range_count, 1) + 1
        self._cuts = sorted(set(sample[step::step]))
        self._hot = [key for key, count in Counter(sample).items() if 2 * count > step]

    def keep_first(self, rows: DataFrame, order: str) -> DataFrame:
        """Deduplicate like ``dedup.keep_first``, using one shuffle that also range-partitions the result.

        That shuffle has no partial aggregation. For hot keys, which fill over half a range each, the first row is
        therefore found up front and the duplicates are dropped before the shuffle.
        """
        if not self._cuts:
            return keep_first(rows, [self.key], order)
        if self._hot:
            first_per_hot_key = (
                rows.filter(F.col(self.key).isin(self._hot))
                .groupBy(self.key)
                .agg(F.min(order).alias("_first"))
            )
            joined = rows.join(F.broadcast(first_per_hot_key), self.key, "left")
            rows = joined.filter(
                F.isnull("_first") | (F.col(order) == F.col("_first"))
            ).select(*rows.columns)
        boundaries = F.from_json(F.lit(json.dumps(self._cuts)), "array<string>")
        # Unroll the binary search so it uses codegen. A higher-order function is interpreted and copies every row.
        with_range = rows.withColumn("_range", F.lit(0))
        for step in _search_steps(len(self._cuts)):
            with_range = with_range.withColumn(
                "_range",
                _binary_search_step(boundaries, F.col(self.key), F.col("_range"), step),
            )
        partitioned = with_range.repartitionById(len(self._cuts) + 1, "_range")
        duplicate_rank = F.row_number().over(
            Window.partitionBy(self.key, "_range").orderBy(order)
        )
        return (
            partitioned.withColumn("_copy", duplicate_rank)
            .filter(F.col("_copy") == 1)
            .select(*rows.columns)
        )


def find_range_index(boundaries: Column, boundary_count: int, value: Column) -> Column:
    """Count the sorted ``boundaries`` that are less than or equal to ``value``, using binary search."""
    steps = F.lit(_search_steps(boundary_count))
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: _binary_search_step(boundaries, value, index, step),
    )


def _search_steps(boundary_count: int) -> list[int]:
    return [1 << power for power in reversed(range(boundary_count.bit_length()))]


def _binary_search_step(
    boundaries: Column, value: Column, index: Column, step: Column | int
) -> Column:
    return F.when(F.get(boundaries, index + step - 1) <= value, index + step).otherwise(
        index
    )
