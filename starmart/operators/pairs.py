"""Range self-join that pairs rows with the same key within a maximum time gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.session import get_shuffle_parallelism
from starmart.sources.scratch import Scratch

HOT_BUCKET_ROWS = 500


def find_pairs_within_gap(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    tiebreak_col: str,
    scratch: Scratch,
    hot_bucket_rows: int = HOT_BUCKET_ROWS,
) -> DataFrame:
    """Return all row pairs with equal non-null ``keys`` whose integer ``time_col`` differs by at most ``max_gap``.

    The result has the keys, plus the other columns as the structs ``earlier`` and ``later``; the unique
    ``tiebreak_col`` orders equal times. Rows are bucketed by time and joined only to their own bucket and the next.
    Any two rows in a bucket form a pair, so the cost is proportional to the output size. A lightweight count first
    identifies the buckets that can produce pairs, and the hot buckets that need salting across several tasks.
    """
    value_cols = [name for name in df.columns if name not in keys]
    bucket_cols = {
        "_hash": F.xxhash64(*keys),
        "_slot": F.floor(F.col(time_col) / (max_gap + 1)),
    }
    bucketed = scratch.keep(df.withColumns(bucket_cols)).dropna(subset=list(keys))
    probes = bucketed.withColumn("_step", F.explode(F.lit([0, 1]))).withColumn(
        "_slot", F.col("_slot") + F.col("_step")
    )

    counts = probes.groupBy(*bucket_cols).agg(
        F.count("*").alias("guests"), F.count_if(F.col("_step") == 0).alias("hosts")
    )
    candidate_buckets = counts.filter((F.col("hosts") > 0) & (F.col("guests") > 1))
    salt_counts = scratch.keep(
        candidate_buckets.select(
            *bucket_cols, F.ceil(F.col("hosts") / hot_bucket_rows).alias("_shares")
        )
    )
    join_keys = [*keys, "_slot", "_share"]

    def salt_and_repartition(side: DataFrame, name: str, salt: Column) -> DataFrame:
        salted = lookup(
            side, (salt_counts, list(bucket_cols)), spread_by=tiebreak_col
        ).withColumn("_share", salt)
        # A few rows can produce many pairs, so fix the partition count to stop AQE from coalescing small partitions.
        return salted.select(*join_keys, F.struct(*value_cols).alias(name)).repartition(
            get_shuffle_parallelism(scratch.spark), *join_keys
        )

    def sort_key(side: str) -> Column:
        return F.struct(f"{side}.{time_col}", f"{side}.{tiebreak_col}")

    earlier = salt_and_repartition(
        probes, "earlier", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    )
    candidate_pairs = earlier.join(
        salt_and_repartition(
            bucketed, "later", F.pmod(F.xxhash64(tiebreak_col), "_shares")
        ),
        join_keys,
    )
    within_gap = F.col(f"later.{time_col}") - F.col(f"earlier.{time_col}") <= max_gap
    return candidate_pairs.filter(
        (sort_key("earlier") < sort_key("later")) & within_gap
    ).select(*keys, "earlier", "later")
