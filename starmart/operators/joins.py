"""Union and join helpers, including null-safe and skew-aware joins."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.sizing import fits_broadcast
from starmart.session import get_shuffle_parallelism

_SALTS_PER_TASK = 4


def stack(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """Union tables by column name, tagging each row with its source table. Missing columns are filled with null."""
    tagged_dfs = [
        df.select(F.lit(name).alias(label), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    rows: DataFrame,
    *tables: tuple[DataFrame, Sequence[str]],
    spread_by: Column | str,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` many-to-one to each ``(table, keys)``. Each lookup table must have one row per key.

    Spark broadcasts tables under the session's threshold. For larger tables, ``rows`` is salted with a hash of
    ``spread_by``, and each lookup row is replicated only to the salts that occur for its key. This spreads a heavily
    skewed key across all tasks without adding cost for rare keys.
    """

    def join(
        left: DataFrame, right: DataFrame, keys: Sequence[str], join_type: str
    ) -> DataFrame:
        return (
            null_safe_join(left, right, keys, join_type)
            if null_safe
            else left.join(right, list(keys), join_type)
        )

    salt = F.pmod(
        F.xxhash64(spread_by),
        F.lit(_SALTS_PER_TASK * get_shuffle_parallelism(rows.sparkSession)),
    )
    result = rows
    for table, keys in tables:
        if fits_broadcast(table):
            result = join(result, table, keys, how)
        else:
            salted_table = join(
                rows.select(*keys, salt.alias("_salt")).distinct(), table, keys, "inner"
            )
            result = join(
                result.withColumn("_salt", salt), salted_table, [*keys, "_salt"], how
            ).drop("_salt")
    return result


def prefilter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to a small batch's keys, so that joining the two doesn't shuffle the full table.

    The table is returned unchanged if it is already small or the batch's keys are too large to broadcast.
    """
    batch_keys = batch.select(key)
    if fits_broadcast(stored) or not fits_broadcast(batch_keys):
        return stored
    return stored.join(batch_keys, key, "semi")
