"""Deduplicate to one complete row per key.

These operators use aggregations rather than windows: partial aggregation runs before the shuffle, so even a key with a
third of all rows shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key, plus ``aggregates`` over that key's rows.

    Null keys compare equal. If ``keys`` is empty, all rows are kept. ``order`` must be unique.
    """
    return _deduplicate(F.min_by, df, keys, order, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: str, **aggregates: Column
) -> DataFrame:
    """Like ``keep_first``, but keep the row with the highest ``order``."""
    return _deduplicate(F.max_by, df, keys, order, aggregates)


def _deduplicate(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggregates: dict[str, Column],
) -> DataFrame:
    keys = keys or [order]
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), order).alias("_kept"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return grouped.select(
        *[name if name in keys else f"_kept.{name}" for name in df.columns], *aggregates
    )
