"""Helpers for aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column and keep its name, so partial sums can be rolled up further."""
    return [F.sum(name).alias(name) for name in columns]


def collect_map(key_col: str, value_col: str) -> Column:
    """Collect a group's rows into a map. Use only for low-cardinality keys, such as months or product lines."""
    return F.map_from_entries(F.collect_list(F.struct(key_col, value_col)))


def rmse(actual: str, predicted: Column | str) -> Column:
    """Compute the root mean squared error over rows where both values are non-null."""
    return F.sqrt(F.avg(F.try_subtract(F.col(actual).cast("double"), predicted) ** 2))
