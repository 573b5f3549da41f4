"""Read access to the star schema: the fact table, its dimensions and the joins between them."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import lookup, stack
from starmart.schema import BRANCH, DATE, DIMENSIONS, FACT_TABLE, Dimension
from starmart.sources.store import Store


class DimensionStats(NamedTuple):
    """Row count and maximum surrogate key of a dimension; both are 0 if it is empty."""

    rows: int = 0
    last_id: int = 0


def is_dimension_row(dimension: Dimension) -> Column:
    """Return a predicate that selects one dimension's rows from a union of dimensions tagged with ``table_name``."""
    return F.col("table_name") == dimension.table


def per_dimension(values: Mapping[Dimension, int]) -> Column:
    """Map each row's ``table_name`` to the value given for that dimension."""
    return F.coalesce(
        *[
            F.when(is_dimension_row(dimension), value)
            for dimension, value in values.items()
        ]
    ).cast("long")


class Star:
    """The seven warehouse tables, loaded lazily by name through ``read``.

    Works with any source: use ``Star(spark.table)`` for catalog tables or ``Star(tables.get)`` for DataFrames.
    """

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = cache(read)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Star":
        """Open a consistent snapshot of the warehouse at ``location``."""
        return cls(Store(spark, location).snapshot().read)

    @property
    def fact(self) -> DataFrame:
        return self._read(FACT_TABLE)

    def members(self, dimension: Dimension) -> DataFrame:
        return self._read(dimension.table)

    def all_members(self, dimensions: Sequence[Dimension] = DIMENSIONS) -> DataFrame:
        """Union the given dimensions into one DataFrame keyed by ``table_name`` and ``id``."""
        return stack(
            {
                dim.table: self.members(dim).withColumnRenamed(dim.id, "id")
                for dim in dimensions
            }
        )

    def sizes(
        self, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> dict[Dimension, DimensionStats]:
        stats_rows = (
            self.all_members(dimensions)
            .groupBy("table_name")
            .agg(F.count("*"), F.max("id"))
            .collect()
        )
        stats_by_table = {
            table: DimensionStats(row_count, max_id)
            for table, row_count, max_id in stats_rows
        }
        return {
            dimension: stats_by_table.get(dimension.table, DimensionStats())
            for dimension in dimensions
        }

    def facts_with(self, *dimensions: Dimension, how: str = "inner") -> DataFrame:
        """Join the fact table to ``dimensions``. An inner join drops facts with a null or orphaned foreign key."""
        lookup_tables = [
            (self.members(dimension), [dimension.id]) for dimension in dimensions
        ]
        return lookup(self.fact, *lookup_tables, spread_by="invoice_id", how=how)

    def dated_facts_with(self, *dimensions: Dimension) -> DataFrame:
        """Like ``facts_with``, but also join the date dimension and drop facts with a null ``full_date``."""
        return self.facts_with(DATE, *dimensions).filter(F.isnotnull("full_date"))

    def branch_days(self) -> DataFrame:
        """Aggregate facts into ``invoices`` and ``total_sales`` by branch id and date.

        Each branch has at most one row per day regardless of sales volume, so window partitions by branch stay small.
        """
        grouped = self.dated_facts_with(BRANCH).groupBy("branch_id", "full_date")
        return grouped.agg(
            F.count("*").alias("invoices"), F.sum("total").alias("total_sales")
        )
