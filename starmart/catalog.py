"""Query registry. A query is a public function of a ``queries`` module, called as ``query(spark, location)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.ingest import queries as ingest
from starmart.plans.models import queries as models
from starmart.plans.quality import queries as quality
from starmart.plans.reports import queries as reports
from starmart.plans.warehouse import queries as warehouse
from starmart.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, warehouse, quality, reports, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
