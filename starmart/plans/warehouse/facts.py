"""Warehouse load: extend the six dimensions, then insert each new invoice into the fact table exactly once.

Both steps are atomic and insert only missing rows, so the load is idempotent: a failed load can be recovered by
rerunning it, and loading the same rows twice has no effect.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedup import keep_first
from starmart.operators.joins import lookup
from starmart.operators.ranges import KeyRanges
from starmart.operators.windows import OrderedGroups, RunningAggregate
from starmart.plans.quality.constraints import validate_load
from starmart.plans.warehouse.dimensions import (
    DimensionLoadResult,
    SurrogateKeyLookup,
    extend_dimensions,
)
from starmart.plans.warehouse.staging import Incoming, is_complete, join_slices
from starmart.schema import (
    DIMENSIONS,
    FACT_TABLE,
    FACT_COLUMNS,
    SCHEMAS,
    STAGED_SALES_TABLE,
    Dimension,
)
from starmart.session import run_concurrently
from starmart.sources.key_index import KeyIndex
from starmart.sources.scratch import Scratch
from starmart.sources.store import Change, Store, WriteResult

# Records the raw row each fact was inserted from, so that a load can be rolled back.
FACT_LINEAGE_TABLE = "fact_origins"
_MIN_RAW_ID = -(2**63)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WarehouseLoadResult:
    dimensions: Mapping[Dimension, DimensionLoadResult]
    facts_before: int
    inserted: int

    @property
    def facts_after(self) -> int:
        return self.facts_before + self.inserted


def filter_new_invoices(
    invoices: DataFrame, existing: DataFrame, incoming: Incoming
) -> DataFrame:
    """Return the invoices whose id is not in ``existing``. Expects one row per invoice, derived from ``incoming``."""
    return invoices.join(
        incoming.narrow(existing.select("invoice_id")), "invoice_id", "anti"
    )


def resolve_dimension_keys(
    incoming: Incoming, key_lookup: SurrogateKeyLookup
) -> DataFrame:
    """Look up surrogate keys and return fact rows with their ``raw_id``. Incomplete rows fail a lookup and are dropped."""
    lookup_tables = run_concurrently(
        key_lookup.table.sparkSession, key_lookup.ids, DIMENSIONS
    )

    def with_surrogate_keys(rows: DataFrame, *dimensions: Dimension) -> DataFrame:
        matched = lookup(
            rows,
            *map(lookup_tables.get, dimensions),
            spread_by="raw_id",
            null_safe=True
        )
        return matched.select(
            "raw_id", *[name for name in FACT_COLUMNS if name in matched.columns]
        )

    if incoming.is_split:
        # Resolve surrogate keys before joining the staging tables, because keys are narrower than labels.
        resolved = [
            with_surrogate_keys(incoming.slice(dimension.staging_table), dimension)
            for dimension in DIMENSIONS
        ]
        rows = join_slices(
            [
                *(df.drop("invoice_id") for df in resolved),
                incoming.slice(STAGED_SALES_TABLE),
            ],
            "inner",
        )
    else:
        rows = with_surrogate_keys(incoming.rows, *DIMENSIONS)
    return rows.filter(F.isnotnull("invoice_id")).select("raw_id", *FACT_COLUMNS)


def build_new_facts(
    incoming: Incoming, key_lookup: SurrogateKeyLookup, fact: DataFrame, fact_count: int
) -> DataFrame:
    """Build a fact row, with its ``raw_id``, from the first complete row of each invoice not yet in ``fact``.

    The result is range-partitioned by invoice id. Existing ids are unioned in as sentinel rows that sort first, so a
    single shuffle both deduplicates the input and excludes existing invoices.
    """
    incoming_ids = incoming.slice(STAGED_SALES_TABLE).select("invoice_id")
    existing_ids = fact.select("invoice_id")
    candidate_ids = incoming.narrow(existing_ids)
    if candidate_ids is existing_ids:
        ranges = KeyRanges(
            incoming_ids.union(existing_ids), incoming.count() + fact_count
        )
    else:
        ranges = KeyRanges(incoming_ids, incoming.count())
    sentinel_rows = candidate_ids.withColumn("raw_id", F.lit(_MIN_RAW_ID))
    rows = resolve_dimension_keys(incoming, key_lookup).unionByName(
        sentinel_rows, allowMissingColumns=True
    )
    return ranges.keep_first(rows, "raw_id").filter(F.col("raw_id") != _MIN_RAW_ID)


def insert_facts(change: Change, facts: DataFrame) -> WriteResult:
    """Append ``facts`` to the fact table and record each row's ``raw_id`` in the lineage table."""
    columns = change.schema(FACT_TABLE).names
    written = change.append(FACT_TABLE, facts)
    change.keep_columns(FACT_TABLE, columns)
    if written.row_count:
        change.append(FACT_LINEAGE_TABLE, written.rows.select("invoice_id", "raw_id"))
    return written


def load_warehouse(
    store: Store,
    incoming: Incoming,
    verify: bool = False,
    indexed: bool = False,
    index_buckets: int | None = None,
) -> WarehouseLoadResult:
    """Merge ``incoming`` into the warehouse in ``store``, creating it if needed. Existing rows are never updated.

    Dimensions are loaded from all rows, and facts from the first complete row of each invoice. With ``verify``, key
    constraints and column widths of the new rows are validated on the written files, and the new facts are committed
    only if the key constraints pass.

    Set ``indexed`` when the fact table is much larger than each load. Its invoice ids are then kept in a bucketed index
    and never reshuffled. Setting ``index_buckets`` (about one per 50 million expected invoices) also enables the index.
    """
    with Scratch(store.spark, "warehouse") as scratch:
        key_lookup = extend_dimensions(store, incoming, scratch)
        with store.change() as change:
            change.create(FACT_TABLE, SCHEMAS[FACT_TABLE])
            fact = change.read(FACT_TABLE)
            facts_before = change.count(FACT_TABLE)
            if indexed or index_buckets:
                index = KeyIndex(change, FACT_TABLE, "invoice_id", index_buckets)
                deduplicated = keep_first(
                    resolve_dimension_keys(incoming, key_lookup),
                    ["invoice_id"],
                    "raw_id",
                )
                written = insert_facts(change, index.join(deduplicated, "anti"))
                index.add(written.rows)
                existing_ids = index.join(written.rows.select("invoice_id"), "semi")
            else:
                written = insert_facts(
                    change, build_new_facts(incoming, key_lookup, fact, facts_before)
                )
                existing_ids = incoming.narrow(fact.select("invoice_id"))
            if verify:
                stats_before = {
                    dimension: load.before
                    for dimension, load in key_lookup.loads.items()
                }
                validate_load(change, written.rows, existing_ids, stats_before)
    result = WarehouseLoadResult(key_lookup.loads, facts_before, written.row_count)
    log.info(
        "%s: %d rows before, %d inserted, %d after",
        FACT_TABLE,
        facts_before,
        result.inserted,
        result.facts_after,
    )
    return result


def audit_loads(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Simulate merging ``raw`` into ``fact``, reporting incomplete, inserted and skipped rows and fact counts per load."""
    incoming = Incoming.from_raw(raw)
    raw_counts = incoming.rows.groupBy("load_id").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~is_complete()).alias("incomplete_rows"),
    )
    first_loads = (
        incoming.complete_rows()
        .groupBy("invoice_id")
        .agg(F.min("load_id").alias("load_id"))
    )
    insert_counts = (
        filter_new_invoices(first_loads, fact, incoming)
        .groupBy("load_id")
        .agg(F.count("*").alias("inserted"))
    )
    loads, load_count = Scratch(raw.sparkSession).keep_counted(
        raw_counts.join(insert_counts, "load_id", "left").fillna(0)
    )
    totals = OrderedGroups(loads, [], ["load_id"], load_count).scan(
        loads, so_far=RunningAggregate(F.sum, F.col("inserted"))
    )
    facts_after = F.col("so_far") + fact.count()
    return totals.select(
        "load_id",
        "raw_rows",
        "incomplete_rows",
        "inserted",
        (F.col("raw_rows") - F.col("incomplete_rows") - F.col("inserted")).alias(
            "skipped"
        ),
        (facts_after - F.col("inserted")).alias("facts_before"),
        facts_after.alias("facts_after"),
    )
