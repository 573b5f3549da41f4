"""Jobs that update existing facts. Each writes an audit trail in the same commit as its changes."""

import logging
from dataclasses import dataclass

from pyspark.sql import functions as F

from starmart.operators.dedup import keep_first, keep_last
from starmart.operators.joins import lookup
from starmart.plans.warehouse.dimensions import extend_dimensions
from starmart.plans.warehouse.facts import insert_facts, resolve_dimension_keys
from starmart.plans.warehouse.staging import Incoming
from starmart.schema import (
    CUSTOMER,
    DIMENSION_IDS,
    FACT_TABLE,
    FACT_COLUMNS,
    MEASURES,
    NATURAL_KEYS,
)
from starmart.sources.scratch import Scratch
from starmart.sources.store import FILE_COLUMN, Store

FACT_CHANGES_TABLE = "fact_changes"
KEY_REPAIRS_TABLE = "customer_key_repairs"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpsertResult:
    inserted: int
    updated: int


def apply_corrections(store: Store, incoming: Incoming) -> UpsertResult:
    """Upsert each invoice into the fact table with the measures from its latest complete row.

    Existing invoices keep their dimension keys. ``fact_changes`` lists the inserts and updates made by this run.
    """
    complete = incoming.complete_rows().select(
        "raw_id", "invoice_id", *NATURAL_KEYS, "unit_price", *MEASURES
    )
    latest = keep_last(complete, ["invoice_id"], "raw_id")
    with store.change() as change, Scratch(store.spark, "corrections") as scratch:
        existing = incoming.narrow(change.read_with_files(FACT_TABLE)).select(
            "invoice_id",
            FILE_COLUMN,
            *DIMENSION_IDS,
            F.struct(*MEASURES).alias("stored")
        )
        new_or_changed = latest.join(existing, "invoice_id", "left").filter(
            ~F.struct(*MEASURES).eqNullSafe(F.col("stored"))
        )
        change_kind = F.when(F.isnull("stored"), "inserted").otherwise("updated")
        is_insert = F.col("change_kind") == "inserted"
        upserts, counts = scratch.keep_measured(
            new_or_changed.withColumn("change_kind", change_kind).drop("stored"),
            inserted=F.count_if(is_insert),
            updated=F.count_if(~is_insert),
        )
        inserts = Incoming(
            upserts.filter(is_insert).drop(*DIMENSION_IDS), incoming.is_clean
        )
        key_lookup = extend_dimensions(store, inserts, scratch)
        change.upsert(
            FACT_TABLE,
            upserts.filter(~is_insert).select(*FACT_COLUMNS, FILE_COLUMN),
            ["invoice_id"],
        )
        insert_facts(change, resolve_dimension_keys(inserts, key_lookup))
        change.replace(FACT_CHANGES_TABLE, upserts.select("invoice_id", "change_kind"))
    log.info(
        "%s: %d rows inserted, %d updated",
        FACT_TABLE,
        counts["inserted"],
        counts["updated"],
    )
    return UpsertResult(**counts)


def repair_customer_keys(store: Store, incoming: Incoming) -> int:
    """Set each fact's customer key to the segment in its first raw row, if that segment exists in the dimension.

    Loads that joined on customer type alone assigned an arbitrary gender. The old and new key of each updated fact are
    appended to ``customer_key_repairs``. Returns the number of facts updated.
    """
    first_rows = keep_first(
        incoming.rows.select("raw_id", "invoice_id", *CUSTOMER.key),
        ["invoice_id"],
        "raw_id",
    )
    with store.change() as change, Scratch(store.spark, "repairs") as scratch:
        fact = incoming.narrow(change.read_with_files(FACT_TABLE))
        joined = fact.withColumnRenamed("customer_id", "old_customer_id").join(
            first_rows, "invoice_id"
        )
        cleaned = incoming.clean(joined.dropna(subset=["customer_type"]))
        customer_keys = (
            change.read(CUSTOMER.table)
            .groupBy(*CUSTOMER.key)
            .agg(F.min(CUSTOMER.id).alias(CUSTOMER.id))
        )
        matched = lookup(
            cleaned,
            (customer_keys, CUSTOMER.key),
            spread_by="invoice_id",
            null_safe=True,
        )
        updates = matched.filter(
            ~F.col("customer_id").eqNullSafe(F.col("old_customer_id"))
        )
        repaired, row_count = scratch.keep_counted(
            updates.select(*FACT_COLUMNS, FILE_COLUMN, "old_customer_id")
        )
        change.upsert(FACT_TABLE, repaired, ["invoice_id"])
        change.append(
            KEY_REPAIRS_TABLE,
            repaired.select("invoice_id", "old_customer_id", "customer_id"),
        )
    log.info("%s: repaired the customer key of %d rows", FACT_TABLE, row_count)
    return row_count
