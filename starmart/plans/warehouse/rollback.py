"""Roll back bad loads by removing their raw rows and the fact rows derived from them."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedup import keep_first
from starmart.operators.joins import lookup
from starmart.plans.ingest.load import get_high_water_marks
from starmart.plans.warehouse.dimensions import extend_dimensions
from starmart.plans.warehouse.facts import (
    FACT_LINEAGE_TABLE,
    insert_facts,
    resolve_dimension_keys,
)
from starmart.plans.warehouse.staging import Incoming
from starmart.schema import FACT_TABLE, RAW_TABLE, STAGING_TABLES
from starmart.session import run_concurrently
from starmart.sources.scratch import Scratch
from starmart.sources.store import Change, Store

WITHDRAWN_ROWS_TABLE = "withdrawn_rows"
# Facts whose source row was rolled back, with its raw id and whether another row of the same invoice replaced it.
WITHDRAWN_FACTS_TABLE = "withdrawn_facts"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RollbackResult:
    rows_withdrawn: int
    facts_deleted: int
    facts_replaced: int


def roll_back_loads(store: Store, start: datetime, end: datetime) -> RollbackResult:
    """Move the raw rows loaded in ``[start, end)`` to ``withdrawn_rows`` and delete them from staging.

    A fact derived from one of these rows is rebuilt from its invoice's first remaining complete row, or deleted if
    there is none. These changes are committed atomically. Other facts and existing dimension members are unchanged.
    """
    start_ts, end_ts = (
        F.lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
    )
    is_withdrawn = (
        (F.col("loaded_at") >= start_ts) & (F.col("loaded_at") < end_ts)
    ).eqNullSafe(True)
    with store.change() as change, Scratch(store.spark, "rollback") as scratch:
        # Record the high-water marks first so that the ids of withdrawn rows are not reused.
        get_high_water_marks(change)
        withdrawn = change.append(
            WITHDRAWN_ROWS_TABLE, change.read(RAW_TABLE).filter(is_withdrawn)
        )
        raw_ids_df = withdrawn.rows.select("raw_id")
        change.rewrite(
            RAW_TABLE,
            change.read_with_files(RAW_TABLE).filter(is_withdrawn),
            lambda df: df.filter(~is_withdrawn),
        )
        run_concurrently(
            store.spark,
            lambda table: _delete_by_keys(change, table, raw_ids_df),
            filter(change.has, STAGING_TABLES),
        )

        change.create(
            FACT_LINEAGE_TABLE, withdrawn.rows.select("invoice_id", "raw_id").schema
        )
        affected_df, affected_count = scratch.keep_counted(
            change.read(FACT_LINEAGE_TABLE).join(raw_ids_df, "raw_id", "semi")
        )
        invoice_ids_df = affected_df.select("invoice_id")
        run_concurrently(
            store.spark,
            lambda table: _delete_by_keys(change, table, invoice_ids_df),
            [FACT_TABLE, FACT_LINEAGE_TABLE],
        )

        candidates = Incoming.from_raw(
            lookup(
                change.read(RAW_TABLE),
                (invoice_ids_df, ["invoice_id"]),
                spread_by="raw_id",
            )
        )
        replacements = Incoming(
            scratch.keep(
                keep_first(candidates.complete_rows(), ["invoice_id"], "raw_id")
            )
        )
        replaced = insert_facts(
            change,
            resolve_dimension_keys(
                replacements, extend_dimensions(store, replacements, scratch)
            ),
        )
        audit_df = affected_df.join(
            replaced.rows.select("invoice_id", F.lit(True).alias("is_replaced")),
            "invoice_id",
            "left",
        )
        change.append(WITHDRAWN_FACTS_TABLE, audit_df.fillna({"is_replaced": False}))
    result = RollbackResult(
        withdrawn.row_count, affected_count - replaced.row_count, replaced.row_count
    )
    log.info("withdrew the loads from %s until %s: %s", start, end, result)
    return result


def _delete_by_keys(change: Change, table: str, keys_df: DataFrame) -> None:
    matched_df = change.read_with_files(table).join(keys_df, keys_df.columns, "semi")
    change.rewrite(
        table,
        matched_df,
        lambda df: df.join(keys_df, keys_df.columns, "anti").select(*df.columns),
    )
