"""A denormalized invoice export that analysts can query without joins."""

import logging
from uuid import uuid4

from pyspark.sql import functions as F

from starmart.plans.star import Star
from starmart.schema import BRANCH, CUSTOMER, DIMENSIONS, MEASURES, PRODUCT
from starmart.sources.filesystem import Folder, FreshFolder
from starmart.sources.scratch import write_measured

FLAT_INVOICES_DIR = "flat_invoices"
_EXPORT_COLUMNS = (
    "invoice_id",
    *BRANCH.values,
    *CUSTOMER.values,
    *PRODUCT.values,
    "full_date",
    "weekday",
    "sale_time",
    "time_bucket",
    "payment_method",
    *MEASURES,
)

log = logging.getLogger(__name__)


def export_flat_invoices(star: Star, location: str) -> int:
    """Join the fact table to all dimensions and write it as plain Parquet to ``flat_invoices`` under ``location``.

    Output is staged in a hidden directory and renamed once complete. Any previous export is kept under a ``_former``
    prefix, which readers skip. Returns the number of fact rows excluded because of a null or unknown dimension id.
    """
    spark = star.fact.sparkSession
    output_dir = Folder(spark, location)
    staging_dir = FreshFolder(spark, location, "_draft")
    flat_df = star.facts_with(*DIMENSIONS).select(*_EXPORT_COLUMNS)
    exported_count = write_measured(
        flat_df, staging_dir.location, {"rows": F.count("*")}
    )["rows"]
    if output_dir.exists(FLAT_INVOICES_DIR):
        output_dir.publish(FLAT_INVOICES_DIR, f"_former-{uuid4().hex}")
    output_dir.publish(staging_dir.name, FLAT_INVOICES_DIR)
    excluded_count = star.fact.count() - exported_count
    log.info(
        "%s: exported %d facts, left out %d with a null or unknown id",
        FLAT_INVOICES_DIR,
        exported_count,
        excluded_count,
    )
    return excluded_count
