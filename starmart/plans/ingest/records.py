"""Parse text lines into numbered, typed invoice records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.convert import (
    csv_fields,
    nullify_missing_values,
    to_amount,
    to_date,
    to_quantity,
    to_time,
)
from starmart.operators.sizing import repartition_small_scan
from starmart.operators.windows import OrderedGroups, RunningAggregate
from starmart.schema import (
    AMOUNT_TYPE,
    INVOICE_SCHEMA,
    INVOICE_COLUMNS,
    RAW_INVOICE_ID_MAX_LENGTH,
)
from starmart.sources.landing import Dialect, is_invoice_file
from starmart.sources.scratch import Scratch

_FULL_SPLIT_BYTES = 128 << 20
_AMOUNT_COLUMNS = [
    field.name for field in INVOICE_SCHEMA if field.dataType == AMOUNT_TYPE
]


def parse_line_fields() -> Column:
    """Split the ``line`` column into CSV fields, with null for missing values."""
    return nullify_missing_values(csv_fields(F.col("line")))


def convert_fields(
    lines: DataFrame, fields: Column, dialect: Dialect = Dialect()
) -> DataFrame:
    """Replace ``line`` with the 17 typed invoice columns, read from ``fields`` by position, and validate each record.

    Unparseable values become null and are counted in ``coerced_fields``. ``fault`` is ``too_many_fields``, the name
    of the first invalid column, or null. ``record_text`` holds the original line for invalid records.
    """
    raw_values = {
        name: F.get("_fields", position)
        for position, name in enumerate(INVOICE_COLUMNS)
    }
    # Converting the amounts in a loop keeps the generated code small enough for the JVM to compile.
    amounts = F.transform(F.array(*map(raw_values.get, _AMOUNT_COLUMNS)), to_amount)
    typed_values = {
        name: F.get("_amounts", index) for index, name in enumerate(_AMOUNT_COLUMNS)
    }
    typed_values["quantity"] = to_quantity(raw_values["quantity"])
    typed_values["sale_date"] = to_date(raw_values["sale_date"], dialect.date_formats)
    typed_values["sale_time"] = to_time(raw_values["sale_time"], dialect.time_formats)
    parse_failures = [
        F.when(F.isnotnull(text) & F.isnull(name), name)
        for name, text in raw_values.items()
        if name in typed_values
    ]
    first_error = F.coalesce(
        F.when(F.size("_fields") > len(INVOICE_COLUMNS), "too_many_fields"),
        F.when(F.length("invoice_id") > RAW_INVOICE_ID_MAX_LENGTH, "invoice_id"),
        F.get("_failed", 0),
    )
    return (
        lines.withColumn("_fields", fields)
        .withColumn("_amounts", amounts)
        .withColumns({**raw_values, **typed_values})
        .withColumn("_failed", F.array_compact(F.array(*parse_failures)))
        .withColumns({"fault": first_error, "coerced_fields": F.size("_failed")})
        .withColumn("record_text", F.when(F.isnotnull("fault"), F.col("line")))
        .drop("line", "_fields", "_amounts", "_failed")
    )


def add_line_numbers(
    lines: DataFrame,
    scratch: Scratch,
    transform: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Transform and materialize ``lines``, which must still be in file order, and add ``line_no`` and ``arrival``.

    ``line_no`` is 0-based within a file; ``arrival`` is 1-based across all files in path order. Each task numbers its
    own block and offsets come from cumulative block sizes, which avoids sorting the lines or shuffling them by file.
    """
    block_keys = ["file_path", "block_start"]
    indexed_lines = lines.withColumn("_seen", F.monotonically_increasing_id())
    # Spark packs the largest files into one task, causing a straggler when there is less than a full split per core.
    repartitioned = repartition_small_scan(
        indexed_lines, F.shiftright("_seen", 8), bytes_per_core=_FULL_SPLIT_BYTES
    )
    materialized, metrics = scratch.keep_measured(
        transform(repartitioned),
        blocks=F.approx_count_distinct(F.xxhash64(*block_keys)),
    )
    blocks = materialized.groupBy(block_keys).agg(
        F.count("*").alias("lines"), F.max("_seen").alias("last_seen")
    )
    block_ends = OrderedGroups(blocks, [], block_keys, metrics["blocks"]).scan(
        blocks, end=RunningAggregate(F.sum, F.col("lines"))
    )
    end_in_file = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    offsets = block_ends.select(
        *block_keys,
        (end_in_file - F.col("last_seen") - 1).alias("line_no"),
        (F.col("end") - F.col("last_seen")).alias("arrival"),
    )
    line_numbers = {
        name: F.col(name) + F.col("_seen") for name in ("line_no", "arrival")
    }
    return (
        materialized.join(scratch.keep(offsets), block_keys)
        .withColumns(line_numbers)
        .drop("_seen", "block_start")
    )


def parse_lines(lines: DataFrame, dialect: Dialect, scratch: Scratch) -> DataFrame:
    """Parse and number the lines of a landing zone. ``record_no`` 0 is always treated as the file's header."""
    numbered = add_line_numbers(
        lines, scratch, lambda df: convert_fields(df, parse_line_fields(), dialect)
    )
    return numbered.withColumnRenamed("line_no", "record_no")


def is_record() -> Column:
    return F.col("record_no") > 0


def get_file_statuses(parsed: DataFrame) -> DataFrame:
    """Return each file's status (``loaded`` or ``rejected``), total and invalid record counts, and first error."""
    counts_by_error = parsed.groupBy(
        "file_path", F.when(is_record(), F.col("fault")).alias("fault")
    ).agg(F.count_if(is_record()).alias("records"), F.min("record_no").alias("first"))
    is_invalid = F.isnotnull("fault")
    first_invalid = F.when(is_invalid, F.col("first"))
    return counts_by_error.groupBy("file_path").agg(
        F.when(F.bool_or(is_invalid), "rejected").otherwise("loaded").alias("status"),
        F.sum("records").alias("records"),
        F.sum(F.when(is_invalid, F.col("records")).otherwise(0)).alias("bad_records"),
        F.min(first_invalid).alias("first_bad_record"),
        F.min_by("fault", first_invalid).alias("first_fault"),
    )


def with_unread_files(statuses: DataFrame, listed_files: DataFrame) -> DataFrame:
    """Add listed files that produced no lines, marking empty invoice files ``loaded`` and all others ``ignored``."""
    is_invoice = is_invoice_file(F.col("file_path"))
    counts = {
        name: F.when(is_invoice, F.zeroifnull(name))
        for name in ("records", "bad_records")
    }
    status = F.coalesce("status", F.when(is_invoice, "loaded").otherwise("ignored"))
    return statuses.join(
        listed_files.select("file_path"), "file_path", "full"
    ).withColumns({"status": status, **counts})
