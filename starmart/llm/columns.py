"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build a join key that identifies a document even if its id is null or shared with a different text."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters A-Z."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open ``(start, end)`` spans into a sorted array of disjoint spans.

    With starts and ends sorted independently, there is a gap wherever the i-th end is less than the next start.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        run_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        run_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(
            run_starts,
            run_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return let(
        sorted_bounds, lambda bounds: merge_sorted(bounds["starts"], bounds["ends"])
    )
