"""Pre-load validation of delivered files.

The checks take one row per file, with ``file_path``, ``arrived_at`` and ``file_text``: either the ``csv_files`` table
or ``Landing.files()`` for a directory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.convert import csv_fields
from starmart.operators.joins import lookup
from starmart.operators.sizing import repartition_small_scan
from starmart.plans.ingest.records import (
    convert_fields,
    get_file_statuses,
    parse_line_fields,
)
from starmart.sources.landing import is_invoice_file
from starmart.sources.scratch import materialize

LARGE_FILE_BYTES = 1 << 20

# Captures the first non-empty line, skipping any byte order mark.
_FIRST_LINE = r"\A\x{FEFF}?+(?:\r?\n)*+([^\n]*?)\r?(?:\n|\z)"


def _split_lines(files: DataFrame) -> DataFrame:
    """Explode files into non-empty lines, with the header as ``record_no`` 0. A file with none yields one null row."""
    lines = F.array_remove(F.split("file_text", r"\A\x{FEFF}|\r?\n|\r\z"), "")
    numbered = files.select(
        "file_path", F.posexplode_outer(lines).alias("record_no", "line")
    )
    return numbered.withColumn("record_no", F.col("record_no").cast("long"))


def build_file_report(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Report each file's expected load status (``ignored``, ``loaded`` or ``rejected``) and first invalid record.

    Small files are validated within a single task. Lines of large files are first repartitioned across all tasks.
    """
    is_invoice = is_invoice_file(F.col("file_path"))
    is_large = F.octet_length("file_text") > large_file_bytes
    small_file_lines = _split_lines(
        repartition_small_scan(files.filter(is_invoice & ~is_large), "file_path")
    )
    large_file_lines = _split_lines(files.filter(is_invoice & is_large)).repartition(
        "file_path", "record_no"
    )
    statuses = get_file_statuses(
        convert_fields(
            small_file_lines.unionByName(large_file_lines), parse_line_fields()
        )
    ).drop("first_fault")
    ignored = files.filter(~is_invoice).select(
        "file_path", F.lit("ignored").alias("status")
    )
    return statuses.unionByName(ignored, allowMissingColumns=True)


def parse_header_names(line: Column) -> Column:
    """Parse a header line into unquoted, trimmed, lowercase column names."""
    return F.transform(csv_fields(line), lambda name: F.trim(F.lower(name)))


def most_common_header(headers: DataFrame) -> Column:
    """Return the most frequent ``names`` array as a scalar subquery, breaking ties by lowest file path."""
    header_counts = headers.groupBy("names").agg(
        F.count("*").alias("files"), F.min("file_path").alias("first_path")
    )
    return (
        header_counts.orderBy(F.desc("files"), "first_path")
        .limit(1)
        .select("names")
        .scalar()
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Find invoice files whose header differs from the most common one; a positional load may misalign their values."""
    first_lines = files.filter(is_invoice_file(F.col("file_path"))).select(
        "file_path", F.regexp_extract("file_text", _FIRST_LINE, 1).alias("line")
    )
    headers = (
        materialize(first_lines)
        .filter(F.col("line") != "")
        .withColumn("names", parse_header_names(F.col("line")))
    )
    name_matches = F.zip_with(
        "names", "usual", lambda name, expected: name.eqNullSafe(expected)
    )
    return (
        headers.withColumn("usual", most_common_header(headers))
        .filter(F.col("names") != F.col("usual"))
        .select(
            "file_path",
            F.size("names").alias("field_count"),
            F.array_position(name_matches, False).cast("int").alias("first_difference"),
            (F.sort_array("names") == F.sort_array("usual")).alias("reordered"),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find exact copies of earlier files, which would load duplicate rows. Shuffles digests, not file contents."""
    digests = materialize(
        files.filter(F.col("file_text") != "").select(
            "file_path",
            "arrived_at",
            F.sha2("file_text", 256).alias("digest"),
            F.octet_length("file_text").cast("long").alias("size_bytes"),
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("arrived_at", "file_path")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        lookup(digests, (originals, ["digest"]), spread_by="file_path")
        .filter(F.col("file_path") != F.col("original.file_path"))
        .select(
            "file_path",
            F.col("original.file_path").alias("original_path"),
            F.expr("(arrived_at - original.arrived_at) DIV INTERVAL 1 SECOND").alias(
                "delay_seconds"
            ),
            "size_bytes",
        )
    )
