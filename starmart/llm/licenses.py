"""Detect licenses by the digest of their canonical text, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines: case, punctuation, whitespace, comment markers, list numbers and
copyright lines are ignored, and equivalent spellings are normalized. Any other difference prevents a match.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import doc_id, let, text_or_empty
from starmart.llm.known_licenses import iter_license_texts
from starmart.operators.joins import lookup
from starmart.sources.scratch import Scratch

SCOPES = ("document", "paragraph", "line")

# Equivalent word stems, as they appear after whitespace and punctuation are removed.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analys": "analyz",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancell": "cancel",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "version": "v",
    "whilst": "while",
    "wilful": "willful",
}
_LINE_START = r"(?md)^[^\p{L}\p{N}\n©]{0,200}?"
# Wrapped license text can also start a line with "copyright" or "(c)", so require a year or symbol as well.
_COPYRIGHT = (
    rf"{_LINE_START}(?:(?:portions )?copyright(?:[ \t:]*(?:\(c\)|©|[\d\[<{{])|.{{0,80}}\b(?:19|20)\d\d\b)|©|\(c\) *\d)"
    r".*?(?=all rights reserved|$)"
)
_LIST_NUMBER = rf"{_LINE_START}(?:\d{{1,2}}|[a-h]|i{{1,3}}|iv)[.)][ \t]+(?=\S)"
# Matches articles and all characters except letters, digits and newlines.
_IGNORED_TEXT = r"\b(?:the|an?)\b|[^\p{L}\p{N}\n]+"
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Load common short licenses, file headers and one-line notices as ``license`` and ``text`` columns."""
    catalog_json = json.dumps(
        [{"license": spdx_id, "text": text} for spdx_id, text in iter_license_texts()]
    )
    entries = F.from_json(
        F.lit(catalog_json), "array<struct<license: string, text: string>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(entries))


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory with one license per file, such as the SPDX texts, using file names as identifiers."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(directory, wholetext=True).select(
        license_id.alias("license"), F.col("value").alias("text")
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame, scratch: Scratch) -> DataFrame:
    """Detect licenses by joining document, paragraph and line digests to the catalog's digests.

    Returns one row per ``doc_id`` with a sorted ``licenses`` array and the best match as ``license``, ``scope`` and
    ``digest``. Matches are ranked by widest scope, then by identifier. If nothing matches, as with null or empty text,
    the array is empty and the match columns are null. Rows with the same id, including null, are aggregated together.
    Catalog rows with no identifier or no words are ignored.
    """
    catalog_digests = catalog.select(
        "license",
        _digest(_concat_lines(_canonicalize_lines(text_or_empty()))).alias("digest"),
    ).dropna()
    catalog_digests = scratch.keep(
        catalog_digests.groupBy("digest")
        .agg(F.collect_set("license").alias("named"))
        .hint("rebalance")
    )

    doc_digests = docs.select(
        doc_id(),
        F.inline_outer(let(_canonicalize_lines(text_or_empty()), _digests_by_scope)),
    )
    matches = lookup(
        doc_digests, (catalog_digests, ["digest"]), spread_by="doc_id", how="left"
    )
    # Always keep the document-level row so unmatched documents appear in the output without a second pass.
    matches = matches.filter((F.col("scope") == 0) | F.col("named").isNotNull())
    matches = matches.withColumn("license", F.explode_outer("named"))
    best_match = F.min(
        F.when(F.col("license").isNotNull(), F.struct("scope", "license", "digest"))
    )
    return matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        best_match["license"].alias("license"),
        F.get(F.lit(list(SCOPES)), best_match["scope"]).alias("scope"),
        F.lower(F.hex(best_match["digest"])).alias("digest"),
    )


def _canonicalize_lines(text: Column) -> Column:
    """Canonicalize each line, preserving newlines."""
    text = F.replace(F.lower(text), F.lit("&"), F.lit(" and "))
    for pattern in (_COPYRIGHT, _LIST_NUMBER, _IGNORED_TEXT):
        text = F.regexp_replace(text, pattern, "")

    def normalize_spelling(acc: Column, entry: Column) -> Column:
        return F.when(
            acc.contains(entry["key"]), F.replace(acc, entry["key"], entry["value"])
        ).otherwise(acc)

    return F.aggregate(
        F.map_entries(
            F.from_json(F.lit(json.dumps(_SPELLING_VARIANTS)), "map<string, string>")
        ),
        text,
        normalize_spelling,
    )


def _concat_lines(lines: Column) -> Column:
    """Join canonical lines, dropping "all rights reserved" as copyright boilerplate unless it is the entire text."""

    def strip_rights_reserved(text: Column) -> Column:
        return F.when(text == _RIGHTS_RESERVED_TEXT, text).otherwise(
            F.replace(text, F.lit(_RIGHTS_RESERVED_TEXT))
        )

    return let(F.replace(lines, F.lit("\n")), strip_rights_reserved)


def _digest(canonical_text: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, or null for empty text."""
    return let(
        canonical_text,
        lambda text: F.when(text != "", F.unhex(F.substring(F.sha2(text, 256), 1, 32))),
    )


def _digests_by_scope(lines: Column) -> Column:
    """Return an array of (``scope``, ``digest``) structs for the full text, its paragraphs and its distinct lines."""

    def build_scoped_digest(scope: str, canonical_text: Column) -> Column:
        return F.struct(
            F.lit(SCOPES.index(scope)).alias("scope"),
            _digest(canonical_text).alias("digest"),
        )

    paragraphs = F.when(lines.contains("\n\n"), F.split(lines, "\n\n+")).otherwise(
        F.array()
    )
    return F.concat(
        F.array(build_scoped_digest("document", _concat_lines(lines))),
        F.transform(
            paragraphs,
            lambda paragraph: build_scoped_digest(
                "paragraph", _concat_lines(paragraph)
            ),
        ),
        F.transform(
            F.array_distinct(F.split(lines, "\n")),
            lambda line: build_scoped_digest("line", line),
        ),
    )
