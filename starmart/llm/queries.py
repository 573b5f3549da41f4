"""Table-level queries that apply the corpus operators.

Each query is called as ``query(spark, location)``, where ``location`` is a directory of ``<table>.parquet`` datasets.
The input tables are ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import doc_id, in_fold
from starmart.llm.decontamination import find_benchmark_overlap
from starmart.llm.extraction.main_text import extract_main_text
from starmart.llm.language_model import score_documents
from starmart.llm.licenses import load_builtin_catalog, scan_licenses
from starmart.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.repeats import remove_repeated_substrings
from starmart.llm.search import quantize, top_k
from starmart.llm.secrets import RULES, STRONG_KINDS, find_secrets
from starmart.llm.tokenizer import Tokenizer
from starmart.llm.toxicity.classifier import THRESHOLD, fit_toxicity
from starmart.operators.sizing import repartition_small_scan
from starmart.sources.scratch import Scratch


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _read_documents(spark: SparkSession, location: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, location, "documents"), "doc_id")


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's removal counts and remaining-text digest."""
    deduped_df = remove_repeated_substrings(
        _read_documents(spark, location), Scratch(spark, "repeats"), min_length=200
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Return the licenses whose text or notice appears in each document."""
    licenses_df = scan_licenses(
        _read_documents(spark, location),
        load_builtin_catalog(spark),
        Scratch(spark, "licenses"),
    )
    return licenses_df.withColumn("licenses", F.array_join("licenses", ","))


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's credentials as ``kind:start:end``, with counts and a digest for the strong kinds.

    Strong kinds report the full match, so an assignment spans from the start of its name to the end of its value.
    """

    def to_sortable_span(span: Column) -> Column:
        start = F.when(span.kind.isin(*STRONG_KINDS), span.match_start).otherwise(
            span.start
        )
        rule_order = F.array_position(F.lit([rule.kind for rule in RULES]), span.kind)
        return F.struct(
            start.alias("start"),
            rule_order.alias("order"),
            span.kind.alias("kind"),
            span.end.alias("end"),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    secrets_df = find_secrets(_read_documents(spark, location))
    return secrets_df.withColumn(
        "spans", F.sort_array(F.transform("spans", to_sortable_span))
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ],
        F.sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and return a digest of the item ids."""
    benchmark_df = read_table(spark, location, "benchmark")
    overlap_df = find_benchmark_overlap(
        _read_documents(spark, location),
        benchmark_df,
        Scratch(spark, "overlap"),
        window_words=10,
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages_df = repartition_small_scan(
        read_table(spark, location, "pages"), "page_id", bytes_per_core=1 << 20
    )
    extracted_df = pages_df.select(
        "page_id", "url", extract_main_text(F.col("html")).alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Return the position of each document, or chunk of a long one, in training sequences of 512 to 8,192 tokens."""
    return pack_documents(
        _read_documents(spark, location), Tokenizer(), Scratch(spark, "packing")
    )


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate cluster and keep flag (Jaccard >= 0.85 on five-word shingles)."""
    return cluster_near_duplicates(
        _read_documents(spark, location),
        Scratch(spark, "classes"),
        SimilarityConfig(threshold=0.85),
    )


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    embeddings_df = read_table(spark, location, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(F.col("embedding"), scale=64).alias("vector")
    )
    return top_k(
        vectors_df,
        vectors_df.filter(F.col("vec_id") % 20 == 0),
        20,
        Scratch(spark, "search"),
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's toxicity probability. Labels for a quarter of the ids are held out from training."""
    docs_df = _read_documents(spark, location)
    is_held_out = in_fold(4, 2)
    model = fit_toxicity(
        docs_df, read_table(spark, location, "labels").filter(~is_held_out)
    )
    scores_df = docs_df.select(
        doc_id(),
        is_held_out.alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scores_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log10 probability under a word model and a context tree, holding out 1/7 of the ids."""
    scores_df = score_documents(
        _read_documents(spark, location), ~in_fold(7, 2), Scratch(spark, "scores")
    )
    count_columns = "n_tokens", "n_known", "train_tokens"
    return scores_df.select(
        "doc_id",
        "held_out",
        *count_columns,
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )
