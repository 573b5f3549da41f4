"""Detect benchmark contamination in training documents with winnowing, using only built-in Spark functions.

The fingerprint of a word window is the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken, "Winnowing: local
algorithms for document fingerprinting", 2003). Adjacent windows usually share a fingerprint, so a text has about a
third as many fingerprints as words, while identical windows are guaranteed to have the same one. Document
fingerprints are joined to benchmark fingerprints. Each hit is then expanded into candidate windows, which are
verified word by word.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.bit_filter import FILTER_SLOTS, with_may_match
from starmart.llm.columns import ascii_lower, let, merge_spans, row_key, text_or_empty
from starmart.llm.workspace import workspace
from starmart.operators.joins import lookup
from starmart.sources.scratch import Scratch

WINDOW_WORDS = 10
NGRAM_WORDS = 6
# Split on non-alphanumeric ASCII characters. Listing them individually lets Java's regex engine use a bit set.
_SEPARATORS = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Long texts are split into overlapping passages so that fingerprint rows don't each carry the whole document.
_PASSAGE_WORDS = 512


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    filter_slots: int = FILTER_SLOTS,
) -> DataFrame:
    """Find the spans of each document that match ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items shorter than the window must match in full, and items
    with no words never match. Matching ignores ASCII case and punctuation.

    Returns one row per input row, including null and duplicate ids: ``doc_id``, ``n_words``, the merged ``spans`` (as
    word offsets), ``n_hit`` and the sorted distinct ``item_ids``. Items with a null id contribute to the spans but are
    omitted from ``item_ids``. ``gram_words`` and ``filter_slots`` (the maximum row count of the broadcast filter)
    affect only performance.
    """
    overlap = _compute_overlap(
        docs, benchmark, scratch, window_words, gram_words, filter_slots
    )
    return overlap.select("row_key.doc_id", "n_words", "spans", "n_hit", "item_ids")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop rows that ``find_benchmark_overlap`` would flag, preserving all columns. Rows are checked independently."""
    overlap = _compute_overlap(
        docs, benchmark, scratch, window_words, NGRAM_WORDS, FILTER_SLOTS
    )
    contaminated = scratch.keep(overlap.filter(F.col("n_hit") > 0).select("row_key"))
    return (
        docs.select(row_key(), F.struct("*").alias("row"))
        .join(contaminated, "row_key", "anti")
        .select("row.*")
    )


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    window_words: int,
    gram_words: int,
    filter_slots: int,
) -> DataFrame:
    if min(window_words, gram_words) < 1:
        raise ValueError("window_words and gram_words must be positive")
    with workspace(docs.sparkSession, "decontamination") as work:
        windows, metrics = work.keep_measured(
            _build_benchmark_windows(benchmark, window_words),
            seeds=F.collect_set("seed"),
        )
        seed_lengths = sorted(metrics["seeds"]) or [window_words]
        seed_fingerprint = F.element_at(
            "prints", F.array_position(F.lit(seed_lengths), F.col("seed")).cast("int")
        )
        fingerprints = (
            _winnow(windows, seed_lengths, gram_words)
            .filter(F.col("first") == 0)
            .groupBy(seed_fingerprint.alias("hash"))
        )
        fingerprints = work.keep(
            fingerprints.agg(F.collect_set(F.size("words")).alias("lengths"))
        )

        scanned = work.keep(
            _scan_documents(
                docs, fingerprints, seed_lengths, window_words, gram_words, filter_slots
            )
        )
        hits = lookup(
            scanned.filter(F.isnotnull("context")),
            (fingerprints, ["hash"]),
            spread_by="row_key",
        )
        matches = lookup(
            _expand_hits_to_windows(hits, window_words, gram_words),
            (windows.drop("seed"), ["words"]),
            spread_by="row_key",
        )
        matches_by_doc = matches.groupBy("row_key").agg(
            merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )

        overlap = (
            scanned.filter("opens_row")
            .select("row_key", "n_words")
            .join(matches_by_doc, "row_key", "left")
        )
        overlap = overlap.withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        hit_word_count = F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )
        return scratch.keep(overlap.withColumn("n_hit", hit_word_count))


def _split_words() -> Column:
    return F.array_remove(F.split(ascii_lower(text_or_empty()), _SEPARATORS), "")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as ``words``, with ``seed``, the number of leading words to fingerprint.

    Short items are bucketed into seed lengths of four, two and one, so documents are winnowed at most four times.
    """

    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(words, start, window_words))

    windows = benchmark.select(
        "item_id", F.explode(let(_split_words(), build_windows)).alias("words")
    )
    length = F.size("words")
    seed_length = (
        F.when(length == window_words, window_words)
        .when(length >= 4, 4)
        .when(length >= 2, 2)
        .otherwise(1)
    )
    return windows.filter(length > 0).distinct().withColumn("seed", seed_length)


def _winnow(texts: DataFrame, seed_lengths: list[int], gram_words: int) -> DataFrame:
    """Return one row per offset ``first`` into ``words``, with one fingerprint per seed length in ``prints``.

    A fingerprint is null if the window runs past the end of the text or the previous window selected the same k-gram.
    Exploding to rows instead of using higher-order array functions lets Spark generate a single loop for this step.
    """
    offset = F.col("first")
    hashed = texts.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    exploded = hashed.withColumn(
        "first",
        F.explode_outer(
            F.sequence(F.lit(0), F.greatest(F.size("hashes") - 1, F.lit(0)))
        ),
    )
    exploded = exploded.withColumns(
        {
            f"word_{step + 1}": F.get("hashes", offset + step)
            for step in range(-1, max(seed_lengths))
        }
    )

    def compute_fingerprint(seed_length: int) -> Column:
        k = min(gram_words, seed_length)
        prev_hash, *gram_hashes = (
            F.xxhash64(*[f"word_{start + step}" for step in range(k)])
            for start in range(seed_length - k + 2)
        )
        min_hash, is_new = gram_hashes[-1], F.lit(True)
        if len(gram_hashes) > 1:
            shared_min = reduce(F.least, gram_hashes[:-1])
            min_hash = F.least(shared_min, gram_hashes[-1])
            is_new = (
                (offset == 0)
                | (prev_hash <= shared_min)
                | (gram_hashes[-1] < shared_min)
            )
        return F.when(
            is_new & F.isnotnull(f"word_{seed_length}"),
            F.xxhash64(min_hash, F.lit(seed_length)),
        )

    return exploded.select(
        *texts.columns,
        "first",
        F.array(*map(compute_fingerprint, seed_lengths)).alias("prints"),
    )


def _scan_documents(
    docs: DataFrame,
    fingerprints: DataFrame,
    seed_lengths: list[int],
    window_words: int,
    gram_words: int,
    filter_slots: int,
) -> DataFrame:
    """Emit a marker row per document and the fingerprints that may match the benchmark, in one shuffle-free pass.

    Each candidate fingerprint includes its ``context``, the words of the windows it covers.
    """

    def split_passages(words: Column) -> Column:
        def build_passage(offset: Column) -> Column:
            passage_words = F.slice(
                words, offset + 1, _PASSAGE_WORDS + window_words - 1
            )
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                offset.alias("offset"),
                passage_words.alias("words"),
            )

        last_offset = F.greatest(F.size(words) - 1, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last_offset, F.lit(_PASSAGE_WORDS)), build_passage
        )

    passages = docs.select(
        row_key(), F.inline_outer(let(_split_words(), split_passages))
    )
    doc_fingerprints = _winnow(passages, seed_lengths, gram_words).select(
        "*", F.posexplode_outer("prints").alias("tier", "hash")
    )
    is_first_row = (F.col("offset") == 0) & (F.col("first") == 0) & (F.col("tier") == 0)
    context = F.slice(
        "words", F.col("first") + 1, 2 * window_words - min(gram_words, window_words)
    )
    return (
        with_may_match(doc_fingerprints, fingerprints, F.col("hash"), filter_slots)
        .filter(is_first_row | F.col("may_match"))
        .select(
            "row_key",
            "n_words",
            is_first_row.alias("opens_row"),
            "hash",
            (F.col("offset") + F.col("first")).alias("offset"),
            F.when(F.col("may_match"), context).alias("context"),
        )
    )


def _expand_hits_to_windows(
    hits: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Expand each fingerprint hit into candidate document windows, one per start offset and benchmark window length."""
    by_length = hits.withColumn("length", F.explode("lengths"))
    shifted = by_length.withColumn(
        "shift",
        F.explode(F.sequence(F.lit(0), F.lit(max(window_words - gram_words, 0)))),
    )
    words = F.slice("context", F.col("shift") + 1, F.col("length"))
    start = F.col("offset") + F.col("shift")
    return shifted.select(
        "row_key",
        words.alias("words"),
        start.alias("start"),
        (start + F.size(words)).alias("end"),
    )
