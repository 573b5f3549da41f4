"""Mine lexicons from labelled documents, to cover languages and slang missing from the supplied lexicons."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import let
from starmart.llm.toxicity.voters import DENSE_HIT_THRESHOLD
from starmart.sources.scratch import Scratch

EXAMPLES_PER_CLASS = 4_000
MAX_CANDIDATE_RULES = 3_000
_STEM_LENGTHS = range(3, 9)
_MAX_TERM_LENGTH = 40
_SIGNIFICANCE_LEVEL = 0.05
# Among tied rules, a more specific one is chosen only if its word share is at least this fraction of the highest.
_NEAR_PARITY_RATIO = 0.8


def refine_lexicons(
    lexicons: Mapping[str, Sequence[str]],
    texts: DataFrame,
    labels: DataFrame,
    scratch: Scratch,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    max_candidate_rules: int = MAX_CANDIDATE_RULES,
) -> dict[str, Sequence[str]]:
    """Drop lexicon terms that don't discriminate between toxic and clean texts, and add newly learnt terms.

    ``learnt_markers`` holds words and stems whose presence indicates toxicity, ``learnt_refrains`` those whose density
    does. ``labels`` has one binary ``toxic`` value per ``doc_id``. Rules are fitted on up to ``examples_per_class``
    labelled rows per class, and only the top ``max_candidate_rules`` are considered for selection.
    """
    class_sizes = dict(labels.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return dict(lexicons)
    class_samples = [
        labels.filter(F.col("toxic") == c)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        for c in (0, 1)
    ]
    sample_sizes = {
        name: F.count_if(F.col("toxic") == c)
        for c, name in enumerate(("clean", "toxic"))
    }
    sample = texts.join(F.broadcast(class_samples[0].union(class_samples[1])), "doc_id")
    examples, sample_sizes = scratch.keep_measured(
        _prepare_examples(sample), **sample_sizes
    )

    toxic_hits = F.col("toxic_hits")
    clean_hits = F.col("clean_hits")
    hit_aggs = F.sum("toxic").alias("toxic_hits"), F.sum(1 - F.col("toxic")).alias(
        "clean_hits"
    )
    is_known = F.col("term").isin(
        [term for terms in lexicons.values() for term in terms]
    )
    is_benign = (
        is_known
        & ~F.col("is_dense")
        & (clean_hits > 2)
        & (toxic_hits / sample_sizes["toxic"] < 3 * clean_hits / sample_sizes["clean"])
    )
    rules, metrics = scratch.keep_measured(
        _find_rule_matches(examples)
        .groupBy("term", "is_dense")
        .agg(*hit_aggs)
        .filter((toxic_hits > 1) | is_known),
        innocent=F.collect_set(F.when(is_benign, F.col("term"))),
    )

    # Weight of a clean example relative to a toxic one, correcting for the classes' different sampling rates.
    clean_weight = (
        class_sizes[0]
        / sample_sizes["clean"]
        / (class_sizes[1] / sample_sizes["toxic"])
    )
    score = toxic_hits * toxic_hits / (toxic_hits + clean_weight * (clean_hits + 1))
    top_rules = (
        rules.filter(toxic_hits > clean_weight * clean_hits)
        .orderBy(score.desc(), "term", "is_dense")
        .limit(max_candidate_rules)
    )
    coverage = _find_rule_matches(examples.filter("toxic = 1")).join(
        F.broadcast(top_rules), ["term", "is_dense"]
    )
    coverage_aggs = F.collect_list("example").alias("examples"), F.sum("share").alias(
        "share"
    )
    coverage = scratch.keep(
        coverage.groupBy("term", "is_dense", "clean_hits").agg(*coverage_aggs)
    )
    candidates = coverage.withColumns(
        {"length": F.length("term"), "is_known": is_known}
    ).toArrow()
    pruned_lexicons = {
        name: [term for term in terms if term not in metrics["innocent"]]
        for name, terms in lexicons.items()
    }
    return pruned_lexicons | _learn_covering_rules(
        candidates,
        sample_sizes["toxic"],
        sample_sizes["clean"],
        _count_tested_rules(examples, coverage.filter(is_known)),
    )


def _prepare_examples(labelled_df: DataFrame) -> DataFrame:
    """Tokenise each example into ``words`` and deduplicate by minimum shingle hash, which most near-duplicates share."""

    def min_shingle_hash(words: Column) -> Column:
        return F.array_min(
            F.transform(
                words,
                lambda _, i: F.xxhash64(
                    *[F.get(words, i + offset) for offset in range(5)]
                ),
            )
        )

    words_df = labelled_df.select(
        "toxic",
        F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0).alias("words"),
    )
    example_id = F.xxhash64("toxic", let(F.col("words"), min_shingle_hash)).alias(
        "example"
    )
    return words_df.groupBy(example_id, "toxic").agg(F.min("words").alias("words"))


def _find_rule_matches(examples: DataFrame) -> DataFrame:
    """Return one row per example and matching rule ``(term, is_dense)``, with the ``share`` of words matched."""
    example_cols = ["example", "toxic", "word_count"]
    words = examples.repartition("example").withColumn("word_count", F.size("words"))
    words = (
        words.select(*example_cols, F.explode("words").alias("word"))
        .groupBy(*example_cols, "word")
        .count()
    )
    word_length = F.length("word")
    stems = [
        F.when(word_length >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    terms = words.withColumn(
        "term",
        F.explode(
            F.array(F.when(word_length <= _MAX_TERM_LENGTH, F.col("word")), *stems)
        ),
    )
    hits = (
        terms.dropna(subset="term")
        .groupBy(*example_cols, "term")
        .agg(F.sum("count").alias("hits"))
    )
    is_dense = (F.col("hits") > 1) & (
        1000 * F.col("hits") >= DENSE_HIT_THRESHOLD * F.col("word_count")
    )
    density_flags = F.when(is_dense, F.lit([False, True])).otherwise(F.lit([False]))
    share = (F.col("hits") / F.col("word_count")).alias("share")
    return hits.select(
        "example", "toxic", "term", share, F.explode(density_flags).alias("is_dense")
    )


def _count_tested_rules(examples: DataFrame, known_rules: DataFrame) -> int:
    """Count rules matching at least two toxic examples that no known rule covers, for multiple-testing correction."""
    covered = known_rules.select(F.explode("examples").alias("example"))
    uncovered = examples.filter("toxic = 1").join(covered, "example", "anti")
    return max(
        _find_rule_matches(uncovered)
        .groupBy("term", "is_dense")
        .count()
        .filter(F.col("count") > 1)
        .count(),
        1,
    )


def _learn_covering_rules(
    candidates: pa.Table, uncovered_count: int, clean_count: int, tested_count: int
) -> dict[str, list[str]]:
    """Learn rules by sequential covering of the toxic examples, first removing those covered by known terms.

    Each iteration selects the rule that best separates the uncovered toxic examples from the clean ones, until it is
    no longer significant after Bonferroni correction for ``tested_count`` rules. With few labels many rules tie,
    including rare words that a few texts share by chance. Ties are broken by word share in the toxic texts, then by
    specificity.
    """
    candidates = candidates.sort_by(
        [("length", "descending"), ("term", "ascending"), ("is_dense", "ascending")]
    )
    example_lists = candidates["examples"].combine_chunks()
    clean_hits = candidates["clean_hits"].to_numpy()
    rule_indices = pc.list_parent_indices(example_lists).to_numpy()
    example_ids = example_lists.flatten().to_numpy()
    learnt = {}
    selected = np.flatnonzero(candidates["is_known"].to_numpy())
    while True:
        covered_ids = np.unique(example_ids[np.isin(rule_indices, selected)])
        is_uncovered = ~np.isin(example_ids, covered_ids)
        rule_indices = rule_indices[is_uncovered]
        example_ids = example_ids[is_uncovered]
        uncovered_count = uncovered_count - len(covered_ids)
        if not len(rule_indices):
            return learnt
        toxic_hits = np.bincount(rule_indices, minlength=len(clean_hits))
        pooled_loglik = _log_likelihood(
            toxic_hits + clean_hits, uncovered_count + clean_count
        )
        loglik_ratio = (
            _log_likelihood(toxic_hits, uncovered_count)
            + _log_likelihood(clean_hits, clean_count)
            - pooled_loglik
        )
        loglik_ratio[toxic_hits <= 2 * clean_hits] = 0
        shares = np.where(
            loglik_ratio == loglik_ratio.max(), candidates["share"].to_numpy(), 0
        )
        selected = int((shares >= _NEAR_PARITY_RATIO * shares.max()).argmax())
        if loglik_ratio[selected] < math.log(tested_count / _SIGNIFICANCE_LEVEL):
            return learnt
        lexicon_name = (
            "learnt_refrains"
            if candidates["is_dense"][selected].as_py()
            else "learnt_markers"
        )
        learnt.setdefault(lexicon_name, []).append(candidates["term"][selected].as_py())


def _log_likelihood(hits: np.ndarray, trials: int) -> np.ndarray:
    return sum(
        count * np.log(np.maximum(count, 1) / trials) for count in (hits, trials - hits)
    )
