"""Context-tree weighting (CTW) implemented with aggregations and joins, using one table per tree level.

Each byte is encoded as eight binary decisions. Each decision has a tree of contexts: the preceding bits of the byte
plus the previous 0, 1, 2, ... bytes. A node's weighted probability of the training bits is the mean of its own
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities (Willems, Shtarkov and
Tjalkens, "The context-tree weighting method: basic properties", 1995). A node has at most 256 children, so no step has
hot keys.

An n-gram is packed into a long: the predicted byte is the most significant, followed by its context from newest to
oldest byte. A node key is its context followed by one byte holding a sentinel 1 bit and then the preceding bits.
"""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.scratch import Scratch

MAX_DEPTH = 6
# Denominators of the leading terms of Stirling's series: 1/x, 1/x^3 and so on.
_STIRLING_DENOMINATORS = (12, -360, 1260, -1680)


def compute_ngram_log_probabilities(
    ngrams_df: DataFrame, depth: int, scratch: Scratch
) -> DataFrame:
    """Add ``value`` to each n-gram (``key``, ``seen``, ``trained``): its byte's log10 probability given the context.

    Probabilities come from the weighted tree fitted on all training counts.
    """
    byte_with_sentinel = F.shiftright("key", 8 * depth) + 256
    context = F.col("key").bitwiseAND((1 << 8 * depth) - 1)
    decisions_df = ngrams_df.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("bits_left")
    ).withColumns(
        {
            "node": F.shiftleft(context, 8)
            + F.call_function("shiftright", byte_with_sentinel, F.col("bits_left") + 1),
            "bit": F.getbit(byte_with_sentinel, F.col("bits_left")),
        }
    )

    ones = F.col("trained") * F.col("bit")
    leaves_df = decisions_df.groupBy("node").agg(
        F.sum(F.col("trained") - ones).alias("zeros"), F.sum(ones).alias("ones")
    )
    levels = [
        scratch.keep(
            leaves_df.withColumns(
                {"log_weighted": _log_kt_estimate(), "own_share": F.lit(1.0)}
            )
        )
    ]
    for _ in range(depth):
        levels.append(scratch.keep(_compute_parent_weights(levels[-1])))

    mixed_df = _mix_predictions(
        levels.pop().withColumns(
            {"p_zero": F.lit(0.0), "p_one": F.lit(0.0), "undecided": F.lit(1.0)}
        )
    )
    for level_df in reversed(levels):
        mixed_df = _mix_predictions(
            level_df.withColumn("parent", _parent_key()).join(
                mixed_df.withColumnRenamed("node", "parent"), "parent"
            )
        )

    probability = F.when(F.col("bit") == 1, F.col("p_one")).otherwise(F.col("p_zero"))
    return (
        decisions_df.join(mixed_df, "node")
        .groupBy(*ngrams_df.columns)
        .agg(F.sum(F.log10(probability)).alias("value"))
    )


def _parent_key() -> Column:
    """Return the parent node's key: the same decision with the oldest context byte dropped."""
    return F.shiftleft(F.shiftright("node", 16), 8) + F.col("node").bitwiseAND(255)


def _compute_parent_weights(children_df: DataFrame) -> DataFrame:
    """Aggregate child nodes into their parent level.

    ``own_share`` is the posterior weight of a node's own estimate relative to its children's.
    """
    sums = [F.sum(name).alias(name) for name in ("zeros", "ones")]
    parents_df = children_df.groupBy(_parent_key().alias("node")).agg(
        *sums, F.sum("log_weighted").alias("log_split")
    )
    log_own = F.col("log_own")
    log_split = F.col("log_split")
    return parents_df.withColumn("log_own", _log_kt_estimate()).select(
        "node",
        "zeros",
        "ones",
        (
            F.greatest(log_own, log_split)
            + F.log1p(F.exp(-F.abs(log_own - log_split)))
            - math.log(2)
        ).alias("log_weighted"),
        (1 / (1 + F.exp(log_split - log_own))).alias("own_share"),
    )


def _mix_predictions(level_df: DataFrame) -> DataFrame:
    """Add each node's prediction to the mixture, using its share of the ancestors' residual weight (``undecided``)."""
    weight = (
        F.col("undecided") * F.col("own_share") / (F.col("zeros") + F.col("ones") + 1)
    )
    return level_df.select(
        "node",
        (F.col("p_zero") + weight * (F.col("zeros") + 0.5)).alias("p_zero"),
        (F.col("p_one") + weight * (F.col("ones") + 0.5)).alias("p_one"),
        (F.col("undecided") * (1 - F.col("own_share"))).alias("undecided"),
    )


def _log_kt_estimate() -> Column:
    """Compute the natural log of the Krichevsky-Trofimov probability from the ``zeros`` and ``ones`` counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 8``, where it is accurate to eleven digits."""
    shifted = x + 8
    series = sum(
        1 / (denominator * F.pow(shifted, 2 * n + 1))
        for n, denominator in enumerate(_STIRLING_DENOMINATORS)
    )
    rising_factorial = reduce(mul, [x + i for i in range(8)])
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
