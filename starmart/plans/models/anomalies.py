"""Rank invoices for review by anomaly score.

Each signal is scaled to standard deviations, so signals can be compared and combined as a root sum of squares:

- ``price``, ``quantity`` and ``total``: log-scale z-score against the other invoices of the same branch, product line
  and customer type. Small groups are shrunk towards the chain-wide statistics for that line and customer type.
- ``time``: how low the branch's invoice volume is in that hour relative to its peak hour.
- ``arithmetic``: deviation of the total from cost plus tax, and of the tax from cost times the tax rate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.amounts import ratio
from starmart.operators.joins import lookup
from starmart.operators.windows import OrderedGroups, row_number
from starmart.plans.star import Star
from starmart.schema import BRANCH, CUSTOMER, PRODUCT, TAX_RATE, TIME
from starmart.sources.scratch import Scratch

_OUTPUT_COLUMNS = (
    "invoice_id",
    "branch_name",
    "city",
    "product_line",
    "customer_type",
    "sale_time",
    "quantity",
    "total",
)
_NUMERIC_FEATURES = ("price", "quantity", "total")
_PRODUCT_SEGMENT_KEYS = ["product_id", "customer_type"]
_PEER_GROUP_KEYS = ["branch_id", *_PRODUCT_SEGMENT_KEYS]

# Weight of the chain-wide prior in each peer group's statistics, in invoices.
_PRIOR_INVOICES = 20.0
# Floor the standard deviation so that tiny differences in a fixed-price product line aren't scored as outliers.
_MIN_STDDEV = 0.05
# Differences of up to two cents are tolerated; larger ones score at least _MISMATCH_SCORE standard deviations.
_TOLERANCE = 0.02
_MISMATCH_SCORE = 4.0


def _with_log_features(facts: DataFrame) -> DataFrame:
    features = {
        "price": ratio(F.col("cogs"), F.col("quantity")),
        "quantity": F.col("quantity"),
        "total": F.col("total"),
    }
    return facts.withColumns(
        {
            f"log_{name}": F.log(F.abs(feature.cast("double")))
            for name, feature in features.items()
        }
    )


def _peer_moments(facts: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares of each log feature per peer group."""
    moments = [
        F.sum(F.col(f"log_{name}") ** power).alias(f"{name}_{power}")
        for name in _NUMERIC_FEATURES
        for power in range(3)
    ]
    return facts.groupBy(_PEER_GROUP_KEYS).agg(*moments)


def _peer_z_score(name: str) -> Column:
    log_value = F.col(f"log_{name}")

    def leave_one_out(prefix: str, power: int) -> Column:
        """Exclude the current invoice from a moment so that an outlier can't mask itself in a small group."""
        return F.col(f"{prefix}_{power}") - log_value**power

    def smoothed_moment(power: int) -> Column:
        chain_moment = ratio(
            leave_one_out(f"chain_{name}", power), leave_one_out(f"chain_{name}", 0)
        )
        return (leave_one_out(name, power) + chain_moment * _PRIOR_INVOICES) / (
            leave_one_out(name, 0) + _PRIOR_INVOICES
        )

    mean = smoothed_moment(1)
    # Raise the floor when the chain-wide sample is too small for a reliable variance estimate.
    min_variance = _MIN_STDDEV**2 + ratio(F.lit(1), F.col(f"chain_{name}_0"))
    return F.abs(log_value - mean) / F.sqrt(
        F.greatest(smoothed_moment(2) - mean**2, min_variance)
    )


def _hour_scores(facts: DataFrame) -> DataFrame:
    hourly_counts = (
        facts.filter(F.isnotnull("hour_num")).groupBy("branch_id", "hour_num").count()
    )
    peak_count = F.max("count").over(Window.partitionBy("branch_id"))
    # The score is the z-score at which a normal density has the same ratio to its peak.
    return hourly_counts.select(
        "branch_id",
        "hour_num",
        F.sqrt(2 * F.log(peak_count / F.col("count"))).alias("hour_score"),
    )


def _arithmetic_score() -> Column:
    cost, tax, total = (F.col(name).cast("double") for name in ("cogs", "tax", "total"))
    error = F.greatest(F.abs(total - cost - tax), F.abs(tax - cost * float(TAX_RATE)))
    scale = F.least(F.abs(cost), F.abs(total)) + _TOLERANCE
    return F.when(error > _TOLERANCE, _MISMATCH_SCORE + F.log1p(error / scale))


def score_invoices(star: Star) -> DataFrame:
    """Return each fact with its signal scores, combined ``anomaly_score``, main signal and 1-based ``review_rank``.

    A signal defaults to 0 if its input is null or there are no peers. Refunds are scored by absolute value.
    """
    scratch = Scratch(star.fact.sparkSession)
    facts = _with_log_features(
        star.facts_with(BRANCH, PRODUCT, CUSTOMER, TIME, how="left")
    )
    peer_stats = scratch.keep(_peer_moments(facts))
    moment_columns = peer_stats.columns[len(_PEER_GROUP_KEYS) :]
    chain_stats = peer_stats.groupBy(_PRODUCT_SEGMENT_KEYS).agg(
        *[F.sum(name).alias(f"chain_{name}") for name in moment_columns]
    )
    hour_scores = scratch.keep(_hour_scores(facts))
    lookups = (
        (peer_stats, _PEER_GROUP_KEYS),
        (chain_stats, _PRODUCT_SEGMENT_KEYS),
        (hour_scores, ["branch_id", "hour_num"]),
    )
    signals = {name: _peer_z_score(name) for name in _NUMERIC_FEATURES}
    signals.update(time=F.col("hour_score"), arithmetic=_arithmetic_score())
    # Round off floating-point noise from nondeterministic summation order, which would reorder ties between runs.
    scores = {
        f"{name}_score": F.rint(F.coalesce(score, F.lit(0.0)) * 1e4) / 1e4
        for name, score in signals.items()
    }
    enriched = lookup(
        facts, *lookups, spread_by="invoice_id", how="left", null_safe=True
    )
    with_signals = enriched.withColumns(scores).select(*_OUTPUT_COLUMNS, *scores)

    signal_structs = [
        F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("name"))
        for name in signals
    ]
    main_signal = F.greatest(*signal_structs)
    anomaly_score = F.sqrt(sum(F.col(f"{name}_score") ** 2 for name in signals))
    scored, row_count = scratch.keep_counted(
        with_signals.withColumns(
            {
                "anomaly_score": anomaly_score,
                "main_signal": F.when(anomaly_score > 0, main_signal["name"]),
            }
        )
    )
    scored = scored.withColumn("highest_first", -F.col("anomaly_score"))
    ranking = OrderedGroups(scored, [], ["highest_first", "invoice_id"], row_count)
    return ranking.scan(scored, review_rank=row_number()).drop("highest_first")
