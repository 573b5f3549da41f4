"""Impute missing payment methods with naive Bayes on branch, customer type and bucketed invoice amount."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import strip
from starmart.operators.joins import lookup
from starmart.plans.warehouse.staging import clean_labels, with_staged_names
from starmart.schema import TAX_RATE
from starmart.sources.scratch import Scratch
from starmart.sources.store import Store

IMPUTED_PAYMENTS_TABLE = "imputed_payments"
PREDICTORS = ("branch_name", "customer_type", "bill_size")

# Smoothing: a predictor value or method with this many rows gets half weight, so that rare typos aren't predicted.
_PRIOR_ROWS = 20.0
# Width of a pruning tier, in log odds. Affects how many methods are scored, but never the prediction.
_TIER_WIDTH = 0.25
_ROUNDING_TOLERANCE = 1e-6
_PREDICTOR_VALUE_COLUMNS = ["predictor", "value"]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PaymentAccuracy:
    """Accuracy on labelled holdout rows; the baseline always predicts the most frequent method."""

    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class PaymentModel:
    """A fitted naive Bayes model: the majority class (``commonest``), its log prior and two lookup tables.

    ``lifts`` has a row per observed (``predictor``, ``value``, ``payment_method``), with the method's log prior
    (``log_share``) and the ``lift`` the value adds to it. A method's gain is that lift minus its log prior gap to the
    majority class, split evenly across predictors. ``favourites`` holds each value's highest-gain method and
    ``top_gain``, an upper bound for all methods, observed or not. A lift's ``tier`` buckets its gap to that bound.
    """

    commonest: str | None
    commonest_log_share: float
    lifts: DataFrame
    favourites: DataFrame

    def predict(self, rows: DataFrame, scratch: Scratch) -> DataFrame:
        """Add ``predicted_method`` to rows with cleaned predictors. Null and unseen values don't affect the odds.

        Each distinct combination of predictors (a ``case``) is scored once. Lifts are non-negative, so a method never
        observed with any of the case's values can only be predicted if it is the majority class.
        """
        cases = rows.withColumn("case", F.struct(*PREDICTORS))
        tier_limits = scratch.keep(
            self._tiers_in_reach(cases.select("case").distinct(), scratch)
        )
        tiers = _unpivot_predictors(tier_limits).withColumn(
            "tier", F.explode(F.sequence(F.lit(0), "last_tier"))
        )
        candidate_lifts = lookup(
            tiers, (self.lifts, [*_PREDICTOR_VALUE_COLUMNS, "tier"]), spread_by="case"
        )
        scores = candidate_lifts.groupBy("case", "payment_method").agg(_score())
        best_method = F.max_by(
            "payment_method", F.struct(F.round("score", 9), "payment_method")
        ).alias("best")
        predictions = scratch.keep(
            scores.filter(F.col("score") > self.commonest_log_share)
            .groupBy("case")
            .agg(best_method)
        )
        joined = lookup(cases, (predictions, ["case"]), spread_by="raw_id", how="left")
        return joined.select(
            *rows.columns,
            F.coalesce("best", F.lit(self.commonest)).alias("predicted_method")
        )

    def _tiers_in_reach(self, cases: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the highest tier to search (``last_tier``) for each case with at least one known predictor value.

        The slack is the gap between the score's upper bound, from the summed top gains, and the best candidate's score.
        A method with a larger gap on any one value can't score highest, which prunes a common value's mistyped methods.
        """
        top_methods = scratch.keep(
            lookup(
                _unpivot_predictors(cases),
                (self.favourites, _PREDICTOR_VALUE_COLUMNS),
                spread_by="case",
            )
        )
        upper_bound = (F.sum("top_gain") + self.commonest_log_share).alias("ceiling")
        case_bounds = top_methods.groupBy("case").agg(
            upper_bound, F.collect_list("payment_method").alias("methods")
        )
        candidates = case_bounds.select(
            "case",
            "ceiling",
            F.explode(F.array_distinct("methods")).alias("payment_method"),
        )
        candidate_lifts = lookup(
            _unpivot_predictors(candidates),
            (self.lifts, [*_PREDICTOR_VALUE_COLUMNS, "payment_method"]),
            spread_by="case",
        )
        scores = candidate_lifts.groupBy("case", "payment_method").agg(
            _score(), F.max("ceiling").alias("ceiling")
        )
        slack = F.max("ceiling") - F.greatest(
            F.max("score"), F.lit(self.commonest_log_share)
        )
        return scores.groupBy("case").agg(
            _tier(slack + _ROUNDING_TOLERANCE).alias("last_tier")
        )


def _unpivot_predictors(cases: DataFrame) -> DataFrame:
    return cases.select("*", "case.*").unpivot(
        cases.columns, PREDICTORS, *_PREDICTOR_VALUE_COLUMNS
    )


def _score() -> Column:
    return (F.max("log_share") + F.sum("lift")).alias("score")


def _tier(gap: Column) -> Column:
    return F.floor(gap / _TIER_WIDTH)


def with_predictors(raw: DataFrame) -> DataFrame:
    """Select the predictors, deriving ``bill_size`` as a log-scale bucket about 1.6x wide. Labels aren't cleaned."""
    cost = F.coalesce(
        F.col("cogs").cast("double"),
        F.col("unit_price").cast("double") * F.col("quantity"),
    )
    amount = F.coalesce(cost * float(1 + TAX_RATE), F.col("total").cast("double"))
    rows = with_staged_names(raw).withColumn(
        "bill_size", F.floor(F.log1p(F.abs(amount)) * 2).cast("string")
    )
    return rows.select("raw_id", "load_id", "payment_method", *PREDICTORS)


def _normalize_labels(rows: DataFrame) -> DataFrame:
    return clean_labels(rows).withColumn(
        "payment_method", F.nullif("payment_method", F.lit(""))
    )


def train(rows: DataFrame, scratch: Scratch) -> PaymentModel:
    """Fit the model on rows that have a payment method, using counts from a single pass over the input."""
    method = F.col("payment_method")
    count = F.col("count")
    group_counts, metrics = scratch.keep_measured(
        _normalize_labels(rows.groupBy(method, *PREDICTORS).count()),
        rows=F.sum(F.when(method.isNotNull(), count)),
    )
    group_counts = group_counts.filter(method.isNotNull())
    prior = F.col("method_rows") / (metrics["rows"] or 1)
    method_stats = group_counts.groupBy(method).agg(F.sum(count).alias("method_rows"))
    most_frequent = F.min(F.struct(-F.col("method_rows"), method, "log_share"))
    method_stats, majority_class = scratch.keep_measured(
        method_stats.withColumn("log_share", F.log(prior)),
        name=most_frequent["payment_method"],
        log_share=most_frequent["log_share"],
    )

    unpivoted = group_counts.unpivot([method, count], PREDICTORS, "predictor", "value")
    joint_counts = unpivoted.groupBy("predictor", "value", method).agg(
        F.sum(count).alias("count")
    )
    method_weight = F.col("method_rows") / (F.col("method_rows") + _PRIOR_ROWS)
    lift = F.log1p(method_weight * count / (prior * _PRIOR_ROWS)).alias("lift")
    enriched = lookup(
        joint_counts, (method_stats, ["payment_method"]), spread_by="value"
    )
    lifts = scratch.keep(
        enriched.select("predictor", "value", method, "log_share", lift)
    )

    majority_log_prior = majority_class["log_share"] or 0.0
    gain = F.col("lift") - (majority_log_prior - F.col("log_share")) / len(PREDICTORS)
    top_gain = F.greatest(F.max(gain), F.lit(0.0)).alias("top_gain")
    top_methods = scratch.keep(
        lifts.groupBy(_PREDICTOR_VALUE_COLUMNS).agg(
            F.max_by(method, gain).alias("payment_method"), top_gain
        )
    )
    with_top_gain = lookup(
        lifts,
        (top_methods.drop("payment_method"), _PREDICTOR_VALUE_COLUMNS),
        spread_by="payment_method",
    )
    lifts = scratch.keep(
        with_top_gain.select(
            *lifts.columns, _tier(F.col("top_gain") - gain).alias("tier")
        )
    )
    return PaymentModel(majority_class["name"], majority_log_prior, lifts, top_methods)


def impute_payments(
    raw: DataFrame, store: Store, held_out_loads: int = 14
) -> PaymentAccuracy:
    """Overwrite ``imputed_payments`` with predictions for rows missing a method and for the latest, held-out loads."""
    latest_loads = (
        raw.select("load_id").distinct().orderBy(F.desc("load_id")).take(held_out_loads)
    )
    is_holdout = F.col("load_id").isin([row.load_id for row in latest_loads])
    rows = with_predictors(raw)
    method = F.col("payment_method")
    with store.change() as change, Scratch(store.spark, "payments") as scratch:
        model = train(rows.filter(~is_holdout), scratch)
        rows_to_score = scratch.keep(
            _normalize_labels(
                rows.filter(is_holdout | method.isNull() | (strip(method) == ""))
            )
        )
        written = change.replace(
            IMPUTED_PAYMENTS_TABLE,
            model.predict(rows_to_score, scratch).select(
                "raw_id", method, "predicted_method"
            ),
        )

    predictions = (F.col("predicted_method"), F.lit(model.commonest))
    accuracy = PaymentAccuracy(
        *written.rows.agg(
            *[F.avg((method == prediction).cast("int")) for prediction in predictions]
        ).first()
    )
    log.info("held-out accuracy of the payment model: %s", accuracy)
    return accuracy
