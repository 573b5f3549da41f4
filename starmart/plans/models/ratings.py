"""Predict invoice ratings with ridge regression on one-hot encoded branch, product line, customer type and hour."""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import rmse
from starmart.plans.star import Star
from starmart.schema import BRANCH, CUSTOMER, DATE, PRODUCT, TIME
from starmart.sources.filesystem import FreshFolder
from starmart.sources.scratch import Scratch
from starmart.sources.store import Store

PREDICTIONS_TABLE = "rating_predictions"
PREDICTORS = {
    "shop": BRANCH.key,
    "line": PRODUCT.key,
    "segment": ("customer_type",),
    "hour": ("hour_num",),
}

# Regularization strength, as a pseudo-count of average ratings that shrinks each coefficient towards zero.
_PRIOR_RATINGS = 3.0

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RatingErrors:
    """RMSE on holdout facts that have a rating; the baseline always predicts the training mean."""

    model: float | None
    baseline: float | None


def with_predictors(star: Star) -> DataFrame:
    """Return dated facts with string predictor columns. Null or unknown dimension members form a regular category."""
    facts = star.facts_with(DATE, BRANCH, PRODUCT, CUSTOMER, TIME, how="left").filter(
        F.isnotnull("full_date")
    )
    return facts.withColumns(
        {
            name: F.concat_ws("|", F.lit(name), *columns)
            for name, columns in PREDICTORS.items()
        }
    )


def train(facts: DataFrame, scratch: Scratch) -> PipelineModel:
    """Fit a pipeline that adds ``predicted_rating`` and ``mean_rating``.

    Facts with identical predictors are pre-aggregated into one weighted row, which leaves the fit unchanged.
    """
    rating, count = F.col("rating"), F.col("count")
    grouped = facts.filter(rating.isNotNull()).groupBy(*PREDICTORS)
    aggregated = grouped.agg(
        *[
            agg_func(rating).alias(agg_func.__name__)
            for agg_func in (F.count, F.sum, F.min, F.max)
        ]
    )
    training_data, metrics = scratch.keep_measured(
        aggregated.withColumn("label", F.col("sum").cast("double") / count),
        ratings=F.sum(count),
        mean=F.sum("sum").cast("double") / F.sum(count),
        lowest=F.min("min").cast("double"),
        highest=F.max("max").cast("double"),
        varies=F.max("label") > F.min("label"),
    )
    mean_sql, min_sql, max_sql = (
        (
            "CAST(NULL AS DOUBLE)"
            if metrics[name] is None
            else f"CAST('{metrics[name]!r}' AS DOUBLE)"
        )
        for name in ("mean", "lowest", "highest")
    )
    stages = _build_regression_stages(metrics["ratings"]) if metrics["varies"] else []
    clipped_sql = (
        f"least(greatest({'prediction' if stages else mean_sql}, {min_sql}), {max_sql})"
    )
    output_stage = SQLTransformer(
        statement=f"SELECT *, {clipped_sql} AS predicted_rating, {mean_sql} AS mean_rating FROM __THIS__"
    )
    return Pipeline(stages=[*stages, output_stage]).fit(training_data)


def _build_regression_stages(num_ratings: int) -> list:
    input_columns, index_columns, one_hot_columns = (
        [name + suffix for name in PREDICTORS] for suffix in ("", "_index", "_flags")
    )
    return [
        StringIndexer(
            inputCols=input_columns,
            outputCols=index_columns,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(
            inputCols=index_columns,
            outputCols=one_hot_columns,
            dropLast=False,
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=one_hot_columns, outputCol="features"),
        LinearRegression(
            weightCol="count",
            regParam=_PRIOR_RATINGS / num_ratings,
            standardization=False,
        ),
    ]


def predict_ratings(star: Star, store: Store, held_out_days: int = 56) -> RatingErrors:
    """Hold out the latest days, train and save a model, and overwrite ``rating_predictions`` with holdout predictions.

    The saved model's path is recorded in the table's metadata under ``model``.
    """
    facts = with_predictors(star)
    (latest_date,) = star.dated_facts_with().agg(F.max("full_date")).first()
    is_holdout = F.datediff(F.lit(latest_date), "full_date") < held_out_days
    model_path = FreshFolder(
        store.spark, store.folder.path("models"), "rating"
    ).location
    with Scratch(store.spark, "ratings") as scratch:
        train(facts.filter(~is_holdout), scratch).save(model_path)

    scored = PipelineModel.load(model_path).transform(facts.filter(is_holdout))
    with store.change() as change:
        written = change.replace(
            PREDICTIONS_TABLE,
            scored.select("invoice_id", "rating", "predicted_rating", "mean_rating"),
        )
        change.mark(PREDICTIONS_TABLE, model=model_path)
    errors = RatingErrors(
        *written.rows.agg(
            rmse("rating", "predicted_rating"), rmse("rating", "mean_rating")
        ).first()
    )
    log.info("held-out error of the rating model: %s", errors)
    return errors
