"""Query entry points that train and score each model on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.models import (
    anomalies,
    forecast,
    payments,
    ratings,
    seasonality,
    segments,
)
from starmart.plans.star import Star
from starmart.schema import RAW_TABLE
from starmart.sources.store import read_table, create_working_copy


def seasonal_expected_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the invoice count per branch and trading day from branch volume, weekday and month."""
    return seasonality.expected_invoices(Star.at(spark, location))


def branch_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster branches into five store formats by product mix."""
    store = create_working_copy(spark)
    segments.segment_branches(Star.at(spark, location), store)
    return store.read(segments.SEGMENTS_TABLE)


def rating_prediction(spark: SparkSession, location: str) -> DataFrame:
    """Return the predicted and actual rating for each invoice in the latest eight weeks."""
    store = create_working_copy(spark)
    ratings.predict_ratings(Star.at(spark, location), store)
    return store.read(ratings.PREDICTIONS_TABLE).drop("mean_rating")


def payment_imputation(spark: SparkSession, location: str) -> DataFrame:
    """Predict the payment method for raw rows missing one and for all rows in the latest fourteen loads."""
    store = create_working_copy(spark)
    payments.impute_payments(read_table(spark, location, RAW_TABLE), store)
    return store.read(payments.IMPUTED_PAYMENTS_TABLE)


def branch_sales_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Return forecast and actual daily revenue per branch from a backtest on the latest four weeks."""
    store = create_working_copy(spark)
    forecast.backtest(Star.at(spark, location), store)
    return store.read(forecast.FORECASTS_TABLE).drop("last_week_sales")


def invoice_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Rank every invoice by how anomalous its amounts, quantity and time are for its branch and product line."""
    return anomalies.score_invoices(Star.at(spark, location))
