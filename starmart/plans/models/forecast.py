"""Daily revenue forecasts per branch.

A forecast is the product of the branch's recent daily invoice rate, its average invoice value, the chain-wide seasonal
factor for the weekday and month, and the probability that the branch is still open. Invoice counts are much less noisy
than revenue, where a single bulk order can exceed a week of sales.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import rmse
from starmart.functions.amounts import coalesce_zero
from starmart.functions.literals import numbers
from starmart.plans.models.seasonality import (
    MONTHS,
    SEASON_DESIGN_MATRIX,
    maximise,
    season_index,
)
from starmart.plans.star import Star
from starmart.sources.scratch import Scratch
from starmart.sources.store import Store

FORECASTS_TABLE = "sales_forecasts"

_HALF_LIFE_DAYS = 90
# Pseudo-counts that shrink calendar effects towards zero and a branch's average invoice value towards the chain's.
_PRIOR_SEASON_INVOICES = 200.0
_PRIOR_BILL_INVOICES = 50.0
# Probability that a branch closes, permanently or temporarily, on a given day.
_DAILY_CLOSURE_PROBABILITY = 0.002

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecastErrors:
    """RMSE of the model, a seasonal naive baseline that repeats the last training week, and an all-zero baseline."""

    model: float | None
    last_week: float | None
    zero: float | None


def _fit_calendar_factors(
    history: DataFrame, origin: date
) -> tuple[np.ndarray, np.ndarray]:
    """Return chain-wide factors indexed by season and by days before ``origin`` (0 for non-trading days).

    Fits a Poisson regression to daily invoice counts, with a trend term so that growth isn't mistaken for seasonality.
    """
    daily_counts = history.groupBy("age").agg(F.sum("invoices")).collect()
    ages, invoices = np.array(sorted(daily_counts), dtype=int).reshape(-1, 2).T
    dates = [origin - timedelta(days=int(age)) for age in ages]
    seasons = np.array(
        [day.weekday() * MONTHS + day.month - 1 for day in dates], dtype=int
    )
    design = np.column_stack(
        [SEASON_DESIGN_MATRIX[seasons], ages / 365, np.ones(len(ages))]
    )
    prior = np.array(
        [_PRIOR_SEASON_INVOICES] * SEASON_DESIGN_MATRIX.shape[1] + [1.0, 1e-6]
    )
    base_rate = invoices.sum() / max(len(ages), 1)

    def objective(effects: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        expected = base_rate * np.exp(design @ effects)
        value = invoices @ design @ effects - expected.sum() - prior @ effects**2 / 2
        return (
            value,
            (invoices - expected) @ design - prior * effects,
            (design.T * expected) @ design + np.diag(prior),
        )

    season_factors = np.exp(SEASON_DESIGN_MATRIX @ maximise(objective, len(prior))[:-2])
    day_factors = np.zeros(ages.max(initial=0) + 1)
    day_factors[ages] = season_factors[seasons]
    return season_factors, day_factors


def forecast_sales(
    branch_days: DataFrame, origin: date, horizon_days: int
) -> DataFrame:
    """Forecast daily sales per branch for ``horizon_days`` after ``origin``, using history through ``origin``."""
    age, invoices = F.col("age"), F.col("invoices")
    history = branch_days.withColumn(
        "age", F.datediff(F.lit(origin), "full_date")
    ).filter(age >= 0)
    season_factors, day_factors = _fit_calendar_factors(history, origin)
    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)

    def exposure(factors: np.ndarray, lookback_days: Column) -> Column:
        """Sum the factors over the most recent ``lookback_days`` days."""
        return numbers([0.0, *factors.cumsum()])[
            F.least(lookback_days, F.lit(len(factors)))
        ]

    revenue = coalesce_zero(F.sum("total_sales")).cast("double")
    chain_avg_invoice = history.agg(revenue / F.sum(invoices)).scalar()
    branch_stats = history.groupBy("branch_id").agg(
        F.sum(invoices * F.pow(F.lit(decay), age)).alias("recent_invoices"),
        F.sum(invoices).alias("invoices"),
        revenue.alias("revenue"),
        (F.max(age) + 1).alias("days_known"),
        F.min(age).alias("days_silent"),
    )
    # Assume a week of zero sales before a branch's first sale to shrink the rate of newly opened branches.
    decayed_exposure = exposure(
        day_factors * decay ** np.arange(len(day_factors)), F.col("days_known") + 7
    )
    rate = F.coalesce(F.try_divide("recent_invoices", decayed_exposure), F.lit(0.0))
    avg_invoice = (F.col("revenue") + chain_avg_invoice * _PRIOR_BILL_INVOICES) / (
        invoices + _PRIOR_BILL_INVOICES
    )
    p_no_sales_if_open = F.exp(-rate * exposure(day_factors, F.col("days_silent")))
    p_closed = _DAILY_CLOSURE_PROBABILITY * F.col("days_silent")
    level = (
        rate
        * F.greatest(avg_invoice, F.lit(0.0))
        * p_no_sales_if_open
        / (p_no_sales_if_open + p_closed)
    )

    horizon = F.sequence(
        F.date_add(F.lit(origin), 1), F.date_add(F.lit(origin), horizon_days)
    )
    future_days = branch_stats.withColumn("level", level).select(
        "branch_id", "level", F.explode(horizon).alias("full_date")
    )
    forecast = (
        F.col("level") * numbers(season_factors)[season_index(F.col("full_date"))]
    )
    return future_days.select(
        "branch_id", "full_date", forecast.alias("forecast_sales")
    )


def backtest(star: Star, store: Store, horizon_days: int = 28) -> ForecastErrors:
    """Backtest on the last ``horizon_days`` days and overwrite ``sales_forecasts`` with forecasts and actuals."""
    with store.change() as change, Scratch(store.spark, "forecast") as scratch:
        branch_days, metrics = scratch.keep_measured(
            star.branch_days(), latest=F.max(F.unix_date("full_date"))
        )
        origin = date(1970, 1, 1) + timedelta(
            days=(metrics["latest"] or 0) - horizon_days
        )
        weekday = F.weekday("full_date").alias("weekday")
        last_week = branch_days.filter(
            F.datediff(F.lit(origin), "full_date").between(0, 6)
        )
        baseline = last_week.select(
            "branch_id", weekday, F.col("total_sales").alias("week_ago")
        )
        results = (
            forecast_sales(branch_days, origin, horizon_days)
            .join(branch_days, ["branch_id", "full_date"], "left")
            .select("*", weekday)
            .join(baseline, ["branch_id", "weekday"], "left")
            .select(
                "branch_id",
                "full_date",
                coalesce_zero("total_sales").alias("actual_sales"),
                "forecast_sales",
                coalesce_zero("week_ago").alias("last_week_sales"),
            )
        )
        written = change.replace(FORECASTS_TABLE, results)
    predictions = ("forecast_sales", "last_week_sales", F.lit(0))
    errors = ForecastErrors(
        *written.rows.agg(
            *[rmse("actual_sales", prediction) for prediction in predictions]
        ).first()
    )
    log.info("held-out error of the sales forecast: %s", errors)
    return errors
