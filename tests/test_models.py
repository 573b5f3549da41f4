"""Check the models against brute-force results, their invariants and held-out data."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.definitions import load_sql_definition
from starmart.plans.models import (
    anomalies,
    forecast,
    payments,
    queries,
    ratings,
    segments,
)
from starmart.plans.star import Star
from starmart.schema import BRANCH, DATE, FACT_TABLE, PRODUCT, RAW_TABLE
from starmart.sources.store import Store, read_table
from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import make_dataframe, make_raw_row, read_rows, values, write_tables


def load_corrupted_warehouse(
    spark, location: str, column: str, held_out_days: int
) -> Star:
    """Load the warehouse with one fact measure overwritten for the last `held_out_days` days."""
    store = Store(spark, location)
    (latest_date,) = Star(store.read).dated_facts_with().agg(F.max("full_date")).first()
    dates_df = store.read(DATE.table).where(
        F.col("full_date") > latest_date - timedelta(days=held_out_days)
    )
    is_held_out = F.col("date_id").isin(values(dates_df, "date_id"))
    fact_df = store.read(FACT_TABLE).withColumn(
        column, F.when(is_held_out, 1_000).otherwise(F.col(column))
    )
    return Star(lambda table: fact_df if table == FACT_TABLE else store.read(table))


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_expected_invoices_match_iterative_proportional_fitting(spark, request, tables):
    daily_pdf = queries.seasonal_expected_invoices(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    dates = pd.to_datetime(daily_pdf["full_date"]).dt
    margins = [
        pd.factorize(key)[0]
        for key in (daily_pdf["branch_id"], dates.weekday, dates.month)
    ]
    fitted = np.ones(len(daily_pdf))
    for _ in range(5_000):
        for margin in margins:
            fitted *= (
                np.bincount(margin, daily_pdf["invoices"]) / np.bincount(margin, fitted)
            )[margin]
    np.testing.assert_allclose(daily_pdf["expected_invoices"], fitted, rtol=1e-9)


def test_segmentation_converges_and_is_deterministic(
    spark, store, settings, medium_tables
):
    star = Star.at(spark, medium_tables)
    segments.segment_branches(star, store)
    segments_pdf = (
        store.read(segments.SEGMENTS_TABLE)
        .toPandas()
        .set_index("branch_id")
        .sort_index()
    )

    facts_pdf = (
        star.facts_with(BRANCH, PRODUCT).select("branch_id", "product_id").toPandas()
    )
    counts = pd.crosstab(facts_pdf["branch_id"], facts_pdf["product_id"])
    counts = counts[counts.sum(axis=1) >= 20]
    assert segments_pdf["invoices"].to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(segments_pdf["segment"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assigned_centroid_distances = distances[
        range(len(segments_pdf)), segments_pdf["segment"] - 1
    ]
    np.testing.assert_allclose(
        segments_pdf["centre_distance"], assigned_centroid_distances, atol=1e-9
    )
    np.testing.assert_allclose(
        segments_pdf["centre_distance"], distances.min(axis=1), atol=1e-9
    )
    assert_same_rows(
        store.read(segments.CENTROIDS_TABLE).collect(),
        [(*key, share) for key, share in centroids.stack().items()],
    )

    settings({"spark.sql.shuffle.partitions": 5, "spark.sql.adaptive.enabled": False})
    segments.segment_branches(star, store)
    assert (
        dict(values(store.read(segments.SEGMENTS_TABLE), "branch_id", "segment"))
        == segments_pdf["segment"].to_dict()
    )


def test_segment_count_does_not_exceed_distinct_profiles(spark, tmp_path):
    products_by_branch = {1: [1] * 20, 2: [1] * 40, 3: [1, 2] * 10, 4: [2] * 19}
    facts = [
        {"invoice_id": f"{branch}-{i}", "branch_id": branch, "product_id": product}
        for branch, products in products_by_branch.items()
        for i, product in enumerate(products)
    ]
    dimensions = {
        "branch_dim": [{"branch_id": n} for n in products_by_branch],
        "product_dim": [{"product_id": 1}, {"product_id": 2}],
    }
    result_df = queries.branch_segments(
        spark, write_tables(tmp_path, sales_fact=facts, **dimensions)
    )
    assert values(result_df, "branch_id", "segment", "centre_distance") == [
        (1, 2, 0),
        (2, 2, 0),
        (3, 1, 0),
    ]


def test_rating_model_beats_mean_baseline_without_leakage(spark, store, medium_tables):
    errors = ratings.predict_ratings(Star.at(spark, medium_tables), store)
    assert errors.model < 0.9 * errors.baseline
    predictions = values(
        store.read(ratings.PREDICTIONS_TABLE), "invoice_id", "predicted_rating"
    )
    assert all(1 <= rating <= 10 for _, rating in predictions)
    ratings.predict_ratings(
        load_corrupted_warehouse(spark, medium_tables, "rating", 56), store
    )
    assert_same_rows(
        values(store.read(ratings.PREDICTIONS_TABLE), "invoice_id", "predicted_rating"),
        predictions,
    )


@pytest.mark.parametrize("earlier_rating", [None, 6])
def test_rating_model_handles_zero_or_one_training_rating(
    spark, tmp_path, earlier_rating
):
    dates = [
        {"date_id": n, "full_date": date(2024, 6, 30) - timedelta(days=n)}
        for n in (0, 55, 56)
    ]
    facts = [
        {"invoice_id": str(n), "date_id": n, "rating": earlier_rating if n == 56 else 9}
        for n in (0, 55, 56, 99)
    ]
    result_df = queries.rating_prediction(
        spark, write_tables(tmp_path, sales_fact=facts, date_dim=dates)
    )
    assert values(result_df, "invoice_id", "predicted_rating") == [
        ("0", earlier_rating),
        ("55", earlier_rating),
    ]


def test_payment_model_beats_majority_baseline_without_leakage(
    spark, store, medium_tables
):
    raw_df = read_table(spark, medium_tables, RAW_TABLE)
    rows = read_rows(medium_tables, RAW_TABLE)
    held_out_load_ids = sorted({row["load_id"] for row in rows})[-14:]
    accuracy = payments.impute_payments(raw_df, store)
    assert accuracy.model > accuracy.baseline + 0.05
    predictions = dict(
        values(
            store.read(payments.IMPUTED_PAYMENTS_TABLE), "raw_id", "predicted_method"
        )
    )
    expected_ids = {
        row["raw_id"]
        for row in rows
        if row["load_id"] in held_out_load_ids or not (row["payment"] or "").strip()
    }
    assert predictions.keys() == expected_ids and all(predictions.values())

    corrupted_payment = F.when(
        F.col("load_id").isin(held_out_load_ids), "barter"
    ).otherwise(F.col("payment"))
    payments.impute_payments(raw_df.withColumn("payment", corrupted_payment), store)
    assert (
        dict(
            values(
                store.read(payments.IMPUTED_PAYMENTS_TABLE),
                "raw_id",
                "predicted_method",
            )
        )
        == predictions
    )


@pytest.mark.parametrize("payment, guess", [(" e-wallet", "E-Wallet"), ("\t", None)])
def test_payment_imputation_handles_null_and_unseen_predictors(
    spark, store, payment, guess
):
    unknown_predictors = {
        "branch": "new",
        "customer_type": None,
        "cogs": None,
        "unit_price": None,
        "sales_amount": None,
    }
    rows = [
        make_raw_row(1, payment=payment),
        make_raw_row(2, load_id=2, **unknown_predictors),
    ]
    payments.impute_payments(
        make_dataframe(spark, RAW_TABLE, rows), store, held_out_loads=1
    )
    assert values(
        store.read(payments.IMPUTED_PAYMENTS_TABLE).where("raw_id = 2"),
        "predicted_method",
    ) == [guess]


def test_globally_rare_payment_method_is_predicted_for_branch_that_uses_it(
    spark, store
):
    template_df = make_dataframe(spark, RAW_TABLE, [make_raw_row(0)]).drop("raw_id")
    is_small_branch = F.col("raw_id") % 2_000 == 0
    raw_df = template_df.withColumn(
        "raw_id", F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    ).withColumns(
        {
            "load_id": (F.col("raw_id") > 190_000).cast("long"),
            "branch": F.when(is_small_branch, "kiosk").otherwise("north"),
            "payment": F.when(is_small_branch, "voucher")
            .when(F.col("raw_id") == 1, "csah")
            .otherwise("cash"),
        }
    )
    assert payments.impute_payments(
        raw_df, store, held_out_loads=1
    ) == payments.PaymentAccuracy(1.0, 0.9995)


def test_misspelled_branches_and_methods_do_not_cause_join_explosion(
    spark, store, monkeypatch
):
    rows = [
        make_raw_row(raw_id, payment=f"csah {raw_id}" if raw_id < 200 else "cash")
        for raw_id in range(2_000)
    ]
    rows += [
        make_raw_row(raw_id, load_id=2, branch=f"nroth {raw_id}")
        for raw_id in range(2_000, 2_200)
    ]
    join_row_counts, lookup = [], payments.lookup

    def lookup_spy(*args, **kwargs):
        joined_df = lookup(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(payments, "lookup", lookup_spy)
    assert (
        payments.impute_payments(
            make_dataframe(spark, RAW_TABLE, rows), store, held_out_loads=1
        ).model
        == 1.0
    )
    assert max(join_row_counts) < len(rows)


def test_predicted_payment_method_has_highest_score(spark, scratch):
    rng = random.Random(0)
    predictor_schema = ", ".join(f"{name} string" for name in payments.PREDICTORS)

    def sample_category(scale: float) -> str:
        return str(int(rng.expovariate(1 / scale)))

    feature_rows = [
        (sample_category(25), sample_category(4), sample_category(3))
        for _ in range(6_000)
    ]
    train_rows = [
        (sample_category(20) if rng.random() < 0.5 else rng.choice(features), *features)
        for features in feature_rows[:5_000]
    ]
    test_rows = [
        *feature_rows[5_000:],
        *[(None, "new", str(size)) for size in range(30)],
        (None, None, None),
    ]
    method_counts = Counter(row[0] for row in train_rows)
    joint_counts = Counter(
        (method, *feature)
        for method, *features in train_rows
        for feature in enumerate(features)
    )

    def score(method: str, features: tuple) -> float:
        prior = method_counts[method] / len(train_rows)
        shrinkage_weight = method_counts[method] / (method_counts[method] + 20)
        counts = [
            joint_counts[method, position, value]
            for position, value in enumerate(features)
        ]
        return math.log(prior) + sum(
            math.log1p(shrinkage_weight * count / (prior * 20)) for count in counts
        )

    model = payments.train(
        spark.createDataFrame(train_rows, f"payment_method string, {predictor_schema}"),
        scratch,
    )
    test_df = spark.createDataFrame(
        [(raw_id, *features) for raw_id, features in enumerate(test_rows)],
        f"raw_id long, {predictor_schema}",
    )
    predictions = values(model.predict(test_df, scratch), "raw_id", "predicted_method")
    best_scores = [
        max(score(method, features) for method in method_counts)
        for features in test_rows
    ]
    assert [
        score(method, test_rows[raw_id]) for raw_id, method in predictions
    ] == pytest.approx(best_scores, abs=1e-8)


def test_forecast_uses_full_history(spark):
    origin = date(2024, 6, 30)
    history = [origin - timedelta(days=days_ago) for days_ago in range(7_306)]
    invoice_counts = {
        day: 300 if day.weekday() == 5 and day.year < 2014 else 100 for day in history
    }
    rows = [(1, day, count, 10 * count) for day, count in invoice_counts.items()]
    daily_df = spark.createDataFrame(
        rows, "branch_id long, full_date date, invoices long, total_sales long"
    )
    sales_by_weekday = {
        day.weekday(): amount
        for _, day, amount in forecast.forecast_sales(daily_df, origin, 7).collect()
    }
    assert sales_by_weekday[5] == pytest.approx(2 * sales_by_weekday[4], rel=0.05)


def test_forecast_clearly_beats_zero_baseline_on_large_tables(
    spark, store, large_tables
):
    errors = forecast.backtest(Star.at(spark, large_tables), store)
    assert errors.model < min(errors.last_week, 0.9 * errors.zero)


def test_forecast_beats_both_baselines_without_leakage(spark, store, medium_tables):
    errors = forecast.backtest(Star.at(spark, medium_tables), store)
    assert errors.model < min(errors.last_week, errors.zero)
    forecasts = values(
        store.read(forecast.FORECASTS_TABLE), "branch_id", "full_date", "forecast_sales"
    )
    assert set(Counter(branch for branch, _, _ in forecasts).values()) == {28}
    forecast.backtest(
        load_corrupted_warehouse(spark, medium_tables, "total", 28), store
    )
    assert_same_rows(
        values(
            store.read(forecast.FORECASTS_TABLE),
            "branch_id",
            "full_date",
            "forecast_sales",
        ),
        forecasts,
    )


def test_forecast_captures_weekly_seasonality_and_predicts_zero_for_closed_branch(
    spark,
):
    origin = date(2024, 6, 30)
    history = [origin - timedelta(days=days_ago) for days_ago in range(730)]
    invoice_counts = {day: 200 if day.weekday() == 5 else 100 for day in history}
    rows = [(1, day, count, 10 * count) for day, count in invoice_counts.items()]
    rows += [
        (2, day, invoice_counts[day], 10 * invoice_counts[day]) for day in history[10:]
    ]
    daily_df = spark.createDataFrame(
        rows, "branch_id long, full_date date, invoices long, total_sales long"
    )
    for branch, day, sales in forecast.forecast_sales(daily_df, origin, 7).collect():
        assert sales == pytest.approx(
            (branch == 1) * (2_000 if day.weekday() == 5 else 1_000), rel=0.03, abs=1
        )


def test_every_trained_branch_has_actual_sales_and_finite_forecast(
    spark, awkward_tables
):
    with connect_duckdb(awkward_tables) as connection:
        daily_rows = connection.sql(load_sql_definition("branch_days")).fetchall()
    sales = {(branch, day): total for branch, _, day, _, total in daily_rows}
    held_out_dates = [
        max(day for _, day in sales) - timedelta(days=days_ago)
        for days_ago in range(28)
    ]
    trained_branches = {branch for branch, day in sales if day < min(held_out_dates)}
    result = queries.branch_sales_forecast(spark, awkward_tables).collect()
    expected = [
        (branch, day, sales.get((branch, day)) or 0)
        for branch in trained_branches
        for day in held_out_dates
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= row.forecast_sales < math.inf for row in result)


def test_every_fact_has_finite_anomaly_score_and_rank(spark, awkward_tables):
    ranks, scores = zip(
        *values(
            queries.invoice_anomaly_scores(spark, awkward_tables),
            "review_rank",
            "anomaly_score",
        )
    )
    assert list(ranks) == list(range(1, 500)) and list(scores) == sorted(
        scores, reverse=True
    )
    assert all(0 <= score < math.inf for score in scores)


def test_injected_anomalies_rank_first_with_expected_signal(spark, tmp_path):
    rng = random.Random(8)

    def make_fact(
        invoice_id: str,
        price: int,
        quantity: int = 2,
        hour: int = 12,
        total_factor: int = 1,
    ) -> dict:
        cost = price * quantity * 20
        amounts = {
            "quantity": quantity,
            "cogs": cost,
            "tax": cost // 20,
            "total": cost * 21 // 20 * total_factor,
        }
        return {
            "invoice_id": invoice_id,
            "branch_id": 1,
            "product_id": 1,
            "time_id": hour,
            **amounts,
        }

    normal_facts = [
        make_fact(str(n), rng.randint(9, 11), rng.randint(1, 4), rng.randint(10, 16))
        for n in range(2_000)
    ]
    anomalous_facts = [
        make_fact("price", 30),
        make_fact("bulk", 10, 90),
        make_fact("night", 10, hour=3),
        make_fact("typo", 10, total_factor=2),
    ]
    hours = [{"time_id": hour, "hour_num": hour} for hour in range(24)]
    star = Star.at(
        spark,
        write_tables(
            tmp_path, sales_fact=normal_facts + anomalous_facts, time_dim=hours
        ),
    )
    top_signals = dict(
        values(
            anomalies.score_invoices(star).where("review_rank <= 4"),
            "invoice_id",
            "main_signal",
        )
    )
    assert top_signals == {
        "price": "price",
        "bulk": "quantity",
        "night": "time",
        "typo": "arithmetic",
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.seasonal_expected_invoices,
        queries.branch_segments,
        queries.branch_sales_forecast,
    ],
)
def test_empty_warehouse_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
