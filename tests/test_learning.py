"""Test that models beat simple baselines on held-out orders without target leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward_rows import add_edge_case_rows
from tests.support import at, create_df, collect_sorted_rows, values
from tiffin.functions.times import literal
from tiffin.plans.learning import (
    additive,
    anomalies,
    demand,
    outcomes,
    queries,
    recommendations,
)
from tiffin.plans.learning.queries import CUTOFF
from tiffin.plans.records.deliveries import delivered_orders
from tiffin.plans.records.orders import final_orders
from tiffin.sources.feeds import ORDER_DOCS, Feeds
from tiffin.storage.scratch import checkpoint


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def orders(spark, source):
    return checkpoint(final_orders(Feeds.from_folder(spark, source)[ORDER_DOCS]))


@pytest.fixture(scope="module")
def deliveries(spark, source):
    return checkpoint(delivered_orders(Feeds.from_folder(spark, source)))


def area_under_roc(label: pd.Series, risk: pd.Series) -> float:
    positives, negatives = label.sum(), (~label).sum()
    return (risk.rank()[label].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def with_modified_outcomes(df, **overrides: str):
    """Override the given columns with SQL expressions for held-out orders only."""
    is_holdout = F.col("order_ts") >= literal(CUTOFF)
    return df.withColumns(
        {
            name: F.when(is_holdout, F.expr(expr)).otherwise(F.col(name))
            for name, expr in overrides.items()
        }
    )


def assert_same_predictions(expected_pdf: pd.DataFrame, actual_df) -> None:
    key_col, *_, prediction_col = expected_pdf.columns
    expected = dict(
        zip(expected_pdf[key_col], expected_pdf[prediction_col], strict=True)
    )
    assert dict(
        collect_sorted_rows(actual_df, key_col, prediction_col)
    ) == pytest.approx(expected, abs=2e-6)


def test_delivery_time_model_beats_median_baseline(deliveries):
    scored_pdf = outcomes.predict_delivery_times(deliveries, CUTOFF).toPandas()
    train_pdf = deliveries.toPandas().query("order_ts < @CUTOFF")
    median = (train_pdf.delivery_ts - train_pdf.order_ts).median().total_seconds() / 60
    mae = (scored_pdf.actual_minutes - scored_pdf.predicted_minutes).abs().mean()
    assert mae <= 0.8 * (scored_pdf.actual_minutes - median).abs().mean()
    assert len(scored_pdf) + len(train_pdf) == deliveries.count()
    modified_df = with_modified_outcomes(
        deliveries, delivery_ts="order_ts", rate="1", tip_sum="0"
    )
    assert_same_predictions(
        scored_pdf, outcomes.predict_delivery_times(modified_df, CUTOFF)
    )


def test_low_rating_model_meets_auc_threshold(deliveries):
    scored_pdf = outcomes.predict_low_rating_risk(deliveries, CUTOFF).toPandas()
    assert area_under_roc(scored_pdf.is_low, scored_pdf.risk) >= 0.75
    modified_df = with_modified_outcomes(deliveries, rate="least(rate, 1)", tip_sum="0")
    assert_same_predictions(
        scored_pdf, outcomes.predict_low_rating_risk(modified_df, CUTOFF)
    )


def test_cancellation_model_meets_auc_threshold_and_is_calibrated(orders):
    scored_pdf = outcomes.predict_cancellation_risk(orders, CUTOFF).toPandas()
    assert area_under_roc(scored_pdf.cancelled, scored_pdf.risk) >= 0.65
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.cancelled.mean(), abs=0.03
    )
    modified_df = with_modified_outcomes(
        orders, order_status="'CANCELLED'", read_id="0"
    )
    assert_same_predictions(
        scored_pdf, outcomes.predict_cancellation_risk(modified_df, CUTOFF)
    )


def test_risk_model_requires_both_classes_and_scores_unseen_keys(sample):
    def predict_risks() -> list[float]:
        return values(
            outcomes.predict_cancellation_risk(
                final_orders(sample[ORDER_DOCS]), CUTOFF
            ),
            "risk",
        )

    sample.order("kept")
    sample.order("scored", placed="2024-04-01", user="stranger", restaurant="new")
    assert predict_risks() == []
    sample.order("cancelled", "CANCELLED")
    assert predict_risks() == [0.5]


def test_dominant_zero_effect_level_does_not_overshrink_other_effects(spark):
    level_expr = "if(id < 10000, -1, id % 1000) AS level"
    effect_expr = "if(level < 0, 0, level % 2 * 2 - 1) AS effect"
    df = spark.range(30_000).selectExpr("id", level_expr, effect_expr)
    model = additive.fit(df, F.expr("effect + hash(id) / pow(2, 30)"), ["level"])
    mae_df = model.predict(df, "predicted").agg(F.expr("avg(abs(predicted - effect))"))
    assert mae_df.first()[0] < 0.3


def test_long_delivery_predictions_are_robust_to_outlier(sample):
    for restaurant, minutes in (("near", 200), ("far", 300)):
        for day in range(-40, 1):
            key = f"{restaurant}{day}"
            order_ts = CUTOFF + timedelta(days=day)
            duration = timedelta(
                minutes=50_000 if key == "near-7" else minutes + day % 3
            )
            sample.order(key, placed=str(order_ts), restaurant=restaurant)
            sample.delivery(key, key, delivered=str(order_ts + duration))
    predictions_df = outcomes.predict_delivery_times(
        delivered_orders(sample.feeds()), CUTOFF
    )
    assert values(predictions_df, "predicted_minutes") == pytest.approx(
        [200, 300], rel=0.03
    )


def test_binary_model_recovers_extreme_rate_of_frequent_level(spark):
    df = spark.range(21_000).selectExpr("id % 100 AS draw", "id DIV 1000 AS level")
    model = additive.fit(
        df, F.expr("draw < if(level = 0, 89, 1)"), ["level"], binary=True
    )
    risks = dict(
        collect_sorted_rows(
            model.predict(df.where("draw = 0"), "risk"), "level", "risk"
        )
    )
    assert (risks[0], risks[1]) == pytest.approx((0.89, 0.01), abs=0.01)


def test_forecast_seasonality_phases_in_smoothly_as_history_grows():
    def forecast_saturday(history_days: int) -> float:
        day_offsets = np.arange(-history_days, 0)
        orders = 100 + 60.0 * (day_offsets % 7 == 5) + 10 * np.sin(2.3 * day_offsets)
        return demand.forecast_platform_orders(
            day_offsets, orders, np.ones(history_days), 7
        )[5]

    forecasts = np.array(
        [forecast_saturday(history_days) for history_days in range(7, 60)]
    )
    assert forecasts[0] < 115 and forecasts[-1] == pytest.approx(160, abs=5)
    assert np.abs(np.diff(forecasts[10:])).max() < 6


def test_forecast_beats_four_week_mean_baseline(orders):
    forecast_pdf = demand.forecast(orders, CUTOFF.date()).toPandas()
    train_pdf = orders.toPandas().query("order_ts < @CUTOFF")
    recent_pdf = train_pdf[train_pdf.order_ts >= CUTOFF - timedelta(days=28)]
    baseline = forecast_pdf.restaurant_key.map(
        recent_pdf.restaurant_key.value_counts() / 28
    ).fillna(0)
    squared_error = (
        (forecast_pdf.actual_orders - forecast_pdf.forecast_orders) ** 2
    ).sum()
    assert squared_error <= 0.97 * ((forecast_pdf.actual_orders - baseline) ** 2).sum()
    assert len(forecast_pdf) == 14 * train_pdf.restaurant_key.nunique()
    train_only_forecast_df = demand.forecast(
        orders.where(F.col("order_ts") < literal(CUTOFF)), CUTOFF.date()
    )
    assert values(train_only_forecast_df, "forecast_orders") == pytest.approx(
        sorted(forecast_pdf.forecast_orders)
    )


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    saturday_orders = [
        ("r1", at("2024-03-30") - timedelta(weeks=n)) for n in range(9)
    ] * 3
    orders_df = create_df(
        spark, "restaurant_key string, order_ts timestamp_ntz", saturday_orders
    )
    daily_forecasts = collect_sorted_rows(
        demand.forecast(orders_df, CUTOFF.date(), 7), "forecast_date", "forecast_orders"
    )
    assert [count for _, count in daily_forecasts] == pytest.approx(
        [0, 0, 0, 0, 0, 3, 0]
    )


def restaurants_by_user(rows) -> dict[str, list[str]]:
    by_user = defaultdict(list)
    for user, *_, restaurant in rows:
        by_user[user].append(restaurant)
    return by_user


def test_recommendations_double_hit_rate_of_popularity_baseline(spark, source, orders):
    is_training = F.col("order_ts") < literal(CUTOFF)
    train_by_user = restaurants_by_user(
        collect_sorted_rows(orders.where(is_training), "user_key", "restaurant_key")
    )
    holdout_by_user = restaurants_by_user(
        collect_sorted_rows(orders.where(~is_training), "user_key", "restaurant_key")
    )
    recommended = restaurants_by_user(
        collect_sorted_rows(queries.restaurant_recommendations(spark, source))
    )
    user_counts = Counter(
        restaurant for seen in train_by_user.values() for restaurant in set(seen)
    )
    ranking = sorted(
        user_counts, key=lambda restaurant: (-user_counts[restaurant], restaurant)
    )
    baseline = {
        user: [r for r in ranking if r not in seen][:3]
        for user, seen in train_by_user.items()
    }

    def count_hits(recs_by_user: dict[str, list[str]]) -> int:
        return sum(
            bool(set(recs) & set(holdout_by_user[user]))
            for user, recs in recs_by_user.items()
        )

    assert count_hits(recommended) >= 2 * count_hits(baseline)
    assert all(
        len(set(recommended[user]) - set(seen)) == 3
        for user, seen in train_by_user.items()
    )


def test_recommendations_are_complete_when_few_unseen_restaurants_remain(spark):
    rng = random.Random(6)
    restaurants = ["", *"abcdefg"]
    seen_by_user = {f"u{n}": rng.sample(restaurants, n % 8 + 1) for n in range(24)}
    interactions = [
        (user, restaurant) for user, seen in seen_by_user.items() for restaurant in seen
    ]
    orders_df = create_df(spark, "user_key string, restaurant_key string", interactions)
    rows = collect_sorted_rows(recommendations.recommend_restaurants(orders_df))
    for user, seen in seen_by_user.items():
        user_rows = [row for row in rows if row[0] == user]
        assert [rank for _, rank, _ in user_rows] == [1, 2, 3][: 8 - len(seen)]
        assert len({restaurant for *_, restaurant in user_rows} - set(seen)) == len(
            user_rows
        )


def test_injected_payout_anomalies_are_flagged_for_review(spark):
    rng = random.Random(7)
    settlement_rows = []
    ledger_rows = []
    for payee in range(30):
        for period in range(1, 7):
            count = 20 + payee + rng.randrange(4)
            total, bonus_or_tips = (
                Decimal(count * rng.randint(95, 105) * unit) for unit in (10, 1)
            )
            row = (f"p{payee}", date(2024, period, 1), total, count)
            settlement_rows.append(
                (*row, total * (8 if (payee, period) == (3, 2) else 1), bonus_or_tips)
            )
            ledger_rows.append(
                (*row, total, bonus_or_tips * (20 if (payee, period) == (9, 5) else 1))
            )
    format_schema = (
        "{0}_id string, {1} date, {0}_reward_sum decimal, orders_count bigint, "
        "orders_total_sum decimal, {2} decimal"
    ).format
    scores_df = anomalies.score_payouts(
        create_df(
            spark,
            format_schema("restaurant", "settlement_date", "orders_bonus_granted_sum"),
            settlement_rows,
        ),
        create_df(
            spark,
            format_schema("courier", "month_start", "courier_tips_sum"),
            ledger_rows,
        ),
    )
    assert scores_df.count() == 360
    assert collect_sorted_rows(
        scores_df.where("needs_review"), "mart", "payee_id", "period_start", "signal"
    ) == [
        ("ledger", "p9", date(2024, 5, 1), "tips"),
        ("settlement", "p3", date(2024, 2, 1), "order_value"),
    ]


@pytest.mark.parametrize(
    "query, prediction, highest",
    [
        (queries.delivery_time_model, "predicted_minutes", 600),
        (queries.low_rating_model, "risk", 1),
        (queries.demand_forecast, "forecast_orders", 100),
    ],
    ids=["minutes", "rating", "demand"],
)
def test_predictions_stay_in_range_with_edge_case_rows(
    spark, sample, data_dir, tmp_path, query, prediction, highest
):
    add_edge_case_rows(sample)
    predicted = values(
        query(spark, sample.write(tmp_path, data_dir / "sf0.001")), prediction
    )
    assert predicted and all(0 <= value <= highest for value in predicted)
