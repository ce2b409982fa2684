"""Predict order outcomes: cancellation, delivery time and low ratings.

Each model trains on orders placed before a cutoff and scores the rest. Actual outcomes are returned
alongside the predictions so that accuracy can be monitored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import literal, seconds_between
from tiffin.plans.learning.additive import fit
from tiffin.plans.records.deliveries import UNRATED
from tiffin.plans.records.orders import CANCELLED
from tiffin.storage.scratch import checkpoint

LOW_RATING_THRESHOLD = 3
# asinh is log-like but also handles the zero and negative durations caused by clock errors.
_LOG_MINUTES = "asinh(actual_minutes)"
# Huber threshold on the asinh scale. Larger residuals are treated as incidents and downweighted.
_OUTLIER_THRESHOLD = 0.3
_HOUR = "hour(order_ts) AS hour"
_ORDER_SIZE = "floor(log2(1 + order_sum)) AS order_size"


def _fit_and_predict(
    df: DataFrame,
    cutoff: datetime,
    label: Column,
    factors: Sequence[str],
    prediction_col: str,
    **loss_options: float,
) -> DataFrame:
    df = checkpoint(df)
    is_training = F.col("order_ts") < literal(cutoff)
    model = fit(df.filter(is_training), label, factors, **loss_options)
    if model is None:
        return df.filter("false").withColumn(prediction_col, F.lit(None).cast("double"))
    return model.predict(df.filter(~is_training), prediction_col)


def _build_delivery_features(deliveries: DataFrame, *extra_exprs: str) -> DataFrame:
    minutes = seconds_between("order_ts", "delivery_ts").cast("double") / 60
    return deliveries.withColumn("actual_minutes", minutes).selectExpr(
        "delivery_key AS delivery_id",
        "order_ts",
        "restaurant_key",
        "courier_key",
        _HOUR,
        _ORDER_SIZE,
        *extra_exprs,
    )


def predict_delivery_times(deliveries: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict minutes from order to delivery using features available at courier assignment."""
    features = _build_delivery_features(deliveries, "actual_minutes")
    factors = ("hour", "order_size", "restaurant_key", "courier_key")
    label = F.expr(_LOG_MINUTES)
    scored = _fit_and_predict(
        features, cutoff, label, factors, "log_minutes", outlier=_OUTLIER_THRESHOLD
    )
    return scored.selectExpr(
        "delivery_id",
        "actual_minutes",
        "greatest(sinh(log_minutes), 0) AS predicted_minutes",
    )


def predict_low_rating_risk(deliveries: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the low-rating probability of rated deliveries, including duration as a feature."""
    features = _build_delivery_features(
        deliveries.filter(F.col("rate") != UNRATED),
        f"floor(8 * {_LOG_MINUTES}) AS time_taken",
        f"rate <= {LOW_RATING_THRESHOLD} AS is_low",
    )
    factors = ("time_taken", "hour", "order_size", "courier_key", "restaurant_key")
    scored = _fit_and_predict(
        features, cutoff, F.col("is_low"), factors, "risk", binary=True
    )
    return scored.select("delivery_id", "is_low", "risk")


def predict_cancellation_risk(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict cancellation probability using features available when the order is placed."""
    label_expr = f"order_status = '{CANCELLED}' AS cancelled"
    features = orders.selectExpr(
        "order_key", "order_ts", "restaurant_key", "user_key", _HOUR, label_expr
    )
    factors = ("hour", "restaurant_key", "user_key")
    scored = _fit_and_predict(
        features, cutoff, F.col("cancelled"), factors, "risk", binary=True
    )
    return scored.select("order_key", "cancelled", "risk")
