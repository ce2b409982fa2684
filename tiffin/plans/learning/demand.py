"""Forecast each restaurant's daily orders.

A single restaurant's series is too noisy to estimate trend or weekly seasonality, so both are
fitted at platform level. The forecast is then allocated top-down by each restaurant's recent share.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.storage.scratch import checkpoint

# Half-life of the exponential decay applied to historical observations.
HALF_LIFE_DAYS = 56
# Minimum lookback for a restaurant's share, so that a first order is not mistaken for high demand.
MIN_SHARE_DAYS = 28


def forecast(orders: DataFrame, start: date, horizon: int = 14) -> DataFrame:
    """Return ``forecast_orders`` for ``horizon`` days from ``start``, trained on earlier days.

    ``actual_orders`` is included for comparison on the dates that ``orders`` covers.
    """
    day_offset = F.datediff(F.to_date("order_ts"), F.lit(start)).alias("day")
    daily = checkpoint(
        orders.groupBy("restaurant_key", day_offset)
        .count()
        .filter(F.col("day") < horizon)
    )
    history = daily.filter("day < 0")
    # Safe to collect: one row per calendar day, regardless of order volume.
    daily_totals = dict(history.groupBy("day").sum("count").collect())
    past_days = np.arange(min(daily_totals, default=-1), 0)
    platform_orders = np.array(
        [daily_totals.get(day, 0) for day in past_days], dtype=float
    )
    weights = 0.5 ** (-past_days / HALF_LIFE_DAYS)
    platform_forecast = forecast_platform_orders(
        past_days, platform_orders, weights, horizon
    )
    weighted_totals = np.cumsum((weights * platform_orders)[::-1])

    weight = F.pow(0.5, -F.col("day") / HALF_LIFE_DAYS)
    lookback_days = F.least(
        F.greatest(-F.min("day"), F.lit(MIN_SHARE_DAYS)), F.lit(len(past_days))
    )
    share = F.sum(weight * F.col("count")) / F.element_at(
        F.lit(weighted_totals), lookback_days
    )
    shares = history.groupBy("restaurant_key").agg(share.alias("share"))
    forecasts = shares.select(
        "*", F.posexplode(F.lit(platform_forecast)).alias("day", "platform_orders")
    )
    return forecasts.join(
        daily.filter("day >= 0"), ["restaurant_key", "day"], "left"
    ).select(
        "restaurant_key",
        F.date_add(F.lit(start), F.col("day")).alias("forecast_date"),
        F.coalesce("count", F.lit(0)).alias("actual_orders"),
        F.round(F.col("share") * F.col("platform_orders"), 6).alias("forecast_orders"),
    )


def forecast_platform_orders(
    past_days: np.ndarray, orders: np.ndarray, weights: np.ndarray, horizon: int
) -> np.ndarray:
    """Forecast orders for days 0, 1, ... as a linear trend times a day-of-week factor.

    Each component is shrunk according to its signal-to-noise ratio, so a short history gives a flat
    forecast, with trend and seasonality emerging as data accumulates.
    """
    weekday = past_days % 7
    level = np.average(orders, weights=weights)
    weekday_weights = np.bincount(weekday, weights, 7)

    def weekday_means(values: np.ndarray) -> np.ndarray:
        return np.bincount(weekday, weights * values, 7) / np.where(
            weekday_weights > 0, weekday_weights, 1
        )

    # Centre within each weekday so that seasonality cannot bias the slope.
    centred_days = past_days - weekday_means(past_days)[weekday]
    centred_orders = orders - weekday_means(orders)[weekday]
    day_sum_squares = weights @ centred_days**2
    slope = (
        weights @ (centred_days * centred_orders) / day_sum_squares
        if day_sum_squares
        else 0.0
    )
    # Seven means and a slope use eight degrees of freedom; a finite variance needs two more.
    residual_dof = max(len(past_days) - 10, 0)
    rss = weights @ (centred_orders - slope * centred_days) ** 2

    def shrinkage_factor(signal: float) -> float:
        scaled_signal = signal * residual_dof
        return scaled_signal / (scaled_signal + rss) if scaled_signal else 0.0

    slope *= shrinkage_factor(slope**2 * day_sum_squares)

    def predict_trend(day: np.ndarray) -> np.ndarray:
        return (level + slope * (day - np.average(past_days, weights=weights))).clip(0)

    observed = weekday_means(orders)
    expected = weekday_means(predict_trend(past_days))
    weekday_effects = np.divide(
        observed - expected, expected, out=np.zeros(7), where=expected > 0
    )
    seasonality = 1 + weekday_effects * shrinkage_factor(
        weekday_weights @ (observed - expected) ** 2 / 6
    )
    future_days = np.arange(horizon)
    return predict_trend(future_days) * seasonality[future_days % 7]
