"""Prediction queries over a folder of raw feeds.

Models are trained on orders placed before ``cutoff`` and applied to the holdout period that follows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.times import literal
from tiffin.plans.learning import anomalies, demand, outcomes, recommendations
from tiffin.plans.model.jobs import ORDERS
from tiffin.plans.model.views import DerivedModel
from tiffin.plans.records.deliveries import delivered_orders
from tiffin.plans.records.queries import final_orders
from tiffin.sources.feeds import Feeds

CUTOFF = datetime(2024, 4, 1)


def delivery_time_model(
    spark: SparkSession, source: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return actual and predicted minutes for each holdout delivery."""
    return outcomes.predict_delivery_times(
        delivered_orders(Feeds.from_folder(spark, source)), cutoff
    )


def low_rating_model(
    spark: SparkSession, source: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the low-rating label and predicted probability for each rated holdout delivery."""
    return outcomes.predict_low_rating_risk(
        delivered_orders(Feeds.from_folder(spark, source)), cutoff
    )


def cancellation_model(
    spark: SparkSession, source: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the cancellation label and predicted probability for each holdout order."""
    return outcomes.predict_cancellation_risk(final_orders(spark, source), cutoff)


def demand_forecast(
    spark: SparkSession, source: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return actual and forecast daily orders per restaurant for the two weeks from ``cutoff``."""
    return demand.forecast(final_orders(spark, source), cutoff.date())


def restaurant_recommendations(
    spark: SparkSession, source: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend three restaurants per user that they had not ordered from before ``cutoff``."""
    training_orders = final_orders(spark, source).filter(
        F.col("order_ts") < literal(cutoff)
    )
    return recommendations.recommend_restaurants(training_orders)
