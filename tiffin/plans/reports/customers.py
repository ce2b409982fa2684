"""Customer reports: cohort retention and household grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.times import month_start
from tiffin.operators.components import connected_components
from tiffin.operators.joins import lookup_join
from tiffin.plans.records.orders import CLOSED
from tiffin.storage.scratch import checkpoint


def retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention from closed orders, with cohorts based on first order month.

    Both windows run over monthly aggregates, not orders, so very active users do not cause skew.
    """
    active_months = (
        orders.filter(F.col("order_status") == CLOSED)
        .groupBy("user_key", month_start("order_ts").alias("month"))
        .count()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_key")))
    )
    months_since = F.expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    cohorts = active_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(F.count("*").alias("active_users"), F.sum("count").alias("orders"))
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", F.col("active_users") / cohort_size)


def find_households(deliveries: DataFrame) -> DataFrame:
    """Group users into households using connected components over shared delivery addresses.

    Each user at an address gets an edge to one representative user, which yields the same
    components as linking all pairs.
    """
    address = F.expr("nullif(lower(trim(address)), '')").alias("address")
    user_addresses = checkpoint(deliveries.select("user_key", address).distinct())
    shared_addresses = (
        user_addresses.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.min("user_key").alias("first_user"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges = lookup_join(user_addresses, shared_addresses, ["address"], "inner").select(
        "user_key", "first_user"
    )
    members = checkpoint(
        connected_components(edges).withColumnRenamed("node", "user_key")
    )
    households = members.groupBy("component").agg(
        F.min("user_key").alias("group_key"), F.count("*").alias("group_size")
    )
    user_households = lookup_join(members, households, ["component"], "inner")
    all_users = (
        user_addresses.select("user_key")
        .distinct()
        .join(user_households, "user_key", "left")
    )
    return all_users.selectExpr(
        "user_key",
        "coalesce(group_key, user_key) AS group_key",
        "coalesce(group_size, 1) AS group_size",
    )
