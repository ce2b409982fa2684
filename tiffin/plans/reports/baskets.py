"""Market basket analysis of products ordered together at each restaurant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join
from tiffin.plans.model.jobs import PRODUCTS, RESTAURANTS, SALES_FACTS
from tiffin.plans.model.views import Model
from tiffin.storage.scratch import checkpoint


def find_frequent_product_pairs(model: Model, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` of a restaurant's orders.

    ``lift`` is the ratio of observed co-occurrence to that expected under independence. Infrequent
    products are pruned and identical baskets are merged before pairs are generated. Pair counts
    are aggregated map-side, so only partial totals are shuffled.
    """
    sales = model.attach(model.rows(SALES_FACTS), PRODUCTS, "product_key")
    items = checkpoint(
        sales.select("restaurant_id", "order_id", "product_key").distinct()
    )
    order_counts = items.groupBy("restaurant_id").agg(
        F.count_distinct("order_id").alias("orders")
    )
    product_counts = items.groupBy("restaurant_id", "product_key").count()
    frequent_products = product_counts.filter(F.col("count") >= min_orders)
    products = F.sort_array(F.collect_list(F.struct("product_key", "count"))).alias(
        "products"
    )
    baskets = (
        lookup_join(items, frequent_products, ["restaurant_id", "product_key"], "inner")
        .groupBy("restaurant_id", "order_id")
        .agg(products)
        .groupBy("restaurant_id", "products")
        .agg(F.count("*").alias("copies"))
    )
    pairs = (
        baskets.selectExpr("*", "posexplode(products) AS (before, b)")
        .selectExpr(
            "restaurant_id", "copies", "b", "explode(slice(products, 1, before)) AS a"
        )
        .selectExpr(
            "restaurant_id",
            "copies",
            *(f"{side}.product_key AS product_{side}" for side in "ab"),
            *(f"{side}.count AS orders_{side}" for side in "ab"),
        )
        .groupBy("restaurant_id", "product_a", "product_b", "orders_a", "orders_b")
        .agg(F.sum("copies").alias("orders_both"))
        .filter(F.col("orders_both") >= min_orders)
    )
    pairs_with_totals = lookup_join(pairs, order_counts, ["restaurant_id"], "inner")
    return model.attach(pairs_with_totals, RESTAURANTS, "restaurant_key").selectExpr(
        "restaurant_key AS restaurant_id",
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        "orders AS restaurant_orders",
        "double(orders_both) * orders / (double(orders_a) * orders_b) AS lift",
    )
