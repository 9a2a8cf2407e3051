"""Reports on web orders."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_size,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    when,
)

from tillstream.functions.text import split_pipe_list, null_to_empty
from tillstream.functions.times import utc_day
from tillstream.operators.itemsets import find_frequent_itemsets
from tillstream.operators.skew import salted_join
from tillstream.session import materialise, materialise_with_count

_CHECKOUT_DIMENSIONS = ("shipping_method", "payment_method", "promo_code")


def build_revenue_cube(orders: DataFrame) -> DataFrame:
    """Build a per-site cube of orders and revenue over day, shipping method, payment method and promo code.

    A null dimension means all values. Sites are never rolled up, as their currencies may differ. Orders are
    pre-aggregated at the finest grain, so only the aggregated rows are replicated for the sixteen grouping sets.
    """
    dimensions = ("day", *_CHECKOUT_DIMENSIONS)
    pre_aggregated_df = orders.groupBy(
        "site",
        utc_day(col("order_time")).alias("day"),
        *(null_to_empty(col(name)).alias(name) for name in _CHECKOUT_DIMENSIONS),
    ).agg(
        count("*").alias("orders"),
        F.sum("product_number").alias("units"),
        F.sum("price").alias("revenue"),
    )
    grouping_sets = [
        ("site", *subset)
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return (
        pre_aggregated_df.groupingSets(grouping_sets, "site", *dimensions)
        .agg(*(F.sum(name).alias(name) for name in ("orders", "units", "revenue")))
        .withColumn("mean_order", col("revenue") / col("orders"))
    )


def mine_association_rules(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Mine association rules with one or two antecedent products and one consequent, with confidence and lift."""
    products = array_distinct(split_pipe_list(col("product_ids")))
    baskets_df = materialise(
        orders.select(col("order_id").alias("basket"), products.alias("items")).where(
            array_size("items") > 0
        )
    )
    itemsets_df, itemset_count = materialise_with_count(
        find_frequent_itemsets(baskets_df, min_orders, max_size=3)
    )
    rules_df = itemsets_df.where(array_size("items") > 1).withColumn(
        "consequent", explode("items")
    )
    antecedent = array_join(array_remove("items", col("consequent")), "|")
    rules_df = rules_df.select(
        antecedent.alias("antecedent"), "consequent", col("baskets").alias("orders")
    )
    for side in ("antecedent", "consequent"):
        support_df = itemsets_df.select(
            array_join("items", "|").alias(side), col("baskets").alias(f"{side}_orders")
        )
        rules_df = salted_join(rules_df, support_df, side, "inner", 3 * itemset_count)
    confidence = col("orders") / col("antecedent_orders")
    lift = confidence * baskets_df.count() / col("consequent_orders")
    return rules_df.select(
        "antecedent",
        "consequent",
        "orders",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def reconcile_transactions(
    orders: DataFrame, navigation_events: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Reconcile pixel orders with navigation tracker transactions by order ID."""
    pixel_amount = col("pixel_amount")
    navigation_amount = col("navigation_amount")
    transactions_df = (
        navigation_events.where(isnotnull("transaction_id"))
        .groupBy(col("transaction_id").alias("order_id"))
        .agg(
            F.max("amount").alias("navigation_amount"),
            count("*").alias("navigation_count"),
        )
    )
    status = (
        when(isnull("navigation_count"), "pixel_only")
        .when(pixel_amount.isNull(), "navigation_only")
        .when(navigation_amount.isNull(), "no_amount")
        .when(F.abs(pixel_amount - navigation_amount) < tolerance, "match")
        .otherwise("amount_differs")
    )
    joined_df = orders.select("order_id", col("price").alias("pixel_amount")).join(
        transactions_df, "order_id", "full"
    )
    return joined_df.withColumn("status", status).fillna({"navigation_count": 0})
