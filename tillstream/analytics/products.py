"""Reports on products and categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    sequence,
    struct,
    try_divide,
    when,
)

from tillstream.curated import orders, sessions
from tillstream.curated.events import EVENT_ORDER, filter_by_kind
from tillstream.functions.text import split_pipe_list, null_to_empty
from tillstream.functions.times import utc_day
from tillstream.operators.graph import connected_components, page_rank
from tillstream.operators.sequences import with_next_row
from tillstream.operators.similarity import find_similar_sets
from tillstream.operators.skew import salted_join
from tillstream.session import materialise, materialise_with_count


def compute_conversion(events: DataFrame) -> DataFrame:
    """Return views, distinct viewers, cart additions, orders, units sold and add-to-cart rate per product."""
    kind, views = col("kind"), col("views")
    funnel_df = filter_by_kind(events, "view", "cart", "checkout")
    funnel_df = materialise(
        funnel_df.select(
            *EVENT_ORDER, kind, "user_id", "product_id", "order_id", "product_ids"
        )
    )
    order_items_df = orders.get_first_confirmations(funnel_df).select(
        "order_id", explode(split_pipe_list(col("product_ids"))).alias("product_id")
    )
    sales_df = order_items_df.groupBy("product_id").agg(
        count_distinct("order_id").alias("orders"), count("*").alias("units")
    )
    engagement_df = (
        filter_by_kind(funnel_df, "view", "cart", having=("product_id",))
        .groupBy("product_id")
        .agg(
            count_if(kind == "view").alias("views"),
            count_distinct(when(kind == "view", col("user_id"))).alias("viewers"),
            count_if(kind == "cart").alias("carts"),
        )
    )
    return (
        engagement_df.join(sales_df, "product_id", "full")
        .fillna(0)
        .withColumn("cart_rate", try_divide("carts", views))
    )


def roll_up_listing_views(events: DataFrame) -> DataFrame:
    """Roll up listing views and distinct visitors to every node of the category tree."""
    path_depth = array_size("categories")
    return (
        filter_by_kind(events, "list")
        .withColumn("depth", explode(sequence(lit(1), path_depth)))
        .groupBy(
            array_join(F.slice("categories", 1, col("depth")), "|").alias("path"),
            "depth",
        )
        .agg(
            count("*").alias("views"),
            count_if(col("depth") == path_depth).alias("direct_views"),
            count_distinct("user_id").alias("visitors"),
        )
    )


def compute_category_demand(
    events: DataFrame, category_history: DataFrame
) -> DataFrame:
    """Count daily views and cart additions by the product's category as of event time, or ``''`` if it had none."""
    event_time = col("event_time")
    kind = col("kind")
    interactions_df = filter_by_kind(events, "view", "cart", having=("product_id",))
    interactions_df = interactions_df.select(
        *EVENT_ORDER, kind, lower("product_id").alias("product_id")
    )
    valid_at_event_time = (col("valid_from") <= event_time) & (
        isnull("valid_to") | (event_time < col("valid_to"))
    )
    return (
        salted_join(
            interactions_df,
            category_history,
            "product_id",
            "left",
            condition=valid_at_event_time,
        )
        .groupBy(
            utc_day(event_time).alias("day"),
            null_to_empty(col("category_id")).alias("category_id"),
        )
        .agg(
            count_if(kind == "view").alias("views"),
            count_if(kind == "cart").alias("carts"),
            count_distinct("product_id").alias("products"),
        )
    )


def find_uncatalogued(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find products that were viewed or added to a cart but are missing from the catalog."""
    kind = col("kind")
    return (
        filter_by_kind(events, "view", "cart", having=("product_id",))
        .groupBy(lower("product_id").alias("product_id"))
        .agg(
            count_if(kind == "view").alias("views"),
            count_if(kind == "cart").alias("carts"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .join(catalog.select("product_id"), "product_id", "left_anti")
    )


def find_families(product_details: DataFrame) -> DataFrame:
    """Assign each product to a family: its connected component in the variant graph, labelled by the minimum ID."""
    variant_ids = array_append(
        split_pipe_list(null_to_empty(col("MULTI_PRODUCT_IDS"))), col("PRODUCT_ID")
    )
    edges_df = product_details.where(col("PRODUCT_ID") != "").select(
        col("PRODUCT_ID").alias("source"), explode(variant_ids).alias("target")
    )
    edges_df, edge_count = materialise_with_count(edges_df.distinct())
    nodes_df = edges_df.select(
        col("target").alias("node"), col("target").alias("component")
    )
    members = nodes_df.unionByName(connected_components(edges_df)).groupBy(
        col("node").alias("product_id")
    )
    members = members.agg(F.min("component").alias("family"))
    family_sizes_df = members.groupBy("family").agg(count("*").alias("family_size"))
    return salted_join(members, family_sizes_df, "family", "inner", edge_count).select(
        "product_id", "family", "family_size"
    )


def rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute weighted PageRank over the transitions between consecutive product views within a session."""
    viewed_product = when(col("kind") == "view", col("product_id")).alias("source")
    views_df = sessions.sessionize_events(events, viewed_product).where(
        isnotnull("source")
    )
    transitions_df = with_next_row(
        views_df, sessions.SESSION_KEY, EVENT_ORDER, ["source"]
    )
    transitions_df = materialise(
        transitions_df.groupBy("source", col("next.source").alias("target")).agg(
            count("*").alias("weight")
        )
    )
    edges_df = transitions_df.where(col("source") != col("target"))
    scores_df = page_rank(
        transitions_df.select(col("source").alias("node")).distinct(),
        edges_df,
        iterations,
    )
    inbound_df = edges_df.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("inbound")
    )
    return (
        scores_df.join(inbound_df, "node", "left")
        .fillna({"inbound": 0})
        .withColumnRenamed("node", "product_id")
    )


def find_similar_pairs(
    events: DataFrame, min_viewers: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Find all product pairs whose viewer sets have a Jaccard similarity of at least ``threshold``."""
    views_df = filter_by_kind(events, "view", having=("user_id", "product_id"))
    pairs_df = find_similar_sets(
        views_df.selectExpr("product_id AS set", "user_id AS element").distinct(),
        threshold,
        min_viewers,
    )
    sides = [
        struct(
            col(f"set_{side}").alias("product"), col(f"size_{side}").alias("viewers")
        )
        for side in "ab"
    ]
    first = least(*sides)
    second = greatest(*sides)
    return pairs_df.select(
        first["product"].alias("product_a"),
        second["product"].alias("product_b"),
        "similarity",
        first["viewers"].alias("viewers_a"),
        second["viewers"].alias("viewers_b"),
    )
