"""Next-product recommendations for each visitor."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from tillstream.curated.events import EVENT_ORDER, filter_by_kind
from tillstream.functions.times import timestamp_literal
from tillstream.operators.frames import union_by_name
from tillstream.operators.ranking import with_global_row_number, top_n_per_key
from tillstream.operators.sequences import with_next_row
from tillstream.operators.skew import salted_join
from tillstream.session import materialise, materialise_with_count

# Pseudo-count added to each product's transition total, so that a single transition carries little weight.
_SHRINKAGE = 5

_RANKS_PER_BLOCK = 10_000


def recommend(events: DataFrame, cutoff: datetime, count: int = 10) -> DataFrame:
    """Return each user's top ``count`` products among those only other users viewed or added before ``cutoff``.

    A product's score is its popularity share plus the highest one-step transition probability from any product
    the user has seen. Rare transitions are not pruned. For a user who has seen ``n`` products, the top
    ``n + count`` of the popularity ranking and of each seen product's neighbour ranking give the exact result.
    """
    product_events = filter_by_kind(
        events, "view", "cart", having=("user_id", "product_id")
    ).where(col("event_time") < timestamp_literal(cutoff))
    interactions, row_count = materialise_with_count(
        product_events.select("user_id", "product_id", *EVENT_ORDER)
    )
    seen_products = materialise(interactions.select("user_id", "product_id").distinct())
    shares = seen_products.groupBy("product_id").agg(
        (F.count("*") / max(seen_products.count(), 1)).alias("share")
    )
    popularity = with_global_row_number(shares, [desc("share"), "product_id"])

    user_limits = seen_products.groupBy("user_id").agg(
        (F.count("*") + count).alias("needed")
    )
    popular_candidates = salted_join(
        _explode_ranks(user_limits, col("needed")),
        popularity,
        "place",
        "inner",
        row_count * (count + 1),
    )
    transitions = _transition_probabilities(interactions, row_count).join(
        popularity.selectExpr("product_id AS target", "share"), "target"
    )
    candidates = [
        popular_candidates.selectExpr("user_id", "product_id", "share AS score"),
        _top_neighbour_products(
            salted_join(seen_products, user_limits, "user_id", "inner", row_count),
            transitions,
            row_count,
        ),
        seen_products.withColumn("is_own", lit(True)),
    ]
    scored = (
        union_by_name(candidates)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("is_own").alias("is_own"))
        .where(isnull("is_own"))
    )
    return top_n_per_key(
        scored, ["user_id"], [desc("score"), "product_id"], count
    ).select("user_id", "rank", "product_id", "score")


def _top_neighbour_products(
    seen_products: DataFrame, transitions: DataFrame, row_count: int
) -> DataFrame:
    """Return the top ``needed`` neighbours of each product a user has seen, by joining on product and rank."""
    rank_window = Window.partitionBy("product_id").orderBy(desc("score"), "target")
    scored = transitions.selectExpr("product_id", "target", "chance + share AS score")
    ranked = materialise(
        scored.withColumn("place", row_number().over(rank_window).cast("bigint"))
    )
    max_ranks = ranked.groupBy("product_id").agg(F.max("place").alias("length"))
    user_ranks = _explode_ranks(
        salted_join(seen_products, max_ranks, "product_id", "inner", row_count),
        least("needed", "length"),
    )
    join_key = struct("product_id", "place").alias("slot")
    return salted_join(
        user_ranks.select("user_id", join_key),
        ranked.select(join_key, "target", "score"),
        "slot",
    ).selectExpr("user_id", "target AS product_id", "score")


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each row into ranks 1 to ``max_rank``, in blocks to avoid one huge array for a crawler."""
    blocks = df.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_BLOCK)))
    )
    ranks = sequence("first", least(col("first") + _RANKS_PER_BLOCK - 1, max_rank))
    return blocks.withColumn("place", explode(ranks))


def _transition_probabilities(interactions: DataFrame, row_count: int) -> DataFrame:
    """Estimate the probability that ``target`` directly precedes or follows ``product_id``, from adjacent events."""
    transitions = with_next_row(
        interactions, ["user_id"], EVENT_ORDER, ["product_id"]
    ).where("product_id != next.product_id")
    bidirectional = transitions.selectExpr(
        "stack(2, product_id, next.product_id, next.product_id, product_id) AS (product_id, target)"
    )
    counts = bidirectional.groupBy("product_id", "target").count()
    totals = counts.groupBy("product_id").agg(F.sum("count").alias("total"))
    probability = (col("count") / (col("total") + _SHRINKAGE)).alias("chance")
    return salted_join(counts, totals, "product_id", "inner", 2 * row_count).select(
        "product_id", "target", probability
    )
