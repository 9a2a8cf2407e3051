"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit: two identical baskets of 40 items would produce 2^40 itemsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillstream.operators.frames import union_by_name
from tillstream.operators.skew import salted_join
from tillstream.session import materialise, materialise_with_count

ITEMS_PER_BLOCK = 32


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return ``(items, baskets)`` for each sorted itemset found in at least ``min_baskets`` ``(basket, items)`` rows.

    Only frequent itemsets are extended, one item at a time. A basket's items must be distinct.
    """
    if min_baskets < 2:
        raise ValueError("a frequent set needs at least two baskets")
    occurrences = baskets.selectExpr(
        "basket",
        "size(items) AS size",
        "slice(items, 1, 0) AS prefix",
        "explode(items) AS item",
    )
    levels = []
    for _ in range(1, max_size):
        occurrences, row_count = materialise_with_count(_with_items(occurrences))
        levels.append(_filter_frequent(occurrences, min_baskets))
        occurrences = _generate_candidates(
            materialise(
                salted_join(occurrences, levels[-1], "items", "inner", row_count)
            )
        )
    return union_by_name(
        [*levels, _filter_frequent(_with_items(occurrences), min_baskets)]
    ).select("items", "baskets")


def _with_items(occurrences: DataFrame) -> DataFrame:
    return occurrences.withColumn("items", array_append("prefix", col("item")))


def _filter_frequent(occurrences: DataFrame, min_baskets: int) -> DataFrame:
    largest_basket = F.max(struct("size", "basket"))["basket"]
    support_counts = occurrences.groupBy("items").agg(
        count("*").alias("baskets"), largest_basket.alias("largest")
    )
    return support_counts.where(col("baskets") >= min_baskets)


def _generate_candidates(frequent: DataFrame) -> DataFrame:
    """Join a basket's frequent itemsets that differ only in their last item, as in Apriori.

    A frequent extension occurs in at least two baskets, so the largest basket containing an itemset need
    not generate candidates; it is only checked against those from the other baskets. This avoids a
    self-join on a single huge order. Other large baskets are joined in blocks, spread over many tasks.
    """
    num_blocks = ceil(col("size") / ITEMS_PER_BLOCK)
    suffixes = frequent.selectExpr("basket", "size", "prefix", "item AS added")
    hashed_suffixes = suffixes.withColumn("block", pmod(xxhash64("added"), num_blocks))
    replicated = frequent.where("basket != largest").withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    candidates = (
        replicated.drop("size")
        .join(hashed_suffixes, ["basket", "prefix", "block"])
        .where("added > item")
    )
    largest_basket_candidates = candidates.selectExpr(
        "largest AS basket", "prefix", "items", "added"
    ).distinct()
    largest_basket_matches = largest_basket_candidates.join(
        suffixes, ["basket", "prefix", "added"]
    )
    return union_by_name([candidates, largest_basket_matches]).selectExpr(
        "basket", "size", "items AS prefix", "added AS item"
    )
