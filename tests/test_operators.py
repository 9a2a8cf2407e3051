"""Test the skew-resistant operators against brute-force references, on inputs with hot keys, long chains and ties."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import desc, greatest, least

from tests.brute_force import reports
from tests.compare import assert_rows_equal
from tests.payloads import START_TIME, create_df
from tillstream.operators import (
    graph,
    itemsets,
    quantiles,
    ranking,
    sequences,
    similarity,
    skew,
)


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.mark.usefixtures("eager_salting")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_for_salted_and_unsalted_keys(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", 2)
    keys = ["hot"] * 40 + [None] * 20 + ["warm"] * 10 + ["cold", "unknown"]
    facts_df = create_df(spark, list(enumerate(keys)), "id BIGINT, key STRING")
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("warm", 3), ("cold", 4), (None, 5)],
        "key STRING, found BIGINT",
    )
    assert_rows_equal(
        skew.salted_join(facts_df, lookup_df, "key", how),
        facts_df.join(lookup_df, "key", how).select("id", "key", "found").collect(),
    )


def test_connected_components_with_long_chain_and_hub(spark, chance):
    chain = chance.sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = [
        (node, min(nodes))
        for node, nodes in reports.connected_components(edges).items()
        if node != min(nodes)
    ]
    assert_rows_equal(
        graph.connected_components(
            create_df(spark, edges, "source BIGINT, target BIGINT")
        ),
        expected,
    )


@pytest.mark.usefixtures("eager_salting")
def test_page_rank_with_hub_dangling_and_isolated_nodes(spark):
    weights = {(0, leaf): leaf for leaf in range(1, 9)} | {
        (1, 0): 1,
        (2, 3): 2,
        (3, 2): 1,
    }
    edges_df = create_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "source BIGINT, target BIGINT, weight BIGINT",
    )
    scores_df = graph.page_rank(spark.range(10).toDF("node"), edges_df, iterations=6)
    assert_rows_equal(
        scores_df, reports.page_rank(range(10), weights, iterations=6).items()
    )


def test_frequent_itemsets_avoid_pair_explosion_on_one_huge_basket(spark, chance):
    small_baskets = [sorted(chance.sample(range(12), 4)) for _ in range(15)]
    support = Counter(
        items
        for basket in small_baskets
        for size in (1, 2, 3)
        for items in combinations(basket, size)
    )
    baskets_df = create_df(
        spark,
        list(enumerate([*small_baskets, list(range(50_000))])),
        "basket BIGINT, items ARRAY<BIGINT>",
    )
    expected = [(list(items), count + 1) for items, count in support.items()]
    assert_rows_equal(
        itemsets.find_frequent_itemsets(baskets_df, min_baskets=2, max_size=3), expected
    )


def test_frequent_itemsets_span_blocks_of_large_baskets(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "ITEMS_PER_BLOCK", 4)
    baskets_df = create_df(
        spark,
        [(1, list(range(20))), (2, list(range(2, 25)))],
        "basket BIGINT, items ARRAY<BIGINT>",
    )
    expected = [
        (list(items), 2)
        for size in (1, 2, 3)
        for items in combinations(range(2, 20), size)
    ]
    assert_rows_equal(
        itemsets.find_frequent_itemsets(baskets_df, min_baskets=2, max_size=3), expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_similar_sets_match_brute_force_jaccard(spark, chance, threshold):
    sets = [
        {
            0,
            *chance.choices(
                range(30), [1 / n for n in range(1, 31)], k=chance.randrange(25)
            ),
        }
        for _ in range(80)
    ]
    members_df = create_df(
        spark,
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
        "set BIGINT, element BIGINT",
    )
    pairs = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 3
    ]
    actual_df = similarity.find_similar_sets(members_df, threshold, min_size=3)
    actual_df = actual_df.select(
        least("set_a", "set_b"), greatest("set_a", "set_b"), "similarity"
    )
    assert_rows_equal(actual_df, [pair for pair in pairs if pair[2] >= threshold])


def test_texts_share_edit_key_iff_edit_distance_is_one(spark):
    texts = [
        "".join(letters)
        for size in range(5)
        for letters in product("a😀\n", repeat=size)
    ]
    texts += ["ab" * 3000, "ab" * 1500 + "b" + "ab" * 1500, "ba" * 3000]
    keys_df = similarity.explode_edit_keys(
        create_df(spark, list(enumerate(texts)), "id BIGINT, text STRING"), "id", "text"
    )
    pairs_df = (
        keys_df.join(keys_df.withColumnRenamed("id", "other"), "edit_key")
        .where("id < other")
        .select("id", "other")
        .distinct()
    )
    assert_rows_equal(
        pairs_df,
        [
            (i, j)
            for (i, a), (j, b) in combinations(enumerate(texts), 2)
            if reports.is_one_edit_apart(a, b)
        ],
    )


def test_exact_percentiles(spark, chance):
    groups = {
        size: sorted(
            chance.choice([0.0, 5.0001, chance.uniform(-9, 9)]) for _ in range(size)
        )
        for size in (1, 2, 10, 301)
    }
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in [*values, None]],
        "key BIGINT, x DOUBLE",
    )
    expected = [
        (size, *(values[math.ceil(size * p / 100) - 1] for p in (10, 50, 90)))
        for size, values in groups.items()
    ]
    assert_rows_equal(
        quantiles.exact_percentiles(
            df, ["key"], "x", {"low": 10, "middle": 50, "high": 90}
        ),
        expected,
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_rows_equal(
        ranking.with_global_row_number(session.range(100), [desc("id")]),
        [(100 - rank, rank) for rank in range(1, 101)],
    )


@pytest.fixture
def timed_rows(chance):
    offsets = [
        chance.choice([590, 1200, 9000]) + 10 * chance.randrange(-8, 8)
        for _ in range(150)
    ]
    return sorted(
        (chance.choice("ab"), START_TIME + timedelta(seconds=offset), row_id)
        for row_id, offset in enumerate(offsets)
    )


def test_next_row_is_found_across_time_buckets(spark, timed_rows):
    actual_df = sequences.with_next_row(
        create_df(spark, timed_rows, "key STRING, time TIMESTAMP, id BIGINT"),
        ["key"],
        ["time", "id"],
        ["id"],
    )
    expected = [
        (row[2], next_row[2] if next_row[0] == row[0] else None)
        for row, next_row in pairwise([*timed_rows, "end"])
    ]
    assert_rows_equal(actual_df.select("id", "next.id"), expected)


def test_peak_window_spans_time_buckets_and_is_start_exclusive(spark, timed_rows):
    window_size, expected = timedelta(minutes=1), []
    for key in "ab":
        times = [time for row_key, time, _ in timed_rows if row_key == key]
        window_counts = [
            sum(time - window_size < other <= time for other in times) for time in times
        ]
        expected.append(
            (
                key,
                max(window_counts),
                times[window_counts.index(max(window_counts))],
                len(times),
            )
        )
    df = create_df(spark, timed_rows, "key STRING, time TIMESTAMP, id BIGINT")
    assert_rows_equal(
        sequences.find_peak_window(df, ["key"], "time", window_size), expected
    )
