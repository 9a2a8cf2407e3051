"""Tests for Order MinHash against a reference that re-sorts all k-mers for each permutation."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    generate_cjk_text,
    generate_numbered_words,
    generate_prose,
)
from tests.payloads import create_df
from tillstream.llm.order_minhash import (
    CHARACTER,
    to_hex,
    fingerprint,
    estimate_similarity,
)


def reference_sketch(text, k, tuple_size, num_permutations):
    """For each permutation, yield the hashes of the lowest-ranked occurrence-numbered k-mers in text order."""
    spaced_text = "".join(
        f" {char} " if 0x4E00 <= ord(char) <= 0x9FFF else char for char in text or ""
    )
    words = brute_force.split_words(spaced_text)
    occurrences = Counter()
    kmers = []
    for position in range(max(1, len(words) - k + 1)):
        kmer_hash = 42
        for word in words[position : position + k]:
            kmer_hash = xxhash.xxh64_intdigest(word.encode(), kmer_hash)
        kmer_hash = kmer_hash >> 32 << 32
        kmers.append(
            (
                xxhash.xxh64_intdigest(
                    (kmer_hash + occurrences[kmer_hash]).to_bytes(8, "little"), 42
                )
                >> 32,
                position,
            )
        )
        occurrences[kmer_hash] += 1
    for permutation in range(num_permutations):
        ranked = sorted(
            kmers,
            key=lambda kmer: (
                (kmer[0] + 2**31 - permutation * 2**32 // num_permutations) % 2**32,
                kmer[1],
            ),
        )
        yield [
            value
            for value, _ in sorted(
                (ranked[:tuple_size] * tuple_size)[:tuple_size],
                key=lambda kmer: kmer[1],
            )
        ]


def compute_similarities(spark, text, other_texts, **options):
    left, right = (
        fingerprint(col(name), tuples=256, **options) for name in ("text", "other")
    )
    pairs_df = create_df(
        spark,
        [(text, other_text) for other_text in other_texts],
        "text STRING, other STRING",
    )
    return [
        row[0]
        for row in pairs_df.select(
            estimate_similarity(left, right, options.get("tuple_size", 2))
        ).collect()
    ]


@pytest.mark.parametrize(("k", "size"), [(2, 2), (1, 3)])
def test_fingerprints_match_brute_force_on_edge_cases(spark, k, size):
    texts = [text for _, text in EDGE_CASE_DOCUMENTS] + ["a " * 5000, "a b a b a c"]
    rows = [(text, list(reference_sketch(text, k, size, 8))) for text in texts]
    columns = fingerprint(col("text"), k, size, 8), transform(
        "tuples", lambda hashes: F.hash(hashes)
    )
    comparison_df = create_df(
        spark, rows, "text STRING, tuples ARRAY<ARRAY<BIGINT>>"
    ).select(*columns)
    assert all(actual == expected for actual, expected in comparison_df.collect())


def test_similarity_decreases_with_more_edits(spark):
    words = generate_prose(1, 1000).split()
    edited = [
        " ".join(
            word if index % interval else "new" for index, word in enumerate(words)
        )
        for interval in (50, 10, 4)
    ]
    similarities = compute_similarities(
        spark,
        generate_prose(1, 1000),
        [generate_prose(1, 1000), *edited, generate_prose(2, 1000)],
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[-1] < 0.1


def test_order_and_repetition_affect_similarity_of_equal_word_sets(spark):
    text = generate_numbered_words(0, 2000)
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 2000))
    reversed_text = " ".join(reversed(text.split()))
    similarities = compute_similarities(
        spark, text, [shuffled_text, reversed_text, f"{text} {text}"], k=1, tuple_size=3
    )
    assert similarities == pytest.approx([(1 / 6) ** (1 / 3), 0, 0.5], abs=0.1)


def test_supports_character_level_kmers(spark):
    text = generate_prose(1).replace(" ", "")
    assert (
        0.9
        < compute_similarities(
            spark, text, [text[:300] + "?" + text[300:]], k=5, symbol=CHARACTER
        )[0]
        < 1
    )


def test_cjk_text_stays_similar_after_small_edit(spark):
    text = generate_cjk_text(1, 2000)
    edited_score, unrelated_score = compute_similarities(
        spark, text, [text[:1000] + text[1001:], generate_cjk_text(2, 2000)]
    )
    assert edited_score > 0.95 and unrelated_score < 0.2


def test_handles_edge_cases_and_empty_input_without_python_udf_or_shuffle(
    spark, odd, empty, tmp_path, capsys
):
    odd.write.parquet(f"{tmp_path}/odd")
    fingerprinted_df = spark.read.parquet(f"{tmp_path}/odd").withColumn(
        "fingerprint", to_hex(fingerprint(col("text")))
    )
    fingerprinted_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    fingerprints = dict(
        fingerprinted_df.select("text", "fingerprint").distinct().collect()
    )
    assert all(re.fullmatch("[0-9a-f]{512}", value) for value in fingerprints.values())
    assert fingerprints[None] == fingerprints[""] != fingerprints["One"]
    assert empty.select(fingerprint(col("text"))).collect() == []
