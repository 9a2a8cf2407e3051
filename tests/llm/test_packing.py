"""Tests for sum-of-squares bin packing against an exhaustive search of each piece's placements."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_prose
from tillstream.llm.packing import (
    SumOfSquaresPacker,
    split_into_pieces,
    pack_pieces,
    build_sequences,
)
from tillstream.llm.queries import resolve_tokenizer_path


def assert_packed_without_gaps(rows, capacity):
    pieces_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        pieces_by_sequence[row.sequence_id].append(row)
    for pieces in pieces_by_sequence.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    return pieces_by_sequence


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    packer = SumOfSquaresPacker(20, total_tokens=10**6)
    gaps = [20] * 400
    for length in random.Random(0).choices([1, 3, 6, 7, 9, 11, 20], k=400):
        candidates = [gaps.index(gap) for gap in set(gaps) if gap >= length]
        min_cost = min(
            sum_of_squares([*gaps[:index], gaps[index] - length, *gaps[index + 1 :]])
            for index in candidates
        )
        sequence_id, offset = packer.place(length)
        assert offset == 20 - gaps[sequence_id] <= 20 - length
        gaps[sequence_id] -= length
        assert sum_of_squares(gaps) == min_cost
    with pytest.raises(ValueError, match="1 to 20"):
        packer.place(21)


def test_accurate_token_total_avoids_opening_extra_sequences():
    def count_sequences(lengths, total_tokens):
        packer = SumOfSquaresPacker(100, total_tokens)
        return len({packer.place(length)[0] for length in lengths})

    lengths = [34] * 200
    assert (
        count_sequences(lengths, sum(lengths)) == 100 < count_sequences(lengths, 10**6)
    )


def test_splits_only_long_documents_and_preserves_tokens_on_edge_cases(odd, ids_of):
    packed_df = pack_pieces(split_into_pieces(odd, resolve_tokenizer_path(), end_id=1))
    rows = packed_df.collect()
    expected = Counter(
        (
            doc_id,
            start // 4096,
            start,
            np.array(ids[start : start + 4096], "<u4").tobytes(),
        )
        for doc_id, ids in (
            (doc_id, [*ids_of(text), 1]) for doc_id, text in EDGE_CASE_DOCUMENTS
        )
        for start in range(0, len(ids), 4096)
    )
    assert (
        Counter((row.doc_id, row.piece, row.start, bytes(row.ids)) for row in rows)
        == expected
    )
    expected_sequences = {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in assert_packed_without_gaps(rows, 4096).items()
    }
    assert {
        row.sequence_id: row.ids for row in build_sequences(packed_df).collect()
    } == expected_sequences


def test_multi_task_packing_is_near_optimal_and_independent_of_partitioning(spark):
    pieces_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0 AS piece", "bigint(exp(id / 2405)) AS length"
    )
    first, second = (
        sorted(
            pack_pieces(
                pieces_df.repartition(num_partitions), pieces_per_task=5000
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert first == second
    assert len(assert_packed_without_gaps(first, 4096)) <= 1.01 * math.ceil(
        sum(row.length for row in first) / 4096
    )


def test_empty_input_produces_no_pieces(empty):
    assert (
        pack_pieces(
            split_into_pieces(empty, resolve_tokenizer_path(), end_id=1)
        ).collect()
        == []
    )


def test_tokenizer_is_loaded_only_on_executors(spark, ids_of, monkeypatch):
    monkeypatch.delattr("tillstream.llm.tokens.Tokenizer")
    (piece,) = split_into_pieces(
        create_documents_df(spark, [(1, generate_prose(1))]),
        resolve_tokenizer_path(),
        end_id=1,
    ).collect()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*ids_of(generate_prose(1)), 1]
