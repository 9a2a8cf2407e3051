"""Tests for the array kernels shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tillstream.llm import parcels, ragged
from tillstream.llm.hash_arrays import HashArrays
from tillstream.llm.isotonic import Calibration
from tillstream.llm.words import Words

text_fragments = st.sampled_from(
    ["a", "b", " ", "\n", "\x0b", "\x1c", "\x00", "\xa0", "é", "eightlet", "q" * 39]
)
texts = st.lists(
    st.none() | st.lists(text_fragments, max_size=12).map("".join),
    min_size=2,
    max_size=6,
)


@settings(database=None, derandomize=True, deadline=None)
@given(texts)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(input_texts):
    words = Words.of(pa.array(input_texts, pa.string())[1:])
    expected = [brute_force.split_words(text) for text in input_texts[1:]]
    assert words.texts().to_pylist() == [" ".join(tokens) for tokens in expected]
    all_words = [word for tokens in expected for word in tokens]
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_chunk_slices_respect_size_limit_without_splitting_lists():
    assert [
        (chunk.start, chunk.stop)
        for chunk in ragged.chunk_slices([2, 3, 9, 0, 1, 4, 1], 5)
    ] == [*[(0, 2), (2, 3), (3, 6), (6, 7)]]


def test_serialization_round_trip_preserves_records_and_buckets():
    bucket_ids = np.array([0, 0, 2, 2, 2])
    columns = [np.array([-1, 2**63 - 1, 0, 256, 7]), np.zeros(5, np.int64)]
    serialized = parcels.Route(3, 1, 3).send(bucket_ids, columns)
    deserialized = {
        bucket_id: records.tolist()
        for bucket_id, records in parcels.deserialize_buckets(
            [serialized, serialized[1:]], 2
        )
    }
    assert deserialized == {0: [[-1, 2**63 - 1], [0, 0]], 2: [[0, 256, 7] * 2, [0] * 6]}


@pytest.mark.parametrize(
    ("key_type", "count"), [("<u4", 50_000), ("<u8", 3), ("<u4", 0)]
)
def test_hash_arrays_lookup_returns_written_values_and_zeros_for_missing_keys(
    tmp_path, key_type, count
):
    rng = np.random.default_rng(0)
    hashes, missing_hashes = np.sort(rng.integers(0, 2**64, (2, count), np.uint64))
    values = rng.zipf(1.5, (2, count))
    table = HashArrays(
        str(tmp_path), shards=5, shards_per_file=3, width=2, key_type=key_type
    )
    for shards in [(0, 1, 2), (3, 4), (3, 4)]:
        with table.writer() as write:
            for shard in shards:
                write(
                    shard,
                    hashes[hashes % 5 == shard],
                    values[:, hashes % 5 == shard].copy(),
                )
    assert np.array_equal(table.look_up(hashes[::-1]), values.T[::-1])
    assert not table.look_up(
        np.append(missing_hashes, np.array([0, 2**64 - 1], np.uint64))
    ).any()


def test_isotonic_calibration_pools_adjacent_violators():
    calibration = Calibration.fit([(0.4, 0, 2), (0.1, 0, 3), (0.9, 4, 4), (0.3, 2, 2)])
    assert calibration(np.array([-5, 0.2, 0.3, 0.4, 5])).tolist() == pytest.approx(
        [0, 0.25, 0.5, 0.5, 1]
    )
    assert calibration.threshold(0.75) == pytest.approx(0.65)
    assert (Calibration.fit([]).threshold(0.4), Calibration.fit([]).threshold(0.6)) == (
        -np.inf,
        np.inf,
    )
