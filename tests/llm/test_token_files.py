"""Round-trip tests for tokenization, the entropy coder and the token file format."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_prose
from tillstream.llm import rans, tokens
from tillstream.llm.queries import resolve_tokenizer_path
from tillstream.llm.token_files import read_token_files, write_token_files

text_fragments = [*"aJÉİ'.,7 \n\xa0\u030c日", "The", "ΑΣ", "'s", "<|endoftext|>"]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_uncached_tokenizer(monkeypatch, file):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokens, "_CACHE_IDS", 200)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")
    encoder = tokens.CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(database=None, derandomize=True, deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(text_fragments), max_size=15).map("".join),
            min_size=1,
            max_size=8,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


@pytest.mark.parametrize(
    ("count", "kinds"),
    [(0, 1), (1, 1), (5000, 1), (1023, 2), (1025, 300), (300_001, 70_000)],
)
def test_rans_coding_is_lossless_and_near_entropy_bound(count, kinds):
    symbols = np.random.default_rng(count).zipf(1.2, count) % kinds
    counts = np.bincount(symbols, minlength=kinds)
    coder = rans.RansCoder(rans.normalize_frequencies(counts))
    encoded = coder.encode(symbols)
    assert np.array_equal(coder.decode(encoded, count), symbols)
    assert (
        len(encoded) <= 1.02 * -np.log2(counts[symbols] / max(count, 1)).sum() / 8 + 40
    )


def test_encode_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="no frequency"):
        rans.RansCoder(rans.normalize_frequencies(np.array([3, 0, 1]))).encode(
            np.array([0, 1])
        )


def test_edge_cases_round_trip_in_order_across_files_and_blocks(
    spark, odd, ids_of, tmp_path
):
    write_token_files(
        odd,
        f"{tmp_path}/out",
        resolve_tokenizer_path(),
        2,
        tokens_per_file=60_000,
        tokens_per_block=1000,
    )
    rows = sorted(
        read_token_files(spark, f"{tmp_path}/out").collect(), key=lambda row: row.start
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, [*ids_of(text), 2]) for doc_id, text in EDGE_CASE_DOCUMENTS), key=repr
    )
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS), key=lambda n: (n is None, n or 0)
    )
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(ids) for _, ids in actual)
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/checkpoints").count()
        > len(list(tmp_path.glob("out/blocks/*")))
        > 1
    )


def test_duplicate_rows_are_distributed_across_write_tasks(spark, tmp_path):
    rows = [(doc_id, None) for doc_id in range(400)] + [(7, None)] * 400
    write_token_files(
        create_documents_df(spark, rows),
        f"{tmp_path}/out",
        resolve_tokenizer_path(),
        2,
        tokens_per_file=100,
    )
    file_token_counts = (
        spark.read.parquet(f"{tmp_path}/out/checkpoints")
        .groupBy("file")
        .sum("n_tokens")
        .collect()
    )
    assert max(token_count for _, token_count in file_token_counts) < 200
    result_df = read_token_files(spark, f"{tmp_path}/out").select("start", "doc_id")
    assert sorted(result_df.collect()) == list(
        enumerate(sorted(doc_id for doc_id, _ in rows))
    )


def test_read_detects_corruption_and_ignores_orphaned_task_files(spark, tmp_path):
    path = f"{tmp_path}/out"
    docs_df = create_documents_df(
        spark, [(1, generate_prose(1)), (2, generate_prose(2))]
    )
    write_token_files(docs_df, path, resolve_tokenizer_path(), end_id=70_000)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, path, resolve_tokenizer_path(), 2)
    (block_file,) = tmp_path.glob("out/blocks/*")
    block_file.with_name("0000000-lost.rans").write_bytes(block_file.read_bytes())
    assert [row.ids[-4:] for row in read_token_files(spark, path).collect()] == [
        (70_000).to_bytes(4, "little")
    ] * 2
    # Deliberately corrupt the first byte of each file to trigger a checksum failure.
    for file in (block_file, tmp_path / "out/frequencies"):
        file.write_bytes(b"\xff" + file.read_bytes()[1:])
        with pytest.raises(Exception, match=f"{file.name} fails its checksum"):
            read_token_files(spark, path).collect()


def test_empty_input_produces_empty_dataset(spark, empty, tmp_path):
    write_token_files(empty, f"{tmp_path}/odd namé", resolve_tokenizer_path(), 2)
    assert read_token_files(spark, f"{tmp_path}/odd namé").collect() == []
