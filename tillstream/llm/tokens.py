"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstream.llm import ragged
from tillstream.llm.runtime import ship_library
from tillstream.llm.words import Words

# Per-worker word cache capacity: 16 bytes per slot and 4 per token id, at most 96 MB.
_CACHE_SLOTS = 1 << 22
_CACHE_IDS = 1 << 23

# Synthetic text covering every case in which the cached encoder splits or lowercases its input.
_PROBE = "  The Cat's  hat,and It.\tA.B. Été,\n\nOne,two... 3.14 x.'s\r\nDon't\x0bStop.\x0c日本語. End. "


class BroadcastTokenizer:
    """A tokenizer whose definition is broadcast once for use in executor tasks."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        ship_library(spark)
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self.end_id = end_id

    @cached_property
    def id_limit(self) -> int:
        """The maximum token id plus one. Computed lazily because loading a vocabulary takes tens of megabytes."""
        return (
            max(
                self.end_id,
                *Tokenizer.from_str(self._definition.value).get_vocab().values()
            )
            + 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as ``(ids, offsets)``, appending ``end_id`` to each and adding no other special tokens."""
        ids, offsets = _get_encoder(self._definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class CachingEncoder:
    """Produces the same ids as the underlying tokenizer, caching them per word and tokenizing only cache misses.

    Caching requires a tokenizer that ignores case and whitespace and splits letters from punctuation. Incompatible
    tokenizers are detected with a probe text and fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._forget()
        probe_text = " ".join(
            [_PROBE, *map(str, self._tokenizer.get_added_tokens_decoder().values())]
        )
        self._by_word = self._encode_words(pa.array([probe_text]))[
            0
        ].tolist() == self._ids_of_text(probe_text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as ``(ids, offsets)``. The input must not contain nulls."""
        if self._by_word:
            return self._encode_words(texts)
        return _flatten_with_offsets(
            [self._ids_of_text(text) for text in texts.to_pylist()]
        )

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_word(self, word: bytes) -> list[int]:
        # Fast path: words of only a-z can skip normalisation and pre-tokenization, which dominate the run time.
        if word.isalpha() and word.islower():
            return [token.id for token in self._model.tokenize(word.decode())]
        return self._ids_of_text(word.decode())

    def _forget(self) -> None:
        self._slots = np.zeros(
            _CACHE_SLOTS, [("hash", "u8"), ("start", "u4"), ("size", "u4")]
        )
        self._ids = np.zeros(_CACHE_IDS, "<u4")
        self._used = 0

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used >= _CACHE_IDS:
            self._forget()
        words = _split_normalized_words(texts)
        hashes = words.hashes()
        entries = self._slots.take((hashes % _CACHE_SLOTS).view(np.int64))
        cache_misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse_indices = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        data = words.data.tobytes()
        spans = (
            bounds[cache_misses[first_indices]].tolist()
            for bounds in (words.starts, words.ends)
        )
        entries[cache_misses] = self._learn(
            new_hashes, [data[start:end] for start, end in zip(*spans)]
        )[inverse_indices]
        ids = self._ids.take(ragged.concat_ranges(entries["start"], entries["size"]))
        return ids, ragged.sizes_to_offsets(entries["size"])[words.offsets]

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        ids, offsets = _flatten_with_offsets(
            [self._ids_of_word(word) for word in words]
        )
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.concatenate([self._ids[:start], ids])
        self._ids[start : self._used] = ids
        entries = np.rec.fromarrays(
            [hashes, start + offsets[:-1], np.diff(offsets)], dtype=self._slots.dtype
        )
        self._slots[hashes % _CACHE_SLOTS] = entries
        return entries


_get_encoder = lru_cache(maxsize=1)(CachingEncoder)


def _flatten_with_offsets(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), "<u4"), ragged.sizes_to_offsets(
        np.fromiter(map(len, lists), np.int64)
    )


def _split_normalized_words(texts: pa.Array) -> Words:
    """Split into words, lowercasing initial capitals and detaching trailing periods and commas to raise cache hits."""
    data, bounds = ragged.from_binary(texts)
    is_lowercase = data - ord("a") < 26
    punctuation_positions = (
        np.flatnonzero(
            is_lowercase[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    words = Words.marked(
        data.copy(),
        np.append(bounds, punctuation_positions),
        (data != 32) & (data - 9 > 4),
    )
    word_starts = words.starts[words.ends - words.starts > 1]
    words.data[
        word_starts[(data[word_starts] - ord("A") < 26) & is_lowercase[word_starts + 1]]
    ] += 32
    return Words(words.data, words.starts, words.ends, words.offsets[: len(bounds)])
