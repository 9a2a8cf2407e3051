"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillstream.llm import ragged

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Words longer than this are rare, so they are hashed individually instead of in vectorised 8-byte chunks.
_LONG_WORD_BYTES = 40


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def extend_hashes(hashes: np.ndarray | int, numbers: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more 64-bit integer. The empty sequence has hash 0."""
    return mix64(numbers.view(np.uint64) * 0x9E3779B97F4A7C15 + hashes)


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a row-wise hash over columns of 64-bit integers."""
    return reduce(extend_hashes, columns, 0)


@dataclass(frozen=True)
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space and codes 9 to 13). A null text has no words."""
        data, bounds = ragged.from_binary(texts.fill_null(""))
        return cls.marked(data, bounds, (data != 32) & (data - 9 > 4))

    @classmethod
    def marked(
        cls,
        data: np.ndarray,
        bounds: np.ndarray,
        in_word: np.ndarray,
        *breaks: np.ndarray
    ) -> "Words":
        """Build words from runs of bytes where ``in_word`` is true, splitting at text ``bounds`` and any ``breaks``."""
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[np.concatenate([bounds, *breaks])] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        hashes += sizes.view(np.uint64)
        pending_indices = np.flatnonzero(sizes > 8)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending_indices] - byte_offset
            chunk = (
                uint64_view[self.starts[pending_indices] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(mix64(hashes[pending_indices]) ^ chunk)
            pending_indices = pending_indices[remaining_bytes > 8]
        for word_index in pending_indices:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def select(self, mask: np.ndarray) -> "Words":
        """Return only the words for which ``mask`` is true."""
        return Words(
            self.data,
            self.starts[mask],
            self.ends[mask],
            ragged.sizes_to_offsets(mask)[self.offsets],
        )

    def spaced(self) -> "Words":
        """Copy the words into a new ``data`` buffer, each followed by exactly one space."""
        sizes = self.ends - self.starts + 1
        bounds = ragged.sizes_to_offsets(sizes)
        data = self.data.take(ragged.concat_ranges(self.starts, sizes), mode="clip")
        data[bounds[1:] - 1] = 32
        return Words(data, bounds[:-1], bounds[1:] - 1, self.offsets)

    def texts(self) -> pa.Array:
        """Return each text's words joined by single spaces."""
        spaced = self.spaced()
        bounds = np.append(spaced.starts, len(spaced.data))[self.offsets]
        return pc.ascii_rtrim(
            ragged.to_binary(spaced.data, bounds).view(pa.string()), " "
        )
