"""Read-only lookup table from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

Hash ``h`` belongs to shard ``h % shards``. Each file holds consecutive shards as an Arrow stream with these arrays:

``directory``
    The start offset of each bucket. There is one bucket per shard and value of the hashes' leading ``bits``.
``keys``
    The hash bits after the bucket prefix, in ascending hash order. 32-bit keys give a false positive rate of about
    one in 300 million; 64-bit keys give no false positives.
``codes``, ``rows``
    Dictionary-encoded counts. There are few distinct rows, so each hash stores only a one-byte index into ``rows``.
``rare_places``, ``rare_codes``
    Codes are assigned by descending frequency. The few that overflow a byte are stored here with their positions.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstream.llm import ragged, storage
from tillstream.llm.words import hash_columns

# Each bucket holds 8 to 16 hashes on average.
_BUCKET_SEARCH_BITS = 4

# Stay well below the Linux limit of 65,530 memory mappings per process.
_MAX_MAPPED_FILES = 30_000

_RARE_ROW_MARKER = 255


class _Shard(NamedTuple):
    """A shard buffered for writing. ``sizes`` holds the bucket sizes; ``rows`` holds the distinct rows, transposed."""

    bits: int
    sizes: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    rows: np.ndarray


class _FileArrays(NamedTuple):
    """The arrays stored in one file. ``rows`` is flattened; row 0 is all zeros and represents a missing hash."""

    bits: np.ndarray
    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    rows: np.ndarray
    rare_places: np.ndarray
    rare_codes: np.ndarray

    def codes_of(self, hashes: np.ndarray, shard_in_file: np.ndarray) -> np.ndarray:
        """Return the row code of each hash, using a vectorised binary search within its bucket."""
        buckets, keys = _split_hashes(hashes, self.bits.item(), self.keys.dtype)
        buckets += shard_in_file << self.bits.item()
        pos, end = (
            self.directory.take(buckets + step).astype(np.intp) for step in (0, 1)
        )
        for exponent in reversed(range(int((end - pos).max()).bit_length())):
            next_pos = np.minimum(pos + (1 << exponent), end)
            pos = np.where(self.keys.take(next_pos - 1) < keys, next_pos, pos)
        codes = self.codes.take(pos).astype(np.intp) * (
            (pos < end) & (self.keys.take(pos) == keys)
        )
        rare_idx = np.flatnonzero(codes == _RARE_ROW_MARKER)
        codes[rare_idx] = self.rare_codes.take(
            self.rare_places.searchsorted(pos[rare_idx].astype(self.rare_places.dtype))
        )
        return codes


@dataclass(frozen=True)
class HashArrays:
    """A sharded lookup table stored under ``path``, with ``width`` counts per row."""

    path: str
    shards: int
    shards_per_file: int
    width: int
    key_type: str = "<u4"

    @property
    def files(self) -> int:
        """The number of files."""
        return -(-self.shards // self.shards_per_file)

    @contextmanager
    def writer(self) -> Iterator[Callable[[int, np.ndarray, np.ndarray], None]]:
        """Yield a ``write(shard, hashes, columns)`` function for one file; call it for each of its shards in order.

        ``hashes`` must be sorted and distinct, and ``columns`` must have shape ``(width, len(hashes))``.
        """
        shards: dict[int, _Shard] = {}

        def write(shard: int, hashes: np.ndarray, columns: np.ndarray) -> None:
            preferred_bits = max(1, len(hashes).bit_length() - _BUCKET_SEARCH_BITS)
            bits = shards[shard - 1].bits if shards else preferred_bits
            buckets, keys = _split_hashes(hashes, bits, np.dtype(self.key_type))
            sizes = _downcast(np.bincount(buckets, minlength=1 << bits))
            shards[shard] = _Shard(bits, sizes, keys, *_factorize_rows(columns))

        yield write
        arrays = _concat_shards(list(shards.values()))
        batch = pa.record_batch(
            [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays],
            _FileArrays._fields,
        )
        with storage.published(self._file(min(shards) // self.shards_per_file)) as file:
            with pa.ipc.new_stream(file, batch.schema) as stream:
                stream.write_batch(batch)

    def distinct_rows(self, file: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct rows in a file and the number of hashes that map to each."""
        arrays = _open(self._file(file))
        rows = arrays.rows.reshape(-1, self.width)
        codes = arrays.codes[:-1]
        return rows, sum(
            np.bincount(subset, minlength=len(rows))
            for subset in (codes[codes < _RARE_ROW_MARKER], arrays.rare_codes)
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if the hash is missing."""
        open_file = _open_cached if storage.is_mounted(self.path) else _open
        file_ids = (hashes % self.shards // self.shards_per_file).astype(
            np.min_scalar_type(self.files)
        )
        order = np.argsort(file_ids, kind="stable")
        counts = np.empty((len(hashes), self.width), np.int64)
        for run in ragged.run_slices(file_ids[order]):
            file_hashes = hashes[order[run]]
            file_id = int(file_ids[order[run.start]])
            arrays = open_file(self._file(file_id))
            codes = arrays.codes_of(
                file_hashes,
                (file_hashes % self.shards).view(np.intp)
                - file_id * self.shards_per_file,
            )
            counts[order[run]] = arrays.rows.reshape(-1, self.width).take(codes, axis=0)
        return counts

    def _file(self, file_id: int) -> str:
        return f"{self.path}/{file_id:08}.arrows"


def _split_hashes(
    hashes: np.ndarray, bits: int, key_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> (64 - bits)).view(np.intp), (
        hashes << bits >> (64 - 8 * key_type.itemsize)
    ).astype(key_type)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _factorize_rows(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode rows, returning each row's code and the distinct rows in the same layout as ``columns``."""
    encoded = pa.array(hash_columns(columns)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_indices = np.zeros(len(encoded.dictionary), np.intp)
    distinct_indices[codes] = np.arange(len(codes))
    return _downcast(codes), columns.take(distinct_indices, axis=1)


def _concat_shards(shards: list[_Shard]) -> _FileArrays:
    bits, sizes, keys, codes, rows = zip(*shards)
    merged_codes, merged_rows = _factorize_rows(np.hstack(rows))
    frequencies = np.bincount(
        merged_codes,
        np.concatenate([np.bincount(shard_codes) for shard_codes in codes]),
    )
    frequency_order = np.argsort(-frequencies, kind="stable")
    ranks = _downcast(1 + np.argsort(frequency_order)).take(merged_codes)
    offsets = ragged.sizes_to_offsets([shard_rows.shape[1] for shard_rows in rows])
    remapped_codes = np.concatenate(
        [
            ranks[offset:].take(shard_codes)
            for offset, shard_codes in zip(offsets, codes)
        ]
    )
    rare_idx = np.flatnonzero(remapped_codes >= _RARE_ROW_MARKER)
    # Append a sentinel key and code so that a search past the last bucket stays in bounds.
    return _FileArrays(
        bits=np.array(bits[:1]),
        directory=_downcast(ragged.sizes_to_offsets(np.concatenate(sizes))),
        keys=np.concatenate([*keys, np.zeros(1, keys[0].dtype)]),
        codes=np.pad(
            np.minimum(remapped_codes, _RARE_ROW_MARKER).astype(np.uint8), (0, 1)
        ),
        rows=_downcast(
            np.pad(merged_rows.T[frequency_order].ravel(), (len(merged_rows), 0))
        ),
        rare_places=_downcast(rare_idx),
        rare_codes=remapped_codes[rare_idx],
    )


def _open(file: str) -> _FileArrays:
    batch = pa.ipc.open_stream(storage.map_or_read_file(file)).read_next_batch()
    return _FileArrays(*(column.values.to_numpy() for column in batch.columns))


_open_cached = lru_cache(_MAX_MAPPED_FILES)(_open)
