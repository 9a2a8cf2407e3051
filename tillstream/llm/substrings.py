"""Substring deduplication across documents, using Rabin-Karp hashes of sliding word windows.

1. Hash every window and group the ``(hash, doc_id)`` records by hash across the whole corpus.
2. Join each document to those of its hashes that also occur under a smaller ``doc_id``. Rows that share an id are
   salted into *slots* by a hash of their text, so that no row receives the hashes of all the others.
3. Merge the document's windows with those hashes into maximal intervals and remove them.

Each window has two independent hashes: one selects its bucket, and the other (64 bits) is compared within the bucket.
Because buckets have a fixed size, the false-positive rate is about one window in 10^13, regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillstream.llm import parcels, ragged
from tillstream.llm.runtime import (
    freeing_shuffles,
    select_id_and_text,
    chunk_batches,
    ship_library,
    checkpoint_to_storage,
    temp_column_name,
    with_text_columns,
)
from tillstream.llm.words import Words, hash_columns, mix64

# Hashes are incompressible, so even small shuffle payloads take less space than a second shuffle stage would.
FAN_OUT = 16_384

# Few windows are duplicates, so the results of several buckets are buffered and emitted together.
_REPLIES_AT_A_TIME = 1 << 19

# The bases must be odd so that their powers are invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xD1342543DE82EF95

_RESULT = {
    "n_words": "long",
    "n_removed": "long",
    "removed": "array<struct<start: long, end: long>>",
    "kept_text": "string",
}


def remove_repeated_passages(documents: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the original
    input, not the deduplicated text. Adds ``n_words``, ``n_removed``, the ``removed`` intervals (word positions, end
    exclusive) and ``kept_text`` (the remaining words, joined by single spaces). Existing columns with these names are
    replaced and all others are preserved.

    A null text has no words, and nothing is removed from a text shorter than a window. Repeats within a text or between
    rows that share a ``doc_id`` do not count as duplicates. Rows with a null ``doc_id`` are excluded from matching.
    Empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, got {window_words}")
    ship_library(documents.sparkSession)
    slot = pmod(xxhash64(col("text").cast("string")), lit(_max_rows_per_id(documents)))
    texts = select_id_and_text(documents).dropna().withColumn("slot", slot)
    route = parcels.Route.for_texts(texts, FAN_OUT)
    windows = texts.mapInArrow(
        partial(_emit_windows, width=window_words, route=route), parcels.SCHEMA
    )
    duplicate_windows = route.gather(
        windows, 4, partial(_emit_later_occurrences, route)
    )
    duplicates_by_doc = route.gather(
        duplicate_windows,
        3,
        _group_by_document,
        "doc_id long, slot long, hashes array<long>",
    )
    with freeing_shuffles(documents.sparkSession):
        # Force a sort-merge join: the hash lists of duplicate documents compress so well that Spark would
        # underestimate a huge table and try to broadcast it.
        duplicates_by_doc = checkpoint_to_storage(duplicates_by_doc, "repeats").hint(
            "merge"
        )
    temp_cols = id_col, slot_col, hashes_col = (
        temp_column_name(),
        temp_column_name(),
        temp_column_name(),
    )
    joined = documents.join(
        duplicates_by_doc.toDF(*temp_cols),
        [col("doc_id") == col(id_col), slot == col(slot_col)],
        "left",
    )
    return with_text_columns(
        joined, partial(_cut, width=window_words), _RESULT, col(hashes_col)
    ).drop(*temp_cols)


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, width: int, base: int
) -> np.ndarray:
    """Compute ``sum(values[start + i] * base**i for i in range(width))`` modulo 2**64, in O(1) per start."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 1 << 64), np.uint64))
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]


def _max_rows_per_id(documents: DataFrame) -> int:
    return (
        documents.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 1
    )


def _sliding_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of each window."""
    window_counts = np.maximum(words.counts - width + 1, 0)
    return ragged.parent_indices(window_counts), ragged.concat_ranges(
        words.offsets[:-1], window_counts
    )


def _emit_windows(
    batches: Iterator[pa.RecordBatch], width: int, route: parcels.Route
) -> Iterator[pa.RecordBatch]:
    """Emit ``(hash, doc_id, slot, is_known_duplicate)`` records for the windows of each chunk of texts.

    A window already identified as a duplicate within its chunk is flagged and partitioned by document instead of by
    hash. This limits skew: even a passage shared by most documents sends its bucket only one record per chunk and slot.
    """
    for batch in chunk_batches(batches, "text", parcels.TEXT_BYTES_PER_PORTION):
        distinct_rows = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
            .sort_by("doc_id")
        )
        words = Words.of(distinct_rows["text"].combine_chunks())
        (text_indices, starts), word_hashes = (
            _sliding_windows(words, width),
            words.hashes(),
        )
        doc_ids, slots = (
            distinct_rows[name].to_numpy()[text_indices] for name in ("doc_id", "slot")
        )
        hashes = rolling_hashes(word_hashes, starts, width, _HASH_BASE)
        is_known_duplicate, should_emit = _find_duplicates(hashes, doc_ids, slots)
        bucket_hashes = rolling_hashes(word_hashes, starts, width, _BUCKET_BASE)
        partition_keys = np.where(
            is_known_duplicate, hash_columns([doc_ids, slots]), bucket_hashes
        )
        yield _emit_records(
            route,
            partition_keys,
            should_emit,
            [hashes, doc_ids, slots, is_known_duplicate.astype(np.int64)],
        )


def _emit_records(
    route: parcels.Route,
    partition_keys: np.ndarray,
    mask: np.ndarray,
    columns: list[np.ndarray],
) -> pa.RecordBatch:
    bucket_ids = (mix64(partition_keys) % route.buckets).astype(
        np.min_scalar_type(route.buckets)
    )
    order = np.flatnonzero(mask)[np.argsort(bucket_ids[mask], kind="stable")]
    return route.send(bucket_ids[order], [column[order] for column in columns])


def _find_duplicates(
    hashes: np.ndarray, doc_ids: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the duplicate records and of the records to emit.

    A record is a duplicate if its hash also occurs under a smaller ``doc_id``. The second mask selects all duplicates,
    plus a representative of the remaining records for each hash and slot.
    """
    order = np.argsort(hashes)
    run_starts = ragged.run_starts(hashes[order])
    ordered_ids = doc_ids[order]
    run_ids = ragged.parent_indices(np.diff(run_starts, append=len(order)))
    is_later = ordered_ids > np.minimum.reduceat(ordered_ids, run_starts)[run_ids]
    is_duplicate, is_representative = np.zeros((2, len(order)), bool)
    is_duplicate[order[is_later]] = True
    earliest_indices = order[~is_later]
    for key in (run_ids[~is_later], slots[earliest_indices]):
        is_representative[earliest_indices[ragged.run_starts(key)]] = True
    return is_duplicate, is_representative | is_duplicate


def _emit_later_occurrences(
    route: parcels.Route, buckets: parcels.Buckets
) -> Iterator[pa.RecordBatch]:
    """Emit a ``(doc_id, slot, hash)`` record for each duplicate window, partitioned by document."""

    def to_batch(records: np.ndarray) -> pa.RecordBatch:
        return _emit_records(
            route,
            hash_columns(records[:2]),
            np.ones(records.shape[1], bool),
            list(records),
        )

    buffer = empty_buffer = np.zeros((3, 0), np.int64)
    for _, (hashes, doc_ids, slots, is_known_duplicate) in buckets:
        is_duplicate = _find_duplicates(hashes, doc_ids, slots)[0] | (
            is_known_duplicate == 1
        )
        buffer = np.hstack(
            [buffer, [doc_ids[is_duplicate], slots[is_duplicate], hashes[is_duplicate]]]
        )
        if buffer.shape[1] >= _REPLIES_AT_A_TIME:
            yield to_batch(buffer)
            buffer = empty_buffer
    yield to_batch(buffer)


def _group_by_document(buckets: parcels.Buckets) -> Iterator[pa.RecordBatch]:
    for _, records in buckets:
        grouped = pa.table(list(records), ["doc_id", "slot", "hash"]).group_by(
            ["doc_id", "slot"], use_threads=False
        )
        yield from grouped.aggregate([("hash", "distinct")]).rename_columns(
            {"hash_distinct": "hashes"}
        ).to_batches()


def _cut(texts: pa.Array, repeated_hashes: pa.Array, width: int) -> dict:
    words = Words.of(texts)
    text_indices, window_starts = _find_repeated_windows(words, repeated_hashes, width)
    first_windows = np.flatnonzero(
        (np.diff(window_starts, prepend=0) > width)
        | (np.diff(text_indices, prepend=-1) > 0)
    )
    text_indices = text_indices[first_windows]
    starts = window_starts[first_windows]
    ends = np.maximum.reduceat(window_starts, first_windows) + width
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[ragged.concat_ranges(starts, ends - starts)] = False
    kept_words = words.select(keep_mask)
    intervals = pa.StructArray.from_arrays(
        [starts - words.offsets[text_indices], ends - words.offsets[text_indices]],
        ["start", "end"],
    )
    return {
        "n_words": words.counts,
        "n_removed": words.counts - kept_words.counts,
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), intervals
        ),
        "kept_text": kept_words.texts(),
    }


def _find_repeated_windows(
    words: Words, repeated_hashes: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of each window whose hash is in its text's ``repeated_hashes``."""
    hash_counts = repeated_hashes.value_lengths().fill_null(0).to_numpy()
    text_indices, starts = _sliding_windows(words, width)
    text_indices, starts = (
        text_indices[hash_counts[text_indices] > 0],
        starts[hash_counts[text_indices] > 0],
    )
    salts = mix64(np.arange(len(hash_counts), dtype=np.uint64))
    target_hashes = repeated_hashes.flatten().to_numpy().view(np.uint64) + np.repeat(
        salts, hash_counts
    )
    window_hashes = (
        rolling_hashes(words.hashes(), starts, width, _HASH_BASE) + salts[text_indices]
    )
    is_match = pc.is_in(window_hashes, pa.array(target_hashes)).to_numpy(
        zero_copy_only=False
    )
    return text_indices[is_match], starts[is_match]
