"""BM25 inverted index that uses block-max WAND to retrieve every entry scoring at or above a threshold.

Scores are normalised so that an entry scores 1 for a query containing all its terms. Entries are grouped into blocks,
and each posting stores the maximum score of its term in its block. These maxima first prune most blocks for a whole
batch of queries at once (Dimopoulos et al., "A Candidate Filtering Mechanism for Fast Top-k Query Processing on
Modern CPUs", 2013). In the remaining live blocks, they are the upper bounds for WAND pivot selection (Ding and Suel,
"Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). Neither step introduces false negatives.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm import ragged

K1, B = 1.2, 0.75
ENTRIES_PER_BLOCK = 4

_BOUNDS_PER_BATCH = 1 << 20

# Upper bounds and scores are summed in different orders, so allow for floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


class CorpusStats(NamedTuple):
    """Corpus-wide BM25 statistics, including entries held in other indexes. ``terms`` is sorted."""

    entries: int
    mean_length: float
    terms: np.ndarray
    entries_with_term: np.ndarray


class BM25Index:
    """Inverted index over entries given as a flat array of ``terms`` and per-entry ``lengths``."""

    def __init__(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        stats: CorpusStats,
        threshold: float,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, got {threshold}"
            )
        self._terms = stats.terms
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._blocks = len(lengths) // ENTRIES_PER_BLOCK + 1
        self._stride = self._blocks * ENTRIES_PER_BLOCK
        occurrences = np.searchsorted(
            self._terms, terms
        ) * self._stride + ragged.parent_indices(lengths)
        # Encode each posting as ``term * stride + entry`` so that one sorted array holds all posting lists.
        postings, term_freq = np.unique(occurrences, return_counts=True)
        term_ids, entry_ids = np.divmod(postings, self._stride)
        doc_freq = stats.entries_with_term[term_ids]
        scores = (
            np.log1p((stats.entries - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * (K1 + 1)
        )
        scores /= term_freq + K1 * (1 - B + B * lengths[entry_ids] / stats.mean_length)
        scores /= np.bincount(entry_ids, scores)[entry_ids]
        starts = ragged.run_starts(postings // ENTRIES_PER_BLOCK)
        self._postings = np.append(postings, np.iinfo(np.int64).max)
        self._scores = scores
        self._block_maxima = np.repeat(
            np.maximum.reduceat(scores, starts), np.diff(starts, append=len(scores))
        )
        self._prepare_filter(postings, doc_freq)

    def _prepare_filter(self, postings: np.ndarray, doc_freq: np.ndarray) -> None:
        """Build the candidate block filter.

        Each entry's most common terms, worth up to half the threshold, are assumed to match, and block maxima are
        stored only for the rest. Common terms account for most postings a query reads but little of any score.
        """
        entry_ids = postings % self._stride
        order = np.lexsort((-doc_freq, entry_ids))
        is_common = np.zeros(len(postings), bool)
        # Each entry's scores sum to 1, so the cumulative sum at the start of an entry equals its id.
        is_common[order] = (
            np.cumsum(self._scores[order]) - entry_ids[order] <= self._threshold / 2
        )
        assumed_scores = np.bincount(
            entry_ids[is_common], self._scores[is_common], self._stride
        )
        self._still_needed = self._threshold - assumed_scores.reshape(
            -1, ENTRIES_PER_BLOCK
        ).max(axis=1)
        term_block_keys = postings[~is_common] // ENTRIES_PER_BLOCK
        starts = ragged.run_starts(term_block_keys)
        term_ids, self._listed_blocks = np.divmod(term_block_keys[starts], self._blocks)
        self._listed_maxima = np.maximum.reduceat(self._scores[~is_common], starts)
        self._list_offsets = ragged.sizes_to_offsets(
            np.bincount(term_ids, minlength=len(self._terms))
        )

    def search(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` for every hit.

        Queries use the same flat layout as entries. Terms are deduplicated within each query.
        """
        vocab_indices = (
            pc.index_in(terms, pa.array(self._terms)).fill_null(-1).to_numpy()
        )
        pairs = np.sort(
            (ragged.parent_indices(lengths) << 32 | vocab_indices)[vocab_indices >= 0]
        )
        pairs = pairs[ragged.run_starts(pairs)]
        query_ids = pairs >> 32
        term_ids = pairs & 0xFFFFFFFF
        offsets = np.searchsorted(query_ids, np.arange(len(lengths) + 1))
        for batch in ragged.chunk_slices(
            np.full(len(lengths), self._blocks), _BOUNDS_PER_BATCH
        ):
            span = slice(offsets[batch.start], offsets[batch.stop])
            candidates = self._live_blocks(
                query_ids[span] - batch.start, term_ids[span], batch.stop - batch.start
            )
            for query_id, block in (candidates + (batch.start, 0)).tolist():
                for entry, score in self._wand(
                    term_ids[offsets[query_id] : offsets[query_id + 1]], block
                ):
                    yield query_id, entry, score

    def _live_blocks(
        self, query_ids: np.ndarray, term_ids: np.ndarray, num_queries: int
    ) -> np.ndarray:
        sizes = self._list_offsets[term_ids + 1] - self._list_offsets[term_ids]
        indices = ragged.concat_ranges(self._list_offsets[term_ids], sizes)
        query_block_keys = (
            np.repeat(query_ids * self._blocks, sizes) + self._listed_blocks[indices]
        )
        upper_bounds = np.bincount(
            query_block_keys, self._listed_maxima[indices], num_queries * self._blocks
        )
        return np.argwhere(upper_bounds.reshape(num_queries, -1) >= self._still_needed)

    def _wand(self, terms: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """Run WAND within one block. Each term's cursor is ``(current entry, posting index, end index)``."""
        min_keys = terms * self._stride + block * ENTRIES_PER_BLOCK
        starts = self._postings.searchsorted(min_keys)
        ends = self._postings.searchsorted(min_keys + ENTRIES_PER_BLOCK)
        postings, scores, maxima = map(
            memoryview, (self._postings, self._scores, self._block_maxima)
        )
        ranges = zip(starts.tolist(), ends.tolist())
        while cursors := sorted(
            (postings[i] % self._stride, i, end) for i, end in ranges if i < end
        ):
            bounds = accumulate(maxima[i] for _, i, _ in cursors)
            pivot = next(
                (
                    cursor[0]
                    for cursor, bound in zip(cursors, bounds)
                    if bound >= self._threshold
                ),
                None,
            )
            if pivot is None:
                return
            if cursors[0][0] == pivot:
                score = sum(scores[i] for entry, i, _ in cursors if entry == pivot)
                if score >= self._threshold:
                    yield pivot, score
                pivot += 1
            ranges = [
                (bisect_left(postings, postings[i] - entry + pivot, i, end), end)
                for entry, i, end in cursors
            ]
