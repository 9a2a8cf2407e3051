"""Detect training documents that contain benchmark items.

Items are split into overlapping excerpts and indexed with BM25. Every passage of every document is run as a query,
retrieving all excerpts that reach the score threshold. Each candidate item is then verified against the passages
that retrieved it, by measuring how many of its question and answer words are covered by shared n-grams.

Words are runs of letters and digits, compared ignoring case, punctuation and Unicode normalisation form. Chinese and
Japanese have no spaces, so each ideograph is tokenised as one word. The corpus is never shuffled: the index is
broadcast, in shards of bounded size if the benchmark is large.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    size,
    sort_array,
    xxhash64,
)

from tillstream.llm import bm25, ragged
from tillstream.llm.runtime import (
    checkpoint_to_storage,
    temp_column_name,
    with_text_columns,
)
from tillstream.llm.words import Words
from tillstream.session import materialise

# Excerpts overlap by half, and passages by one full excerpt. This guarantees that any 13 consecutive words of an item
# fall within one excerpt, and that any copy of an excerpt falls within one passage.
EXCERPT_WORDS = 24
PASSAGE_WORDS = 96

# Target number of benchmark words per broadcast index. Each word takes about 100 bytes.
INDEX_WORDS = 1_000_000

_MATCH_FIELDS = {
    "item_id": "long",
    "score": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
}
_MATCHES_SQL_TYPE = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _MATCH_FIELDS.items())}>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.float64()) | {"item_id": pa.int64()})
)

# Matches everything up to the last sentence or line boundary that is followed by a word.
_BEFORE_LAST_SENTENCE = (
    r"(?s)^.*(?:[.?!:]\s|[\n。？！：])(?=[^\p{L}\p{N}]*+[\p{L}\p{N}])"
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds that determine whether a document contains a benchmark item.

    A passage must reach ``min_score``, as a fraction of the excerpt's BM25 score against itself. Shared n-grams of
    length ``ngram_words`` must then cover ``min_overlap`` of both the question and the answer, or ``enough_words``
    words in total. If the question or answer is missing, only the other is checked. An item shorter than one n-gram
    never matches.
    """

    min_score: float = 0.4
    ngram_words: int = 4
    min_overlap: float = 0.6
    enough_words: int = 13


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    column: str = "matches",
) -> DataFrame:
    """Add or replace ``column`` with the benchmark items found in each document.

    The column is a sorted array of ``(item_id, score, question_overlap, answer_overlap)`` structs.

    ``benchmark`` needs ``item_id`` and either ``text``, whose last sentence is treated as the answer, or ``question``
    and ``answer``. Its rows are deduplicated, null texts are treated as empty, and a null ``item_id`` is reported as
    null. Documents are matched on their text alone, so their ids may be null or duplicated; a null text has no
    matches. Either DataFrame may be empty.
    """
    result_df = documents.withColumn(column, array().cast(_MATCHES_SQL_TYPE))
    for shard, matcher in enumerate(_build_matchers(benchmark, rules)):
        if shard:
            result_df = checkpoint_to_storage(result_df, "matches")
        match_fn = partial(
            _match_texts,
            documents.sparkSession.sparkContext.broadcast(matcher),
            temp_col := temp_column_name(),
        )
        result_df = with_text_columns(
            result_df, match_fn, {temp_col: _MATCHES_SQL_TYPE}
        )
        result_df = result_df.withColumn(
            column, sort_array(concat(column, temp_col))
        ).drop(temp_col)
    return result_df


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the documents with no matches from :func:`find_contamination`, preserving all columns."""
    temp_col = temp_column_name()
    return (
        find_contamination(documents, benchmark, rules, temp_col)
        .where(size(temp_col) == 0)
        .drop(temp_col)
    )


class Matcher:
    """Retrieves and verifies matches for one index shard of ``(item_id, terms, question_words)`` rows."""

    def __init__(
        self, items: pa.Table, stats: bm25.CorpusStats, rules: MatchRules
    ) -> None:
        terms = items["terms"].combine_chunks()
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        self._terms = terms.flatten().to_numpy()
        self._offsets = ragged.sizes_to_offsets(terms.value_lengths().to_numpy())
        self._item_of, starts, lengths = _excerpt_windows(self._offsets)
        self._index = bm25.BM25Index(
            self._terms[ragged.concat_ranges(starts, lengths)],
            lengths,
            stats,
            rules.min_score,
        )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the benchmark items found in each text."""
        terms, offsets = hash_terms(texts)
        passage_to_text, starts, lengths = _sliding_windows(
            offsets, PASSAGE_WORDS, PASSAGE_WORDS - EXCERPT_WORDS
        )
        candidates: dict[tuple[int, int], dict[int, float]] = defaultdict(dict)
        for passage, excerpt, score in self._index.search(
            terms[ragged.concat_ranges(starts, lengths)], lengths
        ):
            scores = candidates[passage_to_text[passage], self._item_of[excerpt]]
            scores[passage] = max(score, scores.get(passage, 0))
        matches_by_text = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), scores in candidates.items():
            passages = [
                terms[starts[passage] : starts[passage] + lengths[passage]]
                for passage in scores
            ]
            if overlaps := self._verify(item_idx, passages):
                matches_by_text[text_idx].append(
                    (self._ids[item_idx], round(max(scores.values()), 6), *overlaps)
                )
        return matches_by_text

    def _verify(
        self, item_idx: int, passages: list[np.ndarray]
    ) -> list[float | None] | None:
        """Return the question and answer overlap ratios, or ``None`` if the match rules are not met.

        The ratio for a missing question or answer is ``None``.
        """
        rules = self._rules
        terms = self._terms[self._offsets[item_idx] : self._offsets[item_idx + 1]]
        passage_ngrams = {
            ngram
            for passage in passages
            for ngram in _ngrams(passage, rules.ngram_words)
        }
        covered = np.zeros(len(terms), bool)
        for start, ngram in enumerate(_ngrams(terms, rules.ngram_words)):
            if ngram in passage_ngrams:
                covered[start : start + rules.ngram_words] = True
        overlaps = [
            mask.mean() if len(mask) else None
            for mask in np.split(covered, [self._question_words[item_idx]])
        ]
        meets_min_overlap = all(
            overlap is None or overlap >= rules.min_overlap for overlap in overlaps
        )
        return (
            overlaps
            if meets_min_overlap or covered.sum() >= rules.enough_words
            else None
        )


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise and tokenise the texts, returning a flat array of word hashes and per-text offsets."""
    normalised = pa.array(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()],
        pa.string(),
    )
    data, byte_offsets = ragged.from_binary(normalised)
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
    # Exclude non-ASCII separators by UTF-8 prefix: Latin-1 symbols, general punctuation and CJK punctuation.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data - 0xE2 < 2)
    in_word[two_byte_starts[:, None] + np.arange(2)] = False
    in_word[
        three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
    ] = False
    # Common CJK ideographs are three bytes long, with a lead byte from E4 to E9.
    ideograph_starts = np.flatnonzero(data - 0xE4 < 6)
    words = Words.marked(
        data, byte_offsets, in_word, ideograph_starts, ideograph_starts + 3
    )
    return words.hashes().view(np.int64), words.offsets


def _match_texts(matcher: Broadcast, column: str, texts: pa.Array) -> dict:
    return {column: pa.array(matcher.value.matches(texts), _MATCHES_ARROW_TYPE)}


def _ngrams(terms: np.ndarray, width: int) -> Iterator[tuple[int, ...]]:
    term_list = terms.tolist()
    return zip(*(term_list[shift:] for shift in range(width)))


def _sliding_windows(
    offsets: np.ndarray, width: int, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and length of sliding windows covering all words.

    The last window of each text is aligned to the end of that text.
    """
    sizes = np.diff(offsets)
    last_start = np.maximum(sizes - width, 0)
    counts = -(-last_start // step) + (sizes > 0)
    idx = ragged.parent_indices(counts)
    return (
        idx,
        offsets[idx]
        + np.minimum(ragged.concat_ranges(0, counts) * step, last_start[idx]),
        np.minimum(sizes, width)[idx],
    )


def _excerpt_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _sliding_windows(offsets, EXCERPT_WORDS, EXCERPT_WORDS // 2)


def _analyse_items(texts: pa.Array, questions: pa.Array) -> dict:
    terms, offsets = hash_terms(texts)
    item_indices, starts, lengths = _excerpt_windows(offsets)
    excerpts = pa.ListArray.from_arrays(
        ragged.sizes_to_offsets(lengths), terms[ragged.concat_ranges(starts, lengths)]
    )
    return {
        "terms": pa.ListArray.from_arrays(offsets, terms),
        "question_words": np.diff(hash_terms(questions.fill_null(""))[1]),
        "excerpts": pa.ListArray.from_arrays(
            np.searchsorted(item_indices, np.arange(len(texts) + 1)), excerpts
        ),
    }


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    if "text" not in benchmark.columns:
        text = concat_ws("\n", "question", "answer")
        question = col("question").cast("string")
    else:
        text = col("text").cast("string")
        question = coalesce(
            nullif(regexp_extract(text, _BEFORE_LAST_SENTENCE, 0), lit("")), text
        )
    items_df = benchmark.select(
        col("item_id").cast("long"), text.alias("text"), question.alias("question")
    ).distinct()
    column_types = {
        "terms": "array<long>",
        "question_words": "long",
        "excerpts": "array<array<long>>",
    }
    analysed_df = with_text_columns(
        items_df, _analyse_items, column_types, col("question")
    )
    return materialise(
        analysed_df.where("size(terms) > 0").select("item_id", *column_types)
    )


def _build_matchers(benchmark: DataFrame, rules: MatchRules) -> Iterator[Matcher]:
    """Yield one matcher per shard of about ``INDEX_WORDS`` words.

    All shards use the statistics of the whole benchmark, so sharding does not affect scores.
    """
    items_df = _prepare_benchmark_items(benchmark)
    excerpts_df = items_df.selectExpr(
        "posexplode(excerpts) AS (place, excerpt)", "size(terms) AS words"
    )
    totals_df = excerpts_df.selectExpr(
        "count(*)", "avg(size(excerpt))", "sum(words) FILTER (WHERE place = 0)"
    )
    num_excerpts, mean_length, num_words = totals_df.first()
    doc_freqs_df = (
        excerpts_df.selectExpr("explode(array_distinct(excerpt)) AS term")
        .groupBy("term")
        .count()
    )
    num_shards = math.ceil((num_words or 0) / INDEX_WORDS)
    for shard in range(num_shards):
        shard_df = items_df.where(
            pmod(xxhash64("item_id", "terms"), lit(num_shards)) == shard
        ).drop("excerpts")
        vocab = (
            doc_freqs_df.join(
                shard_df.selectExpr("explode(terms) AS term").distinct(), "term"
            )
            .toArrow()
            .sort_by("term")
        )
        if len(vocab):
            stats = bm25.CorpusStats(
                num_excerpts,
                mean_length,
                vocab["term"].to_numpy(),
                vocab["count"].to_numpy(),
            )
            yield Matcher(shard_df.toArrow(), stats, rules)
