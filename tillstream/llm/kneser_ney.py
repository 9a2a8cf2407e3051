"""An unpruned, interpolated modified Kneser-Ney n-gram model, trained on a corpus and used to compute perplexity.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

A text is tokenized into words, with A to Z lower-cased, followed by an end token; ``order - 1`` begin tokens provide
the initial context. Word ids are assigned roughly by frequency, so n-grams compress well. Counting then takes one
shuffle per order, highest first. Each distinct n-gram emits two records to the next lower order: a continuation count
for its suffix, and context statistics for its prefix. Records are always keyed by the full n-gram and pre-aggregated
before the shuffle, so frequent words and contexts do not cause skew.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.llm import parcels, ragged
from tillstream.llm.hash_arrays import HashArrays
from tillstream.llm.runtime import (
    freeing_shuffles,
    chunk_batches,
    ship_library,
    with_text_columns,
)
from tillstream.llm.words import Words, extend_hashes, hash_columns
from tillstream.tables.folders import Folder

# Id 0 is reserved for out-of-vocabulary words.
_BEGIN_ID, _FIRST_WORD_ID = 1, 2
_END_HASH = 0

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
_FALLBACK_DISCOUNTS = (0, 0.5, 1, 1.5)

# Per n-gram: its count and, as a context, the total count of its successors and how many have count 1, 2 and 3+.
_NUM_STATS = 5

# Per table: the number of entries with a nonzero count, the sum of the counts, and how many counts are 1, 2, 3 and 4.
_SUMMARY_FIELDS = ("types", "total", "n1", "n2", "n3", "n4")

_SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
    "perplexity": "double",
}


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored at ``path``. ``summaries`` holds statistics for the vocabulary, then for each order."""

    path: str
    order: int
    shards: int
    shards_per_file: int
    summaries: Sequence[dict[str, int]] = ()

    @classmethod
    def train(cls, documents: DataFrame, path: str, order: int = 3) -> "LanguageModel":
        """Train a model on the ``text`` column and save it to ``path``, a new directory accessible to all executors.

        A null or blank text contributes only the end token, and duplicate rows are each counted. Empty input produces
        a model that treats every token as out-of-vocabulary, with probability 1. Other columns are ignored.
        """
        spark = documents.sparkSession
        folder = Folder(spark, path)
        if order < 1:
            raise ValueError(f"order must be at least 1, got {order}")
        if folder.exists():
            raise FileExistsError(path)
        ship_library(spark)
        texts = documents.select(col("text").cast("string"))
        route = parcels.Route.for_texts(texts)
        model = cls(folder.uri, order, route.buckets, route.per_task)
        model._count(texts, route)
        folder.write_text(
            "model.json",
            json.dumps(asdict(model) | {"summaries": model._summarise(spark)}),
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model saved by a completed :meth:`train` run."""
        folder = Folder(spark, path)
        return cls(**json.loads(folder.read_text("model.json")) | {"path": folder.uri})

    @property
    def training_tokens(self) -> int:
        """The number of tokens in the training corpus, including end tokens."""
        return self.summaries[0]["total"]

    def score(self, documents: DataFrame) -> DataFrame:
        """Score every row without a shuffle, adding or replacing the following columns.

        ``n_tokens`` is the token count and ``n_known`` the in-vocabulary token count. ``score`` is the text's log10
        probability and ``perplexity`` its per-token perplexity. ``base_score`` is the log10 probability under a unigram
        model with add-0.5 smoothing. A null or blank text is scored as a single end token.
        """
        return with_text_columns(
            documents,
            self._score,
            _SCORE_FIELDS,
            portion_bytes=parcels.TEXT_BYTES_PER_PORTION,
        )

    def _table(self, size: int) -> HashArrays:
        """Return the table of n-grams with ``size`` tokens. Size 0 is the vocabulary, with each word's count and id."""
        name, width = (
            (f"{size}-grams", 1 if size == self.order else _NUM_STATS)
            if size
            else ("words", 2)
        )
        return HashArrays(
            f"{self.path}/{name}",
            self.shards,
            self.shards_per_file,
            width,
            "<u4" if size else "<u8",
        )

    def _count(self, texts: DataFrame, route: parcels.Route) -> None:
        word_counts = texts.mapInArrow(
            partial(_emit_word_counts, route=route), parcels.SCHEMA
        )
        _run_write_tasks(
            route.gather(word_counts, 2, partial(_write_vocabulary, self._table(0)))
        )
        emit_ngrams = partial(
            _emit_highest_order_ngrams,
            vocabulary=self._table(0),
            order=self.order,
            route=route,
        )
        ngrams = texts.mapInArrow(emit_ngrams, parcels.SCHEMA)
        for size in range(self.order, 0, -1):
            table = self._table(size)
            ngrams = route.gather(
                ngrams, size + table.width, partial(_write_ngrams, table, size, route)
            )
        _run_write_tasks(ngrams)

    def _summarise(self, spark: SparkSession) -> list[dict[str, int]]:
        def summarise_file(size: int, file_index: int) -> dict[str, int]:
            rows, frequencies = self._table(size).distinct_rows(file_index)
            counts = rows[:, 0].astype(np.int64)
            stats = [
                (counts > 0) @ frequencies,
                counts @ frequencies,
                *((counts == count) @ frequencies for count in range(1, 5)),
            ]
            return {"size": size} | dict(zip(_SUMMARY_FIELDS, map(int, stats)))

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file_index in (
                file_index
                for batch in batches
                for file_index in batch["id"].to_pylist()
            ):
                yield pa.RecordBatch.from_pylist(
                    [summarise_file(size, file_index) for size in range(self.order + 1)]
                )

        schema = ", ".join(f"{name} long" for name in ("size", *_SUMMARY_FIELDS))
        totals = (
            spark.range(self._table(0).files)
            .mapInArrow(summarise_partition, schema)
            .groupBy("size")
            .sum(*_SUMMARY_FIELDS)
        )
        return [dict(zip(_SUMMARY_FIELDS, row[1:])) for row in sorted(totals.collect())]

    def _score(self, texts: pa.Array) -> dict:
        counts, ids, offsets = _look_up_tokens(texts, self._table(0))
        vocab_size = self.summaries[0]["types"] + 1
        unigram_log_probs = np.log10(
            (counts + 0.5) / (self.training_tokens + 0.5 * vocab_size)
        )
        padded = _pad_ids(ids, offsets, self.order)
        scores = np.add.reduceat(
            np.log10(self._probabilities(padded, 1 / vocab_size)[padded != _BEGIN_ID]),
            offsets[:-1],
        )
        return {
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
            "base_score": np.add.reduceat(unigram_log_probs, offsets[:-1]),
            "score": scores,
            "perplexity": 10 ** (-scores / np.diff(offsets)),
        }

    def _probabilities(self, ids: np.ndarray, uniform_prob: float) -> np.ndarray:
        """Return each token's probability given its context. An unseen context backs off to the lower order."""
        unigram_summary = self.summaries[1]
        context_stats = np.array(
            [
                unigram_summary["total"],
                unigram_summary["n1"],
                unigram_summary["n2"],
                unigram_summary["types"]
                - unigram_summary["n1"]
                - unigram_summary["n2"],
            ]
        )
        probs = np.full(len(ids), uniform_prob)
        hashes = 0
        lookup_mask = ids > 0
        for size in range(1, self.order + 1):
            table = self._table(size)
            discounts = _discounts(self.summaries[size])
            hashes = extend_hashes(hashes, ids)
            # A leading padding row makes ``stats[:-1]`` the statistics of the previous token.
            stats = np.zeros((len(ids) + 1, table.width))
            stats[1:][lookup_mask] = (
                _look_up_distinct if size == 1 else HashArrays.look_up
            )(table, hashes[lookup_mask])
            count, total = stats[1:, 0], context_stats[..., 0]
            mass = (
                count
                - discounts[np.minimum(count, 3).astype(int)]
                + context_stats[..., 1:] @ discounts[1:] * probs
            )
            np.divide(mass, total, out=probs, where=total > 0)
            if size < self.order:
                context_stats = stats[:-1, 1:]
                hashes = np.roll(hashes, 1)
                lookup_mask = ((count > 0) | (ids == _BEGIN_ID)) & (
                    context_stats[:, 0] > 0
                )
        return probs


def _discounts(summary: dict[str, int]) -> np.ndarray:
    count_of_counts = np.array([summary[name] for name in ("n1", "n2", "n3", "n4")])
    if count_of_counts.all():
        counts = np.arange(1, 4)
        estimates = (
            counts
            - (counts + 1)
            * count_of_counts[0]
            / (count_of_counts[0] + 2 * count_of_counts[1])
            * count_of_counts[1:]
            / count_of_counts[:-1]
        )
        if estimates.min() > 0:
            return np.append(0, estimates)
    return np.array(_FALLBACK_DISCOUNTS)


def _run_write_tasks(df: DataFrame) -> None:
    """Execute ``df`` with a no-op sink, for the files that its tasks write as a side effect."""
    with freeing_shuffles(df.sparkSession):
        df.write.format("noop").mode("append").save()


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return np.insert(
        words.hashes(), words.offsets[1:], _END_HASH
    ), words.offsets + np.arange(len(words.offsets))


def _look_up_tokens(
    texts: pa.Array, vocabulary: HashArrays
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's training count and id, and the token offsets of the texts."""
    hashes, offsets = _token_hashes(texts)
    return *_look_up_distinct(vocabulary, hashes).T, offsets


def _look_up_distinct(table: HashArrays, hashes: np.ndarray) -> np.ndarray:
    encoded = pa.array(hashes).dictionary_encode()
    return table.look_up(encoded.dictionary.to_numpy()).take(
        encoded.indices.to_numpy(), axis=0
    )


def _pad_ids(ids: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    return np.insert(ids, np.repeat(offsets[:-1], order - 1), _BEGIN_ID)


def _emit_word_counts(
    batches: Iterator[pa.RecordBatch], route: parcels.Route
) -> Iterator[pa.RecordBatch]:
    # Words repeat so often that pre-aggregating larger chunks shuffles far fewer records.
    for batch in chunk_batches(batches, "text", 2 * parcels.TEXT_BYTES_PER_PORTION):
        hashes, counts = np.unique(_token_hashes(batch["text"])[0], return_counts=True)
        sort_indices = np.argsort(hashes % route.buckets, kind="stable")
        yield route.send(
            hashes[sort_indices] % route.buckets,
            [hashes[sort_indices], counts[sort_indices]],
        )


def _write_vocabulary(
    vocabulary: HashArrays, buckets: parcels.Buckets
) -> list[pa.RecordBatch]:
    with vocabulary.writer() as write:
        for shard, (signed_hashes, partial_counts) in buckets:
            hashes = signed_hashes.view(np.uint64)
            first_indices, (counts,) = _sum_by_hash(
                hashes, np.argsort(hashes), [partial_counts]
            )
            ranks = np.argsort(np.argsort(-counts, kind="stable"))
            write(
                shard,
                hashes[first_indices],
                np.stack([counts, _FIRST_WORD_ID + ranks * vocabulary.shards + shard]),
            )
    return []


def _emit_highest_order_ngrams(
    batches: Iterator[pa.RecordBatch],
    vocabulary: HashArrays,
    order: int,
    route: parcels.Route,
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text", parcels.TEXT_BYTES_PER_PORTION):
        padded = _pad_ids(*_look_up_tokens(batch["text"], vocabulary)[1:], order)
        ends = np.flatnonzero(padded != _BEGIN_ID)
        yield _combine_and_emit(
            route,
            [padded[ends - lag] for lag in reversed(range(order))],
            [np.ones_like(ends)],
        )


def _write_ngrams(
    table: HashArrays, size: int, route: parcels.Route, buckets: parcels.Buckets
) -> Iterator[pa.RecordBatch]:
    """Write each bucket's n-grams, and emit continuation counts and context statistics for the next lower order."""
    with table.writer() as write:
        for shard, records in buckets:
            hashes = hash_columns(records[:size])
            first_indices, stats = _sum_by_hash(
                hashes, np.argsort(hashes), records[size:]
            )
            write(shard, hashes[first_indices], np.stack(stats))
            if size > 1:
                nonzero = np.flatnonzero(stats[0])
                ngrams, counts = (
                    records[:size].take(first_indices[nonzero], axis=1),
                    stats[0][nonzero],
                )
                yield _combine_and_emit(
                    route, ngrams[1:], [counts > 0, None, None, None, None]
                )
                yield _combine_and_emit(
                    route,
                    ngrams[:-1],
                    [None, counts, counts == 1, counts == 2, counts > 2],
                )


def _combine_and_emit(
    route: parcels.Route, ngrams: np.ndarray | list, stats: list[np.ndarray | None]
) -> pa.RecordBatch:
    """Sum ``stats`` per n-gram. One sort groups the n-grams and orders each block by first id for better compression."""
    hashes = hash_columns(ngrams)
    bucket = hashes % route.buckets
    bits = (64 - route.buckets.bit_length()) // 2
    first_id = np.minimum(ngrams[0], (1 << bits) - 1).view(np.uint64)
    first_indices, sums = _sum_by_hash(
        hashes,
        np.argsort((bucket << bits | first_id) << bits | hashes >> (64 - bits)),
        stats,
    )
    return route.send(
        bucket[first_indices], [*(ids[first_indices] for ids in ngrams), *sums]
    )


def _sum_by_hash(
    hashes: np.ndarray, order: np.ndarray, stats: np.ndarray | list
) -> tuple[np.ndarray, list]:
    """Return the first index and summed ``stats`` of each run of equal hashes in ``order``. ``None`` means all zeros."""
    starts = ragged.run_starts(hashes[order])
    bounds = np.append(starts, len(order))
    sums = [
        (
            0 * starts
            if stat is None
            else np.diff(ragged.sizes_to_offsets(stat[order])[bounds])
        )
        for stat in stats
    ]
    return order[starts], sums
