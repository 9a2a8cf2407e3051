"""Sequence packing of tokenized documents for training, using the sum-of-squares bin packing algorithm.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm keeps open sequences
evenly distributed over gap sizes (remaining capacity), so a later piece is likely to fill a gap exactly.
Unmodified, it would keep opening sequences even as the input runs out, so once it has opened as many as the total
token count can fill, it opens another only if the piece fits in no existing sequence.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillstream.llm import ragged
from tillstream.llm.runtime import (
    select_id_and_text,
    chunk_batches,
    ship_library,
    checkpoint_to_storage,
    temp_column_name,
    with_struct_fields,
)
from tillstream.llm.tokens import BroadcastTokenizer

_LAST_RESORT, _IMPOSSIBLE = 1 << 40, 1 << 50


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, where ``start`` is the piece's token offset in the document and
    ``ids`` holds little-endian uint32 values. A null or empty text produces one piece containing only the end id.
    Each row is split independently, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text"):
            ids, offsets = tokenizer.encode(batch["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_indices = ragged.parent_indices(piece_counts)
            piece_indices = ragged.concat_ranges(0, piece_counts)
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": ragged.to_binary(ids, bounds),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, pieces_per_task: int = 20_000
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row of :func:`split_into_pieces`.

    Pieces are hash-partitioned, so every task sees the same length distribution regardless of input order or source,
    and each partition is packed longest first. The result does not depend on the input partitioning. Other columns
    are preserved, duplicate rows are each packed, and empty input produces empty output.
    """
    ship_library(pieces.sparkSession)
    pieces = checkpoint_to_storage(pieces, "pieces")
    num_partitions = max(1, math.ceil(pieces.count() / pieces_per_task))

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def assign_sequences(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        packer = None
        for partition_ids, token_totals, lengths in batches:
            packer = packer or SumOfSquaresPacker(capacity, token_totals[0].as_py())
            local_ids, offsets = np.array(
                [packer.place(length) for length in lengths.to_pylist()]
            ).T
            sequence_ids = local_ids * num_partitions + partition_ids.to_numpy()
            yield pa.StructArray.from_arrays(
                [sequence_ids, offsets], ["sequence_id", "offset"]
            )

    partition_col = temp_column_name()
    total_col = temp_column_name()
    partitioned = (
        pieces.withColumn(
            partition_col,
            pmod(xxhash64("doc_id", "piece", "length"), lit(num_partitions)).cast(
                "int"
            ),
        )
        .repartitionById(num_partitions, partition_col)
        .withColumn(total_col, F.sum("length").over(Window.partitionBy(partition_col)))
        .sortWithinPartitions(desc("length"), "doc_id", "piece")
    )
    return with_struct_fields(
        partitioned,
        assign_sequences.asNondeterministic()(partition_col, total_col, "length"),
    ).drop(partition_col, total_col)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_pieces` into ``(sequence_id, doc_ids, lengths, ids)``; use ``lengths`` for attention masks."""
    members = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .selectExpr(
            "sequence_id",
            "members.doc_id AS doc_ids",
            "members.length AS lengths",
            "aggregate(members.ids, X'', (joined, piece) -> concat(joined, piece)) AS ids",
        )
    )


class SumOfSquaresPacker:
    """An online bin packer that minimises the sum, over gap sizes, of the squared number of open sequences."""

    def __init__(self, capacity: int, total_tokens: int) -> None:
        self._capacity = capacity
        self._fillable = total_tokens // capacity
        self._opened = 0
        self._with_gap: dict[int, list[int]] = defaultdict(list)
        # Change in the objective when a sequence leaves or enters each gap size. Empty and full sequences are excluded.
        self._leaving = np.append(np.full(capacity, _IMPOSSIBLE), 0)
        self._arriving = np.append(0, np.ones(capacity, np.int64))

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return ``(sequence_id, offset)``. Ties go to the tightest fit."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, got {length}"
            )
        remaining = int(
            (
                self._leaving[length:] + self._arriving[: self._capacity + 1 - length]
            ).argmin()
        )
        gap = remaining + length
        if gap == self._capacity:
            sequence_id, self._opened = self._opened, self._opened + 1
            self._leaving[gap] = 0 if self._opened < self._fillable else _LAST_RESORT
        else:
            sequence_id = self._with_gap[gap].pop()
            self._recount(gap)
        if remaining:
            self._with_gap[remaining].append(sequence_id)
            self._recount(remaining)
        return sequence_id, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._with_gap[gap])
        self._leaving[gap] = 1 - 2 * count if count else _IMPOSSIBLE
        self._arriving[gap] = 1 + 2 * count
