"""Parallel reading and writing of a corpus stored as entropy-coded token ids.

A dataset is a directory with the following layout. All numbers are little-endian.

``frequencies``
    The frequency table shared by all blocks: an unsigned 32-bit frequency per token id, then the table's CRC-32.
``blocks/*.rans``
    Concatenated blocks of whole documents. A block holds one ``_DOCUMENT_DTYPE`` record per document, followed by the
    output of :meth:`rans.RansCoder.encode`.
``checkpoints``
    A Parquet index with one row per block: its location, ``doc_id`` range, global token offset, and CRC-32s of its
    bytes and token ids. It is written last and references only files from successful tasks.
"""

import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, expr, lit, xxhash64

from tillstream.llm import ragged, rans, storage
from tillstream.llm.runtime import (
    select_id_and_text,
    chunk_batches,
    row_position_hash,
    ship_library,
    checkpoint_to_storage,
)
from tillstream.llm.tokens import BroadcastTokenizer
from tillstream.session import materialise
from tillstream.tables.folders import Folder

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_CHECKPOINT_SCHEMA = (
    "part long, file string, offset long, size long, min_doc_id long, max_doc_id long, "
    "n_documents long, start long, n_tokens long, bytes_crc32 long, ids_crc32 long"
)
_BLOCKS_PER_READER = 8


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 24,
    tokens_per_block: int = 1 << 21,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new dataset at ``path`` in ``doc_id`` order.

    A null or empty text produces only ``end_id``, and a document longer than ``tokens_per_block`` gets its own block.
    Rows with a null ``doc_id`` come last. Rows that share a ``doc_id`` are all written, ordered by a hash of their
    token ids. Empty input produces a dataset with no blocks. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    uri = folder.uri
    tokenizer = BroadcastTokenizer(spark, tokenizer_path, end_id)
    id_dtype = np.dtype("<u2" if tokenizer.id_limit <= 1 << 16 else "<u4")
    tokenized = checkpoint_to_storage(
        _tokenize(documents, tokenizer, id_dtype), "token-ids"
    )
    token_counts = _count_ids(tokenized, tokenizer.id_limit, id_dtype)
    frequencies = rans.normalize_frequencies(token_counts)
    folder.write_bytes(
        "frequencies",
        frequencies.tobytes() + zlib.crc32(frequencies).to_bytes(4, "little"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.RansCoder(frequencies)
        partition_id = TaskContext.get().partitionId()
        file_name = f"blocks/{partition_id:07}-{uuid.uuid4().hex}.rans"
        token_offset = 0
        checkpoints = []
        with storage.create(f"{uri}/{file_name}") as file:
            for batch in chunk_batches(
                batches, "ids", tokens_per_block * id_dtype.itemsize
            ):
                block, metadata = _encode_block(
                    coder, batch["doc_id"], *ragged.from_binary(batch["ids"], id_dtype)
                )
                checkpoints.append(
                    {
                        "part": partition_id,
                        "file": file_name,
                        "offset": file.tell(),
                        "start": token_offset,
                        **metadata,
                    }
                )
                file.write(block)
                token_offset += metadata["n_tokens"]
        yield pa.RecordBatch.from_pylist(checkpoints, _arrow_schema(_CHECKPOINT_SCHEMA))

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("ids")]
    num_files = max(1, math.ceil(token_counts.sum() / tokens_per_file))
    # The position is a tiebreaker that lets range partitioning split any number of identical rows across files.
    partitioned = tokenized.withColumn(
        "position", row_position_hash(tokenized)
    ).repartitionByRange(num_files, *sort_keys, "position")
    sorted_df = partitioned.drop("position").sortWithinPartitions(*sort_keys)
    _to_global_offsets(
        materialise(sorted_df.mapInArrow(write_partition, _CHECKPOINT_SCHEMA))
    ).write.parquet(folder / "checkpoints")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset as one ``(doc_id, start, n_tokens, ids)`` row per document. A checksum mismatch fails the job.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    uri = Folder(spark, path).uri
    frequency_table = np.frombuffer(
        storage.map_or_read_file(f"{uri}/frequencies"), "<u4"
    ).copy()
    if zlib.crc32(frequency_table[:-1]) != frequency_table[-1]:
        raise ValueError(f"{path}/frequencies fails its checksum")

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.RansCoder(frequency_table[:-1])
        for batch in batches:
            for checkpoint in batch.to_pylist():
                yield _decode_block(
                    coder,
                    storage.read(
                        f"{uri}/{checkpoint['file']}",
                        checkpoint["offset"],
                        checkpoint["size"],
                    ),
                    checkpoint,
                )

    checkpoints = spark.read.schema(_CHECKPOINT_SCHEMA).parquet(f"{path}/checkpoints")
    partitioned = checkpoints.repartition(checkpoints.count() // _BLOCKS_PER_READER + 1)
    return partitioned.mapInArrow(
        read_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(
    documents: DataFrame, tokenizer: BroadcastTokenizer, id_dtype: np.dtype
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text"):
            ids, offsets = tokenizer.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ragged.to_binary(ids.astype(id_dtype), offsets),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        encode_partition, "doc_id long, ids binary"
    )


def _count_ids(tokenized: DataFrame, id_limit: int, id_dtype: np.dtype) -> np.ndarray:
    """Count each token id across the corpus. The data collected to the driver is bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(id_limit, np.int64)
        for batch in chunk_batches(batches, "ids"):
            local_counts += np.bincount(
                ragged.from_binary(batch["ids"], id_dtype)[0], minlength=id_limit
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "seen": local_counts[local_counts > 0]}
        )

    counts = np.zeros(id_limit, np.int64)
    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, seen long"
    )
    for token_id, total in partial_counts.groupBy("id").sum("seen").collect():
        counts[token_id] = total
    return counts


def _to_global_offsets(checkpoints: DataFrame) -> DataFrame:
    """Convert per-file token offsets to global offsets. The unpartitioned window processes only one row per file."""
    preceding_files = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    file_totals = checkpoints.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    file_offsets = file_totals.select(
        "part", coalesce(F.sum("total").over(preceding_files), lit(0)).alias("shift")
    )
    return (
        checkpoints.join(file_offsets, "part")
        .withColumn("start", expr("start + shift"))
        .drop("shift")
    )


def _encode_block(
    coder: rans.RansCoder, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> tuple[bytes, dict]:
    columns = [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(offsets)]
    block = np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE).tobytes() + coder.encode(
        ids
    )
    return block, {
        "size": len(block),
        "min_doc_id": pc.min(doc_ids).as_py(),
        "max_doc_id": pc.max(doc_ids).as_py(),
        "n_documents": len(doc_ids),
        "n_tokens": len(ids),
        "bytes_crc32": zlib.crc32(block),
        "ids_crc32": zlib.crc32(ids.astype("<u4")),
    }


def _decode_block(
    coder: rans.RansCoder, block: bytes, checkpoint: dict
) -> pa.RecordBatch:
    def verify_checksum(content: bytes | np.ndarray, checksum_key: str) -> None:
        if zlib.crc32(content) != checkpoint[checksum_key]:
            raise ValueError(
                f"the block at {checkpoint['offset']} of {checkpoint['file']} fails its checksum"
            )

    verify_checksum(block, "bytes_crc32")
    doc_headers = np.frombuffer(block, _DOCUMENT_DTYPE, checkpoint["n_documents"])
    ids = coder.decode(block[doc_headers.nbytes :], checkpoint["n_tokens"])
    verify_checksum(ids, "ids_crc32")
    offsets = ragged.sizes_to_offsets(doc_headers["n_tokens"])
    return pa.record_batch(
        {
            "doc_id": pa.array(
                doc_headers["doc_id"].copy(), mask=~doc_headers["has_id"]
            ),
            "start": checkpoint["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": ragged.to_binary(ids, offsets),
        }
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    arrow_types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema(
        [
            (name, arrow_types[type_name])
            for name, type_name in map(str.split, ddl.split(","))
        ]
    )
