"""A batched shuffle for the per-word records of a corpus that avoids the overhead of one Spark row per word.

Each map task serializes its records for a bucket into one compressed block (the ``parcel`` column). Spark shuffles the
blocks, and a reduce task receives the bucket's records as arrays. Records are columns of non-negative 64-bit integers.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from tillstream.llm import ragged
from tillstream.llm.runtime import chunk_batches

SCHEMA = "bucket int, parcel binary"

# Bytes of input text that a task processes per chunk, and bytes of input text whose records make up one bucket.
TEXT_BYTES_PER_PORTION = 4 << 20
TEXT_BYTES_PER_BUCKET = 4 << 20

# Above this many buckets, blocks would hold too few records, so the shuffle runs in multiple stages.
FAN_OUT = 1024

# Once there are enough tasks for all cores, each task processes up to this many buckets sequentially.
_BUCKETS_PER_TASK = 32

# Pairs of a bucket id and its records, as an array of shape (num_columns, num_records).
Buckets = Iterator[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class Route:
    """A multi-stage shuffle plan that routes records to one of ``buckets`` through successively narrower bucket ranges.

    Task ``t`` receives ``per_task`` consecutive buckets, starting at ``t * per_task``.
    """

    buckets: int
    per_task: int
    fan_out: int

    @classmethod
    def for_texts(cls, documents: DataFrame, fan_out: int | None = None) -> "Route":
        """Scale the bucket count with the corpus size, so that one bucket's per-word records fit in a task."""
        total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_buckets = total_bytes // TEXT_BYTES_PER_BUCKET + 1
        num_cores = documents.sparkSession.sparkContext.defaultParallelism
        return cls(
            num_buckets,
            min(num_buckets // (8 * num_cores) + 1, _BUCKETS_PER_TASK),
            fan_out or FAN_OUT,
        )

    def send(self, bucket: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Serialize records into ``SCHEMA`` rows. The records must be sorted by ``bucket``."""
        return _serialize_block(bucket.astype(np.int64), columns, self._spans()[0])

    def gather(
        self,
        blocks: DataFrame,
        columns: int,
        handler: Callable[[Buckets], Iterable[pa.RecordBatch]],
        schema: str = SCHEMA,
    ) -> DataFrame:
        """Shuffle the blocks and call ``handler`` in each task with its buckets in order, including empty ones."""
        for span, next_span in pairwise(self._spans()):
            salted = self._dealt(blocks, f"bucket + pmod(xxhash64(parcel), {span})")
            blocks = salted.mapInArrow(partial(_reroute_blocks, span=next_span), SCHEMA)
        placeholders = blocks.sparkSession.range(0, self.buckets, 1, 1).selectExpr(
            "int(id)", "binary(NULL)"
        )
        shuffled = self._dealt(
            blocks.union(placeholders), "bucket"
        ).sortWithinPartitions("bucket")
        return shuffled.mapInArrow(
            lambda batches: iter(handler(deserialize_buckets(batches, columns))), schema
        )

    def _spans(self) -> list[int]:
        """Return the bucket range width per stage, using the fewest stages. A uniform fan-out keeps blocks large."""
        num_stages = next(n for n in count(1) if self.fan_out**n >= self.buckets)
        stage_fan_out = math.ceil(self.buckets ** (1 / num_stages))
        return [
            stage_fan_out**remaining_stages
            for remaining_stages in reversed(range(num_stages))
        ]

    def _dealt(self, rows: DataFrame, bucket: str) -> DataFrame:
        partition_id = expr(f"int(pmod({bucket}, {self.buckets}) DIV {self.per_task})")
        return rows.repartitionById(
            math.ceil(self.buckets / self.per_task), partition_id
        )


def deserialize_buckets(batches: Iterable[pa.RecordBatch], columns: int) -> Buckets:
    """Deserialize ``SCHEMA`` rows one bucket at a time. The rows must be sorted by bucket."""
    runs = (
        batch[run_slice]
        for batch in batches
        for run_slice in ragged.run_slices(batch["bucket"].to_numpy())
    )
    for bucket, bucket_runs in groupby(runs, lambda run: run["bucket"][0].as_py()):
        rows = pa.Table.from_batches(bucket_runs).drop_null()
        yield bucket, (
            _deserialize_blocks(rows)[1:]
            if len(rows)
            else np.zeros((columns, 0), np.int64)
        )


def _reroute_blocks(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "parcel", TEXT_BYTES_PER_PORTION):
        records = _deserialize_blocks(batch)
        bucket, *columns = records[:, np.argsort(records[0], kind="stable")]
        yield _serialize_block(bucket, columns, span)


def _serialize_block(
    bucket: np.ndarray, columns: Sequence[np.ndarray], span: int
) -> pa.RecordBatch:
    """Encode one block per bucket range: record count, column count, column byte widths, then compressed byte planes."""
    bucket_offset = bucket % span
    columns = [
        np.ascontiguousarray(column).view("<u8") for column in (bucket_offset, *columns)
    ]
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    planes = [
        column.view(np.uint8)[byte::8].copy()
        for column, width in zip(columns, widths)
        for byte in range(width)
    ]
    starts = ragged.run_starts(bucket - bucket_offset)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, end in pairwise([*starts.tolist(), len(bucket)]):
        stream = compressor.compressobj(size=(end - start) * len(planes))
        parts = [(end - start).to_bytes(4), bytes([len(widths), *widths])]
        for plane in planes:
            parts += stream.compress(plane[start:end]), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        blocks.append(b"".join([*parts, stream.flush()]))
    base_buckets = (bucket - bucket_offset)[starts].astype(np.int32)
    return pa.record_batch(
        {"bucket": base_buckets, "parcel": pa.array(blocks, pa.binary())}
    )


def _deserialize_blocks(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode blocks into records, with the bucket id as the first column."""
    blocks = rows["parcel"].to_pylist()
    decompressor = zstandard.ZstdDecompressor()
    record_counts = [int.from_bytes(block[:4]) for block in blocks]
    num_columns = blocks[0][4]
    records = np.zeros((num_columns, sum(record_counts)), "<i8")
    record_bytes = records.view(np.uint8).reshape(num_columns, -1, 8)
    for block, (start, end) in zip(
        blocks, pairwise(ragged.sizes_to_offsets(record_counts))
    ):
        planes = np.frombuffer(
            decompressor.decompress(block[5 + num_columns :]), np.uint8
        ).reshape(-1, end - start)
        plane_positions = (
            (column, byte)
            for column, width in enumerate(block[5 : 5 + num_columns])
            for byte in range(width)
        )
        for plane, (column, byte) in zip(planes, plane_positions):
            record_bytes[column, start:end, byte] = plane
    records[0] += np.repeat(rows["bucket"].to_numpy(), record_counts)
    return records
