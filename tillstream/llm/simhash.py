"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one segment differs
in at most one bit. That segment matches either exactly or once the bit is masked as a wildcard. Using fewer, longer
segments than the ``d + 1`` required for exact matching produces far fewer false-positive candidates.

Exact duplicates never generate candidate pairs. Fingerprints are deduplicated first, those sharing a segment value
form a *cell*, and only cells are indexed, so each variant matches at most two cells. Large cells are hash-partitioned
into blocks that are compared in parallel, and each task emits a spanning forest of the edges it finds. The forests are
merged in partitions of bounded size, so iterative joins are needed only for components that span several partitions.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillstream.llm import ragged
from tillstream.llm.runtime import ship_library, temp_column_name, with_text_columns
from tillstream.llm.words import Words
from tillstream.operators.graph import connected_components
from tillstream.operators.skew import salted_join
from tillstream.session import materialise, materialise_with_count

SEED = 42
BLOCK_SIZE = 4096

_FINGERPRINTS_PER_TASK = 5_000
_EDGES_PER_TASK = 500_000
_PAIRS_PER_BATCH = 1 << 20
_MIN_PAIRS_FOR_MATRIX = 1 << 15
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint``, a long holding the bitwise majority vote of the XXH64 hashes of the text's shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts, and a tied vote gives
    a 0 bit. A text shorter than ``shingle_words`` is a single shingle, and a null or blank text has fingerprint 0.
    """
    return with_text_columns(
        documents,
        partial(_compute_fingerprints, width=shingle_words),
        {"fingerprint": "long"},
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates. Other columns are ignored.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum ``doc_id``
    in the connected component. Rows with a null ``doc_id`` are grouped like any other; a group with only null ids has
    a null ``component_id``. Null and blank texts form one group. Empty input returns no rows.
    """
    fingerprints = with_fingerprints(documents, shingle_words).select(
        "doc_id", "fingerprint"
    )
    grouped, row_count = materialise_with_count(
        _with_groups(fingerprints, max_distance)
    )
    # Materialise because Spark cannot split a skewed join whose other side comes directly from an aggregation.
    component_ids = materialise(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return salted_join(grouped, component_ids, "group", "inner", row_count).drop(
        "group"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by the smallest text hash.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    )
    fingerprints = with_fingerprints(documents, shingle_words).select(
        row_key.alias("identity"), "fingerprint"
    )
    key_col = temp_column_name()
    keys_to_keep = (
        _with_groups(fingerprints, max_distance)
        .groupBy("group")
        .agg(F.min("identity").alias(key_col))
        .select(key_col)
    )
    return (
        documents.withColumn(key_col, row_key)
        .dropDuplicates([key_col])
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col)
    )


def build_similarity_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(source, target)`` edges with the same connected components as all pairs within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be 0 to 63, got {max_distance}")
    ship_library(fingerprints.sparkSession)
    num_segments = max_distance // 2 + 1
    segment_bounds = [
        64 * segment // num_segments for segment in range(num_segments + 1)
    ]
    distinct_df, distinct_count = materialise_with_count(
        fingerprints.select("fingerprint").distinct()
    )
    # Materialised data keeps its shuffle partitions, even empty ones. Use at least two, because Spark would skip
    # later shuffles after a coalesce to a single partition.
    num_partitions = max(2, distinct_count // _FINGERPRINTS_PER_TASK)
    blocks = materialise(
        _blocks(distinct_df.coalesce(num_partitions), distinct_count, segment_bounds)
    ).coalesce(num_partitions)
    candidates = _pairs_within_cells(blocks).unionByName(
        _pairs_one_bit_apart(blocks, segment_bounds)
    )
    for side in ("left", "right"):
        members = blocks.select(
            struct("cell.*", "block").alias(side),
            col("members").alias(f"{side}_members"),
        )
        candidates = candidates.join(members, side)
    verify_pairs = partial(_verify_candidate_pairs, max_distance=max_distance)
    return candidates.select("left_members", "right_members").mapInArrow(
        verify_pairs, "source long, target long"
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> dict:
    words = Words.of(pc.ascii_lower(texts)).spaced()
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_indices = ragged.parent_indices(shingle_counts)
    first_words = ragged.concat_ranges(words.offsets[:-1], shingle_counts)
    last_words = np.minimum(first_words + width, words.offsets[text_indices + 1]) - 1
    spans = map(
        slice, memoryview(words.starts[first_words]), memoryview(words.ends[last_words])
    )
    shingles = map(words.data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_words)
    )
    # A histogram per byte takes 8 passes over the hashes, whereas counting each bit would take 64.
    votes = [
        np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(votes) > shingle_counts[:, None]
    return {
        "fingerprint": np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
    }


def _with_groups(df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group``, the minimum fingerprint in each row's connected component."""
    df, row_count = materialise_with_count(df)
    components = connected_components(
        _contract_edges(build_similarity_edges(df, max_distance))
    ).toDF("fingerprint", "group")
    joined = salted_join(df, components, "fingerprint", "left", row_count)
    return joined.withColumn("group", coalesce("group", "fingerprint"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract the components within each partition into star graphs, preserving overall connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            yield _spanning_forest(
                *(
                    column.to_numpy()
                    for column in pa.Table.from_batches(partition_batches).columns
                )
            )

    edges, edge_count = materialise_with_count(edges)
    return edges.repartition(edge_count // _EDGES_PER_TASK + 1).mapInArrow(
        contract_partition, edges.schema
    )


def _blocks(
    distinct_df: DataFrame, distinct_count: int, segment_bounds: list[int]
) -> DataFrame:
    """Group fingerprints by cell into ``(cell, blocks, block, members)`` rows of up to about ``BLOCK_SIZE`` members."""
    masks = np.array(
        [(1 << end) - (1 << start) for start, end in pairwise(segment_bounds)],
        np.uint64,
    ).view(np.int64)
    cells = [
        struct(
            lit(segment).alias("segment"),
            col("fingerprint").bitwiseAND(mask).alias("bits"),
        )
        for segment, mask in enumerate(masks.tolist())
    ]
    members = distinct_df.select("fingerprint", explode(array(cells)).alias("cell"))
    block_counts = members.groupBy("cell").agg(
        ceil(count("*") / BLOCK_SIZE).alias("blocks")
    )
    return (
        salted_join(members, block_counts, "cell", "inner", distinct_count * len(cells))
        .groupBy(
            "cell", "blocks", pmod(xxhash64("fingerprint"), "blocks").alias("block")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )


def _block_key(bits: Column, block_col: str) -> Column:
    return struct("segment", bits.alias("bits"), col(block_col).alias("block"))


def _pairs_within_cells(blocks: DataFrame) -> DataFrame:
    candidate_blocks = blocks.where("blocks > 1 OR size(members) > 1")
    pairs = candidate_blocks.selectExpr(
        "cell.*", "block", "explode(sequence(block, blocks - 1)) AS other"
    )
    bits = col("bits")
    return pairs.select(
        _block_key(bits, "block").alias("left"),
        _block_key(bits, "other").alias("right"),
    )


def _pairs_one_bit_apart(blocks: DataFrame, segment_bounds: list[int]) -> DataFrame:
    """Pair the blocks of cells that differ in exactly one bit, joining on the variant with that bit cleared."""
    bit_positions = sequence(
        get(lit(segment_bounds), col("segment")),
        get(lit(segment_bounds), col("segment") + 1) - 1,
    )
    variants = (
        blocks.select("cell.*", "block")
        .withColumn("wildcard", explode(bit_positions))
        .withColumn("variant", expr("bits & ~shiftleft(1L, wildcard)"))
    )
    bit_unset_df = variants.where("bits = variant").select(
        "wildcard", "variant", "segment", "block"
    )
    bit_set_df = variants.where("bits != variant").selectExpr(
        "wildcard", "variant", "block AS other"
    )
    return bit_unset_df.join(bit_set_df, ["variant", "wildcard"]).select(
        _block_key(col("variant"), "block").alias("left"),
        _block_key(expr("variant | shiftleft(1L, wildcard)"), "other").alias("right"),
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_large = (
            np.prod([side.value_lengths() for side in batch.columns], axis=0)
            >= _MIN_PAIRS_FOR_MATRIX
        )
        for sources, targets in chain(
            _expand_small_block_pairs(batch.filter(~is_large)),
            _broadcast_large_block_pairs(batch.filter(is_large)),
        ):
            matches = np.nonzero(
                np.bitwise_count((sources ^ targets).view(np.uint64)) <= max_distance
            )
            yield _spanning_forest(sources[matches], targets[matches])


def _expand_small_block_pairs(
    block_pairs: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cross products of many small block pairs as chunks of aligned, flat arrays."""
    left, right = (side.flatten().to_numpy() for side in block_pairs.columns)
    left_sizes, right_sizes = (
        side.value_lengths().to_numpy() for side in block_pairs.columns
    )
    row_indices = ragged.parent_indices(left_sizes)
    right_starts = ragged.sizes_to_offsets(right_sizes)[row_indices]
    pair_counts = right_sizes[row_indices]
    for chunk in ragged.chunk_slices(pair_counts, _PAIRS_PER_BATCH):
        yield np.repeat(left[chunk], pair_counts[chunk]), right[
            ragged.concat_ranges(right_starts[chunk], pair_counts[chunk])
        ]


def _broadcast_large_block_pairs(
    block_pairs: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the cross product of each large block pair in chunks, using NumPy broadcasting to avoid copies."""
    for left, right in zip(*block_pairs.columns):
        left_members = left.values.to_numpy()
        right_members = right.values.to_numpy()
        chunk_size = _PAIRS_PER_BATCH // len(right) + 1
        for start in range(0, len(left_members), chunk_size):
            yield np.broadcast_arrays(
                left_members[start : start + chunk_size, None], right_members
            )


def _spanning_forest(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to its root, the minimum node in its connected component."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"source": nodes[is_non_root], "target": nodes[roots[is_non_root]]}
    )
