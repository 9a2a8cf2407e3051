"""Order MinHash fingerprints, built from native Spark expressions with no shuffle and no Python UDFs.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer of a text is tagged with
its occurrence number, so repeats are counted. For each of several random permutations, the smallest few k-mers are
selected, restored to text order, and hashed as one tuple. Unlike with plain MinHash, two texts therefore match only
to the extent that they have the same k-mers *in the same order*.

The permutations are rotations of a single hash ring: a permutation's smallest k-mers are those following its start
point on the ring. Each text is thus sorted once, and each permutation costs a binary search instead of a full scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillstream.functions.arrays import bind, bisect_left

# Chinese and Japanese do not separate words with spaces, so each ideograph is treated as a word.
WORD = r"[^\s\u4E00-\u9FFF]+|\S"
CHARACTER = r"(?s)."

# A k-mer is packed into a long (hash in the high 32 bits, position in the low 32), so a plain sort orders by both.
_POSITION_BITS = 32
_HASH_MASK = -(1 << _POSITION_BITS)


def fingerprint(
    text: Column, k: int = 2, tuple_size: int = 2, tuples: int = 64, symbol: str = WORD
) -> Column:
    """Return a text's signature as an array of ``tuples`` integers. A k-mer is ``k`` consecutive ``symbol`` matches.

    A text with fewer than ``k`` symbols is a single k-mer, so null, empty and blank texts share one fingerprint.
    With fewer than ``tuple_size`` k-mers, a tuple repeats them. Hash ties are broken by position.
    Identical texts have identical fingerprints, regardless of other rows and columns.
    """
    if min(k, tuple_size, tuples) < 1:
        raise ValueError("k, tuple_size and tuples must be positive")
    symbols = regexp_extract_all(coalesce(text, lit("")), lit(symbol), 0)
    kmers = bind(symbols, lambda matches: _sorted_kmers(matches, k))
    start_points = expr(
        f"array({', '.join(f'{(i << 64) // tuples - (1 << 63)}L' for i in range(tuples))})"
    )

    def build_signature(ring: Column) -> Column:
        start_indices = transform(start_points, lambda point: bisect_left(ring, point))
        return transform(
            start_indices,
            lambda start_index: _tuple_hash(ring, start_index, tuple_size),
        )

    return bind(bind(kmers, _build_hash_ring), build_signature)


def estimate_similarity(left: Column, right: Column, tuple_size: int = 2) -> Column:
    """Return the fraction of matching tuples raised to the power ``1 / tuple_size``, a similarity from 0 to 1.

    This approximates the weighted Jaccard similarity of the k-mers if their order is preserved, and is lower otherwise.
    """
    num_matches = size(
        F.filter(zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match)
    )
    return F.pow(num_matches / size(left), 1 / tuple_size)


def to_hex(signature: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per tuple."""
    digits = transform(
        signature, lambda value: lpad(F.hex(value.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return lower(array_join(digits, ""))


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(_HASH_MASK).bitwiseOR(position)


def _sorted_kmers(symbols: Column, k: int) -> Column:
    def encode_kmer(start: Column) -> Column:
        return _pack_hash_and_position(
            xxhash64(
                *(
                    get(symbols, start + offset if offset else start)
                    for offset in range(k)
                )
            ),
            start,
        )

    return sort_array(
        transform(sequence(lit(0), greatest(size(symbols) - k, lit(0))), encode_kmer)
    )


def _build_hash_ring(kmers: Column) -> Column:
    """Rehash each of the sorted k-mers with its occurrence number, and sort by the new hash."""

    def rehash_with_occurrence(kmer: Column, index: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(_HASH_MASK)
        occurrence = when(
            get(kmers, index - 1) >= kmer_hash, index - bisect_left(kmers, kmer_hash)
        ).otherwise(0)
        return _pack_hash_and_position(
            xxhash64(kmer_hash + occurrence), kmer.bitwiseAND(~_HASH_MASK)
        )

    return sort_array(transform(kmers, rehash_with_occurrence))


def _tuple_hash(ring: Column, start_index: Column, tuple_size: int) -> Column:
    def swap_hash_and_position(offset: Column) -> Column:
        kmer = get(ring, (start_index + offset) % size(ring))
        return shiftleft(kmer, _POSITION_BITS).bitwiseOR(
            shiftrightunsigned(kmer, _POSITION_BITS)
        )

    in_text_order = sort_array(
        transform(lit(list(range(tuple_size))), swap_hash_and_position)
    )
    return F.hash(transform(in_text_order, lambda kmer: kmer.bitwiseAND(~_HASH_MASK)))
