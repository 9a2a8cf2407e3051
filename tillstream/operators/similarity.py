"""Set and string similarity joins that avoid an all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    col,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from tillstream.operators.frames import union_by_name
from tillstream.operators.skew import salted_join
from tillstream.session import materialise, materialise_with_count

_ROUNDING_MARGIN = 1e-9

# Sets that share a prefix element are joined pairwise, so a small number yields enough pairs for one task.
_SETS_PER_TASK = 1_000


def find_similar_sets(
    members_df: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all set pairs with a Jaccard similarity of at least ``threshold``, given distinct ``(set, element)`` rows.

    Returns ``(set_a, set_b, similarity, size_a, size_b)`` with the smaller set first. Uses prefix
    filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008): similar
    sets must share one of their rarest elements, so an element common to most sets does not generate
    candidate pairs.
    """
    members_df, row_count = materialise_with_count(members_df)
    frequencies_df = members_df.groupBy("element").agg(count("*").alias("frequency"))
    enriched_df = salted_join(members_df, frequencies_df, "element", "inner", row_count)
    enriched_df = salted_join(
        enriched_df,
        _compute_prefixes(enriched_df, threshold, min_size),
        "set",
        "inner",
        row_count,
    )
    shared_elements_df = materialise(enriched_df.where("frequency > 1"))
    a_df = shared_elements_df.selectExpr(
        "set AS set_a",
        "size AS size_a",
        "as_smaller AS prefix_a",
        "element",
        "frequency",
    )
    b_df = shared_elements_df.selectExpr(
        "set AS set_b",
        "size AS size_b",
        "as_larger AS prefix_b",
        "element",
        "frequency",
    )
    candidates_df = materialise(_find_candidate_pairs(a_df, b_df, threshold, row_count))

    is_unchecked = col("frequency") > col("checked_up_to")
    a_suffix_df = salted_join(
        a_df.select("set_a", "element", "frequency"),
        candidates_df,
        "set_a",
        "inner",
        row_count,
        is_unchecked,
    )
    suffix_matches_df = a_suffix_df.join(
        b_df, ["set_b", "element"], "left_semi"
    ).withColumn("shared", lit(1))
    grouped_pairs = union_by_name([candidates_df, suffix_matches_df]).groupBy(
        "set_a", "set_b", "size_a", "size_b"
    )
    similar_pairs_df = grouped_pairs.agg(
        _jaccard(F.sum("shared")).alias("similarity")
    ).where(col("similarity") >= threshold)
    return similar_pairs_df.select("set_a", "set_b", "similarity", "size_a", "size_b")


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("size_a") + col("size_b") - overlap)


def _compute_prefixes(
    element_frequencies_df: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Compute each set's prefix as an element frequency cutoff (``up_to``) and a suffix size (``rest``).

    The suffix must be too small to reach the threshold on its own. The smaller set of a pair needs a
    higher overlap ratio, so its prefix is shorter. The window runs over frequencies, not elements.
    """
    set_window = Window.partitionBy("set")

    def find_shortest_prefix(min_overlap_ratio: float) -> Column:
        is_valid_prefix = (
            col("rest") / col("size") < min_overlap_ratio - _ROUNDING_MARGIN
        )
        return F.min(
            when(is_valid_prefix, struct(col("frequency").alias("up_to"), "rest"))
        )

    return (
        element_frequencies_df.groupBy("set", "frequency")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn(
            "rest", col("size") - F.sum("count").over(set_window.orderBy("frequency"))
        )
        .where(col("size") >= min_size)
        .groupBy("set", "size")
        .agg(
            find_shortest_prefix(2 * threshold / (1 + threshold)).alias("as_smaller"),
            find_shortest_prefix(threshold).alias("as_larger"),
        )
    )


def _find_candidate_pairs(
    a_df: DataFrame, b_df: DataFrame, threshold: float, row_count: int
) -> DataFrame:
    """Return the pairs whose prefix overlap (``shared``) plus suffix size could still reach the threshold."""
    checked_prefix = least("prefix_a", "prefix_b")
    prefix_dfs = a_df.where("frequency <= prefix_a.up_to"), b_df.where(
        "frequency <= prefix_b.up_to"
    ).drop("frequency")
    return (
        salted_join(
            *prefix_dfs, "element", "inner", row_count, rows_per_salt=_SETS_PER_TASK
        )
        .where("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .where(_jaccard(col("size_a")) >= threshold)
        .groupBy("set_a", "set_b", "size_a", "size_b", checked_prefix.alias("checked"))
        .agg(count("*").alias("shared"))
        .where(_jaccard(expr("least(shared + checked.rest, size_a)")) >= threshold)
        .selectExpr(
            "set_a",
            "set_b",
            "size_a",
            "size_b",
            "shared",
            "checked.up_to AS checked_up_to",
        )
    )


def explode_edit_keys(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Explode ``text_column`` into ``edit_key`` rows. Distinct strings share a key if and only if their edit distance is 1.

    A key encodes the prefix and suffix around one code point, or around the gap between two. Each side
    is a running XOR of hashed (code point, position) pairs, so the cost is linear in the string length.
    """
    code_points = array_append(regexp_extract_all(text_column, lit("(?s)."), 0), "")
    other_columns = [name for name in df.columns if name != text_column]
    code_points_df = df.repartition(id_column).withColumn("length", length(text_column))
    code_points_df = code_points_df.select(
        *other_columns, "length", posexplode(code_points).alias("position", "point")
    )
    forward_hash = xxhash64("point", "position")
    backward_hash = xxhash64("point", col("length") - col("position"))
    position_window = Window.partitionBy(id_column).orderBy("position")
    running_window = position_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hashes_df = code_points_df.withColumns(
        {
            "before": bit_xor(forward_hash)
            .over(running_window)
            .bitwiseXOR(forward_hash),
            "after": bit_xor(backward_hash)
            .over(full_window)
            .bitwiseXOR(bit_xor(backward_hash).over(running_window)),
        }
    )
    suffix_hashes = explode(array("after", col("after").bitwiseXOR(backward_hash)))
    return hashes_df.withColumn("rest", suffix_hashes).select(
        *other_columns, struct("before", "rest").alias("edit_key")
    )
