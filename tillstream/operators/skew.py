"""Salted joins for data with skewed join keys."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillstream.session import materialise_with_count

ROWS_PER_SALT = 200_000

# Caps the broadcast size, at 16 bytes per key. Any key beyond the cap holds under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    fact_count: int | None = None,
    condition: Column | None = None,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join ``facts_df`` to a ``lookup_df`` with few rows per ``key``, with an optional extra ``condition``.

    Each hot key, including null, is spread over a number of salts proportional to its row count, and
    only the lookup rows of hot keys are replicated. Adaptive query execution also splits skewed joins,
    but not when one side comes directly from an aggregation on the join key, as lookups usually do.

    ``facts_df`` is read twice, so it is materialised here. If it is already cheap to read, pass an
    upper bound on its row count as ``fact_count`` to skip that step. For a lookup with many rows per
    key, set ``rows_per_salt`` lower than ``ROWS_PER_SALT``.
    """
    rows_per_salt = min(ROWS_PER_SALT, rows_per_salt or ROWS_PER_SALT)
    if fact_count is None:
        facts_df, fact_count = materialise_with_count(facts_df)
    join_conditions = [col(key) == col("lookup_key")] + (
        [] if condition is None else [condition]
    )
    lookup_df = lookup_df.withColumnRenamed(key, "lookup_key")
    if fact_count > rows_per_salt:
        salt_counts_df = facts_df.groupBy(xxhash64(key).alias("hot_key")).agg(
            ceil(count("*") / rows_per_salt).alias("salts")
        )
        hot_keys_df = broadcast(
            salt_counts_df.where("salts > 1")
            .orderBy(desc("salts"), "hot_key")
            .limit(MAX_SALTED_KEYS)
        )
        salt_count = coalesce("salts", lit(1))

        def add_salt(df: DataFrame, key_column: str, salt: Column) -> DataFrame:
            return df.join(
                hot_keys_df, xxhash64(key_column) == col("hot_key"), "left"
            ).select(*df.columns, salt)

        facts_df = add_salt(
            facts_df, key, pmod(xxhash64(*facts_df.columns), salt_count).alias("salt")
        )
        lookup_df = add_salt(
            lookup_df,
            "lookup_key",
            explode(sequence(lit(0), salt_count - 1)).alias("lookup_salt"),
        )
        join_conditions.append(col("salt") == col("lookup_salt"))
    return facts_df.join(lookup_df, join_conditions, how).drop(
        "lookup_key", "salt", "lookup_salt"
    )
