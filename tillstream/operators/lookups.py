"""Lookups between a large table and a usually small one, with the strategy chosen by the smaller one's row count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillstream.session import materialise_with_count

# These thresholds affect only the query plan, not the result.
MAX_PUSHED_KEYS = 2_000
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its row ``count`` is at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows."""
    return broadcast(df) if count <= MAX_BROADCAST_ROWS else df


def filter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key``, a non-null BIGINT, also occurs in ``lookup_df``.

    A small key set is pushed down to the scan, which skips non-matching Parquet pages if the table is sorted by key.
    Larger key sets are broadcast. ``df`` is shuffled only when there are too many keys to broadcast.
    """
    keys = lookup_df.select(key).distinct()
    # A top-k runs as one job, whereas a plain limit would scan more and more partitions in successive jobs.
    key_values = [value for (value,) in keys.orderBy(key).take(MAX_PUSHED_KEYS + 1)]
    if len(key_values) <= MAX_PUSHED_KEYS:
        return df.where(
            f"{key} IN ({', '.join(f'{value}L' for value in key_values)})"
            if key_values
            else "false"
        )
    return df.join(
        broadcast_if_small(*materialise_with_count(keys)), key, "left_semi"
    ).select(*df.columns)
