"""Exact percentiles for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, log1p, signum, when

_BUCKETS_PER_LOG_UNIT = 1000


def exact_percentiles(
    df: DataFrame,
    key_columns: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per non-null key, with one output column per name in ``percentiles``.

    Each result is the value at position ``ceil(n * percent / 100)`` of the key's n sorted values.
    Spark's ``percentile`` collects a group's values in one task. Here they are sorted within narrow
    buckets, and the per-group window runs only over the bucket counts. ``df`` is read twice.
    """
    bucket = floor(
        signum(value_column) * log1p(F.abs(value_column)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed_df = df.where(isnotnull(value_column)).select(
        *key_columns, value_column, bucket.alias("bucket")
    )
    key_window = Window.partitionBy(*key_columns)
    offsets_df = bucketed_df.groupBy(*key_columns, "bucket").count()
    offsets_df = offsets_df.select(
        *key_columns,
        "bucket",
        (F.sum("count").over(key_window.orderBy("bucket")) - col("count")).alias(
            "before"
        ),
        F.sum("count").over(key_window).alias("total"),
    )
    position = col("before") + F.sum("count").over(
        Window.partitionBy(*key_columns, "bucket").orderBy(value_column)
    )
    ranked_df = (
        bucketed_df.groupBy(*key_columns, "bucket", value_column)
        .count()
        .join(offsets_df, [*key_columns, "bucket"])
        .withColumn("position", position)
    )
    rank_conditions = {
        name: col("position") * 100 >= col("total") * percent
        for name, percent in percentiles.items()
    }
    return ranked_df.groupBy(*key_columns).agg(
        *(
            F.min(when(condition, col(value_column))).alias(name)
            for name, condition in rank_conditions.items()
        )
    )
