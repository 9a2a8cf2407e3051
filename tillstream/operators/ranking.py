"""Row selection and ranking that avoid shuffling an entire key or table to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillstream.functions.text import lookup_value
from tillstream.session import materialise


def first_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order``. Columns named in ``aggregates`` are aggregated instead."""
    return _select_row_per_key(df, key_columns, order, "min_by", aggregates)


def last_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order``, with nulls sorted first. See :func:`first_per_key` for ``aggregates``."""
    return _select_row_per_key(df, key_columns, order, "max_by", aggregates)


def _select_row_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order: Sequence[str],
    agg_function: str,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name
        for name in df.columns
        if name not in key_columns and name not in aggregates
    ]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if len(order) == 1:
        # One aggregate per column lets Catalyst prune those that a query does not use.
        agg_exprs += [
            expr(f"{agg_function}({name}, {order[0]}) AS {name}")
            for name in value_columns
        ]
        return df.groupBy(*key_columns).agg(*agg_exprs).select(*df.columns)
    selected_row = expr(
        f"{agg_function}(struct({', '.join(value_columns)}), struct({', '.join(order)})) AS winner"
    )
    select_exprs = (
        f"winner.{name}" if name in value_columns else name for name in df.columns
    )
    return (
        df.groupBy(*key_columns).agg(selected_row, *agg_exprs).selectExpr(*select_exprs)
    )


def top_n_per_key(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``rank`` column.

    Spark applies the limit in every map task before the shuffle, so a hot key sends at most ``n``
    rows per task to its reducer.
    """
    rank = row_number().over(Window.partitionBy(*key_columns).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global row number as ``place``, using a range sort instead of an unpartitioned window."""
    id_columns = {
        "partition": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_df = materialise(df.orderBy(*order).withColumns(id_columns))
    partition_offsets, preceding_count = {}, 0
    for partition_id, min_id, row_count in sorted(
        sorted_df.groupBy("partition").agg(F.min("place"), count("*")).collect()
    ):
        partition_offsets[partition_id] = preceding_count + 1 - min_id
        preceding_count += row_count
    return sorted_df.withColumn(
        "place", col("place") + lookup_value(col("partition"), partition_offsets)
    ).drop("partition")
