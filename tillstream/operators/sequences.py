"""Order-dependent operations that tolerate hot keys.

A window partitioned by key sorts all of a key's rows in one task. These operators first split each
key's rows into short time slices, which are processed in parallel, and then pass at most two rows per
slice to the per-key window. That window's size is bounded by the time range, not by the row count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillstream.functions.times import to_micros, time_bucket

# Time slice width. Narrower slices spread a key's burst over more tasks without affecting results.
SLICE_SECONDS_CONF_KEY = "spark.tillstream.sliceSeconds"


def _get_slice_width(df: DataFrame) -> timedelta:
    return timedelta(
        seconds=float(df.sparkSession.conf.get(SLICE_SECONDS_CONF_KEY, "600"))
    )


def with_time_slice(df: DataFrame, time_column: str) -> DataFrame:
    """Add a ``slice`` column with the index of each row's time slice."""
    return df.withColumn("slice", time_bucket(col(time_column), _get_slice_width(df)))


def aggregate_slice_spans(
    sliced_df: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    *aggregates: Column,
) -> DataFrame:
    """Return one row per key and slice with its earliest (``span_start``) and latest (``span_end``) timestamps."""
    return sliced_df.groupBy(*key_columns, "slice").agg(
        F.min(time_column).alias("span_start"),
        F.max(time_column).alias("span_end"),
        *aggregates,
    )


def sessionize_spans(
    spans_df: DataFrame, key_columns: Sequence[str], gap: timedelta, output_column: str
) -> DataFrame:
    """Add the session start time as ``output_column``. Spans that overlap or are at most ``gap`` apart share a session."""
    if gap < _get_slice_width(spans_df):
        raise ValueError(
            f"a gap of {gap} could fall inside a slice; lower {SLICE_SECONDS_CONF_KEY}"
        )
    key_window = Window.partitionBy(*key_columns).orderBy("span_start", "span_end")
    previous_max_end = F.max("span_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = unix_micros("span_start") - unix_micros(
        previous_max_end
    ) <= to_micros(gap)
    session_starts_df = spans_df.withColumn(
        output_column, when(is_same_session, None).otherwise(col("span_start"))
    )
    return session_starts_df.withColumn(
        output_column, F.max(output_column).over(key_window)
    )


def with_next_row(
    df: DataFrame,
    key_columns: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the key's next row. ``order`` must start with a timestamp column."""
    next_row = lead(struct(*columns))
    slice_window = Window.partitionBy(*key_columns, "slice").orderBy(*order)
    with_next_df = with_time_slice(df, order[0]).withColumns(
        {
            "next": next_row.over(slice_window),
            "opens_slice": row_number().over(slice_window) == 1,
        }
    )
    # Each slice's first and last rows go to one partition per key; interior rows stay partitioned by slice.
    interior_slice = when(isnotnull("next") & ~col("opens_slice"), col("slice"))
    boundary_window = Window.partitionBy(*key_columns, interior_slice).orderBy(*order)
    return with_next_df.withColumn(
        "next", coalesce("next", next_row.over(boundary_window))
    ).drop("slice", "opens_slice")


def find_peak_window(
    df: DataFrame, key_columns: Sequence[str], time_column: str, width: timedelta
) -> DataFrame:
    """Find each key's maximum row count in any trailing window of length ``width``.

    Returns the maximum (``peak``), when it first occurs (``peak_time``) and the total count (``rows``).
    Each row contributes +1 at its timestamp and -1 ``width`` later, so a running sum replaces a
    sliding frame, which Spark would recompute for every row. A row that expires after its slice ends
    is carried over into the next slice.
    """
    slice_width = max(_get_slice_width(df), width)
    event_micros = unix_micros(time_column)
    expiry_micros = event_micros + to_micros(width)
    event_slice = time_bucket(col(time_column), slice_width)
    expiry_slice = time_bucket(timestamp_micros(expiry_micros), slice_width)

    def build_delta(
        slice_index: Column, time_micros: Column, delta: Column, row_count: int
    ) -> Column:
        return struct(
            slice_index.alias("slice"),
            time_micros.alias("at"),
            delta.alias("step"),
            lit(row_count).alias("rows"),
        )

    deltas = array(
        build_delta(event_slice, event_micros, lit(1), 1),
        build_delta(
            expiry_slice, event_micros, (expiry_slice != event_slice).cast("int"), 0
        ),
        build_delta(expiry_slice, expiry_micros, lit(-1), 0),
    )
    deltas_df = (
        df.select(*key_columns, inline(deltas))
        .groupBy(*key_columns, "slice", "at")
        .agg(F.sum("step").alias("step"), F.sum("rows").alias("rows"))
    )
    running_counts_df = deltas_df.withColumn(
        "level",
        F.sum("step").over(Window.partitionBy(*key_columns, "slice").orderBy("at")),
    )
    return (
        running_counts_df.where(col("rows") > 0)
        .groupBy(*key_columns)
        .agg(
            F.max("level").alias("peak"),
            timestamp_micros(max_by("at", struct("level", -col("at")))).alias(
                "peak_time"
            ),
            F.sum("rows").alias("rows"),
        )
    )
