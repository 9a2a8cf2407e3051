"""Sessionization of user events: a new session starts after more than 30 minutes of inactivity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    max_by,
    min_by,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from tillstream.curated.events import EVENT_ORDER, filter_identified
from tillstream.operators.sequences import (
    sessionize_spans,
    aggregate_slice_spans,
    with_time_slice,
)
from tillstream.session import materialise

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ("user_id", "session_start")


def assign_time_buckets(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the user id, ordering columns and ``columns`` of identified events, and add a ``slice`` time bucket."""
    return with_time_slice(
        filter_identified(events).select("user_id", *EVENT_ORDER, *columns),
        "event_time",
    )


def sessionize_buckets(bucketed_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per user and time bucket, labelled with its session's ``session_start``."""
    spans_df = aggregate_slice_spans(
        bucketed_df, ["user_id"], "event_time", *aggregates
    )
    return sessionize_spans(spans_df, ["user_id"], SESSION_GAP, "session_start")


def sessionize_events(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Apply :func:`assign_time_buckets` and add ``session_start`` to each event."""
    bucketed_df = materialise(assign_time_buckets(events, *columns))
    return bucketed_df.join(
        sessionize_buckets(bucketed_df).select("user_id", "slice", "session_start"),
        ["user_id", "slice"],
    )


def from_events(events: DataFrame) -> DataFrame:
    """Summarise each session: start and end times, entry and exit kinds, event and product counts, and conversion.

    Pre-aggregating by time bucket avoids a join back to the events; only each bucket's distinct products are exploded.
    """
    sort_key = struct(*EVENT_ORDER)
    bucket_summary_df = sessionize_buckets(
        assign_time_buckets(events, "kind", "site", "product_id"),
        min_by(struct("site", "kind"), sort_key).alias("first"),
        max_by("kind", sort_key).alias("last_kind"),
        count("*").alias("events"),
        bool_or(col("kind") == "checkout").alias("converted"),
        collect_set("product_id").alias("products"),
    )
    return (
        bucket_summary_df.select(
            "*", posexplode_outer("products").alias("place", "product_id")
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("span_end").alias("session_end"),
            min_by("first.site", "slice").alias("site"),
            min_by("first.kind", "slice").alias("entry_kind"),
            max_by("last_kind", "slice").alias("exit_kind"),
            F.sum(when(zeroifnull("place") == 0, col("events"))).alias("events"),
            count_distinct("product_id").alias("products"),
            bool_or("converted").alias("converted"),
        )
    )
