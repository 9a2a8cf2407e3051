"""Typed navigation events and their sessionization into visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tillstream.curated.sessions import SESSION_GAP
from tillstream.functions.text import empty_to_null
from tillstream.functions.times import parse_rfc3339
from tillstream.operators import navigation
from tillstream.operators.frames import evaluate_once
from tillstream.operators.sequences import (
    sessionize_spans,
    aggregate_slice_spans,
    with_time_slice,
)

EVENT_SCHEMA = (
    "session_id STRING, event_time TIMESTAMP, local_uid STRING, url STRING, referer STRING, type STRING, "
    "transaction_id STRING, amount DOUBLE"
)
VISIT_SCHEMA = "session_id STRING, visit_start TIMESTAMP, visit_end TIMESTAMP, events BIGINT, purchases BIGINT"


def deliveries(messages: DataFrame) -> DataFrame:
    """Return one typed row per accepted message that has a session id and a valid timestamp."""
    typed_df = navigation.table_rows(navigation.decode(messages)).select(
        col("sessionId").alias("session_id"),
        evaluate_once(parse_rfc3339(col("date"))).alias("event_time"),
        empty_to_null(col("localUid")).alias("local_uid"),
        "url",
        "referer",
        "type",
        col("transactionId").alias("transaction_id"),
        col("transactionAmount").try_cast("double").alias("amount"),
    )
    return typed_df.where((col("session_id") != "") & isnotnull("event_time"))


def events(messages: DataFrame) -> DataFrame:
    """Return navigation events, dropping duplicates caused by redeliveries and producer retries."""
    return deliveries(messages).distinct()


def build_partial_visits(distinct_events: DataFrame) -> DataFrame:
    """Aggregate events into one partial visit per session and time bucket, to be merged by :func:`join_pieces`."""
    count_exprs = count("*").alias("events"), count("transaction_id").alias("purchases")
    spans_df = aggregate_slice_spans(
        with_time_slice(distinct_events, "event_time"),
        ["session_id"],
        "event_time",
        *count_exprs
    )
    return spans_df.withColumnsRenamed(
        {"span_start": "visit_start", "span_end": "visit_end"}
    ).drop("slice")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Merge a session's partial or complete visits that overlap or are at most 30 minutes apart."""
    spans_df = pieces.withColumnsRenamed(
        {"visit_start": "span_start", "visit_end": "span_end"}
    )
    return (
        sessionize_spans(spans_df, ["session_id"], SESSION_GAP, "visit_start")
        .groupBy("session_id", "visit_start")
        .agg(
            F.max("span_end").alias("visit_end"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
    )
