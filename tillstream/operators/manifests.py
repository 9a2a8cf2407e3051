"""Decodes the pipe-delimited carrier manifest lines that share a topic with the booking responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, get, isnull, lower

from tillstream.functions import json_text
from tillstream.functions.text import split_fields
from tillstream.functions.times import parse_millisecond_timestamp, format_utc_timestamp
from tillstream.operators.frames import evaluate_once
from tillstream.operators.quality import REASON, accepted, first_failure_reason
from tillstream.schemas import MANIFEST_SCHEMA

_FIELDS = (
    "ORDER_ID",
    "CARRIER_CONSIGNMENT_NUMBER",
    "EVENT_TYPE",
    "DATE",
    "EVENT_LABEL",
    "EVENT_CODE",
)


def decode(messages: DataFrame) -> DataFrame:
    """Parse each line into the manifest columns, ``event_time`` and a ``reject_reason``.

    Null and XML messages are filtered out because the shipment job handles them.
    """
    value = col("value")
    lines = messages.where(~value.startswith("<")).withColumn(
        "fields", evaluate_once(split_fields(value, "|"))
    )
    columns = {name: get("fields", position) for position, name in enumerate(_FIELDS)}
    lines = lines.withColumn(
        "event_time", evaluate_once(parse_millisecond_timestamp(columns["DATE"]))
    )
    columns["EVENT_TYPE"] = lower(columns["EVENT_TYPE"])
    columns["DATE"] = format_utc_timestamp(col("event_time"))
    columns[REASON] = first_failure_reason(
        (array_size("fields") != len(_FIELDS), "field_count"),
        (isnull("event_time"), "bad_timestamp"),
    )
    return lines.withColumns(columns).drop("fields")


def table_rows(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Select any ``extra_columns``, then the manifests table columns, from the accepted rows."""
    return accepted(decoded).select(*extra_columns, *MANIFEST_SCHEMA.names)


def to_json_messages(decoded: DataFrame) -> DataFrame:
    """Serialise the accepted rows to JSON in ``value``, with the order ID as ``key``."""
    event = json_text.make_struct(
        orderId=col("ORDER_ID"),
        carrierConsignmentNumber=col("CARRIER_CONSIGNMENT_NUMBER"),
        date=col("DATE"),
        eventType=col("EVENT_TYPE"),
        eventLabel=col("EVENT_LABEL"),
        eventCode=col("EVENT_CODE"),
    )
    return accepted(decoded).withColumns(
        {"key": col("ORDER_ID"), "value": json_text.to_json_line(event)}
    )
