"""Batch jobs that ingest export files.

All jobs write in append mode. Pass a load ID as ``load``, such as the export date, to make retries
idempotent: a table skips any load it has already committed.
"""

import uuid
from typing import Literal

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillstream import schemas
from tillstream.jobs import writers
from tillstream.jobs.writers import quarantine_table
from tillstream.operators import categories, tracking
from tillstream.sources import exports
from tillstream.sources.topics import Topic
from tillstream.tables.named import Location, open_table

_BOOKING_FORMATTERS = {"text": tracking.as_text, "xml": tracking.as_xml}


def load_tracking_files(
    spark: SparkSession,
    input_path: str,
    table_location: Location,
    quarantine_location: Location,
    load: str | None = None,
    by_day: bool = False,
) -> None:
    """Load carrier XML exports of any size into the tracking table."""
    decoded_df = exports.read_booking_exports(spark, input_path)
    target_table = open_table(spark, table_location, schemas.TRACKING_SCHEMA, by_day)
    writers.write_tracking(
        decoded_df,
        load or _new_load_id(),
        target_table,
        quarantine_table(spark, quarantine_location),
    )


def load_categories(
    spark: SparkSession,
    input_path: str,
    table_location: Location,
    quarantine_location: Location,
    delimiter: str = ";",
    line_sep: str | None = None,
    load: str | None = None,
) -> None:
    """Load delimited category exports into the categories table."""
    decoded_df = categories.decode(
        exports.read_lines(spark, input_path, line_sep), delimiter
    )
    target_table = open_table(spark, table_location, schemas.CATEGORY_SCHEMA)
    writers.write_categories(
        decoded_df,
        load or _new_load_id(),
        target_table,
        quarantine_table(spark, quarantine_location),
    )


def publish_bookings(
    spark: SparkSession,
    input_path: str,
    topic: Topic,
    output_format: Literal["text", "xml"] = "text",
    load: str | None = None,
) -> None:
    """Publish each booking in the XML exports once, as human-readable text or as XML for the tracking stream."""
    bookings_df = tracking.bookings(exports.read_booking_exports(spark, input_path))
    value = _BOOKING_FORMATTERS[output_format](col("booking"))
    messages_df = bookings_df.select(
        col("booking.consignmentNumber").alias("key"), value.alias("value")
    )
    topic.publish(messages_df, load or _new_load_id())


def _new_load_id() -> str:
    return f"batch-{uuid.uuid4().hex}"
