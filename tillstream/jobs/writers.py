"""Writers that route a decoded batch to its output and quarantine tables, shared by streaming and batch jobs."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, isnotnull, when
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.functions.times import timestamp_literal, utc_day
from tillstream.operators import (
    categories,
    manifests,
    navigation,
    pixel,
    quality,
    shipments,
    tracking,
)
from tillstream.operators.frames import cached
from tillstream.sources.topics import Topic
from tillstream.tables.append import AppendTable
from tillstream.tables.fan_out import Write, write_all
from tillstream.tables.named import Location, open_table


@dataclass(frozen=True)
class Destination:
    """A job's output tables, keyed by name, and its quarantine table for rejected records."""

    tables: Mapping[str, AppendTable]
    quarantine: AppendTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        table_schemas: Mapping[str, StructType],
        locations: Mapping[str, Location],
        quarantine_location: Location,
        by_day: bool = False,
    ) -> Self:
        """Open the tables in ``table_schemas`` at their ``locations``."""
        if locations.keys() != table_schemas.keys():
            raise ValueError(
                f"expected a location for each of {', '.join(table_schemas)}"
            )
        tables = {
            name: open_table(spark, locations[name], schema, by_day)
            for name, schema in table_schemas.items()
        }
        return cls(tables, quarantine_table(spark, quarantine_location))


def quarantine_table(spark: SparkSession, location: Location) -> AppendTable:
    """Open a quarantine table for rejected records; all jobs use the same schema."""
    return open_table(spark, location, schemas.QUARANTINE_SCHEMA)


def with_day(df: DataFrame) -> DataFrame:
    """Add a ``day`` column with the UTC date on which each message was published or each file was stored."""
    return df.withColumn(
        "day",
        utc_day(col("file_time" if "file_time" in df.columns else "publish_time")),
    )


def prepare_for_write(decoded_df: DataFrame) -> DataFrame:
    """Add ``day`` and keep ``value`` only for rejected records, which makes the batch cheaper to cache."""
    return with_day(decoded_df).withColumn(
        "value", when(isnotnull(quality.REASON), col("value"))
    )


def build_pixel_writes(decoded_df: DataFrame, destination: Destination) -> list[Write]:
    """Build the writes that append valid hits to the five clickstream tables."""
    tables = destination.tables.items()
    return [
        (table.append, pixel.table_rows(decoded_df, name, "day", "publish_time"))
        for name, table in tables
    ]


def write_pixels(decoded_df: DataFrame, load_id: str, destination: Destination) -> None:
    """Write each message to exactly one clickstream table or to the quarantine table."""
    with cached(
        prepare_for_write(decoded_df).drop("insert_id", "categories")
    ) as batch_df:
        quarantine_write = (
            destination.quarantine.append,
            quality.build_quarantine_rows(batch_df),
        )
        write_all(
            [quarantine_write, *build_pixel_writes(batch_df, destination)], load_id
        )


def write_shipments(
    decoded_df: DataFrame,
    load_id: str,
    destination: Destination,
    topic: Topic | None = None,
    processing_time: datetime | None = None,
) -> None:
    """Write a batch to the four booking tables and optionally publish it to ``topic`` as JSON.

    Published messages are timestamped with ``processing_time``, which defaults to the current time.
    """
    with cached(
        prepare_for_write(
            decoded_df if topic else shipments.drop_label_bodies(decoded_df)
        )
    ) as batch_df:
        writes = [
            (table.append, shipments.table_rows(batch_df, name, "day"))
            for name, table in destination.tables.items()
        ]
        writes.append((destination.quarantine.append, shipments.quarantine(batch_df)))
        if topic:
            processed_at = (
                timestamp_literal(processing_time)
                if processing_time
                else current_timestamp()
            )
            writes.append(
                (topic.publish, shipments.json_messages(batch_df, processed_at))
            )
        write_all(writes, load_id)


def write_manifests(
    decoded_df: DataFrame,
    load_id: str,
    table: AppendTable,
    quarantine: AppendTable,
    topic: Topic | None = None,
) -> None:
    """Write a batch to the manifests table and optionally publish the valid lines to ``topic`` as JSON."""
    with cached(prepare_for_write(decoded_df)) as batch_df:
        valid_df = manifests.table_rows(batch_df, "day")
        rejected_df = quality.build_quarantine_rows(batch_df)
        writes = [(table.append, valid_df), (quarantine.append, rejected_df)]
        if topic:
            writes.append((topic.publish, manifests.to_json_messages(batch_df)))
        write_all(writes, load_id)


def write_tracking(
    decoded_df: DataFrame, load_id: str, table: AppendTable, quarantine: AppendTable
) -> None:
    """Write decoded messages or export files to the tracking table."""
    with cached(prepare_for_write(decoded_df)) as batch_df:
        valid_df = tracking.table_rows(batch_df, "day")
        rejected_df = tracking.quarantine(batch_df)
        write_all([(table.append, valid_df), (quarantine.append, rejected_df)], load_id)


def write_navigation(
    decoded_df: DataFrame, load_id: str, table: AppendTable, quarantine: AppendTable
) -> None:
    """Write a batch to the navigation table."""
    with cached(prepare_for_write(decoded_df)) as batch_df:
        valid_df = navigation.table_rows(batch_df, "day")
        rejected_df = quality.build_quarantine_rows(batch_df)
        write_all([(table.append, valid_df), (quarantine.append, rejected_df)], load_id)


def write_categories(
    decoded_df: DataFrame, load_id: str, table: AppendTable, quarantine: AppendTable
) -> None:
    """Write a batch to the categories table."""
    with cached(decoded_df) as batch_df:
        rejected_df = quality.quarantine(batch_df, "line", col("line"))
        write_all(
            [
                (table.append, categories.to_table_rows(batch_df)),
                (quarantine.append, rejected_df),
            ],
            load_id,
        )
