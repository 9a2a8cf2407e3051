"""Table repair and maintenance jobs. Each job can be safely rerun after an interruption."""

import math
from datetime import UTC, date, datetime, time
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tillstream import schemas
from tillstream.functions import json_text
from tillstream.functions.text import lookup_value
from tillstream.functions.times import DAY, timestamp_literal
from tillstream.jobs.writers import (
    Destination,
    prepare_for_write,
    build_pixel_writes,
    with_day,
)
from tillstream.operators import pixel, quality
from tillstream.session import materialise
from tillstream.tables.append import AppendTable
from tillstream.tables.fan_out import write_all

TARGET_FILE_BYTES = 128 << 20


def replay_quarantined_pixels(
    destination: Destination, rules: pixel.PixelRules
) -> None:
    """Reprocess the pixel job's own quarantine with new ``rules`` and move newly valid messages to their tables."""

    def reprocess(rejected_df: DataFrame, load_id: str) -> DataFrame:
        messages_df = rejected_df.select(
            "message_id", "publish_time", col("payload").alias("value")
        )
        decoded_df = materialise(prepare_for_write(pixel.decode(messages_df, rules)))
        write_all(build_pixel_writes(decoded_df, destination), load_id)
        return quality.build_quarantine_rows(decoded_df)

    destination.quarantine.rewrite("replay", reprocess)


def product_views_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the product views table, partitioned by UTC publish date."""
    return AppendTable(
        spark, path, schemas.PIXEL_TABLE_SCHEMAS["product_details"], by_day=True
    )


def build_product_views(messages_df: DataFrame) -> DataFrame:
    """Build rows for :func:`product_views_table`, including each row's message ID."""
    return pixel.table_rows(
        pixel.decode(with_day(messages_df)), "product_details", "message_id", "day"
    )


def reload_product_views(messages_df: DataFrame, table: AppendTable, day: date) -> None:
    """Overwrite one daily partition of the product views table from the raw log, deduplicating redeliveries.

    Only that day's messages are decoded and only its partition is rewritten. If the log has no messages
    for that day, for example because they have expired, the table is left unchanged.
    """
    day_start = datetime.combine(day, time(), UTC)
    publish_time = col("publish_time")
    day_df = messages_df.where(
        (publish_time >= timestamp_literal(day_start))
        & (publish_time < timestamp_literal(day_start + DAY))
    )
    if not day_df.isEmpty():
        table.rewrite(
            f"reload-{day}",
            lambda old_rows, load_id: build_product_views(day_df).distinct(),
            [day],
        )


def compact(table: AppendTable, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the table, or each daily partition, if it has too many files for its size; verify that no rows change."""
    if table.by_day:
        _compact_days(table, target_file_bytes)
        return
    usage = table.usage()
    target_file_count = max(1, math.ceil(usage.bytes / target_file_bytes))
    if target_file_count < usage.files or table.unfinished_rewrite():
        table.rewrite(
            "compaction",
            lambda df, load_id: df.repartition(target_file_count),
            verify=_verify_same_rows,
        )


def _compact_days(table: AppendTable, target_file_bytes: int) -> None:
    usage_by_day = table.usage_by_day()
    target_file_counts = {
        day: math.ceil(usage.bytes / target_file_bytes)
        for day, usage in usage_by_day.items()
    }
    files_per_day = {
        day: count
        for day, count in target_file_counts.items()
        if count < usage_by_day[day].files
    }

    def repartition_by_day(df: DataFrame, load_id: str) -> DataFrame:
        return (
            df.repartitionById(
                sum(files_per_day.values()), _assign_file_number(files_per_day)
            )
            if files_per_day
            else df
        )

    table.rewrite(
        "compaction", repartition_by_day, files_per_day, verify=_verify_same_rows
    )


def _assign_file_number(files_per_day: dict[str, int]) -> Column:
    """Assign each day its own range of Spark partition IDs and distribute its rows round-robin across them."""
    day = col("day").cast("string")
    offset = lookup_value(
        day, dict(zip(files_per_day, accumulate(files_per_day.values(), initial=0)))
    )
    return (
        offset + pmod(monotonically_increasing_id(), lookup_value(day, files_per_day))
    ).cast("int")


def _verify_same_rows(old_rows: DataFrame, new_rows: DataFrame) -> None:
    """Raise if the row counts or sums of row hashes differ; comparing aggregates avoids shuffling the rows."""

    def compute_checksum(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count("*"),
            F.sum(xxhash64(json_text.to_json_line(struct("*"))).cast("decimal(20)")),
        )

    if (
        len(set(compute_checksum(old_rows).union(compute_checksum(new_rows)).collect()))
        > 1
    ):
        raise RuntimeError("compaction would change the rows")
