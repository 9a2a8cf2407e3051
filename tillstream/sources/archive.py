"""Raw data archive: a directory with one Parquet table per input, stored exactly as it was received."""

import math
import uuid
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tillstream.operators.frames import union_by_name
from tillstream.schemas import (
    ARRIVAL_SCHEMA,
    EXPORT_FILE_SCHEMA,
    EXPORT_LINE_SCHEMA,
    MESSAGE_SCHEMA,
)
from tillstream.session import materialise
from tillstream.sources.topics import ParquetTopic, Topic, repartition_by_position
from tillstream.tables.folders import Folder

FEEDS = ("pixel_log", "navigation_feed", "shipment_feed", "tracking_feed")

_SCHEMAS = {
    "tracking_files": EXPORT_FILE_SCHEMA,
    "category_lines": EXPORT_LINE_SCHEMA,
    "pixel_arrivals": ARRIVAL_SCHEMA,
}
_SCHEMAS |= dict.fromkeys(FEEDS, MESSAGE_SCHEMA)

# All sizes refer to compressed Parquet, which decodes to about ten times as much text.
_MIN_BYTES_PER_TASK = 64 << 10
_MIN_SPLIT_BYTES = 4 << 20
_LARGE_ROW_GROUP_BYTES = 128 << 20
_MICRO_BATCH_BYTES_PER_CORE = 128 << 20


@dataclass(frozen=True)
class Archive:
    """Reads the archived inputs as tables, streams, incremental loads or the original files."""

    spark: SparkSession
    path: str

    def scan(self, table: str) -> DataFrame:
        """Read an archived table without repartitioning it."""
        return self.spark.read.schema(_SCHEMAS[table]).parquet(
            f"{self.path}/{table}.parquet"
        )

    def read(self, table: str) -> DataFrame:
        """Read an archived table, repartitioning it if it is too small to be decoded in parallel."""
        return repartition_by_position(self.scan(table), self._decoding_tasks(table))

    def topic(self, feed: str) -> Topic:
        """Return an archived feed as a topic that is streamed in place in size-limited micro-batches."""
        batch_bytes = (
            _MICRO_BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        # A streaming source accepts a single file only as a glob pattern, hence the braces.
        location = f"{self.path}/{{{feed}.parquet}}"
        return ParquetTopic(
            location,
            {"maxBytesPerTrigger": str(batch_bytes)},
            self._decoding_tasks(feed),
        )

    def loads(self, table: str, num_loads: int) -> dict[str, DataFrame]:
        """Split a table into ``num_loads`` loads covering equal time ranges, keyed by load ID, oldest first."""
        time_col = col("publish_time" if table in FEEDS else "file_time")
        boundaries = self._even_cuts(table, unix_micros(time_col), num_loads)
        return self._cut(
            table, time_col, [timestamp_micros(boundary) for boundary in boundaries]
        )

    def interleaved_loads(self, feed: str, num_loads: int) -> dict[str, DataFrame]:
        """Split a feed into ``num_loads`` loads by message ID hash, so that each spans the full time range."""
        bucket = pmod(xxhash64("message_id"), lit(num_loads))
        return self._cut(feed, bucket, [lit(index) for index in range(1, num_loads)])

    def exports(self, table: str) -> dict[str, DataFrame]:
        """Split a table into one load per export, oldest first. Load IDs include the export time in microseconds."""
        df = self.scan(table)
        export_times = sorted(
            micros
            for (micros,) in df.select(unix_micros("file_time")).distinct().collect()
        )
        return {
            f"{table}-at-{micros}": df.where(f"file_time = timestamp_micros({micros})")
            for micros in export_times
        }

    def pixel_log_with_arrivals(self) -> DataFrame:
        """Return the pixel log with an ``arrival_time`` column added.

        One row per message gets the earliest recorded arrival time, and its redeliveries get the latest. Messages
        with no recorded arrival fall back to their publish time.
        """
        row_id = xxhash64("_metadata.file_path", "_metadata.row_index")
        arrival_time = col("arrival_time")
        combined_df = union_by_name(
            [
                self.scan("pixel_arrivals"),
                self.scan("pixel_log").select("message_id", row_id.alias("row")),
            ]
        )
        arrivals_df = combined_df.groupBy("message_id").agg(
            F.min(arrival_time), F.max(arrival_time), F.min("row")
        )
        # Materialise so that adaptive query execution can split partitions skewed by a heavily redelivered message.
        lookup_df = materialise(
            arrivals_df.toDF("message_id", "first", "last", "first_row")
        )
        joined_df = (
            self.read("pixel_log")
            .withColumn("row", row_id)
            .join(lookup_df, "message_id", "left")
        )
        return joined_df.selectExpr(
            *MESSAGE_SCHEMA.names,
            "nvl(IF(row = first_row, first, last), publish_time) AS arrival_time",
        )

    def restore_tracking_files(self, output_dir: str) -> str:
        """Write each archived XML export as a file in the new directory ``output_dir`` and return its path."""
        files_df = self.read("tracking_files")
        mounted_path = Folder(self.spark, output_dir).mounted_path
        if mounted_path:
            _write_mounted_files(files_df, Path(mounted_path))
        else:
            files_df.select("content").write.option("maxRecordsPerFile", 1).text(
                output_dir
            )
        return output_dir

    def restore_category_files(self, output_dir: str) -> str:
        """Write the archived category lines as text files in the new directory ``output_dir`` and return its path.

        Readers strip a leading byte-order mark (BOM), so each file gets an extra one to preserve any BOM in the data.
        """
        is_first_line = monotonically_increasing_id() == shiftleft(
            spark_partition_id().cast("bigint"), 33
        )
        output_line = concat(when(is_first_line, "\ufeff").otherwise(""), "line")
        self.scan("category_lines").select(output_line).write.option(
            "maxRecordsPerFile", 0
        ).text(output_dir)
        return output_dir

    def _even_cuts(self, table: str, split_col: Column, num_loads: int) -> list[Column]:
        min_value, max_value = (
            self.scan(table)
            .select(split_col.alias("at"))
            .agg(F.min("at"), F.max("at"))
            .fillna(0)
            .first()
        )
        return [
            lit(min_value + (max_value + 1 - min_value) * step // num_loads)
            for step in range(1, num_loads)
        ]

    def _cut(
        self, table: str, split_col: Column, boundaries: list[Column]
    ) -> dict[str, DataFrame]:
        num_tasks = self._decoding_tasks(table, share=1 / (len(boundaries) + 1))
        loads = {}
        for index, (start, end) in enumerate(pairwise([None, *boundaries, None])):
            df = self.scan(table)
            if start is not None:
                df = df.where(split_col >= start)
            if end is not None:
                df = df.where(split_col < end)
            loads[f"{table}-{index}"] = repartition_by_position(df, num_tasks)
        return loads

    def _decoding_tasks(self, table: str, share: float = 1.0) -> int | None:
        """Return the partition count for a small table, or None if its input splits give enough parallelism."""
        usage = Folder(self.spark, self.path).usage(f"{table}.parquet")
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = min(num_cores, math.ceil(usage.bytes * share / _MIN_BYTES_PER_TASK))
        num_splits = max(usage.files, usage.bytes / _MIN_SPLIT_BYTES)
        if (
            2 * max(usage.files, usage.bytes / _LARGE_ROW_GROUP_BYTES)
            <= num_cores
            < 2 * num_splits
        ):
            # There are enough splits, but a few large row groups could leave most empty, so count the non-empty ones.
            num_splits = (
                self.scan(table).select(spark_partition_id()).distinct().count()
            )
        return num_tasks if num_tasks >= 2 * math.ceil(num_splits * share) else None


def _write_mounted_files(files_df: DataFrame, output_dir: Path) -> None:
    """Write each ``content`` value to a file in the new ``output_dir``, adding a newline as Spark's text writer does.

    Executors write the files directly. Without its native library, Hadoop spawns two ``chmod`` processes per file in
    a mounted directory, which takes far longer than the write itself. File names derive from the row's position in
    the archive and writes are atomic, so task retries are idempotent.
    """

    def write_file(row: Row) -> None:
        temp_path = output_dir / f".{uuid.uuid4().hex}"
        temp_path.write_bytes((row.content or b"") + b"\n")
        temp_path.replace(output_dir / row.name)

    file_name = format_string(
        "export-%s-%d.xml", md5("_metadata.file_path"), "_metadata.row_index"
    )
    output_dir.mkdir(parents=True)
    files_df.select(file_name.alias("name"), col("content").cast("binary")).foreach(
        write_file
    )
