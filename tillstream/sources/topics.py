"""Message topics. Every implementation is read with the schema ``(message_id, publish_time, value)``."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tillstream.schemas import MESSAGE_SCHEMA
from tillstream.tables.folders import Folder, validate_path_segment

_Reader = DataFrameReader | DataStreamReader
_KEYED_MESSAGE_SCHEMA = StructType([*MESSAGE_SCHEMA, StructField("key", StringType())])


@dataclass(frozen=True)
class Topic(ABC):
    """Base class for a message source and sink.

    Attributes:
        location: A directory path or a broker topic name.
        options: Options passed to the Spark connector, such as ``maxBytesPerTrigger``.
    """

    location: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame."""
        return self._load(spark.readStream.options(**self.options)).select(
            *MESSAGE_SCHEMA.names
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the messages published so far as a batch DataFrame, including the ``key`` column."""
        return self._load(spark.read.options(**self.options))

    @abstractmethod
    def publish(self, messages_df: DataFrame, load_id: str) -> None:
        """Publish one message per row. Only the ``value`` column is required; ``load_id`` identifies the batch."""

    @abstractmethod
    def _load(self, reader: _Reader) -> DataFrame: ...


@dataclass(frozen=True)
class _FolderTopic(Topic):
    def _deliver(self, df: DataFrame, file_format: str, load_id: str) -> None:
        """Write to a staging directory and rename it, so that consumers see each load atomically and only once."""
        folder = Folder(df.sparkSession, self.location)
        if not folder.exists(validate_path_segment(load_id)):
            folder.move(
                folder.stage(
                    f"_staging/{load_id}", lambda path: df.write.save(path, file_format)
                ),
                load_id,
            )


@dataclass(frozen=True)
class ParquetTopic(_FolderTopic):
    """A topic backed by Parquet files. Messages keep their ID and publish time, and may span multiple lines.

    Attributes:
        tasks: Number of partitions to repartition into on read, for input too small for Spark to split.
    """

    tasks: int | None = None

    def publish(self, messages_df: DataFrame, load_id: str) -> None:
        defaults = {
            "message_id": xxhash64(lit(load_id)).bitwiseXOR(
                monotonically_increasing_id()
            ),
            "publish_time": current_timestamp(),
            "key": lit(None).cast("string"),
        }
        missing_cols = {
            name: default
            for name, default in defaults.items()
            if name not in messages_df.columns
        }
        self._deliver(
            messages_df.withColumns(missing_cols).select(*_KEYED_MESSAGE_SCHEMA.names),
            "parquet",
            load_id,
        )

    def _load(self, reader: _Reader) -> DataFrame:
        messages_df = (
            reader.schema(_KEYED_MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.location)
        )
        return repartition_by_position(messages_df, self.tasks)


@dataclass(frozen=True)
class TextTopic(_FolderTopic):
    """A topic backed by text files with one message per line. The publish time is the file's modification time.

    Identical lines within a file get the same ID and are therefore treated as redeliveries.
    """

    def publish(self, messages_df: DataFrame, load_id: str) -> None:
        value = col("value")
        line = when(
            value.rlike(r"[\r\n]"), raise_error("a text topic cannot hold line breaks")
        ).otherwise(value)
        self._deliver(messages_df.select(line), "text", load_id)

    def _load(self, reader: _Reader) -> DataFrame:
        return reader.text(self.location, recursiveFileLookup=True).select(
            xxhash64("_metadata.file_path", "value").alias("message_id"),
            col("_metadata.file_modification_time").alias("publish_time"),
            "value",
            lit(None).cast("string").alias("key"),
        )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector and ``kafka.bootstrap.servers`` in ``options``.

    Publishing is at-least-once: Kafka cannot detect a repeated load, so a retry delivers its messages again.
    """

    def publish(self, messages_df: DataFrame, load_id: str) -> None:
        records_df = messages_df.select(
            *(name for name in ("key", "value") if name in messages_df.columns)
        )
        records_df.write.options(**self.options).save(
            format="kafka", mode="append", topic=self.location
        )

    def _load(self, reader: _Reader) -> DataFrame:
        return from_kafka_records(reader.load(format="kafka", subscribe=self.location))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving the message ID from the partition and offset."""
    return records_df.select(
        (shiftleft(col("partition").cast("bigint"), 48) + col("offset")).alias(
            "message_id"
        ),
        col("timestamp").alias("publish_time"),
        col("value").cast("string"),
        col("key").cast("string"),
    )


def repartition_by_position(
    parquet_df: DataFrame, num_partitions: int | None
) -> DataFrame:
    """Repartition a Parquet scan by row index, which avoids skew from hot keys. No-op if ``num_partitions`` is None."""
    return (
        parquet_df.repartition(num_partitions, "_metadata.row_index")
        if num_partitions
        else parquet_df
    )
