"""Streaming aggregations over time windows.

Totals are stored in a table rather than in Spark's state store. State would either need a watermark,
which drops late rows, or grow without bound. A table accepts arbitrarily late updates at a cost
proportional to the batch that contains them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.text import null_to_empty
from tillstream.functions.times import add_duration, time_bucket
from tillstream.operators import navigation, pixel, shipments, tracking, windows
from tillstream.operators.frames import cached, union_by_name
from tillstream.operators.lookups import broadcast_if_small
from tillstream.session import materialise_with_count
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import StreamSettings, start_foreach_batch
from tillstream.tables.append import AppendTable
from tillstream.tables.merge import MergeTable

_WINDOW_COLUMNS = ["window_start", "window_end"]
_WINDOW_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP"


@dataclass(frozen=True)
class WindowAggregation:
    """The definition of a windowed aggregation.

    Attributes:
        windows: The time windows, based on message publish time.
        groups: The string columns to group by.
        amounts: The columns to sum, mapped to their SQL types.
        rows: Transforms messages into rows with ``publish_time`` and the group and amount columns.
    """

    windows: windows.Windows
    groups: tuple[str, ...]
    amounts: dict[str, str]
    rows: Callable[[DataFrame], DataFrame]


def _hits(messages: DataFrame) -> DataFrame:
    return pixel.extract_hits(messages).withColumn("hits", lit(1))


def _extract_navigation_events(messages: DataFrame) -> DataFrame:
    return navigation.table_rows(
        navigation.decode(messages), "publish_time"
    ).withColumns(
        {
            "events": lit(1),
            "transactions": isnotnull("transactionId"),
            "amount": coalesce(col("transactionAmount").try_cast("double"), lit(0.0)),
        }
    )


def _extract_bookings(messages: DataFrame) -> DataFrame:
    amount_cols = lit(1).alias("bookings"), array_size("booked").alias("shipments")
    return shipments.table_rows(
        shipments.decode(messages), "booking_orders", "publish_time", *amount_cols
    )


def _extract_tracking_entries(messages: DataFrame) -> DataFrame:
    entries_df = tracking.table_rows(tracking.decode_messages(messages), "publish_time")
    return entries_df.withColumns(
        {"code": null_to_empty(col("trackingCode")), "entries": lit(1)}
    )


PIXEL_HITS = WindowAggregation(
    windows.PIXEL_WINDOWS, ("page_type",), {"hits": "BIGINT"}, _hits
)
NAVIGATION_TOTALS = WindowAggregation(
    windows.NAVIGATION_WINDOWS,
    (),
    {"events": "BIGINT", "transactions": "BIGINT", "amount": "DOUBLE"},
    _extract_navigation_events,
)
CARRIER_BOOKINGS = WindowAggregation(
    windows.SHIPMENT_WINDOWS,
    ("CarrierName",),
    {"bookings": "BIGINT", "shipments": "BIGINT"},
    _extract_bookings,
)
TRACKING_ENTRIES = WindowAggregation(
    windows.TRACKING_WINDOWS,
    ("code",),
    {"entries": "BIGINT"},
    _extract_tracking_entries,
)


class WindowTotalsTable:
    """A table of totals per window that is also updated by late messages."""

    def __init__(
        self, spark: SparkSession, path: str, aggregation: WindowAggregation
    ) -> None:
        column_types = dict.fromkeys(aggregation.groups, "STRING") | aggregation.amounts
        schema = ", ".join(
            [
                _WINDOW_SCHEMA,
                *(f"{name} {data_type}" for name, data_type in column_types.items()),
            ]
        )
        self._table = MergeTable(spark, path, schema, self._add_up)
        self._spark = spark
        self._measure = aggregation

    def start(self, source: Topic, settings: StreamSettings) -> StreamingQuery:
        """Start a query that updates the totals from ``source``."""
        aggregation = self._measure
        amount_cols = (
            col(name).cast(data_type) for name, data_type in aggregation.amounts.items()
        )
        stream_df = aggregation.rows(source.stream(self._spark)).select(
            "publish_time", *aggregation.groups, *amount_cols
        )
        return start_foreach_batch(
            aggregation.windows.assign(stream_df), self._table.merge, settings
        )

    def read(self) -> DataFrame:
        """Return one row per window and group with at least one message."""
        return self._table.read()

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._measure.amounts)
        return df.groupBy(*_WINDOW_COLUMNS, *self._measure.groups).agg(*sums)


class WatermarkedPixelWindows:
    """Windowed pixel hit counts with a watermark. Late hits are stored separately for reprocessing.

    A window closes permanently once an earlier micro-batch has contained a hit published at least
    ``allowed_lateness`` after the window's end. Spark's watermark uses the same rule but discards late hits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_lateness: timedelta = timedelta(minutes=10),
    ) -> None:
        schema = f"{_WINDOW_SCHEMA}, page_type STRING"
        self._totals = MergeTable(
            spark,
            f"{path}/totals",
            f"{schema}, hits BIGINT, newest TIMESTAMP",
            self._add_up,
        )
        self.late_hits = AppendTable(
            spark,
            f"{path}/late_hits",
            f"{schema}, message_id BIGINT, publish_time TIMESTAMP, value STRING",
        )
        self._spark = spark
        self._lateness = allowed_lateness

    def start(self, source: Topic, settings: StreamSettings) -> StreamingQuery:
        """Start a query that counts hits from ``source``, routing those for closed windows to ``late_hits``."""
        return self._start(source.stream(self._spark), lit(0), settings)

    def replay(
        self, deliveries_df: DataFrame, interval: timedelta, settings: StreamSettings
    ) -> StreamingQuery:
        """Replay a backlog with the same result as if a micro-batch had run every ``interval`` while it arrived.

        ``deliveries_df`` is a stream of messages with an ``arrival_time`` column. Its micro-batches may be any size,
        provided they are in arrival order and no interval is split across batches.
        """
        return self._start(
            deliveries_df, time_bucket(col("arrival_time"), interval), settings
        )

    def read(self) -> DataFrame:
        """Return the on-time ``hits``, the ``late_hits`` and a ``closed`` flag for each window and page type."""
        combined_df = union_by_name(
            [
                self._totals.read_unmerged(),
                self.late_hits.read().select(*_WINDOW_COLUMNS, "page_type"),
            ]
        )
        return (
            combined_df.groupBy(*_WINDOW_COLUMNS, "page_type")
            .agg(
                zeroifnull(F.sum("hits")).alias("hits"),
                count_if(isnull("hits")).alias("late_hits"),
            )
            .withColumn("closed", self._is_closed(self._newest()))
        )

    def _start(
        self, messages: DataFrame, logical_batch_id: Column, settings: StreamSettings
    ) -> StreamingQuery:
        hits_df = pixel.extract_hits(messages).select(
            logical_batch_id.alias("turn"),
            "page_type",
            "message_id",
            "publish_time",
            "value",
        )
        return start_foreach_batch(
            windows.PIXEL_WINDOWS.assign(hits_df), self._write, settings
        )

    def _write(self, hits_df: DataFrame, load_id: str) -> None:
        """Split a batch into late and on-time hits and write both.

        The ``turn`` column identifies a logical micro-batch, so the unpartitioned window has only one row per interval.
        """
        preceding_batches = Window.orderBy("turn").rowsBetween(
            Window.unboundedPreceding, -1
        )
        with cached(hits_df) as batch_df:
            max_publish_time = greatest(
                F.max(F.max("publish_time")).over(preceding_batches), self._newest()
            ).alias("seen")
            max_times_df = broadcast_if_small(
                *materialise_with_count(batch_df.groupBy("turn").agg(max_publish_time))
            )
            flagged_df = batch_df.join(max_times_df, "turn").withColumn(
                "late", self._is_closed(col("seen"))
            )
            # Write the totals last: they advance the watermark, and a retry must split the batch the same way.
            self.late_hits.append(flagged_df.where("late"), load_id)
            on_time_df = flagged_df.where("NOT late").withColumns(
                {"hits": lit(1), "newest": col("publish_time")}
            )
            self._totals.merge(on_time_df, load_id)

    def _newest(self) -> Column:
        (max_micros,) = (
            self._totals.read_unmerged().agg(F.max(unix_micros("newest"))).first()
        )
        return timestamp_micros(lit(max_micros).cast("bigint"))

    def _is_closed(self, max_publish_time: Column) -> Column:
        return (
            add_duration(col("window_end"), self._lateness) <= max_publish_time
        ).eqNullSafe(True)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy(*_WINDOW_COLUMNS, "page_type").agg(
            F.sum("hits").alias("hits"), F.max("newest").alias("newest")
        )
