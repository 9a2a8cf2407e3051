"""Time windows over the publish time of messages."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window

from tillstream.functions.times import to_micros


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned windows of length ``size``: sliding if ``slide`` is set, tumbling otherwise."""

    size: timedelta
    slide: timedelta | None = None

    def assign(self, rows: DataFrame, time: str = "publish_time") -> DataFrame:
        """Add ``window_start`` and ``window_end``, emitting each row once per window that contains it."""
        size, slide = (
            f"{to_micros(duration)} microseconds"
            for duration in (self.size, self.slide or self.size)
        )
        bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
        return (
            rows.withColumn("window", window(time, size, slide))
            .withColumns(bounds)
            .drop("window")
        )


PIXEL_WINDOWS = Windows(timedelta(seconds=10))
NAVIGATION_WINDOWS = Windows(timedelta(seconds=10))
SHIPMENT_WINDOWS = Windows(timedelta(minutes=2))
TRACKING_WINDOWS = Windows(timedelta(minutes=1), slide=timedelta(seconds=30))
