"""Streaming tables built from the navigation feed: deduplicated events and sessionised visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.curated import visits
from tillstream.functions.times import HOUR, time_bucket
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import StreamSettings, start_foreach_batch
from tillstream.tables.distinct import DeduplicatedTable
from tillstream.tables.merge import MergeTable


class NavigationEventsTable:
    """A table of deduplicated navigation events.

    The table itself serves as the deduplication state. Duplicates share an event time, so each batch
    is compared only with the stored hourly buckets it overlaps, however long ago they were written.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DeduplicatedTable(
            spark, path, visits.EVENT_SCHEMA, time_bucket(col("event_time"), HOUR)
        )
        self._spark = spark

    def start(self, source: Topic, settings: StreamSettings) -> StreamingQuery:
        """Start a query that appends the events from ``source`` that are not already in the table."""
        return start_foreach_batch(
            visits.deliveries(source.stream(self._spark)), self.table.add, settings
        )

    def read(self) -> DataFrame:
        """Return the deduplicated events."""
        return self.table.read()


class VisitsTable:
    """A table of visits per browser session. A late event can extend or merge existing visits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._events = NavigationEventsTable(spark, f"{path}/events")
        self._visits = MergeTable(
            spark, f"{path}/visits", visits.VISIT_SCHEMA, visits.join_pieces
        )
        self._spark = spark

    def start(self, source: Topic, settings: StreamSettings) -> StreamingQuery:
        """Start a query that updates the visits from ``source``."""
        return start_foreach_batch(
            visits.deliveries(source.stream(self._spark)), self._write, settings
        )

    def read(self) -> DataFrame:
        """Return one row per visit, including visits that may still be open."""
        return self._visits.read()

    def _write(self, batch_df: DataFrame, load_id: str) -> None:
        self._visits.merge(
            visits.build_partial_visits(self._events.table.add(batch_df, load_id)),
            load_id,
        )
