"""Streaming table of the latest status of each parcel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.curated import parcels
from tillstream.operators import tracking
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import StreamSettings, start_foreach_batch
from tillstream.tables.merge import MergeTable


class ParcelStatusTable:
    """A table of each parcel's latest scan. A late-arriving older scan never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeTable(
            spark, path, parcels.STATUS_SCHEMA, parcels.latest_statuses
        )
        self._spark = spark

    def start(self, source: Topic, settings: StreamSettings) -> StreamingQuery:
        """Start a query that upserts parcel statuses from each micro-batch of tracking messages."""
        entries_df = parcels.validate_entries(
            tracking.decode_messages(source.stream(self._spark))
        )
        return start_foreach_batch(
            parcels.to_statuses(parcels.to_scan_reports(entries_df)),
            self._table.merge,
            settings,
        )

    def read(self) -> DataFrame:
        """Return one row per consignment."""
        return self._table.read().drop("last_reported")
