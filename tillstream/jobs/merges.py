"""Curated tables maintained by incremental merges.

Each table takes raw input. The result does not depend on how the input is split into loads or on
their order. Merges are idempotent, whether a load is repeated with the same ID or a new one.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from tillstream.curated import catalog, events, orders, parcels, register
from tillstream.functions import json_text
from tillstream.jobs.ledger import EventLedger
from tillstream.jobs.writers import quarantine_table
from tillstream.operators import quality, shipments
from tillstream.operators.frames import cached
from tillstream.schemas import TRACKING_SCHEMA
from tillstream.tables.fan_out import write_all
from tillstream.tables.merge import MergeTable, UpsertTable


class CuratedTable(ABC):
    """Base class for tables built by incrementally merging loads of a single input type."""

    _table: MergeTable | UpsertTable

    @abstractmethod
    def merge(self, df: DataFrame, load_id: str, /) -> None:
        """Merge the load identified by ``load_id``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def backfill(self, loads: Mapping[str, DataFrame]) -> None:
        """Merge ``loads``, keyed by load ID, in sequence and then compact the table."""
        for load_id, df in loads.items():
            self.merge(df, load_id)
        self.compact()

    def compact(self) -> None:
        """Compact the table into a single merged part; worthwhile before repeated reads."""
        self._table.compact()


class EventTable(CuratedTable):
    """Clickstream events, deduplicated regardless of how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeTable(spark, path, events.SCHEMA, events.first_copies)

    def merge(self, messages_df: DataFrame, load_id: str) -> None:
        """Merge a load of pixel log messages."""
        self._table.merge(events.deliveries(messages_df), load_id)

    def read(self) -> DataFrame:
        """Return the events with all columns used by the reports."""
        return self._table.read()

    def read_core(self) -> DataFrame:
        """Return the events without their basket and category details."""
        return self.read().select(*StructType.fromDDL(events.CORE_SCHEMA).names)


class OrderTable(CuratedTable):
    """Web orders, stored alongside a ledger used to deduplicate retried hits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ledger = EventLedger(
            spark, f"{path}/ledger", orders.confirmations, ["order_id"]
        )
        self._table = UpsertTable(spark, f"{path}/orders", orders.SCHEMA, ["order_id"])

    def merge(self, messages_df: DataFrame, load_id: str) -> None:
        """Upsert the orders affected by a load of pixel log messages."""
        current_df, outdated_df = self._ledger.merge(
            events.deliveries(messages_df), load_id
        )
        self._table.upsert(orders.from_events(current_df), load_id, removed=outdated_df)

    def read(self) -> DataFrame:
        """Return one row per order."""
        return self._table.read()


class ShipmentTable(CuratedTable):
    """The latest booking for each shipment."""

    def __init__(
        self, spark: SparkSession, path: str, namespace: str = shipments.NAMESPACE
    ) -> None:
        self._table = MergeTable(spark, path, register.BOOKING_SCHEMA, register.current)
        self._namespace = namespace

    def merge(self, messages_df: DataFrame, load_id: str) -> None:
        """Upsert a load of shipment messages; a late-arriving older response never overwrites a newer one."""
        self._table.merge(
            register.bookings(shipments.decode(messages_df, self._namespace)), load_id
        )

    def read(self) -> DataFrame:
        """Return one row per shipment."""
        return self._table.read().drop("message_id", "position")


class ScanTable(CuratedTable):
    """Parcel scans, deduplicated across messages and export files."""

    def __init__(self, spark: SparkSession, path: str, quarantine: str) -> None:
        self._table = MergeTable(
            spark, path, parcels.SCAN_SCHEMA, parcels.distinct_scans
        )
        self._quarantine = quarantine_table(spark, quarantine)

    def merge(self, decoded_df: DataFrame, load_id: str) -> None:
        """Merge decoded messages or export files, quarantining entries that fail validation."""
        with cached(parcels.validate_entries(decoded_df)) as entries_df:
            rejected_df = quality.quarantine(
                entries_df,
                "parcel_scans",
                json_text.to_json_line(struct(*TRACKING_SCHEMA.names)),
            )
            write_all(
                [
                    (self._quarantine.append, rejected_df),
                    (self._table.merge, parcels.to_scan_reports(entries_df)),
                ],
                load_id,
            )

    def read(self) -> DataFrame:
        """Return one row per consignment, time and code."""
        return self._table.read().drop("last_reported")


class Catalog(CuratedTable):
    """The current categories of each product."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeTable(spark, path, catalog.LISTING_SCHEMA, catalog.current)

    def merge(self, lines_df: DataFrame, load_id: str) -> None:
        """Merge an export, replacing all of a product's older lines with its newer ones."""
        self._table.merge(catalog.listings(lines_df), load_id)

    def read(self) -> DataFrame:
        """Return one row per product and category."""
        return self._table.read().drop("file_name", "line_no")


class CatalogHistory(CuratedTable):
    """The history of product category assignments, stored as validity intervals (SCD Type 2)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeTable(
            spark, path, catalog.HISTORY_SCHEMA, catalog.join_histories
        )

    def merge(self, lines_df: DataFrame, load_id: str) -> None:
        """Open, extend or close the validity intervals of the products in an export."""
        self._table.merge(
            catalog.to_validity_intervals(catalog.listings(lines_df)), load_id
        )

    def read(self) -> DataFrame:
        """Return one row per interval; ``valid_to`` is exclusive, and null while the interval is open."""
        return self._table.read().drop("exports")
