"""Curated entities computed directly from the archive, for plans that do not need persisted tables."""

from pyspark.sql import DataFrame

from tillstream.curated import catalog, events, orders, parcels, register, visits
from tillstream.jobs.merges import EventTable
from tillstream.operators import manifests, quality, tracking
from tillstream.operators.frames import union_by_name
from tillstream.sources.archive import Archive
from tillstream.sources.exports import decode_stored_exports
from tillstream.tables.folders import Folder

# Path to an up-to-date ``EventTable``. When set, plans read it instead of decoding the pixel log again.
EVENT_TABLE_CONF_KEY = "spark.tillstream.eventTable"


class EntityArchive(Archive):
    """An archive that also exposes the curated entities that the merge jobs would persist."""

    def events(self) -> DataFrame:
        """Return the clickstream events."""
        return self._stored_events() or events.from_log(self.read("pixel_log"))

    def orders(self) -> DataFrame:
        """Return the web orders."""
        return orders.from_events(
            self._stored_events()
            or events.from_log_by_kind(self.read("pixel_log"), "checkout")
        )

    def navigation_deliveries(self) -> DataFrame:
        """Return the typed navigation events, including duplicates."""
        return visits.deliveries(self.read("navigation_feed"))

    def register(self, *extra_columns: str) -> DataFrame:
        """Return the current booking for each shipment."""
        return register.from_feed(self.read("shipment_feed"), *extra_columns)

    def manifests(self) -> DataFrame:
        """Return the accepted manifest lines."""
        return quality.accepted(manifests.decode(self.scan("shipment_feed")))

    def booking_exports(self) -> DataFrame:
        """Return the decoded parcel-tracking files."""
        return decode_stored_exports(self.read("tracking_files"))

    def scan_reports(self) -> DataFrame:
        """Return parcel scans from both messages and export files, including duplicates."""
        sources = (
            tracking.decode_messages(self.read("tracking_feed")),
            self.booking_exports(),
        )
        return union_by_name(
            parcels.to_scan_reports(parcels.validate_entries(decoded))
            for decoded in sources
        )

    def catalog(self) -> DataFrame:
        """Return the current categories of each product."""
        return catalog.current(catalog.listings(self.scan("category_lines")))

    def catalog_history(self) -> DataFrame:
        """Return the history of product-category assignments."""
        return catalog.history(catalog.listings(self.scan("category_lines")))

    def _stored_events(self) -> DataFrame | None:
        path = self.spark.conf.get(EVENT_TABLE_CONF_KEY, None)
        if path and not Folder(self.spark, path).exists():
            raise FileNotFoundError(
                f"{EVENT_TABLE_CONF_KEY} names {path}, which does not exist"
            )
        return EventTable(self.spark, path).read() if path else None
