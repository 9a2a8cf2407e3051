"""Plans that replay the archive into the streaming tables and return their final state."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.times import time_bucket
from tillstream.plans.entities import EntityArchive
from tillstream.plans.workspace import REPORT_TIME, Workspace
from tillstream.sources.archive import Archive
from tillstream.streaming import parcels, shopping, visits, windows
from tillstream.tables.folders import Folder


def _run_window_totals(
    spark: SparkSession, archive_dir: str, feed: str, measure: windows.WindowAggregation
) -> DataFrame:
    workspace = Workspace(spark, "window-totals")
    table = windows.WindowTotalsTable(spark, workspace / "totals", measure)
    table.start(
        Archive(spark, archive_dir).topic(feed), workspace.stream
    ).awaitTermination()
    return table.read()


def stream_pixel_windows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count pixel hits per page type in ten-second tumbling windows."""
    return _run_window_totals(spark, archive_dir, "pixel_log", windows.PIXEL_HITS)


def stream_navigation_windows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate navigation events and transaction amounts in ten-second tumbling windows."""
    return _run_window_totals(
        spark, archive_dir, "navigation_feed", windows.NAVIGATION_TOTALS
    )


def stream_shipment_windows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count bookings and shipments per carrier in two-minute tumbling windows."""
    return _run_window_totals(
        spark, archive_dir, "shipment_feed", windows.CARRIER_BOOKINGS
    )


def stream_tracking_windows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count tracking entries per code in one-minute windows that slide every thirty seconds."""
    return _run_window_totals(
        spark, archive_dir, "tracking_feed", windows.TRACKING_ENTRIES
    )


def stream_late_hit_diversion(
    spark: SparkSession,
    archive_dir: str,
    lateness: timedelta = timedelta(minutes=10),
    interval: timedelta = timedelta(minutes=1),
    intervals_per_batch: int = 20_000,
) -> DataFrame:
    """Aggregate pixel hits in watermarked ten-second windows, reporting late hits separately.

    The log is replayed in its recorded arrival order, simulating a job triggered every ``interval``.
    The result does not depend on the log's file layout or on ``intervals_per_batch``.
    """
    workspace = Workspace(spark, "late-hits")
    pixel_log = Archive(spark, archive_dir).pixel_log_with_arrivals()
    table = windows.WatermarkedPixelWindows(spark, workspace / "windows", lateness)
    staging_dir = Folder(spark, workspace / "deliveries")
    batch_col = time_bucket(col("arrival_time"), interval * intervals_per_batch)
    pixel_log.withColumn("batch", batch_col).write.parquet(
        staging_dir / "waiting", partitionBy="batch"
    )
    for batch_id in sorted(
        int(name.rpartition("=")[2]) for name in staging_dir.glob("waiting/batch=*")
    ):
        staging_dir.move(f"waiting/batch={batch_id}", f"arrived/{batch_id}")
        stream_df = spark.readStream.schema(pixel_log.schema).parquet(
            staging_dir / "arrived/*"
        )
        table.replay(stream_df, interval, workspace.stream).awaitTermination()
    return table.read()


def navigation_events(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Parse the navigation stream into typed events, deduplicating redeliveries and producer retries."""
    workspace = Workspace(spark, "navigation-events")
    table = visits.NavigationEventsTable(spark, workspace / "events")
    table.start(
        Archive(spark, archive_dir).topic("navigation_feed"), workspace.stream
    ).awaitTermination()
    return table.read()


def stream_navigation_sessions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group the events of each browser session into visits."""
    workspace = Workspace(spark, "navigation-visits")
    table = visits.VisitsTable(spark, workspace / "visits")
    table.start(
        Archive(spark, archive_dir).topic("navigation_feed"), workspace.stream
    ).awaitTermination()
    return table.read()


def stream_parcel_status(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Track the current status of each parcel."""
    workspace = Workspace(spark, "parcel-status")
    table = parcels.ParcelStatusTable(spark, workspace / "status")
    table.start(
        Archive(spark, archive_dir).topic("tracking_feed"), workspace.stream
    ).awaitTermination()
    return table.read()


def stream_checkout_booking_match(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Join checkouts to their carrier bookings, including checkouts with no booking within a day."""
    workspace = Workspace(spark, "checkout-bookings")
    archive = Archive(spark, archive_dir)
    table = shopping.CheckoutBookingsTable(spark, workspace / "matches")
    table.start(
        archive.topic("pixel_log"), archive.topic("shipment_feed"), workspace.stream
    ).awaitTermination()
    return table.read()


def stream_abandoned_carts(
    spark: SparkSession, archive_dir: str, closing_time: datetime = REPORT_TIME
) -> DataFrame:
    """Find products that were added to the cart but not purchased within a day."""
    workspace = Workspace(spark, "abandoned-carts")
    table = shopping.AbandonedCartsTable(spark, workspace / "carts")
    table.start(
        Archive(spark, archive_dir).topic("pixel_log"), workspace.stream
    ).awaitTermination()
    return table.read(closing_time)


def stream_trending_products(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the five most viewed products per site and hour."""
    workspace = Workspace(spark, "trending-products")
    table = shopping.TrendingProductsTable(spark, workspace / "trending")
    table.start(
        Archive(spark, archive_dir).topic("pixel_log"), workspace.stream
    ).awaitTermination()
    return table.read()


def stream_carts_with_categories(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Enrich add-to-cart events with the product's current catalogue categories."""
    workspace = Workspace(spark, "categorised-carts")
    EntityArchive(spark, archive_dir).catalog().write.parquet(workspace / "catalog")
    table = shopping.CategorisedCartsTable(spark, workspace / "carts")
    source = Archive(spark, archive_dir).topic("pixel_log")
    table.start(
        source, spark.read.parquet(workspace / "catalog"), workspace.stream
    ).awaitTermination()
    return table.read()
