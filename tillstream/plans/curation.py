"""Plans that build the curated tables incrementally and run maintenance jobs on tables loaded from the archive."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillstream import schemas
from tillstream.functions.text import lookup_value
from tillstream.jobs import erasure, merges, upkeep, writers
from tillstream.operators import navigation, pixel, tracking
from tillstream.operators.frames import union_by_name
from tillstream.plans.entities import EntityArchive
from tillstream.plans.workspace import REPAIR_DAY, RETENTION_CUTOFF, Workspace
from tillstream.session import materialise
from tillstream.sources.archive import Archive
from tillstream.tables.append import AppendTable

LOADS = 3


def pixel_events(
    spark: SparkSession, archive_dir: str, loads: int = LOADS
) -> DataFrame:
    """Merge the pixel log into one typed event table, deduplicating redeliveries and retries."""
    table = merges.EventTable(spark, Workspace(spark, "pixel-events") / "events")
    table.backfill(Archive(spark, archive_dir).loads("pixel_log", loads))
    return table.read_core()


def checkout_orders(
    spark: SparkSession, archive_dir: str, loads: int = LOADS
) -> DataFrame:
    """Upsert checkout hits into one row per web order, so that page reloads do not double-count revenue."""
    table = merges.OrderTable(spark, Workspace(spark, "checkout-orders") / "orders")
    table.backfill(Archive(spark, archive_dir).loads("pixel_log", loads))
    return table.read()


def shipment_register(
    spark: SparkSession, archive_dir: str, loads: int = LOADS
) -> DataFrame:
    """Upsert booking responses into the shipment register, keeping the current booking per shipment."""
    table = merges.ShipmentTable(
        spark, Workspace(spark, "shipment-register") / "register"
    )
    table.backfill(Archive(spark, archive_dir).loads("shipment_feed", loads))
    return table.read()


def parcel_scans(
    spark: SparkSession, archive_dir: str, message_loads: int = 2
) -> DataFrame:
    """Merge carrier messages and export files into a deduplicated table of parcel scans."""
    workspace = Workspace(spark, "parcel-scans")
    archive = EntityArchive(spark, archive_dir)
    table = merges.ScanTable(spark, workspace / "scans", workspace.quarantine)
    loads = {
        load_id: tracking.decode_messages(df)
        for load_id, df in archive.loads("tracking_feed", message_loads).items()
    }
    table.backfill(loads | {"tracking_files": archive.booking_exports()})
    return table.read()


def catalog_upsert(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Upsert the category exports, in order, into the current product catalogue."""
    table = merges.Catalog(spark, Workspace(spark, "catalog") / "catalog")
    table.backfill(Archive(spark, archive_dir).exports("category_lines"))
    return table.read()


def catalog_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the history of product-category assignments, one export at a time."""
    table = merges.CatalogHistory(
        spark, Workspace(spark, "catalog-history") / "history"
    )
    table.backfill(Archive(spark, archive_dir).exports("category_lines"))
    return table.read()


def pixel_reject_replay(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the pixel log, replay the quarantined mobile hits, and count each table's rows before and after."""
    workspace = Workspace(spark, "reject-replay")
    locations = workspace.locations(schemas.PIXEL_TABLE_SCHEMAS)
    destination = writers.Destination.at(
        spark, schemas.PIXEL_TABLE_SCHEMAS, locations, workspace.quarantine
    )
    tables = {**destination.tables, "rejects": destination.quarantine}

    def count_rows(count_column: str) -> DataFrame:
        return union_by_name(
            table.read().agg(
                lit(target).alias("target"), count("*").alias(count_column)
            )
            for target, table in tables.items()
        )

    writers.write_pixels(
        pixel.decode(Archive(spark, archive_dir).read("pixel_log")),
        "archive",
        destination,
    )
    counts_before = materialise(count_rows("rows_before"))
    upkeep.replay_quarantined_pixels(
        destination, pixel.PixelRules(host_labels=("www", "m"))
    )
    return counts_before.join(count_rows("rows_after"), "target")


def job_visitor_erasure(
    spark: SparkSession, archive_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Load the pixel log, erase expired visitor data and old rejects, and return the resulting table contents."""
    workspace = Workspace(spark, "visitor-erasure")
    table_schemas = schemas.RETAINED_PIXEL_TABLE_SCHEMAS
    destination = writers.Destination.at(
        spark, table_schemas, workspace.locations(table_schemas), workspace.quarantine
    )
    writers.write_pixels(
        pixel.decode(Archive(spark, archive_dir).read("pixel_log")),
        "archive",
        destination,
    )
    erasure.anonymise_expired_visitors(destination, cutoff)
    workspace.remove_replaced_files()
    tables = {**destination.tables, "rejects": destination.quarantine}
    combined_df = union_by_name(
        table.read().withColumn("target", lit(name)) for name, table in tables.items()
    )
    return combined_df.select("target", "publish_time", "USER_ID", "USER_AGENT", "DATE")


def pixel_day_reload(
    spark: SparkSession, archive_dir: str, day: date = REPAIR_DAY
) -> DataFrame:
    """Write product views partitioned by day, reload one day without redeliveries, and return the full table."""
    pixel_log = Archive(spark, archive_dir).read("pixel_log")
    table = upkeep.product_views_table(
        spark, Workspace(spark, "day-reload") / "product_details"
    )
    table.append(upkeep.build_product_views(pixel_log), "archive")
    upkeep.reload_product_views(pixel_log, table, day)
    return table.read()


def navigation_compaction(
    spark: SparkSession,
    archive_dir: str,
    loads: int = 4,
    target_file_bytes: int = upkeep.TARGET_FILE_BYTES,
) -> DataFrame:
    """Append the navigation feed in several loads, compact each day partition, and report row and file counts."""
    workspace = Workspace(spark, "navigation-compaction")
    table = AppendTable(
        spark, workspace / "navigation", schemas.NAVIGATION_SCHEMA, by_day=True
    )
    for load_id, messages in (
        Archive(spark, archive_dir).interleaved_loads("navigation_feed", loads).items()
    ):
        table.append(
            navigation.table_rows(navigation.decode(writers.with_day(messages)), "day"),
            load_id,
        )
    files_before = _file_count_per_day(table)
    upkeep.compact(table, target_file_bytes)
    daily_counts = (
        table.read()
        .groupBy("day")
        .agg(
            count("*").alias("row_count"), count_distinct("sessionId").alias("sessions")
        )
    )
    return daily_counts.withColumns(
        {"files_before": files_before, "files_after": _file_count_per_day(table)}
    )


def _file_count_per_day(table: AppendTable) -> Column:
    file_counts = {day: usage.files for day, usage in table.usage_by_day().items()}
    return lookup_value(col("day").cast("string"), file_counts).cast("bigint")
