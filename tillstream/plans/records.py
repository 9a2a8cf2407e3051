"""Plans that decode the archive in batch, keeping lineage columns for auditing and tracing rows to their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when, zeroifnull

from tillstream.operators import categories, manifests, navigation, tracking
from tillstream.operators.frames import union_by_name
from tillstream.plans.entities import EntityArchive
from tillstream.schemas import TRACKING_SCHEMA
from tillstream.sources.archive import Archive


def tracking_decode(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each booking in the tracking messages with its entry count, which is null if it has no history."""
    bookings = tracking.bookings(
        tracking.decode_messages(Archive(spark, archive_dir).read("tracking_feed"))
    )
    history = col("booking.trackingHistories")
    entry_count = when(
        history.isNotNull(), zeroifnull(array_size(history["trackingHistory"]))
    )
    return bookings.select(
        "message_id",
        "booking.bookingId",
        "booking.consignmentNumber",
        entry_count.alias("entries"),
    )


def tracking_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return every tracking entry with its source message id or export file name."""
    archive = EntityArchive(spark, archive_dir)
    message_entries = tracking.table_rows(
        tracking.decode_messages(archive.read("tracking_feed")), "message_id"
    )
    file_entries = tracking.table_rows(archive.booking_exports(), "file_name")
    return union_by_name([message_entries, file_entries]).select(
        "message_id", "file_name", *TRACKING_SCHEMA.names
    )


def category_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return every accepted category line with its file name and line number."""
    decoded = categories.decode(Archive(spark, archive_dir).scan("category_lines"))
    return categories.to_table_rows(decoded, "file_name", "line_no")


def manifest_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return every accepted manifest line with its message id."""
    return manifests.table_rows(
        manifests.decode(Archive(spark, archive_dir).scan("shipment_feed")),
        "message_id",
    )


def navigation_transactions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return every navigation transaction with its message id, keeping numeric fields as exact decimal strings."""
    df = navigation.table_rows(
        navigation.decode(Archive(spark, archive_dir).read("navigation_feed")),
        "message_id",
    )
    transaction_columns = ["transactionAmount", "transactionId"]
    return df.select("message_id", "date", "sessionId", *transaction_columns).dropna(
        how="all", subset=transaction_columns
    )
