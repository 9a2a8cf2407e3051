"""Parcel scans and statuses, derived from tracking reports that each resend the full scan history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, when

from tillstream.functions.text import null_to_empty
from tillstream.functions.times import parse_rfc3339
from tillstream.operators import quality, tracking
from tillstream.operators.frames import evaluate_once
from tillstream.operators.ranking import last_per_key

# Carrier tracking codes for delivery, failed attempt and return to sender.
DELIVERED = "DLV"
FAILED_ATTEMPT = "FAI"
RETURNED = "RTS"

SCAN_SCHEMA = (
    "consignment STRING, occurred TIMESTAMP, code STRING, status STRING, details STRING, "
    "first_reported TIMESTAMP, last_reported TIMESTAMP"
)
STATUS_SCHEMA = (
    "consignment STRING, occurred TIMESTAMP, code STRING, status STRING, "
    "first_scan TIMESTAMP, delivered_at TIMESTAMP, last_reported TIMESTAMP"
)


def validate_entries(decoded_df: DataFrame) -> DataFrame:
    """Extract tracking rows from decoded messages or files, flagging an invalid consignment, code or timestamp."""
    source_col, time_col = (
        ("file_name", "file_time")
        if "file_time" in decoded_df.columns
        else ("message_id", "publish_time")
    )
    tracking_df = tracking.table_rows(
        decoded_df, source_col, time_col, col(time_col).alias("reported")
    )
    reject_reason = quality.first_failure_reason(
        (null_to_empty(col("consignmentNumber")) == "", "missing_field"),
        (null_to_empty(col("trackingCode")) == "", "missing_field"),
        (isnull("occurred"), "bad_timestamp"),
    )
    return tracking_df.withColumn(
        "occurred", evaluate_once(parse_rfc3339(col("trackingStatusOccurred")))
    ).withColumn(quality.REASON, reject_reason)


def to_scan_reports(entries: DataFrame) -> DataFrame:
    """Map valid entries to the scan schema without deduplicating; safe for duplicate-insensitive aggregations."""
    return quality.accepted(entries).selectExpr(
        "consignmentNumber AS consignment",
        "occurred",
        "trackingCode AS code",
        "trackingStatus AS status",
        "trackingFurtherDetails AS details",
        "reported AS first_reported",
        "reported AS last_reported",
    )


def distinct_scans(reported: DataFrame) -> DataFrame:
    """Deduplicate scans, keeping the status and details from the latest report."""
    key_cols = ["consignment", "occurred", "code"]
    order_cols = ["last_reported", "status", "details"]
    return last_per_key(
        reported, key_cols, order_cols, first_reported=F.min("first_reported")
    )


def to_statuses(reported: DataFrame) -> DataFrame:
    """Map each scan report to a status row, without aggregating by parcel."""
    delivered_at = when(col("code") == DELIVERED, col("occurred"))
    return reported.withColumns(
        {"first_scan": col("occurred"), "delivered_at": delivered_at}
    ).drop("details", "first_reported")


def latest_statuses(statuses: DataFrame) -> DataFrame:
    """Return the status from each parcel's latest scan, preferring a delivery when timestamps tie."""
    return last_per_key(
        statuses.withColumn("is_delivery", col("code") == DELIVERED),
        ["consignment"],
        ["occurred", "is_delivery", "code", "last_reported", "status"],
        first_scan=F.min("first_scan"),
        delivered_at=F.min("delivered_at"),
    ).drop("is_delivery")


def get_delivery_outcomes(scans: DataFrame) -> DataFrame:
    """Return the earliest ``delivered_at`` time and a ``failed_attempt`` flag per consignment."""
    code = col("code")
    return (
        scans.where(code.isin(DELIVERED, FAILED_ATTEMPT))
        .groupBy("consignment")
        .agg(
            F.min(when(code == DELIVERED, col("occurred"))).alias("delivered_at"),
            bool_or(code == FAILED_ATTEMPT).alias("failed_attempt"),
        )
    )
