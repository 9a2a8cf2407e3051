"""Shipment register: the latest booking for each shipment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from tillstream.operators import quality, shipments
from tillstream.operators.ranking import last_per_key
from tillstream.schemas import SHIPMENT_TABLE_SCHEMAS

SCHEMA = (
    "shipment_id STRING, order_id STRING, type STRING, consignment STRING, booked_at TIMESTAMP, "
    "customer_id STRING, carrier STRING, service STRING, zone STRING"
)
BOOKING_SCHEMA = f"{SCHEMA}, message_id BIGINT, position INT"
BOOKING_ORDER = ("booked_at", "message_id", "position")


def bookings(decoded_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode decoded responses into one row per booked shipment, adding any ``extra_cols`` such as ``lines``."""
    exploded_df = quality.accepted(decoded_df).select(
        "*", posexplode("booked").alias("position", "shipment")
    )
    required_cols = quality.get_required_columns(
        SHIPMENT_TABLE_SCHEMAS["booking_shipments"]
    )
    valid_df = exploded_df.selectExpr(
        "*", "shipment.*", "OrderId AS OrderIdRef"
    ).dropna(subset=required_cols)
    return valid_df.selectExpr(
        "ShipmentId AS shipment_id",
        "OrderId AS order_id",
        "Type AS type",
        "CarrierConsignmentNumber AS consignment",
        "booked_at",
        "CustomerId AS customer_id",
        "CarrierName AS carrier",
        "CarrierServiceName AS service",
        "SortingFilter AS zone",
        "message_id",
        "position",
        *extra_cols,
    )


def current(booked: DataFrame) -> DataFrame:
    """Return the latest booking for each shipment, breaking ties by highest message id, then position."""
    return last_per_key(
        booked.where(col("shipment_id") != ""), ["shipment_id"], BOOKING_ORDER
    )


def from_feed(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the shipment register from raw shipment messages."""
    return current(bookings(shipments.decode(messages), *extra_cols)).drop(
        "message_id", "position"
    )
