"""Web orders, deduplicated to one row per order id since the confirmation page can be reloaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstream.curated.events import EVENT_ORDER, filter_by_kind
from tillstream.operators.ranking import first_per_key

SCHEMA = (
    "order_id STRING, order_time TIMESTAMP, user_id STRING, site STRING, price DOUBLE, product_number BIGINT, "
    "product_ids STRING, promo_code STRING, shipping_method STRING, payment_method STRING, confirmations BIGINT"
)

_DETAIL_COLUMNS = (
    "user_id",
    "site",
    "price",
    "product_number",
    "product_ids",
    "promo_code",
    "shipping_method",
    "payment_method",
)


def confirmations(events: DataFrame) -> DataFrame:
    """Return checkout events with a non-null ``order_id``."""
    return filter_by_kind(events, "checkout", having=("order_id",))


def get_first_confirmations(events: DataFrame) -> DataFrame:
    """Return each order's first checkout event, with its checkout event count in ``confirmations``."""
    confirmations_df = confirmations(events).withColumn("confirmations", lit(1))
    return first_per_key(
        confirmations_df,
        ["order_id"],
        EVENT_ORDER,
        confirmations=F.sum("confirmations"),
    )


def from_events(events: DataFrame) -> DataFrame:
    """Build one row per order from its first confirmation event."""
    first_confirmations_df = get_first_confirmations(
        events.select("kind", "order_id", *EVENT_ORDER, *_DETAIL_COLUMNS)
    )
    return first_confirmations_df.select(
        "order_id",
        col("event_time").alias("order_time"),
        *_DETAIL_COLUMNS,
        "confirmations"
    )
