"""Clickstream events: accepted pixel hits with a valid timestamp, deduplicated to one row per logged request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit, struct, when

from tillstream.functions.text import empty_to_null, lookup_value
from tillstream.functions.times import parse_rfc3339
from tillstream.operators import pixel, quality
from tillstream.operators.frames import built_once, evaluate_once
from tillstream.operators.ranking import first_per_key
from tillstream.schemas import CATEGORY_LEVEL_COLUMNS

EVENT_ORDER = ("event_time", "message_id")

CORE_SCHEMA = (
    "message_id BIGINT, event_time TIMESTAMP, kind STRING, site STRING, user_id STRING, user_agent STRING, "
    "product_id STRING, keywords STRING, order_id STRING, price DOUBLE"
)
DETAIL_SCHEMA = (
    "product_number BIGINT, product_ids STRING, promo_code STRING, shipping_method STRING, "
    "payment_method STRING, categories ARRAY<STRING>"
)
SCHEMA = f"copy_key STRING, {CORE_SCHEMA}, {DETAIL_SCHEMA}"

KIND_BY_PAGE_TYPE = {
    "ProductListPage": "list",
    "ProductDetailPage": "view",
    "SearchResultPage": "search",
    "AddToCart": "cart",
    "FirstStep": "basket",
    "DeliverySelectionStep": "delivery",
    "PaymentSelectionStep": "payment",
    "Checkout": "checkout",
}


def from_log(messages: DataFrame) -> DataFrame:
    """Parse a pixel log into deduplicated events."""
    return first_copies(deliveries(messages))


def from_log_by_kind(messages: DataFrame, kind: str) -> DataFrame:
    """Return events of one kind, deduplicated against all hits. Other kinds shuffle only their dedup key and id."""
    event_struct = when(col("kind") == kind, struct("*")).alias("event")
    deduplicated_df = first_copies(
        deliveries(messages).select("copy_key", "message_id", event_struct)
    )
    return deduplicated_df.where(isnotnull("event")).select("event.*")


def deliveries(messages: DataFrame) -> DataFrame:
    """Return one typed row per delivered hit. Redeliveries and producer retries share the dedup key ``copy_key``."""
    hits_df = quality.accepted(pixel.decode(messages)).withColumn(
        "event_time", evaluate_once(parse_rfc3339(col("DATE")))
    )
    return hits_df.where(isnotnull("event_time")).select(*_event_columns())


def first_copies(delivered: DataFrame) -> DataFrame:
    """Deduplicate on ``copy_key``, keeping the row with the lowest message id."""
    return first_per_key(delivered, ["copy_key"], ["message_id"])


def filter_by_kind(
    events: DataFrame, *kinds: str, having: tuple[str, ...] = ()
) -> DataFrame:
    """Return events of the given kinds where every column in ``having`` is non-null."""
    filtered_df = events.where(col("kind").isin(*kinds))
    for column_name in having:
        filtered_df = filtered_df.where(isnotnull(column_name))
    return filtered_df


def filter_identified(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``user_id``."""
    return events.where(isnotnull("user_id"))


@built_once
def _event_columns() -> list[Column]:
    dedup_key = coalesce(
        concat(lit("e"), "insert_id"),
        concat(lit("m"), col("message_id").cast("string")),
    )
    columns = {
        "copy_key": dedup_key,
        "message_id": col("message_id"),
        "event_time": col("event_time"),
        "kind": lookup_value(coalesce("STEP", "page_type"), KIND_BY_PAGE_TYPE),
        "site": col("HOST_EXTENSION"),
        "user_id": empty_to_null(col("USER_ID")),
        "user_agent": col("USER_AGENT"),
        "product_id": empty_to_null(col("PRODUCT_ID")),
        "keywords": empty_to_null(col("KEYWORDS")),
        "order_id": empty_to_null(col("ORDER_ID")),
        "price": col("PRICE"),
        "product_number": col("PRODUCT_NUMBER"),
        "product_ids": col("PRODUCT_IDS"),
        "promo_code": col("PROMO_CODE"),
        "shipping_method": col("SHIPPING_METHOD"),
        "payment_method": col("PAYMENT_METHOD"),
        "categories": F.slice("categories", 1, len(CATEGORY_LEVEL_COLUMNS)),
    }
    return [column.alias(name) for name, column in columns.items()]
