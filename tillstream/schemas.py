"""Schemas of the raw inputs and of the tables that the ingestion jobs write.

Non-nullable columns are required: rows with a missing value in one are quarantined.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING_TYPE = StringType()


def _required_field(name: str, data_type: DataType = _STRING_TYPE) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional_field(name: str, data_type: DataType = _STRING_TYPE) -> StructField:
    return StructField(name, data_type, nullable=True)


def _table(*fields: StructField) -> StructType:
    return StructType(list(fields))


MESSAGE_SCHEMA = _table(
    _required_field("message_id", LongType()),
    _required_field("publish_time", TimestampType()),
    _optional_field("value"),
)

ARRIVAL_SCHEMA = _table(
    _required_field("delivery_id", LongType()),
    _required_field("message_id", LongType()),
    _required_field("arrival_time", TimestampType()),
)

EXPORT_FILE_SCHEMA = _table(
    _required_field("file_name"),
    _required_field("file_time", TimestampType()),
    _required_field("content"),
)

EXPORT_LINE_SCHEMA = _table(
    _required_field("file_name"),
    _required_field("file_time", TimestampType()),
    _required_field("line_no", LongType()),
    _required_field("line"),
)

QUARANTINE_SCHEMA = _table(
    _optional_field("message_id", LongType()),
    _optional_field("publish_time", TimestampType()),
    _optional_field("file_name"),
    _required_field("target"),
    _required_field("reason"),
    _optional_field("payload"),
)


def _build_clickstream_schema(
    *fields: StructField, site_required: bool = False
) -> StructType:
    return _table(
        _optional_field("USER_ID"),
        _required_field("USER_AGENT"),
        StructField("HOST_EXTENSION", _STRING_TYPE, nullable=not site_required),
        _required_field("PLATFORM"),
        _required_field("DATE"),
        *fields,
    )


PIXEL_CONTEXT_COLUMNS = _build_clickstream_schema().names

CATEGORY_LEVEL_COLUMNS = [f"CATEGORY_{level}" for level in range(1, 7)]

PIXEL_TABLE_SCHEMAS = {
    "add_to_cart": _build_clickstream_schema(_required_field("PRODUCT_ID")),
    "basket": _build_clickstream_schema(
        _required_field("STEP"),
        _optional_field("SHIPPING_METHOD"),
        _optional_field("PAYMENT_METHOD"),
        _optional_field("ORDER_ID"),
        _optional_field("PROMO_CODE"),
        _required_field("PRICE", DoubleType()),
        _required_field("PRODUCT_NUMBER", LongType()),
        _optional_field("PRODUCT_IDS"),
    ),
    "product_details": _build_clickstream_schema(
        _required_field("PRODUCT_ID"),
        _optional_field("MULTI_PRODUCT_IDS"),
        site_required=True,
    ),
    "product_list": _build_clickstream_schema(
        _required_field("IS_LANDING", BooleanType()),
        _required_field(CATEGORY_LEVEL_COLUMNS[0]),
        *map(_optional_field, CATEGORY_LEVEL_COLUMNS[1:]),
    ),
    "search": _build_clickstream_schema(
        _required_field("IS_SERP", BooleanType()), _optional_field("KEYWORDS")
    ),
}

SHIPMENT_TABLE_SCHEMAS = {
    "booking_orders": _table(
        _required_field("OrderId"),
        _required_field("CustomerId"),
        _optional_field("SortingFilter"),
        _required_field("CarrierName"),
        _required_field("CarrierServiceName"),
        _required_field("Date"),
    ),
    "booking_shipments": _table(
        *map(
            _required_field,
            ("OrderIdRef", "ShipmentId", "Type", "CarrierConsignmentNumber"),
        )
    ),
    "booking_labels": _table(_required_field("ShipmentIdRef"), _required_field("Type")),
    "booking_details": _table(
        _required_field("ShipmentIdRef"),
        _required_field("LineNumber", LongType()),
        _required_field("PackageNumber", LongType()),
        _required_field("EAN"),
        _required_field("Quantity", LongType()),
    ),
}

MANIFEST_SCHEMA = _table(
    *map(
        _required_field,
        (
            "ORDER_ID",
            "CARRIER_CONSIGNMENT_NUMBER",
            "EVENT_LABEL",
            "EVENT_TYPE",
            "EVENT_CODE",
            "DATE",
        ),
    )
)

BOOKING_KEY_COLUMNS = ("bookingId", "consignmentNumber")
TRACKING_ENTRY_COLUMNS = (
    "trackingStatus",
    "trackingStatusOccurred",
    "trackingFurtherDetails",
    "trackingCode",
)
TRACKING_SCHEMA = _table(
    *map(_optional_field, BOOKING_KEY_COLUMNS + TRACKING_ENTRY_COLUMNS)
)

CATEGORY_SCHEMA = _table(
    *map(_optional_field, ("productId", "categoryId", "arbo", "docId"))
)

NAVIGATION_SCHEMA = _table(
    *map(
        _optional_field,
        ("date", "referer", "url", "sessionId", "localUid", "userAgent", "type"),
    ),
    *map(_optional_field, ("transactionAmount", "transactionId")),
)

WAREHOUSE_TABLE_SCHEMAS = PIXEL_TABLE_SCHEMAS | SHIPMENT_TABLE_SCHEMAS
WAREHOUSE_TABLE_SCHEMAS |= {
    "navigation": NAVIGATION_SCHEMA,
    "categories": CATEGORY_SCHEMA,
    "tracking": TRACKING_SCHEMA,
}

# Retention is based on publish time, so clickstream tables with a retention policy also store that column.
RETAINED_PIXEL_TABLE_SCHEMAS = {
    name: _table(*schema, MESSAGE_SCHEMA["publish_time"])
    for name, schema in PIXEL_TABLE_SCHEMAS.items()
}
