"""Decodes nested XML shipment-booking responses into four normalised tables and a JSON feed."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from tillstream.functions import json_text, xml_text
from tillstream.functions.json_text import make_struct
from tillstream.functions.numbers import parse_padded_int
from tillstream.functions.times import parse_millisecond_timestamp, format_utc_timestamp
from tillstream.operators import quality
from tillstream.operators.frames import built_once, evaluate_once
from tillstream.operators.quality import REASON
from tillstream.schemas import SHIPMENT_TABLE_SCHEMAS

ROOT_ELEMENT = "GetShipmentBookingResponse_6.0"
NAMESPACE = "urn:example:shipment"

_ORDER_FIELDS = (
    "OrderId",
    "CustomerId",
    "SortingFilter",
    "CarrierName",
    "CarrierServiceName",
)
_DOCUMENT_SCHEMA = """
    _xmlns: STRING,
    ResponseStatus: STRUCT<_xmlns: STRING, Timestamp: STRING>,
    Response: STRUCT<
        _xmlns: STRING, OrderId: STRING, CustomerId: STRING, SortingFilter: STRING,
        CarrierName: STRING, CarrierServiceName: STRING,
        ShipmentsBooked: STRUCT<ShipmentBooked: ARRAY<STRUCT<
            Shipment: STRUCT<
                _type: STRING, ShipmentId: STRING, CarrierConsignmentNumber: STRING,
                Labels: STRUCT<Label: ARRAY<STRUCT<_type: STRING, Label: STRING>>>>,
            DeliveriesDetails: STRUCT<DeliveryDetails: ARRAY<STRUCT<
                LineNumber: STRING, PackageNumber: STRING, EAN: STRING, ItemQuantity: STRING>>>>>>>
"""


def decode(messages: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Return one row per message with the order columns, ``booked_at``, ``booked`` and ``reject_reason``.

    ``booked`` is an array of shipments, each with its ``labels`` and delivery ``lines``. A missing
    wrapper element at any level rejects the entire message; an empty wrapper yields an empty array.
    """
    document, field_columns, reason = _columns(namespace)
    return (
        messages.withColumn("document", document)
        .withColumns(field_columns)
        .withColumn(REASON, reason)
        .drop("document")
    )


@built_once
def _columns(namespace: str) -> tuple[Column, dict[str, Column], Column]:
    value = col("value")
    root = col("document.root")
    response = _get_unqualified_child(root, "Response")
    timestamp = _get_unqualified_child(root, "ResponseStatus")["Timestamp"]
    shipments_wrapper = root["Response"]["ShipmentsBooked"]
    field_columns = {name: root["Response"][name] for name in _ORDER_FIELDS}
    field_columns["booked_at"] = parse_millisecond_timestamp(timestamp)
    field_columns["Date"] = format_utc_timestamp(field_columns["booked_at"])
    field_columns["booked"] = evaluate_once(
        _transform_or_empty(shipments_wrapper["ShipmentBooked"], _build_shipment_struct)
    )
    reason = quality.first_failure_reason(
        (~xml_text.is_well_formed(value, col("document")), "malformed"),
        (
            (xml_text.root_name(value) != ROOT_ELEMENT)
            | (xml_text.root_namespace(value) != namespace),
            "wrong_root",
        ),
        (response.isNull() | timestamp.isNull(), "missing_field"),
        (isnull("booked_at"), "bad_timestamp"),
        (
            shipments_wrapper.isNull()
            | exists(shipments_wrapper["ShipmentBooked"], _is_missing_wrapper),
            "incomplete",
        ),
    )
    # Manifest lines share this topic, so skip non-XML values to avoid a parser exception for each one.
    return (
        evaluate_once(
            when(
                value.contains("<"),
                xml_text.parse_xml_document(value, _DOCUMENT_SCHEMA),
            )
        ),
        field_columns,
        evaluate_once(reason),
    )


def _get_unqualified_child(root: Column, name: str) -> Column:
    """Return the named child of the root element, or null if a default namespace applies to it."""
    child = root[name]
    return when(coalesce(child["_xmlns"], root["_xmlns"], lit("")) == "", child)


def _transform_or_empty(
    elements: Column, transform_fn: Callable[[Column], Column]
) -> Column:
    return coalesce(transform(elements, transform_fn), array())


def _is_missing_wrapper(booked: Column) -> Column:
    return booked["Shipment"]["Labels"].isNull() | booked["DeliveriesDetails"].isNull()


def _build_shipment_struct(booked: Column) -> Column:
    shipment = booked["Shipment"]
    return make_struct(
        ShipmentId=shipment["ShipmentId"],
        Type=shipment["_type"],
        CarrierConsignmentNumber=shipment["CarrierConsignmentNumber"],
        labels=_transform_or_empty(
            shipment["Labels"]["Label"],
            lambda label: make_struct(Type=label["_type"], body=label["Label"]),
        ),
        lines=_transform_or_empty(
            booked["DeliveriesDetails"]["DeliveryDetails"], _build_line_struct
        ),
    )


def _build_line_struct(detail: Column) -> Column:
    return make_struct(
        LineNumber=parse_padded_int(detail["LineNumber"]),
        PackageNumber=parse_padded_int(detail["PackageNumber"]),
        EAN=detail["EAN"],
        Quantity=parse_padded_int(detail["ItemQuantity"]),
    )


def drop_label_bodies(decoded_df: DataFrame) -> DataFrame:
    """Drop the label bodies, which account for most of a message's size and are only needed by the JSON feed."""

    def drop_bodies(shipment: Column) -> Column:
        return shipment.withField(
            "labels",
            transform(shipment["labels"], lambda label: label.dropFields("body")),
        )

    return decoded_df.withColumn("booked", transform("booked", drop_bodies))


def responses(decoded_df: DataFrame) -> DataFrame:
    """Return accepted messages with ``shipments``, ``labels`` and ``details`` count columns."""
    array_columns = {
        "shipments": col("booked"),
        "labels": flatten("booked.labels"),
        "details": flatten("booked.lines"),
    }
    count_columns = {
        name: array_size(items).cast("bigint") for name, items in array_columns.items()
    }
    return quality.accepted(decoded_df).withColumns(count_columns)


def table_rows(
    decoded_df: DataFrame, table: str, *extra_columns: str | Column
) -> DataFrame:
    """Return the valid rows of one of the four tables, with any ``extra_columns`` prepended."""
    candidates_df = quality.accepted(decoded_df).select(
        *extra_columns, inline(_build_candidate_rows(table))
    )
    return quality.accepted(
        quality.validate_schema(candidates_df, SHIPMENT_TABLE_SCHEMAS[table])
    ).drop(REASON)


def output_row_count() -> Column:
    """Return the total number of rows an accepted message produces across the four tables."""
    return sum(
        array_size(_build_candidate_rows(table))
        - array_size(_filter_invalid_rows(table))
        for table in SHIPMENT_TABLE_SCHEMAS
    )


def quarantine(decoded_df: DataFrame) -> DataFrame:
    """Build quarantine rows for rejected messages and for rows that violate a table schema, the latter as JSON."""
    rejects_df = decoded_df.withColumn("reject", explode(_build_rejects())).withColumn(
        REASON, col("reject.reason")
    )
    return quality.quarantine(rejects_df, col("reject.target"), col("reject.payload"))


@built_once
def _build_candidate_rows(table: str) -> Column:
    """Build an array with one unvalidated ``table`` row per corresponding element of a message."""
    column_names = SHIPMENT_TABLE_SCHEMAS[table].names

    def build_child_rows(parent_id: Column, children: Column) -> Column:
        return transform(
            children,
            lambda child: make_struct(
                **{column_names[0]: parent_id},
                **{name: child[name] for name in column_names[1:]}
            ),
        )

    if table == "booking_orders":
        return array(struct(*column_names))
    if table == "booking_shipments":
        return build_child_rows(col("OrderId"), col("booked"))
    child_field = "labels" if table == "booking_labels" else "lines"
    return flatten(
        transform(
            "booked",
            lambda shipment: build_child_rows(
                shipment["ShipmentId"], shipment[child_field]
            ),
        )
    )


@built_once
def _filter_invalid_rows(table: str) -> Column:
    required_columns = quality.get_required_columns(SHIPMENT_TABLE_SCHEMAS[table])
    return F.filter(
        _build_candidate_rows(table),
        lambda row: reduce(or_, (row[name].isNull() for name in required_columns)),
    )


@built_once
def _build_rejects() -> Column:
    def build_table_rejects(table: str) -> Column:
        def build_row_reject(row: Column) -> Column:
            return make_struct(
                target=lit(table),
                reason=lit("contract"),
                payload=json_text.to_json_line(row),
            )

        return transform(_filter_invalid_rows(table), build_row_reject)

    message_reject = make_struct(
        target=lit("message"), reason=col(REASON), payload=col("value")
    )
    return when(isnotnull(REASON), array(message_reject)).otherwise(
        concat(*map(build_table_rejects, SHIPMENT_TABLE_SCHEMAS))
    )


def json_messages(decoded_df: DataFrame, processing_time: Column) -> DataFrame:
    """Return accepted messages with ``value`` replaced by nested JSON and the order ID as ``key``."""

    def format_label(label: Column) -> Column:
        return make_struct(type=label["Type"], value=label["body"])

    def format_line(line: Column) -> Column:
        # Downstream consumers depend on the misspelled itemQuatity field name.
        return make_struct(
            lineNumber=line["LineNumber"],
            packageNumber=line["PackageNumber"],
            ean=line["EAN"],
            itemQuatity=line["Quantity"],
        )

    def format_shipment(shipment: Column) -> Column:
        shipment_data = make_struct(
            type=shipment["Type"],
            shipmentId=shipment["ShipmentId"],
            carrierConsignmentNumber=shipment["CarrierConsignmentNumber"],
            labels=transform(shipment["labels"], format_label),
        )
        return make_struct(
            data=shipment_data,
            deliveriesDetails=transform(shipment["lines"], format_line),
        )

    order = make_struct(
        orderId=col("OrderId"),
        customerId=col("CustomerId"),
        timestamp=format_utc_timestamp(processing_time),
        sortingFilter=col("SortingFilter"),
        carrierName=col("CarrierName"),
        carrierServiceName=col("CarrierServiceName"),
        shipmentsBooked=transform("booked", format_shipment),
    )
    return quality.accepted(decoded_df).withColumns(
        {"key": col("OrderId"), "value": json_text.to_json_line(order)}
    )
