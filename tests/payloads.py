"""Builders for raw payloads and archives. All hosts, IDs and user agents in the tests are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from urllib.parse import urlencode

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2024, 3, 11, tzinfo=UTC)
TIME = pa.timestamp("us", "UTC")
MESSAGE_SCHEMA = pa.schema(
    {"message_id": pa.int64(), "publish_time": TIME, "value": pa.string()}
)
SCHEMAS = {
    **dict.fromkeys(
        ("pixel_log", "navigation_feed", "shipment_feed", "tracking_feed"),
        MESSAGE_SCHEMA,
    ),
    "pixel_arrivals": pa.schema(
        {"delivery_id": pa.int64(), "message_id": pa.int64(), "arrival_time": TIME}
    ),
    "tracking_files": pa.schema(
        {"file_name": pa.string(), "file_time": TIME, "content": pa.string()}
    ),
    "category_lines": pa.schema(
        {
            "file_name": pa.string(),
            "file_time": TIME,
            "line_no": pa.int64(),
            "line": pa.string(),
        }
    ),
}

_file_counter = count()


def to_arrow_table(rows, schema=MESSAGE_SCHEMA):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def to_message_rows(values):
    """Convert payloads to message rows with IDs starting at 0 and publish times one second apart."""
    return [
        (index, START_TIME + timedelta(seconds=index), value)
        for index, value in enumerate(values)
    ]


def create_df(spark, rows, schema):
    """Create a JVM-backed DataFrame via Arrow, which is much faster to query than one backed by Python objects."""
    column_names = spark.createDataFrame([], schema).columns
    columns = dict(zip(column_names, map(list, zip(*rows))))
    return (
        spark.createDataFrame(pa.table(columns), schema)
        if columns
        else spark.createDataFrame([], schema)
    )


def create_messages_df(spark, values):
    return spark.createDataFrame(to_arrow_table(to_message_rows(values)))


def publish_messages(topic_dir, rows):
    """Append messages to a topic directory as a new Parquet file."""
    Path(topic_dir).mkdir(exist_ok=True)
    pq.write_table(to_arrow_table(rows), f"{topic_dir}/{next(_file_counter)}.parquet")


def write_archive(archive_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            f"{archive_dir}/{name}.parquet",
        )
    return str(archive_dir)


def make_log_entry(
    query,
    time="2024-03-11T10:00:00.123456789Z",
    agent="Agent/1",
    referer=None,
    insert_id=None,
):
    request = {
        "requestUrl": f"https://tag.shop.example/p.gif?{query}",
        "userAgent": agent,
        "referer": referer,
    }
    return json.dumps(
        {"httpRequest": request, "receiveTimestamp": time, "insertId": insert_id}
    )


def make_hit(
    template,
    time=START_TIME,
    user="u1",
    host="www.shop.xa",
    insert_id=None,
    agent="Agent/1",
    referer=None,
    **parameters,
):
    query_params = {
        "env_template": template,
        "host": host,
        "user_id": user,
        **parameters,
    }
    query = urlencode(
        {name: value for name, value in query_params.items() if value is not None}
    )
    return make_log_entry(query, time.isoformat(), agent, referer, insert_id)


def make_checkout_hit(order_id, products="p1", **details):
    basket = {
        "order_product_id": products,
        "order_products_number": 1,
        "order_amount_tf_without_sf": 10,
    }
    return make_hit("Basket, Checkout", order_id=order_id, **basket | details)


def navigation(time=START_TIME, session="s1", **fields):
    return json.dumps(
        {
            "date": time.isoformat(),
            "url": "https://www.shop.xa/",
            "sessionId": session,
            "userAgent": "A",
        }
        | fields
    )


def make_xml_element(name, content, **attributes):
    """Build an XML element, or return an empty string if content is None. Attributes set to None are omitted."""
    attributes_xml = "".join(
        f' {key}="{value}"' for key, value in attributes.items() if value is not None
    )
    return "" if content is None else f"<{name}{attributes_xml}>{content}</{name}>"


def elements(**contents):
    return "".join(
        make_xml_element(name, content) for name, content in contents.items()
    )


def shipment(
    shipment_id="S1",
    consignment="C1",
    kind="shipment",
    labels=("shipment",),
    lines=((1, 1, "0017", 2),),
):
    labels_xml = "".join(
        make_xml_element("Label", "<Label>QUJD</Label>", type=label) for label in labels
    )
    field_names = ("LineNumber", "PackageNumber", "EAN", "ItemQuantity")
    lines_xml = "".join(
        make_xml_element("DeliveryDetails", elements(**dict(zip(field_names, line))))
        for line in lines
    )
    body = elements(
        ShipmentId=shipment_id, CarrierConsignmentNumber=consignment, Labels=labels_xml
    )
    return make_xml_element(
        "ShipmentBooked",
        make_xml_element("Shipment", body, type=kind)
        + make_xml_element("DeliveriesDetails", lines_xml),
    )


def make_response_xml(shipments=None, time="2024-03-12T00:30:00.250+01:00", **fields):
    order = {
        "OrderId": "O1",
        "CustomerId": "007",
        "CarrierName": "Post",
        "CarrierServiceName": "Express",
    } | fields
    body = elements(
        **order, ShipmentsBooked=shipment() if shipments is None else "".join(shipments)
    )
    content = elements(
        ResponseStatus=elements(StatusCode="OK", Timestamp=time), Response=body
    )
    return make_xml_element(
        "s:GetShipmentBookingResponse_6.0",
        content,
        **{"xmlns:s": "urn:example:shipment"},
    )


def scan(code="HUB", time="2024-03-12T08:00:00+01:00", status="Sorted", details=None):
    content = elements(
        trackingStatus=status,
        trackingStatusOccurred=time,
        trackingFurtherDetails=details,
        trackingCode=code,
    )
    return make_xml_element("trackingHistory", content)


def make_booking_xml(consignment="C1", scans=(scan(),), booking_id="001"):
    history = None if scans is None else "".join(scans)
    return make_xml_element(
        "booking",
        elements(
            bookingId=booking_id,
            consignmentNumber=consignment,
            trackingHistories=history,
        ),
    )


def make_booking_list_xml(*bookings):
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n<bookings>\n'
        + "\r\n".join(bookings)
        + "\n</bookings>\n"
    )


def generate_corrupted_payloads(payload, *insertions):
    """Return every prefix of the payload, plus a copy with each insertion at each position."""
    offsets = range(len(payload) + 1)
    with_insertions = [
        payload[:offset] + insertion + payload[offset:]
        for offset in offsets
        for insertion in insertions
    ]
    return [payload[:offset] for offset in offsets] + with_insertions
