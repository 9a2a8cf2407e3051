"""Reference decoders that parse each feed one record at a time with the standard JSON, URL and XML parsers."""

import json
import math
import re
from datetime import UTC, datetime
from decimal import Decimal
from urllib.parse import unquote_plus
from xml.etree import ElementTree

# Mappings from the ``env_template`` parameter to basket steps and page types.
STEPS = {
    "basket, step 1": "FirstStep",
    "basket, delivery selection": "DeliverySelectionStep",
    "basket, payment selection": "PaymentSelectionStep",
    "basket, checkout": "Checkout",
}
PAGES = {
    "plp": "ProductListPage",
    "pdp": "ProductDetailPage",
    "add to cart": "AddToCart",
    "search": "SearchResultPage",
}
PAGES |= dict.fromkeys(STEPS, "BasketPage")
NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
ENTRY_FIELDS = (
    "trackingStatus",
    "trackingStatusOccurred",
    "trackingFurtherDetails",
    "trackingCode",
)


class RecordRejectedError(Exception):
    """Raised when a record fails validation. The argument is the reject reason."""


def require(condition, reason):
    if not condition:
        raise RecordRejectedError(reason)


def split_fields(text, delimiter):
    fields = text.split(delimiter)
    while text and fields and not fields[-1]:
        fields.pop()
    return fields


def parse_timestamp(
    text, pattern=r"(?i)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"
):
    try:
        return (
            datetime.fromisoformat(text.upper()).astimezone(UTC)
            if re.fullmatch(pattern, text or "")
            else None
        )
    except ValueError:
        return None


def parse_millisecond_timestamp(text):
    return parse_timestamp(
        text, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:[0-5]\d)"
    )


def format_utc_timestamp(timestamp):
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def parse_int32(text):
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text or "") and -(2**31) <= int(text) < 2**31
        else None
    )


def parse_json_object(text):
    try:
        parsed = json.loads(text, parse_float=Decimal, parse_constant=int)
    except (TypeError, ValueError):
        parsed = None
    require(isinstance(parsed, dict), "malformed")
    return parsed


def get_nested_string(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


def percent_decode(text):
    return (
        None
        if text is None or re.search("%(?![0-9a-fA-F]{2})", text)
        else unquote_plus(text)
    )


def parse_log_entry(text):
    entry = parse_json_object(text)
    url = get_nested_string(entry, "httpRequest", "requestUrl")
    require(url is not None, "missing_field")
    require(url.find("?") > 0, "no_query")
    return {
        "url": url.lower(),
        "USER_AGENT": get_nested_string(entry, "httpRequest", "userAgent"),
        "DATE": get_nested_string(entry, "receiveTimestamp"),
        "referer": get_nested_string(entry, "httpRequest", "referer"),
        "insert_id": get_nested_string(entry, "insertId"),
    }


def parse_query_parameters(url):
    parameters = {}
    for pair in filter(None, url.partition("?")[2].split("&")):
        parts = split_fields(pair, "=")
        require(
            parts and (len(parts) == 1 or percent_decode(parts[1]) is not None),
            "bad_param",
        )
        parameters[parts[0]] = percent_decode(parts[1]) if len(parts) > 1 else None
    parameters.pop("", None)
    return parameters


def request(text):
    entry = parse_log_entry(text)
    require(None not in (entry["USER_AGENT"], entry["DATE"]), "missing_field")
    return entry


def request_with_parameters(text):
    entry = request(text)
    return entry | {"parameters": parse_query_parameters(entry["url"])}


def hit(text, hosts=("www",), pages=PAGES):
    entry = parse_log_entry(text)
    parameters = parse_query_parameters(entry["url"])
    host_labels = split_fields(parameters.get("host") or "", ".")
    require(
        len(host_labels) > 1 and (hosts is None or host_labels[0] in hosts), "bad_host"
    )
    template = percent_decode((parameters.get("env_template") or "").lower())
    require(template in pages, "unknown_template")
    require(None not in (entry["USER_AGENT"], entry["DATE"]), "missing_field")
    return entry | {
        "parameters": parameters,
        "template": template,
        "page_type": pages[template],
        "STEP": STEPS.get(template),
        "USER_ID": parameters.get("user_id"),
        "HOST_EXTENSION": host_labels[-1].capitalize(),
        "PLATFORM": {"www": "Web", "m": "Mobile"}.get(host_labels[0].lower(), "Other"),
    }


def clickstream_row(text, hosts=("www",)):
    row = hit(text, hosts)
    get_param = row["parameters"].get
    if row["STEP"]:
        return row | _parse_basket(get_param, row["STEP"])
    if row["template"] == "search":
        return row | {
            "target": "search",
            "IS_SERP": False,
            "KEYWORDS": get_param("search_keywords"),
        }
    if row["template"] == "plp":
        levels = get_param("page_breadcrumb_id") is not None and split_fields(
            get_param("page_breadcrumb_id"), "|"
        )
        require(levels, "missing_field")
        category_columns = {
            f"CATEGORY_{depth}": level for depth, level in enumerate(levels, 1)
        }
        return (
            row
            | category_columns
            | {"target": "product_list", "IS_LANDING": False, "levels": levels}
        )
    if row["template"] == "pdp":
        variant_ids = get_param("product_multi_ids") and get_param(
            "product_multi_ids"
        ).rstrip("|")
        row |= {
            "target": "product_details",
            "PRODUCT_ID": get_param("product_id"),
            "MULTI_PRODUCT_IDS": variant_ids,
        }
    else:
        row |= {"target": "add_to_cart", "PRODUCT_ID": get_param("add_product_id")}
    require(row["PRODUCT_ID"] is not None, "contract")
    return row


def _parse_basket(get_param, step):
    product_ids = get_param("order_product_id")
    product_count = get_param("order_products_number")
    price = get_param("order_amount_tf_without_sf")
    require(
        product_count is not None and (product_ids is not None or step == "FirstStep"),
        "missing_field",
    )
    require(parse_int32(product_count) is not None, "bad_number")
    require(
        NUMBER_PATTERN.fullmatch(price or "") and math.isfinite(float(price)),
        "contract",
    )
    return {
        "target": "basket",
        "PRODUCT_IDS": (product_ids or "").rstrip("|"),
        "PRODUCT_NUMBER": int(product_count),
        "PRICE": float(price),
        "PROMO_CODE": get_param("order_promo_code"),
        "SHIPPING_METHOD": (
            get_param("order_shipping_method")
            if step in ("PaymentSelectionStep", "Checkout")
            else None
        ),
        "PAYMENT_METHOD": (
            get_param("order_payment_methods") if step == "Checkout" else None
        ),
        "ORDER_ID": get_param("order_id") if step == "Checkout" else None,
    }


def navigation_row(text):
    event = parse_json_object(text)
    row = {
        key: event.get(key)
        for key in ("date", "referer", "url", "sessionId", "userAgent", "type")
    }
    row["localUid"] = event.get("localuid")
    require(
        all(
            isinstance(row[key], str)
            for key in ("date", "url", "sessionId", "userAgent")
        ),
        "missing_field",
    )
    require(all(isinstance(value, str | None) for value in row.values()), "wrong_type")
    require(isinstance(event.get("transaction"), dict | None), "wrong_type")
    transaction = event.get("transaction") or {}
    return row | {
        "transactionAmount": _format_decimal(transaction.get("amount")),
        "transactionId": _format_decimal(transaction.get("tx_id")),
    }


def _format_decimal(value):
    if value is None:
        return None
    if isinstance(value, Decimal):
        integer_part, _, fractional_part = format(value, "f").partition(".")
        return f"{integer_part}.{fractional_part.rstrip('0') or 0}"
    require(
        type(value) in (int, str) and NUMBER_PATTERN.fullmatch(str(value)), "bad_number"
    )
    return format(Decimal(value), "f")


def parse_xml(text):
    try:
        return ElementTree.fromstring(text or "")
    except ElementTree.ParseError:
        raise RecordRejectedError("malformed") from None


def find_child(element, *tags):
    for tag in tags:
        element = (
            [None]
            + [
                child
                for child in ([] if element is None else element)
                if child.tag == tag
            ]
        )[-1]
    return element


def find_text(element, *tags):
    node = find_child(element, *tags)
    return (
        None
        if node is None
        else "".join(filter(None, [node.text, *(child.tail for child in node)]))
    )


def response(text):
    root = parse_xml(text)
    require(
        root.tag == "{urn:example:shipment}GetShipmentBookingResponse_6.0", "wrong_root"
    )
    body = find_child(root, "Response")
    raw_timestamp = find_text(root, "ResponseStatus", "Timestamp")
    require(body is not None and raw_timestamp is not None, "missing_field")
    timestamp = parse_millisecond_timestamp(raw_timestamp)
    require(timestamp, "bad_timestamp")
    require(find_child(body, "ShipmentsBooked") is not None, "incomplete")
    fields = (
        "OrderId",
        "CustomerId",
        "SortingFilter",
        "CarrierName",
        "CarrierServiceName",
    )
    shipments = [
        _parse_shipment(item)
        for item in find_child(body, "ShipmentsBooked").findall("ShipmentBooked")
    ]
    return {field: find_text(body, field) for field in fields} | {
        "time": timestamp,
        "Date": format_utc_timestamp(timestamp),
        "booked": shipments,
    }


def _parse_shipment(element):
    labels = find_child(element, "Shipment", "Labels")
    details = find_child(element, "DeliveriesDetails")
    require(labels is not None and details is not None, "incomplete")

    def parse_int_field(line, tag):
        return parse_int32((find_text(line, tag) or "").strip(" \t\r\n"))

    return {
        "id": find_text(element, "Shipment", "ShipmentId"),
        "type": find_child(element, "Shipment").get("type"),
        "consignment": find_text(element, "Shipment", "CarrierConsignmentNumber"),
        "labels": [
            (label.get("type"), find_text(label, "Label"))
            for label in labels.findall("Label")
        ],
        "lines": [
            (
                parse_int_field(line, "LineNumber"),
                parse_int_field(line, "PackageNumber"),
                find_text(line, "EAN"),
                parse_int_field(line, "ItemQuantity"),
            )
            for line in details.findall("DeliveryDetails")
        ],
    }


def build_booking_table_rows(message):
    """Return a ``(table, row, is_complete)`` tuple for each candidate output row of an accepted response."""
    fields = (
        "OrderId",
        "CustomerId",
        "SortingFilter",
        "CarrierName",
        "CarrierServiceName",
        "Date",
    )
    order = tuple(message[field] for field in fields)
    rows = []
    for shipment in message["booked"]:
        rows.append(
            (
                "booking_shipments",
                (
                    message["OrderId"],
                    shipment["id"],
                    shipment["type"],
                    shipment["consignment"],
                ),
            )
        )
        rows += [
            ("booking_labels", (shipment["id"], label_type))
            for label_type, _ in shipment["labels"]
        ]
        rows += [
            ("booking_details", (shipment["id"], *line)) for line in shipment["lines"]
        ]
    return [("booking_orders", order, None not in order[:2] + order[3:])] + [
        (*row, None not in row[1]) for row in rows
    ]


def manifest(text):
    require(text is not None and not text.startswith("<"), "skipped")
    fields = split_fields(text, "|")
    require(len(fields) == 6, "field_count")
    order_id, consignment, event_type, raw_timestamp, label, code = fields
    timestamp = parse_millisecond_timestamp(raw_timestamp)
    require(timestamp, "bad_timestamp")
    return {
        "row": (
            order_id,
            consignment,
            label,
            event_type.lower(),
            code,
            format_utc_timestamp(timestamp),
        ),
        "time": timestamp,
    }


def tracking_message(text):
    root = parse_xml(text)
    require(root.tag in ("booking", "bookings"), "wrong_root")
    return {
        "bookings": [
            _parse_booking(item)
            for item in ([root] if root.tag == "booking" else root.findall("booking"))
        ]
    }


def tracking_file(text):
    """Return the bookings whose closing tag appears before the end of the file or the first parse error."""
    parser = ElementTree.XMLPullParser(["start", "end"])
    parser.feed(text)
    bookings, path = [], []
    try:
        for event, element in parser.read_events():
            if event == "start":
                path.append(element.tag)
                continue
            if path == ["bookings", "booking"]:
                bookings.append(_parse_booking(element))
            path.pop()
    except ElementTree.ParseError:
        pass
    return {"bookings": bookings}


def _parse_booking(element):
    histories = find_child(element, "trackingHistories")
    entries = None
    if histories is not None:
        entries = [
            tuple(find_text(entry, field) for field in ENTRY_FIELDS)
            for entry in histories.findall("trackingHistory")
        ]
    return (
        find_text(element, "bookingId"),
        find_text(element, "consignmentNumber"),
        entries,
    )


def flatten_tracking_rows(document):
    return [
        (*keys, *entry)
        for *keys, entries in document["bookings"]
        for entry in entries or []
    ]


def category_line(text):
    fields = split_fields(text, ";")
    require(len(fields) == 4, "field_count")
    return {"fields": tuple(fields)}
