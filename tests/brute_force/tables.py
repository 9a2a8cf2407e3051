"""Expected rows for the ingested, curated and streaming tables. Each function is named after the plan it verifies."""

import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from functools import partial

from tests.brute_force import decoding
from tests.brute_force.shop import (
    Record,
    deduplicate_messages,
    group_by,
    nulls_first_key,
    sessionize,
)

REPORT_TIME = datetime(2024, 4, 8, tzinfo=UTC)
DAY = timedelta(days=1)
CONTEXT_COLUMNS = "USER_ID USER_AGENT HOST_EXTENSION PLATFORM DATE"
PIXEL_COLUMNS = {
    "product_details": "PRODUCT_ID MULTI_PRODUCT_IDS",
    "basket": "STEP SHIPPING_METHOD PAYMENT_METHOD ORDER_ID PROMO_CODE PRICE PRODUCT_NUMBER PRODUCT_IDS",
    "product_list": "IS_LANDING CATEGORY_1 CATEGORY_2 CATEGORY_3 CATEGORY_4 CATEGORY_5 CATEGORY_6",
    "search": "IS_SERP KEYWORDS",
    "add_to_cart": "PRODUCT_ID",
}
BOOKING_COLUMNS = {
    "booking_orders": "OrderId CustomerId SortingFilter CarrierName CarrierServiceName Date",
    "booking_shipments": "OrderIdRef ShipmentId Type CarrierConsignmentNumber",
    "booking_labels": "ShipmentIdRef Type",
    "booking_details": "ShipmentIdRef LineNumber PackageNumber EAN Quantity",
}


def _union_columns(columns_by_table):
    return " ".join(dict.fromkeys(" ".join(columns_by_table.values()).split()))


def _build_pixel_table(table, shop):
    return [
        row.pick(f"{CONTEXT_COLUMNS} {PIXEL_COLUMNS[table]}")
        for row in shop.clickstream
        if row.target == table
    ]


pixel_add_to_cart = partial(_build_pixel_table, "add_to_cart")
pixel_basket = partial(_build_pixel_table, "basket")
pixel_product_details = partial(_build_pixel_table, "product_details")
pixel_product_list = partial(_build_pixel_table, "product_list")
pixel_search = partial(_build_pixel_table, "search")


def job_pixel_tracking(shop):
    return [
        row.pick(f"target {CONTEXT_COLUMNS} {_union_columns(PIXEL_COLUMNS)}")
        for row in shop.clickstream
    ]


def pixel_requests(shop):
    return [
        row.pick("message_id url USER_AGENT DATE")
        for row in shop.accepted("pixel_log", decoding.request)
    ]


def pixel_params(shop):
    requests = shop.accepted("pixel_log", decoding.request_with_parameters)
    return [
        (row.message_id, *item) for row in requests for item in row.parameters.items()
    ]


def pixel_hits(shop):
    return [
        row.pick(f"message_id page_type STEP {CONTEXT_COLUMNS}")
        for row in shop.accepted("pixel_log", decoding.hit)
    ]


def pixel_rejects(shop):
    rows = shop.decoded("pixel_log", decoding.clickstream_row)
    return [row.pick("message_id reason value") for row in rows if row.reason]


def pixel_extra_templates(shop):
    page_types = {"hp": "HomePage", "login": "LoginPage", "serp": "SearchResultPage"}
    for row in shop.accepted("pixel_log", partial(decoding.hit, pages=page_types)):
        search_fields = (
            (True, row.parameters.get("search_keywords"))
            if row.template == "serp"
            else (None, None)
        )
        yield row.pick(f"message_id page_type {CONTEXT_COLUMNS}") + search_fields


def pixel_landing(shop):
    for row in shop.accepted(
        "pixel_log", partial(decoding.hit, pages={"landing": None})
    ):
        after_scheme = re.split(
            "https?://",
            decoding.percent_decode((row.referer or "").lower()) or "",
            maxsplit=1,
        )[1:]
        segment = "".join("".join(after_scheme).split("/")[1:2]).lower()
        row.page_type = {"pplp": "ProductListPage", "ppdp": "ProductDetailPage"}.get(
            segment, "Unknown"
        )
        yield row.pick(f"message_id page_type {CONTEXT_COLUMNS}")


def pixel_json(shop):
    for row in shop.clickstream:
        keys = ("type", "userId", "userAgent", "hostExtension", "platform", "date")
        event = dict(
            zip(keys, row.pick(f"page_type {CONTEXT_COLUMNS}")),
            attributes=_build_event_attributes(row),
        )
        yield row.message_id, row.page_type, event


def _build_event_attributes(row):
    raw_product_ids = row.MULTI_PRODUCT_IDS or row.PRODUCT_IDS
    product_ids = raw_product_ids.split("|") if raw_product_ids else []
    basket = {"step": row.STEP, "promoCode": row.PROMO_CODE, "price": row.PRICE}
    basket |= {
        "orderedProductsNumber": row.PRODUCT_NUMBER,
        "orderedProducts": product_ids,
    }
    if row.STEP in ("PaymentSelectionStep", "Checkout"):
        basket["shippingMethod"] = row.SHIPPING_METHOD
    if row.STEP == "Checkout":
        basket |= {"paymentMethod": row.PAYMENT_METHOD, "orderId": row.ORDER_ID}
    return {
        "add_to_cart": {"productId": row.PRODUCT_ID},
        "product_details": {
            "productId": row.PRODUCT_ID,
            "multiProductIds": product_ids,
        },
        "product_list": {"isLanding": False, "categories": row.levels},
        "search": {"keywords": row.KEYWORDS, "isSerp": False},
        "basket": basket,
    }[row.target]


def _build_booking_table(table, shop):
    candidates = (
        item
        for message in shop.responses
        for item in decoding.build_booking_table_rows(vars(message))
    )
    return [
        row
        for target, row, is_complete in candidates
        if is_complete and target == table
    ]


shipment_orders = partial(_build_booking_table, "booking_orders")
shipment_shipments = partial(_build_booking_table, "booking_shipments")
shipment_labels = partial(_build_booking_table, "booking_labels")
shipment_details = partial(_build_booking_table, "booking_details")


def job_shipment_booking(shop):
    for table, columns in BOOKING_COLUMNS.items():
        for row in _build_booking_table(table, shop):
            yield table, *Record(**dict(zip(columns.split(), row))).pick(
                _union_columns(BOOKING_COLUMNS)
            )


def shipment_responses(shop):
    for message in shop.responses:
        child_counts = (
            sum(len(shipment[name]) for shipment in message.booked)
            for name in ("labels", "lines")
        )
        yield *message.pick("message_id OrderId Date"), len(
            message.booked
        ), *child_counts


def shipment_rejects(shop):
    for message in shop.decoded("shipment_feed", decoding.response):
        if message.reason:
            yield message.message_id, "message", message.reason
        else:
            candidates = decoding.build_booking_table_rows(vars(message))
            yield from (
                (message.message_id, table, "contract")
                for table, _, is_complete in candidates
                if not is_complete
            )


def shipment_json(shop):
    def format_shipment(item):
        data = {
            "type": item["type"],
            "shipmentId": item["id"],
            "carrierConsignmentNumber": item["consignment"],
        }
        data["labels"] = [
            {"type": label_type, "value": value} for label_type, value in item["labels"]
        ]
        lines = [
            dict(zip(("lineNumber", "packageNumber", "ean", "itemQuatity"), line))
            for line in item["lines"]
        ]
        return {"data": data, "deliveriesDetails": lines}

    for row in shop.responses:
        order = {
            "orderId": row.OrderId,
            "customerId": row.CustomerId,
            "timestamp": "2024-04-08T00:00:00.000Z",
        }
        order |= {"sortingFilter": row.SortingFilter, "carrierName": row.CarrierName}
        order |= {
            "carrierServiceName": row.CarrierServiceName,
            "shipmentsBooked": list(map(format_shipment, row.booked)),
        }
        yield row.message_id, row.OrderId, order


def job_manifests(shop):
    return [line.row for line in shop.manifests]


def manifest_json(shop):
    for line in shop.manifests:
        order_id, consignment, label, event_type, code, event_time = line.row
        event = {
            "orderId": order_id,
            "carrierConsignmentNumber": consignment,
            "date": event_time,
        }
        yield line.message_id, order_id, event | {
            "eventType": event_type,
            "eventLabel": label,
            "eventCode": code,
        }


def job_navigation(shop):
    columns = "date referer url sessionId localUid userAgent type transactionAmount transactionId"
    return [row.pick(columns) for row in shop.navigation]


def job_categories(shop):
    return [
        line.fields
        for line in shop.accepted("category_lines", decoding.category_line, "line")
    ]


def job_tracking_stream(shop):
    return [
        row
        for message in shop.tracking_messages
        for row in decoding.flatten_tracking_rows(vars(message))
    ]


def job_tracking_files(shop):
    return [
        row
        for file in shop.tracking_files
        for row in decoding.flatten_tracking_rows(vars(file))
    ]


job_booking_xml_replay = job_tracking_files


def job_tracking_shared_table(shop):
    return job_tracking_stream(shop) + job_tracking_files(shop)


def job_booking_backfill(shop):
    def format_record(type_name, names, values):
        return f"{type_name}({', '.join(name + '=' + ('null' if v is None else v) for name, v in zip(names, values))})"

    for *keys, entries in (
        booking for file in shop.tracking_files for booking in file.bookings
    ):
        items = ", ".join(
            format_record("TrackingHistory", decoding.ENTRY_FIELDS, entry)
            for entry in entries or []
        )
        history = None if entries is None else f"[{items}]"
        yield (
            format_record(
                "Booking",
                ("bookingId", "consignmentNumber", "trackingHistories"),
                (*keys, history),
            ),
        )


def tracking_decode(shop):
    for message in shop.tracking_messages:
        for *keys, entries in message.bookings:
            yield message.message_id, *keys, None if entries is None else len(entries)


def tracking_history(shop):
    for document in shop.tracking_messages + shop.tracking_files:
        yield from (
            document.pick("message_id file_name") + row
            for row in decoding.flatten_tracking_rows(vars(document))
        )


def category_rows(shop):
    lines = shop.accepted("category_lines", decoding.category_line, "line")
    return [(line.file_name, line.line_no, *line.fields) for line in lines]


def manifest_rows(shop):
    return [(line.message_id, *line.row) for line in shop.manifests]


def navigation_transactions(shop):
    rows = [
        row for row in shop.navigation if row.transactionAmount or row.transactionId
    ]
    return [
        row.pick("message_id date sessionId transactionAmount transactionId")
        for row in rows
    ]


def pixel_events(shop):
    columns = "message_id event_time kind site user_id user_agent product_id keywords order_id price"
    return [event.pick(columns) for event in shop.events]


def checkout_orders(shop):
    columns = (
        "order_id event_time user_id site price PRODUCT_NUMBER PRODUCT_IDS PROMO_CODE"
    )
    return [
        order.pick(f"{columns} SHIPPING_METHOD PAYMENT_METHOD confirmations")
        for order in shop.orders
    ]


def navigation_events(shop):
    return [tuple(vars(event).values()) for event in shop.navigation_events]


def shipment_register(shop):
    columns = "id OrderId type consignment time CustomerId CarrierName CarrierServiceName SortingFilter"
    return [booking.pick(columns) for booking in shop.register]


def parcel_scans(shop):
    columns = "consignment occurred code status details first_reported"
    return [scan.pick(columns) for scans in shop.scans.values() for scan in scans]


def catalog_upsert(shop):
    return [(line.product, *line.fields[1:], line.file_time) for line in shop.catalog]


def catalog_history(shop):
    return [
        interval.pick("product category valid_from valid_to")
        for interval in shop.history
    ]


def pixel_reject_replay(shop):
    def count_by_target(*hosts):
        rows = shop.decoded("pixel_log", partial(decoding.clickstream_row, hosts=hosts))
        return Counter(row.target or "rejects" for row in rows)

    before = count_by_target("www")
    after = count_by_target("www", "m")
    return [
        (target, before[target], after[target])
        for target in (*PIXEL_COLUMNS, "rejects")
    ]


def pixel_day_reload(shop):
    views = [row for row in shop.clickstream if row.target == "product_details"]
    for day, rows in group_by(views, lambda row: row.publish_time.date()).items():
        for row in deduplicate_messages(rows) if day == date(2024, 3, 20) else rows:
            yield day, *row.pick(f"{CONTEXT_COLUMNS} PRODUCT_ID MULTI_PRODUCT_IDS")


def get_window_bounds(record, window_seconds):
    start = datetime.fromtimestamp(
        record.publish_time.timestamp() // window_seconds * window_seconds, UTC
    )
    return start, start + timedelta(seconds=window_seconds)


def _count_by_key(keys):
    return [(*key, count) for key, count in Counter(keys).items()]


def stream_pixel_windows(shop):
    return _count_by_key(
        (*get_window_bounds(hit, 10), hit.page_type)
        for hit in shop.accepted("pixel_log", decoding.hit)
    )


def stream_navigation_windows(shop):
    for window, rows in group_by(
        shop.navigation, lambda row: get_window_bounds(row, 10)
    ).items():
        transaction_count = sum(row.transactionId is not None for row in rows)
        yield *window, len(rows), transaction_count, sum(
            float(row.transactionAmount or 0) for row in rows
        )


def stream_shipment_windows(shop):
    groups = group_by(
        shop.booked_orders, lambda row: (*get_window_bounds(row, 120), row.CarrierName)
    )
    return [
        (*key, len(rows), sum(len(row.booked) for row in rows))
        for key, rows in groups.items()
    ]


def stream_tracking_windows(shop):
    half_window = timedelta(seconds=30)
    return _count_by_key(
        (midpoint - half_window, midpoint + half_window, row[-1] or "")
        for message in shop.tracking_messages
        for row in decoding.flatten_tracking_rows(vars(message))
        for midpoint in get_window_bounds(message, 30)
    )


def stream_navigation_sessions(shop):
    for session_id, events in group_by(shop.navigation_events, "session_id").items():
        for visit in sessionize(events):
            purchase_count = sum(event.transaction_id is not None for event in visit)
            yield session_id, visit[0].event_time, visit[-1].event_time, len(
                visit
            ), purchase_count


def stream_parcel_status(shop):
    for reports in group_by(
        shop.scan_reports(shop.tracking_messages), "consignment"
    ).values():
        latest = max(
            reports,
            key=lambda r: (
                r.occurred,
                r.code == "DLV",
                r.code,
                r.reported,
                nulls_first_key(r.status),
            ),
        )
        delivered_at = min(
            (report.occurred for report in reports if report.code == "DLV"),
            default=None,
        )
        yield *latest.pick("consignment occurred code status"), min(
            report.occurred for report in reports
        ), delivered_at


def stream_checkout_booking_match(shop):
    bookings = group_by(deduplicate_messages(shop.booked_orders), "OrderId")
    for checkout in deduplicate_messages(
        row for row in shop.clickstream if row.ORDER_ID
    ):
        checkout_time, order_id = checkout.publish_time, checkout.ORDER_ID
        matches = [
            booking
            for booking in bookings[order_id]
            if checkout_time <= booking.publish_time <= checkout_time + DAY
        ]
        for match in matches or [Record()]:
            yield checkout.message_id, match.message_id, order_id, checkout_time, match.publish_time, match.CarrierName


def stream_abandoned_carts(shop):
    checkouts = group_by(shop.events_of("checkout"), "user_id")
    for cart in shop.events_of("cart"):
        deadline = cart.event_time + DAY
        checkouts_in_window = [
            event
            for event in checkouts[cart.user_id]
            if cart.event_time <= event.event_time <= deadline
        ]
        is_purchased = any(
            cart.product_id in event.products for event in checkouts_in_window
        )
        if (
            cart.user_id
            and cart.product_id
            and deadline < REPORT_TIME
            and not is_purchased
        ):
            yield cart.pick("message_id user_id product_id site event_time")


def stream_trending_products(shop):
    views = deduplicate_messages(
        row
        for row in shop.clickstream
        if row.target == "product_details" and row.PRODUCT_ID
    )
    for key, rows in group_by(
        views, lambda row: (get_window_bounds(row, 3600)[0], row.HOST_EXTENSION)
    ).items():
        ranking = sorted(
            Counter(row.PRODUCT_ID for row in rows).items(),
            key=lambda item: (-item[1], item[0]),
        )
        yield from ((*key, rank, *item) for rank, item in enumerate(ranking[:5], 1))


def stream_carts_with_categories(shop):
    catalog = group_by(shop.catalog, "product")
    for row in (row for row in shop.clickstream if row.target == "add_to_cart"):
        matches = [
            (line.category, line.fields[2].split("/")[0])
            for line in catalog[row.PRODUCT_ID.lower()]
        ]
        yield from (
            row.pick("message_id USER_ID PRODUCT_ID") + category
            for category in matches or [(None, None)]
        )


def stream_late_hit_diversion(shop, allowed_lateness=timedelta(minutes=10)):
    """Count on-time and late hits per window and page type, simulating one micro-batch per minute of arrival time."""
    arrivals = group_by(shop.table("pixel_arrivals"), "message_id")
    delivery_counts = Counter()

    def assign_arrival_minute(hit):
        delivery_counts[hit.message_id] += 1
        agg_fn = min if delivery_counts[hit.message_id] == 1 else max
        return (
            agg_fn(
                (row.arrival_time for row in arrivals[hit.message_id]),
                default=hit.publish_time,
            ).timestamp()
            // 60
        )

    hits = shop.accepted("pixel_log", decoding.hit)
    max_event_time = datetime.min.replace(tzinfo=UTC)
    for _, batch in sorted(group_by(hits, assign_arrival_minute).items()):
        for hit in batch:
            hit.late = (
                get_window_bounds(hit, 10)[1] + allowed_lateness <= max_event_time
            )
        max_event_time = max(max_event_time, *(hit.publish_time for hit in batch))
    for (start, end, page_type), window_hits in group_by(
        hits, lambda hit: (*get_window_bounds(hit, 10), hit.page_type)
    ).items():
        late_count = sum(hit.late for hit in window_hits)
        yield start, end, page_type, len(
            window_hits
        ) - late_count, late_count, end + allowed_lateness <= max_event_time


def job_visitor_erasure(shop, cutoff=datetime(2024, 3, 25, tzinfo=UTC)):
    active_user_ids = {
        row.USER_ID
        for row in shop.clickstream
        if row.USER_ID and row.publish_time >= cutoff
    }
    for row in shop.clickstream:
        retain_pii = row.publish_time >= cutoff or row.USER_ID in active_user_ids
        yield row.target, row.publish_time, *(
            row.pick("USER_ID USER_AGENT") if retain_pii else (None, "")
        ), row.DATE
    for row in shop.decoded("pixel_log", decoding.clickstream_row):
        if row.reason and row.publish_time >= cutoff:
            yield "rejects", row.publish_time, None, None, None


def job_warehouse_tables(shop):
    tables = {
        name: (f"{CONTEXT_COLUMNS} {columns}", _build_pixel_table(name, shop))
        for name, columns in PIXEL_COLUMNS.items()
    }
    tables |= {
        name: (columns, _build_booking_table(name, shop))
        for name, columns in BOOKING_COLUMNS.items()
    }
    navigation_columns = "date referer url sessionId localUid userAgent type transactionAmount transactionId"
    tracking_columns = " ".join(["bookingId consignmentNumber", *decoding.ENTRY_FIELDS])
    tables["navigation"] = navigation_columns, list(job_navigation(shop))
    tables["categories"] = "productId categoryId arbo docId", list(job_categories(shop))
    tables["tracking"] = tracking_columns, list(job_tracking_shared_table(shop))
    dtypes = {"PRICE": "double", "IS_LANDING": "boolean", "IS_SERP": "boolean"}
    dtypes |= dict.fromkeys(
        ["PRODUCT_NUMBER", "LineNumber", "PackageNumber", "Quantity"], "bigint"
    )
    for table, (columns, rows) in tables.items():
        for index, column in enumerate(columns.split()):
            values = [row[index] for row in rows]
            yield table, column, dtypes.get(column, "string"), len(rows), values.count(
                None
            ), len(set(values) - {None})


def shipment_key_audit(shop):
    def group_by_column(table, column_index):
        return dict(
            group_by(_build_booking_table(table, shop), lambda row: row[column_index])
        )

    for parent, key_index, children in [
        ("orders", 0, ["shipments"]),
        ("shipments", 1, ["labels", "details"]),
    ]:
        parent_rows = group_by_column(f"booking_{parent}", key_index)
        for key, rows in parent_rows.items():
            if len(rows) > 1:
                yield f"booking_{parent}", (
                    "repeated" if len(set(rows)) == 1 else "conflicting"
                ), key, len(rows)
        for child in children:
            child_rows = group_by_column(f"booking_{child}", 0)
            yield from (
                (f"booking_{child}", "orphan", key, len(child_rows[key]))
                for key in child_rows.keys() - parent_rows
            )
            yield from (
                (f"booking_{parent}", f"no_{child}", key, len(parent_rows[key]))
                for key in parent_rows.keys() - child_rows
            )
