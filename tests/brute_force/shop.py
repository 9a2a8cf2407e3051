"""In-memory reference model that loads an archive and derives the curated entities from it."""

from collections import defaultdict
from datetime import timedelta
from functools import cached_property
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import decoding

SESSION_GAP = timedelta(minutes=30)
EVENT_KINDS = {
    "product_list": "list",
    "product_details": "view",
    "search": "search",
    "add_to_cart": "cart",
}
EVENT_KINDS |= dict(
    zip(decoding.STEPS.values(), ("basket", "delivery", "payment", "checkout"))
)


class Record(SimpleNamespace):
    """A row that returns None for missing columns."""

    def __getattr__(self, name):
        return None

    def pick(self, columns):
        return tuple(getattr(self, column) for column in columns.split())


def group_by(records, key):
    """Group records into lists by a key function or by one or more space-separated column names."""
    groups = defaultdict(list)
    key_fn = key if callable(key) else attrgetter(*key.split())
    for record in records:
        groups[key_fn(record)].append(record)
    return groups


def distinct(records, column):
    return {getattr(record, column) for record in records} - {None}


def deduplicate_messages(records):
    return list({record.message_id: record for record in records}.values())


def nulls_first_key(text):
    return (text is not None, text or "")


def sessionize(sorted_events):
    sessions = []
    for event in sorted_events:
        if not sessions or event.event_time - sessions[-1][-1].event_time > SESSION_GAP:
            sessions.append([])
        sessions[-1].append(event)
    return sessions


class ReferenceShop:
    def __init__(self, archive_dir):
        self.path = str(archive_dir)

    def table(self, name):
        return [
            Record(**row)
            for row in pq.read_table(f"{self.path}/{name}.parquet").to_pylist()
        ]

    def decoded(self, table, decode, column="value"):
        records = self.table(table)
        for record in records:
            try:
                vars(record).update(decode(getattr(record, column)))
            except decoding.RecordRejectedError as error:
                record.reason = error.args[0]
        return records

    def accepted(self, table, decode, column="value"):
        return [
            record
            for record in self.decoded(table, decode, column)
            if not record.reason
        ]

    @cached_property
    def clickstream(self):
        return self.accepted("pixel_log", decoding.clickstream_row)

    @cached_property
    def navigation(self):
        return self.accepted("navigation_feed", decoding.navigation_row)

    @cached_property
    def responses(self):
        return self.accepted("shipment_feed", decoding.response)

    @cached_property
    def booked_orders(self):
        return [
            message
            for message in self.responses
            if decoding.build_booking_table_rows(vars(message))[0][2]
        ]

    @cached_property
    def manifests(self):
        return self.accepted("shipment_feed", decoding.manifest)

    @cached_property
    def tracking_messages(self):
        return self.accepted("tracking_feed", decoding.tracking_message)

    @cached_property
    def tracking_files(self):
        return self.accepted("tracking_files", decoding.tracking_file, "content")

    @cached_property
    def events(self):
        timestamped_rows = [
            row for row in self.clickstream if decoding.parse_timestamp(row.DATE)
        ]
        events = []
        for duplicates in group_by(
            timestamped_rows,
            lambda row: row.message_id if row.insert_id is None else row.insert_id,
        ).values():
            event = Record(**vars(min(duplicates, key=lambda row: row.message_id)))
            event.event_time, event.kind = (
                decoding.parse_timestamp(event.DATE),
                EVENT_KINDS[event.STEP or event.target],
            )
            event.site, event.user_agent, event.price = (
                event.HOST_EXTENSION,
                event.USER_AGENT,
                event.PRICE,
            )
            for column in ("user_id", "product_id", "keywords", "order_id"):
                setattr(event, column, getattr(event, column.upper()) or None)
            event.products = [
                product_id
                for product_id in (event.PRODUCT_IDS or "").split("|")
                if product_id
            ]
            events.append(event)
        return sorted(events, key=lambda event: (event.event_time, event.message_id))

    def events_of(self, *kinds):
        return [event for event in self.events if event.kind in kinds]

    @cached_property
    def user_events(self):
        return group_by([event for event in self.events if event.user_id], "user_id")

    @cached_property
    def sessions(self):
        return [
            session
            for events in self.user_events.values()
            for session in sessionize(events)
        ]

    @cached_property
    def orders(self):
        by_order = group_by(
            [event for event in self.events_of("checkout") if event.order_id],
            "order_id",
        )
        return [
            Record(**vars(events[0]), confirmations=len(events))
            for events in by_order.values()
        ]

    @cached_property
    def navigation_events(self):
        columns = "session_id event_time local_uid url referer type transaction_id amount".split()
        rows = {
            (
                *(
                    row.sessionId,
                    decoding.parse_timestamp(row.date),
                    row.localUid or None,
                    row.url,
                    row.referer,
                    row.type,
                ),
                *(
                    row.transactionId,
                    row.transactionAmount and float(row.transactionAmount),
                ),
            )
            for row in self.navigation
        }
        return sorted(
            (Record(**dict(zip(columns, row))) for row in rows if row[0] and row[1]),
            key=lambda e: e.event_time,
        )

    @cached_property
    def bookings(self):
        all_bookings = [
            Record(**vars(message), **shipment)
            for message in self.responses
            for shipment in message.booked
        ]
        return [
            booking
            for booking in all_bookings
            if None not in booking.pick("OrderId id type consignment")
        ]

    @cached_property
    def register(self):
        sorted_bookings = sorted(
            self.bookings, key=lambda booking: (booking.time, booking.message_id)
        )
        return list(
            {booking.id: booking for booking in sorted_bookings if booking.id}.values()
        )

    @staticmethod
    def scan_reports(documents):
        return [
            Record(
                consignment=consignment,
                occurred=decoding.parse_timestamp(raw_timestamp),
                code=code,
                status=status,
                details=details,
                reported=document.publish_time or document.file_time,
            )
            for document in documents
            for _, consignment, status, raw_timestamp, details, code in decoding.flatten_tracking_rows(
                vars(document)
            )
            if consignment and code and decoding.parse_timestamp(raw_timestamp)
        ]

    @cached_property
    def scans(self):
        """Return the deduplicated scans of each consignment in chronological order."""
        scans = []
        reports_by_scan = group_by(
            self.scan_reports(self.tracking_messages + self.tracking_files),
            "consignment occurred code",
        )
        for _, reports in sorted(reports_by_scan.items()):
            latest = max(
                reports,
                key=lambda r: (
                    r.reported,
                    nulls_first_key(r.status),
                    nulls_first_key(r.details),
                ),
            )
            scans.append(
                Record(
                    **vars(latest),
                    first_reported=min(report.reported for report in reports),
                )
            )
        return group_by(scans, "consignment")

    @cached_property
    def deliveries(self):
        deliveries = [
            Record(**vars(booking))
            for booking in self.register
            if booking.type == "shipment"
        ]
        for delivery in deliveries:
            scans = self.scans.get(delivery.consignment, [])
            delivery.failed = any(scan.code == "FAI" for scan in scans)
            delivery.delivered_at = min(
                (scan.occurred for scan in scans if scan.code == "DLV"), default=None
            )
            if delivery.delivered_at and delivery.delivered_at >= delivery.time:
                delivery.hours = (delivery.delivered_at - delivery.time) / timedelta(
                    hours=1
                )
        return deliveries

    @cached_property
    def listings(self):
        lines = self.accepted("category_lines", decoding.category_line, "line")
        for line in lines:
            line.product, line.category = (
                line.fields[0].strip(" ").lower(),
                line.fields[1],
            )
        return group_by(
            [
                line
                for line in lines
                if line.product not in ("", "productid") and line.category
            ],
            "product",
        )

    @cached_property
    def catalog(self):
        rows = {}
        for lines in self.listings.values():
            latest_file_time = max(line.file_time for line in lines)
            for line in sorted(lines, key=lambda line: (line.file_name, line.line_no)):
                if line.file_time == latest_file_time:
                    rows[line.product, line.category] = line
        return list(rows.values())

    @cached_property
    def history(self):
        intervals = []
        for product, lines in self.listings.items():
            open_intervals = {}
            for file_time, snapshot in sorted(group_by(lines, "file_time").items()):
                for category in open_intervals.keys() - distinct(snapshot, "category"):
                    open_intervals.pop(category).valid_to = file_time
                for category in distinct(snapshot, "category") - open_intervals.keys():
                    open_intervals[category] = Record(
                        product=product, category=category, valid_from=file_time
                    )
                    intervals.append(open_intervals[category])
        return intervals
