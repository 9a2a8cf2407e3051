"""Reference implementations that compute each report's expected rows. Report functions are named after their plans."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from functools import partial
from itertools import combinations, pairwise, product
from statistics import fmean, median

from tests.brute_force import decoding
from tests.brute_force.shop import Record, distinct, deduplicate_messages, group_by
from tests.brute_force.tables import DAY, REPORT_TIME, get_window_bounds

HOUR = timedelta(hours=1)
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    Decimal: "number",
    bool: "boolean",
}


def monday(event):
    return event.event_time.date() - event.event_time.weekday() * DAY


def count_events_of_kind(events, kind):
    return sum(event.kind == kind for event in events)


def phrase_of(event):
    return re.sub("[ \t\r\n]+", " ", (event.keywords or "").lower()).strip(" ")


def connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for edge in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def page_rank(nodes, weights, iterations=20):
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def feed_reconciliation(shop):
    feeds = {
        "pixel_log": (decoding.clickstream_row, lambda row: 1),
        "navigation_feed": (decoding.navigation_row, lambda row: 1),
        "shipment_feed": (
            decoding.response,
            lambda row: sum(item[2] for item in decoding.build_booking_table_rows(row)),
        ),
        "tracking_feed": (
            decoding.tracking_message,
            lambda row: len(decoding.flatten_tracking_rows(row)),
        ),
    }
    for feed, (decode, count_output_rows) in feeds.items():
        for day, rows in group_by(
            shop.decoded(feed, decode), lambda row: row.publish_time.date()
        ).items():
            output_counts = [
                count_output_rows(vars(row)) for row in rows if not row.reason
            ]
            redelivered = len(rows) - len(deduplicate_messages(rows))
            yield feed, day, len(rows), redelivered, len(output_counts), len(
                rows
            ) - len(output_counts), sum(output_counts)


def feed_reject_summary(shop):
    def validate_tracking_file(text):
        decoding.require(text.strip(), "skipped")
        decoding.require(decoding.parse_xml(text).tag == "bookings", "wrong_root")
        return {}

    inputs = {
        "pixel_log": shop.decoded("pixel_log", decoding.clickstream_row),
        "navigation_feed": shop.decoded("navigation_feed", decoding.navigation_row),
        "shipment_feed": shop.decoded("shipment_feed", decoding.response),
        "manifests": shop.decoded("shipment_feed", decoding.manifest),
        "tracking_feed": shop.decoded("tracking_feed", decoding.tracking_message),
        "tracking_files": shop.decoded(
            "tracking_files", validate_tracking_file, "content"
        ),
        "category_lines": shop.decoded(
            "category_lines", decoding.category_line, "line"
        ),
    }
    for name, records in inputs.items():
        reasons = Counter(
            record.reason for record in records if record.reason != "skipped"
        )
        yield from (
            (name, reason, count, count / reasons.total())
            for reason, count in reasons.items()
            if reason
        )


def feed_schema_drift(shop):
    def iter_fields(obj, parent_path=()):
        for key, value in obj.items():
            yield ".".join((*parent_path, key)), JSON_TYPES.get(type(value), "null")
            if isinstance(value, dict):
                yield from iter_fields(value, (*parent_path, key))

    publish_times = defaultdict(list)
    for feed in ("pixel_log", "navigation_feed"):
        for row in deduplicate_messages(
            shop.accepted(feed, lambda text: {"body": decoding.parse_json_object(text)})
        ):
            for field in set(iter_fields(row.body)):
                publish_times[feed, *field].append(row.publish_time)
    return [
        (*key, len(times), min(times), max(times))
        for key, times in publish_times.items()
    ]


def feed_volume_alerts(shop):
    for feed in ("pixel_log", "navigation_feed", "shipment_feed", "tracking_feed"):
        counts = Counter(
            get_window_bounds(row, 3600)[0]
            for row in deduplicate_messages(shop.table(feed))
        )
        for hour_offset in range(
            7 * 24, (max(counts) - min(counts)) // HOUR + 1 if counts else 0
        ):
            hour = min(counts) + hour_offset * HOUR
            messages = counts[hour]
            baseline = median(counts[hour - days * DAY] for days in range(1, 8))
            alert = (
                "surge"
                if messages > 3 * baseline + 10
                else "stall" if baseline > 3 * messages + 10 else "none"
            )
            yield feed, hour, messages, baseline, alert


def pixel_platform_traffic(shop):
    hits = shop.accepted("pixel_log", partial(decoding.hit, hosts=None))
    groups = group_by(
        hits,
        lambda hit: (
            hit.publish_time.date(),
            *hit.pick("PLATFORM HOST_EXTENSION page_type"),
        ),
    )
    return [
        (*key, len(rows), len(distinct(rows, "USER_ID") - {""}))
        for key, rows in groups.items()
    ]


def pixel_param_profile(shop):
    param_values = defaultdict(list)
    for request in deduplicate_messages(
        shop.accepted("pixel_log", decoding.request_with_parameters)
    ):
        for name, value in request.parameters.items():
            param_values[request.parameters.get("env_template") or "", name].append(
                value
            )
    for key, values in param_values.items():
        distinct_values = set(values) - {None}
        yield *key, len(values), values.count(None), len(distinct_values), max(
            map(len, distinct_values), default=None
        )


def visitor_sessions(shop):
    for events in shop.sessions:
        first, last = events[0], events[-1]
        metrics = (
            len(events),
            len(distinct(events, "product_id")),
            count_events_of_kind(events, "checkout") > 0,
        )
        yield first.user_id, first.event_time, last.event_time, first.site, first.kind, last.kind, *metrics


def checkout_funnel(shop):
    stages = ("view", "cart", "basket", "delivery", "payment", "checkout")

    def reaches_stage(events, depth):
        kinds = (event.kind for event in events)
        return all(stage in kinds for stage in stages[:depth])

    for key, sessions in group_by(
        shop.sessions, lambda events: (events[0].event_time.date(), events[0].site)
    ).items():
        yield *key, *(
            sum(reaches_stage(events, depth) for events in sessions)
            for depth in range(7)
        )


def robot_visitors(shop):
    for key, events in group_by(
        [event for event in shop.events if event.user_id], "user_id user_agent"
    ).items():
        times = [event.event_time for event in events]
        rolling_counts = [
            sum(time - HOUR / 60 < other <= time for other in times) for time in times
        ]
        if max(rolling_counts) >= 30:
            yield *key, max(rolling_counts), times[
                rolling_counts.index(max(rolling_counts))
            ], len(events)


def visitor_retention(shop):
    for cohort, members in group_by(
        shop.user_events.values(), lambda events: monday(events[0])
    ).items():
        for week, events in group_by(
            [event for events in members for event in events], monday
        ).items():
            visitors = len(distinct(events, "user_id"))
            buyers = len(
                distinct(
                    [event for event in events if event.kind == "checkout"], "user_id"
                )
            )
            yield cohort, (week - cohort).days // 7, visitors, buyers, visitors / len(
                members
            )


def referrer_attribution(shop):
    def get_referrer_host(event):
        return (
            re.split("[/?#:]", (event.referer or "").partition("://")[2])[0].lower()
            or "(direct)"
        )

    all_sessions = group_by(shop.navigation_events, "session_id").values()
    for host, sessions in group_by(
        all_sessions,
        lambda events: min((e.event_time, get_referrer_host(e)) for e in events)[1],
    ).items():
        transactions = [
            group_by(
                [e for e in events if e.transaction_id is not None], "transaction_id"
            )
            for events in sessions
        ]
        amounts = [
            max(distinct(events, "amount"), default=0.0)
            for by_id in transactions
            for events in by_id.values()
        ]
        yield host, len(sessions), sum(map(bool, transactions)), len(amounts), float(
            sum(amounts)
        )


def visitor_identities(shop):
    events = shop.navigation_events
    components = connected_components(
        {
            (("session", e.session_id), ("browser", e.local_uid))
            for e in events
            if e.local_uid
        }
    )
    for session_id in distinct(events, "session_id"):
        nodes = components.get(("session", session_id), {("session", session_id)})
        session_ids = [
            node_id for node_type, node_id in nodes if node_type == "session"
        ]
        yield session_id, min(session_ids), len(session_ids), len(nodes) - len(
            session_ids
        )


def product_conversion(shop):
    views, carts = (
        group_by(shop.events_of(kind), "product_id") for kind in ("view", "cart")
    )
    units = Counter(item for order in shop.orders for item in order.products)
    orders = Counter(item for order in shop.orders for item in set(order.products))
    for item in {*views, *carts, *units} - {None}:
        view_count = len(views[item])
        cart_count = len(carts[item])
        viewers = len(distinct(views[item], "user_id"))
        yield item, view_count, viewers, cart_count, orders[item], units[item], (
            cart_count / view_count if view_count else None
        )


def listing_rollup(shop):
    subtree_events = defaultdict(list)
    for event in shop.events_of("list"):
        for depth in range(1, len(event.levels[:6]) + 1):
            subtree_events["|".join(event.levels[:depth]), depth].append(event)
    for (path, depth), events in subtree_events.items():
        direct_views = sum(len(event.levels[:6]) == depth for event in events)
        yield path, depth, len(events), direct_views, len(distinct(events, "user_id"))


def category_demand(shop):
    history = group_by(shop.history, "product")
    demand = defaultdict(list)
    for event in (
        event for event in shop.events_of("view", "cart") if event.product_id
    ):
        time = event.event_time
        valid_intervals = [
            i
            for i in history[event.product_id.lower()]
            if i.valid_from <= time < (i.valid_to or time + DAY)
        ]
        for interval in valid_intervals or [Record(category="")]:
            demand[time.date(), interval.category].append(event)
    for key, events in demand.items():
        yield *key, count_events_of_kind(events, "view"), count_events_of_kind(
            events, "cart"
        ), len({e.product_id.lower() for e in events})


def uncatalogued_products(shop):
    product_events = [
        event for event in shop.events_of("view", "cart") if event.product_id
    ]
    for item, events in group_by(
        product_events, lambda event: event.product_id.lower()
    ).items():
        if item not in shop.listings:
            counts = count_events_of_kind(events, "view"), count_events_of_kind(
                events, "cart"
            )
            yield item, *counts, events[0].event_time, events[-1].event_time


def product_families(shop):
    views = [
        row
        for row in shop.clickstream
        if row.target == "product_details" and row.PRODUCT_ID
    ]
    edges = {
        (row.PRODUCT_ID, item)
        for row in views
        for item in [row.PRODUCT_ID, *(row.MULTI_PRODUCT_IDS or "").split("|")]
    }
    return [
        (item, min(family), len(family))
        for item, family in connected_components(filter(all, edges)).items()
    ]


def product_rank(shop):
    paths = [
        [e.product_id for e in events if e.kind == "view" and e.product_id]
        for events in shop.sessions
    ]
    edges = [edge for path in paths for edge in pairwise(path) if edge[0] != edge[1]]
    inbound_counts = Counter(target for _, target in edges)
    scores = page_rank({item for path in paths for item in path}, Counter(edges))
    return [(item, score, inbound_counts[item]) for item, score in scores.items()]


def approx_similar_products(shop):
    viewers = {
        item: distinct(events, "user_id")
        for item, events in group_by(shop.events_of("view"), "product_id").items()
    }
    for a, b in combinations(
        sorted(item for item, users in viewers.items() if item and len(users) >= 5), 2
    ):
        intersection_size = len(viewers[a] & viewers[b])
        jaccard = intersection_size / (
            len(viewers[a]) + len(viewers[b]) - intersection_size
        )
        if jaccard >= 0.5:
            yield a, b, jaccard, len(viewers[a]), len(viewers[b])


def revenue_cube(shop):
    cells = defaultdict(list)
    for order in shop.orders:
        dimensions = (
            value or ""
            for value in order.pick("SHIPPING_METHOD PAYMENT_METHOD PROMO_CODE")
        )
        for cell in product(
            *((value, None) for value in (order.event_time.date(), *dimensions))
        ):
            cells[order.site, *cell].append(order)
    for cell, orders in cells.items():
        revenue = sum(order.price for order in orders)
        yield *cell, len(orders), sum(
            order.PRODUCT_NUMBER for order in orders
        ), revenue, revenue / len(orders)


def bought_together_rules(shop):
    baskets = [sorted(set(order.products)) for order in shop.orders if order.products]
    support = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(basket, size)
    )
    for itemset, order_count in support.items():
        for consequent in itemset if len(itemset) > 1 and order_count >= 2 else ():
            antecedent = tuple(item for item in itemset if item != consequent)
            confidence = order_count / support[antecedent]
            yield "|".join(
                antecedent
            ), consequent, order_count, confidence, confidence * len(baskets) / support[
                consequent,
            ]


def transaction_reconciliation(shop):
    prices = {order.order_id: order.price for order in shop.orders}
    events_by_transaction = group_by(shop.navigation_events, "transaction_id")
    for order_id in {*prices, *events_by_transaction} - {None}:
        price = prices.get(order_id)
        events = events_by_transaction[order_id]
        amount = max(distinct(events, "amount"), default=None)
        if not events or price is None:
            status = "navigation_only" if events else "pixel_only"
        else:
            status = (
                "no_amount"
                if amount is None
                else "match" if abs(price - amount) < 0.005 else "amount_differs"
            )
        yield order_id, price, amount, len(events), status


def top_search_keywords(shop):
    for key, events in group_by(
        filter(phrase_of, shop.events), lambda event: (event.site, monday(event))
    ).items():
        ranking = sorted(
            group_by(events, phrase_of).items(),
            key=lambda item: (-len(item[1]), item[0]),
        )
        for rank, (phrase, searches) in enumerate(ranking[:20], 1):
            yield *key, rank, phrase, len(searches), len(distinct(searches, "user_id"))


def search_outcomes(shop):
    outcomes = defaultdict(list)
    for events in shop.sessions:
        for position, event in enumerate(events):
            if phrase_of(event):
                next_kinds = [other.kind for other in events[position + 1 :]]
                outcome = (
                    1,
                    next_kinds[:1] == ["view"],
                    next_kinds[:1] == ["search"],
                    not next_kinds,
                    "checkout" in next_kinds,
                )
                outcomes[phrase_of(event)].append(outcome)
    return [(phrase, *map(sum, zip(*rows))) for phrase, rows in outcomes.items()]


def search_corrections(shop):
    counts = Counter(filter(None, map(phrase_of, shop.events)))
    for phrase, searches in counts.items():
        candidates = [
            (-count, other)
            for other, count in counts.items()
            if count >= 5 * searches and is_one_edit_apart(phrase, other)
        ]
        if candidates:
            yield phrase, searches, min(candidates)[1], -min(candidates)[0]


def order_fulfilment(shop):
    deliveries = group_by(shop.deliveries, "OrderId")
    dispatches = group_by(
        [line for line in shop.manifests if line.row[3] == "shipped"],
        lambda line: line.row[0],
    )
    for order in shop.orders:
        shipments = deliveries[order.order_id]
        delivery_times = [
            shipment.delivered_at for shipment in shipments if shipment.delivered_at
        ]
        completed_at = (
            max(delivery_times)
            if delivery_times and len(delivery_times) == len(shipments)
            else None
        )
        earliest_times = (
            min(distinct(rows, "time"), default=None)
            for rows in (shipments, dispatches[order.order_id])
        )
        hours = completed_at and (completed_at - order.event_time) / HOUR
        yield order.order_id, order.event_time, len(shipments), *earliest_times, len(
            delivery_times
        ), completed_at, hours


def carrier_delivery_times(shop):
    for key, shipments in group_by(
        shop.deliveries, "CarrierName CarrierServiceName"
    ).items():
        hours = sorted(
            shipment.hours for shipment in shipments if shipment.hours is not None
        )
        stats = [None] * 3
        if hours:
            stats = [
                fmean(hours),
                *(hours[math.ceil(len(hours) * decile / 10) - 1] for decile in (5, 9)),
            ]
        if None not in key:
            yield *key, len(shipments), len(hours), sum(
                shipment.failed for shipment in shipments
            ), *stats


def dispatch_delays(shop):
    lines = group_by(
        [line for line in shop.manifests if line.row[1]],
        lambda line: (line.row[1], line.row[3]),
    )
    for key, shipments in group_by(
        shop.deliveries, lambda booking: (booking.CarrierName, booking.time.date())
    ).items():
        dispatch_times = [
            (booking, distinct(lines[booking.consignment, "shipped"], "time"))
            for booking in shipments
        ]
        hours = [
            (min(times) - booking.time) / HOUR
            for booking, times in dispatch_times
            if times
        ]
        held_count = sum(
            bool(lines[booking.consignment, "held"]) for booking in shipments
        )
        yield *key, len(shipments), len(hours), held_count, (
            fmean(hours) if hours else None
        ), max(hours, default=None)


def parcel_dwell_times(shop):
    all_transitions = [
        pair for scans in shop.scans.values() for pair in pairwise(scans)
    ]
    for key, transitions in group_by(
        all_transitions, lambda pair: (pair[0].code, pair[1].code)
    ).items():
        hours = [
            (next_scan.occurred - scan.occurred) / HOUR
            for scan, next_scan in transitions
        ]
        yield *key, len(transitions), len(
            {scan.consignment for scan, _ in transitions}
        ), fmean(hours), max(hours)


def stalled_parcels(shop):
    for booking in shop.register:
        scans = [
            scan
            for scan in shop.scans.get(booking.consignment, [])
            if scan.occurred <= REPORT_TIME
        ]
        last_activity = max([booking.time, *distinct(scans, "occurred")])
        idle_hours = (REPORT_TIME - last_activity) / HOUR
        if (
            booking.consignment
            and idle_hours > 72
            and not distinct(scans, "code") & {"DLV", "RTS"}
        ):
            last_code = scans[-1].code if scans else None
            yield *booking.pick(
                "id OrderId consignment CarrierName"
            ), last_code, last_activity, idle_hours


def consignment_reconciliation(shop):
    booked = distinct(shop.bookings, "consignment")
    current = distinct(shop.register, "consignment")
    manifested = {line.row[1] for line in shop.manifests}
    tracked = set(shop.scans)
    checks = {
        "unbooked": booked,
        "replaced": current,
        "untracked": tracked,
        "unmanifested": manifested,
    }
    for consignment in (booked | manifested | tracked) - {""}:
        status = next(
            (
                name
                for name, consignments in checks.items()
                if consignment not in consignments
            ),
            "complete",
        )
        yield consignment, consignment in booked, consignment in manifested, consignment in tracked, status


def article_return_rates(shop):
    lines = [
        Record(ean=line[2], quantity=line[3], type=booking.type, id=booking.id)
        for booking in shop.register
        for line in booking.lines
        if None not in line and booking.type in ("shipment", "shipmentReturn")
    ]
    for ean, article_lines in group_by(lines, "ean").items():
        by_type = group_by(article_lines, "type")
        shipped, returned = (
            sum(line.quantity for line in by_type[kind])
            for kind in ("shipment", "shipmentReturn")
        )
        return_rate = returned / shipped if shipped > 0 else None
        yield ean, shipped, returned, len(
            distinct(by_type["shipmentReturn"], "id")
        ), return_rate
