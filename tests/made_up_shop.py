"""A small synthetic archive. Low cardinality forces ties and duplicates, and some payloads are deliberately malformed."""

import random
from datetime import timedelta, timezone

from tests import payloads
from tests.payloads import START_TIME

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY_OFFSETS = (0, 1, 8, 9, 10, 15, 20, 21, 22, 26, 27)
PRODUCTS = [f"00{index}" for index in range(9)] + ["MK1", "é", "～", "😀"]
SEARCH_PHRASES = (
    ["lamp"] * 12
    + ["rug😀"] * 8
    + [
        " Big\t LAMP ",
        "big lamp",
        "lamps",
        "lmp",
        "lamb",
        "lmap",
        "rug",
        "rug🙂",
        " ",
        "",
    ]
)
FUNNEL_TEMPLATES = [
    "PLP",
    "Search",
    "PDP",
    "Add to Cart",
    "Basket, step 1",
    "Basket, delivery selection",
    "Basket, payment selection",
]
FUNNEL_TEMPLATES += ["Basket, Checkout"]
DETOUR_TEMPLATES = (
    ["PDP"] * 6
    + ["Search"] * 5
    + ["Add to Cart", "Basket, Checkout", "HP", "Login", "SERP", "Landing", "other"]
)
REFERERS = [
    None,
    "",
    "https://Find.example:8/?q=1",
    "http://www.shop.xa/PPLP/1",
    "https%3A%2F%2Fa%2Fppdp",
    "http://a/ppdp?x",
    "://",
]


def write(archive_dir, seed=11):
    rng = random.Random(seed)
    pixel_log = _simulate_publishing(rng, _generate_pixel_hits(rng))
    return payloads.write_archive(
        archive_dir,
        pixel_log=pixel_log,
        pixel_arrivals=list(_generate_arrivals(random.Random(seed), pixel_log)),
        navigation_feed=_simulate_publishing(rng, _generate_navigation_events(rng)),
        shipment_feed=_simulate_publishing(rng, _generate_shipment_messages(rng)),
        tracking_feed=_simulate_publishing(rng, _generate_tracking_messages(rng)),
        tracking_files=list(_generate_tracking_files(rng)),
        category_lines=list(_generate_category_lines(rng)),
    )


def _simulate_publishing(rng, timed_payloads):
    """Return out-of-order message rows, including producer retries, redeliveries and corrupted copies."""
    messages = list(timed_payloads)
    for time, value in rng.sample(messages, len(messages) // 7):
        corrupted = rng.choice(
            [
                None,
                "",
                "ping",
                "[]",
                "<html/>",
                value[: len(value) // 2],
                value + value,
                value + " x",
            ]
        )
        messages.append(
            (time + rng.choice([0, 1, 50]) * HOUR, rng.choice([value, corrupted]))
        )
    rng.shuffle(messages)
    rows = [(message_id, *message) for message_id, message in enumerate(messages)]
    rows += rng.choices(rows, k=len(rows) // 10)
    return sorted(rows, key=lambda row: row[1] + rng.choice([0, 0, 0, 200]) * HOUR)


def _generate_arrivals(rng, pixel_log):
    """Yield on-time, late and early (clock skew) arrivals. Some messages have no arrival, and one arrival has no message."""
    for delivery_id, (message_id, time, _) in enumerate(
        [*pixel_log[20:], (-1, START_TIME, None)]
    ):
        yield delivery_id, message_id, time + rng.choice(
            [0, 0, 0, 0, 0.5, 9, 11, 30, 4000, -20]
        ) * MINUTE


def _random_time(rng):
    return START_TIME + timedelta(
        days=rng.choice(DAY_OFFSETS),
        hours=rng.choice([0, 1, 23]),
        minutes=rng.choice([0, 30, 55]),
    )


def _choose_with_edge_cases(rng, default, *edge_cases):
    return default if rng.random() < 0.88 else rng.choice(edge_cases)


def _to_random_timezone(rng, time):
    return time.astimezone(timezone(rng.choice([0, 2, -5.5]) * HOUR))


def _generate_pixel_hits(rng):
    for _ in range(75):
        time = _random_time(rng)
        user = rng.choice(
            ["shared"] * 4 + [f"u{index}" for index in range(14)] + ["", None]
        )
        host = _choose_with_edge_cases(
            rng,
            rng.choice(["www.shop.xa", "www.shop.co.xb."]),
            "m.shop.xa",
            "m.shop.xb",
            "www",
            "a.shop.xa",
        )
        for funnel_step in FUNNEL_TEMPLATES[
            rng.choice([0, 0, 2, 3]) : rng.choice([3, 4, 6, 8, 8, 8])
        ]:
            for template in [
                funnel_step,
                *rng.choices(DETOUR_TEMPLATES, k=rng.choice([0, 0, 1, 2])),
            ]:
                time += (
                    _choose_with_edge_cases(
                        rng, rng.choice([0, 0.25, 4]), 9, 30, 30, 30.001
                    )
                    * MINUTE
                )
                insert_id = _choose_with_edge_cases(
                    rng,
                    f"e{rng.getrandbits(40)}",
                    None,
                    None,
                    f"reused{rng.randrange(12)}",
                )
                referer = rng.choice(REFERERS)
                yield time, payloads.make_hit(
                    template,
                    _to_random_timezone(rng, time),
                    user,
                    host,
                    insert_id,
                    referer=referer,
                    **_page(rng),
                )
    for step in range(-25, 50):
        time = START_TIME + timedelta(days=1, seconds=step * 1.5)
        yield time, payloads.make_hit("PLP", time, "crawler", page_breadcrumb_id="1")
    yield START_TIME, payloads.make_log_entry(
        "env_template=search&host=www.shop.xa", time="pending"
    )
    nested_json = '{"b": {"c": {"d": {"e": {"f": [{"g": 1}]}}}}}'
    yield START_TIME, f'{{"a": {nested_json}, "a.b": {{}}, "k": 1, "k": "-1.5", "\\"2": true, "": null}}'


def _page(rng):
    products = "|".join(rng.choices(PRODUCTS[:7] + [""], k=rng.choice([1, 2, 3, 4, 6])))
    product = rng.choice(PRODUCTS[:3] * 3 + PRODUCTS)
    return {
        "product_id": _choose_with_edge_cases(rng, product, None, ""),
        "product_multi_ids": _choose_with_edge_cases(
            rng, None, f"|{product}-red||", "|", f"set{PRODUCTS.index(product) // 3}"
        ),
        "add_product_id": _choose_with_edge_cases(rng, product, None, "unlisted"),
        "page_breadcrumb_id": "|".join(
            rng.choices(["1", "1", "2", ""], k=rng.randrange(9))
        ),
        "search_keywords": rng.choice(SEARCH_PHRASES),
        "order_product_id": _choose_with_edge_cases(rng, products, None, "|"),
        "order_products_number": _choose_with_edge_cases(
            rng, rng.randrange(4), None, "1.5", "+2", 2**31
        ),
        "order_amount_tf_without_sf": _choose_with_edge_cases(
            rng, rng.choice([10, 12.5]), "-3", "1e2", "1,5", "nan", None
        ),
        "order_promo_code": rng.choice([None, "SAVE"]),
        "order_shipping_method": rng.choice([None, "home", "relay"]),
        "order_payment_methods": rng.choice([None, "card|voucher"]),
        "order_id": _choose_with_edge_cases(rng, rng.randrange(100, 140), None),
    }


def _generate_navigation_events(rng):
    for _ in range(60):
        time = _random_time(rng)
        session_id = _choose_with_edge_cases(rng, f"s{rng.randrange(40)}", "", "b1", 7)
        browser_id = rng.choice([f"b{rng.randrange(30)}"] * 3 + [None])
        for _ in range(rng.randrange(1, 7)):
            time += rng.choice([0, 3, 12, 30, 31]) * MINUTE
            amount = _choose_with_edge_cases(
                rng, rng.choice([10, 12.5, 10.004]), "012.50", None, -1, "1,5", True
            )
            transaction = {
                "amount": amount,
                "tx_id": _choose_with_edge_cases(
                    rng, rng.randrange(110, 150), None, "00120", 10**25
                ),
            }
            client_time = _choose_with_edge_cases(
                rng,
                _to_random_timezone(rng, time),
                time.replace(year=1971),
                time.replace(tzinfo=None),
            )
            fields = {
                "localuid": _choose_with_edge_cases(
                    rng,
                    browser_id,
                    "",
                    f"b{rng.randrange(30)}",
                    f"b{rng.randrange(30)}",
                    {"v": 1},
                ),
                "referer": rng.choice(REFERERS),
                "type": _choose_with_edge_cases(rng, "pageview", None, False),
                "transaction": _choose_with_edge_cases(
                    rng, rng.choice([None, None, transaction]), "none", {}
                ),
            }
            yield time, payloads.navigation(client_time, session_id, **fields)


def _random_consignment(rng):
    return _choose_with_edge_cases(rng, f"C{rng.randrange(45)}", None, "", " C1")


def _generate_shipment_messages(rng):
    def random_line_item():
        package_number = _choose_with_edge_cases(rng, 1, " 2 ", "x")
        ean = _choose_with_edge_cases(rng, f"0{rng.randrange(9)}", None, "")
        return 1, package_number, ean, rng.randrange(-1, 4)

    def random_shipment():
        return payloads.shipment(
            _choose_with_edge_cases(rng, f"S{rng.randrange(60)}", None, ""),
            _random_consignment(rng),
            _choose_with_edge_cases(
                rng, rng.choice(["shipment"] * 3 + ["shipmentReturn"]), None, "other"
            ),
            rng.choices(["shipment", "customsDeclaration", None], k=rng.randrange(3)),
            [random_line_item() for _ in range(rng.randrange(4))],
        )

    for _ in range(110):
        time = _random_time(rng)
        order_id = _choose_with_edge_cases(rng, rng.randrange(100, 130), None, "")
        timestamp = _choose_with_edge_cases(
            rng,
            _to_random_timezone(rng, time).isoformat(timespec="milliseconds"),
            time.isoformat(),
            None,
        )
        fields = {
            "OrderId": order_id,
            "SortingFilter": rng.choice([None, "Z1", "a|b|c|d|e|f"]),
            "CarrierName": _choose_with_edge_cases(
                rng, rng.choice(["Post", "Q &amp; P"]), None, ""
            ),
            "CarrierServiceName": rng.choice(["Express", "<![CDATA[<slow>]]>"]),
        }
        xml = payloads.make_response_xml(
            [random_shipment() for _ in range(rng.randrange(4))], timestamp, **fields
        )
        xml = xml.replace("3</", "3<note>x</note></").replace(
            "7</OrderId>", '7</OrderId><OrderId xmlns="urn:other"/>'
        )
        yield time, _choose_with_edge_cases(
            rng,
            xml,
            xml.replace("Labels>", "Stickers>"),
            xml.replace("example:", "other:"),
        )
        event_type = rng.choice(["Shipped", "SHIPPED", "Held", ""])
        record_prefix = f'{order_id}|{_random_consignment(rng)}|{event_type}|{timestamp}|Left "dépôt"|'
        yield time, record_prefix + _choose_with_edge_cases(
            rng, "M1", "", "M1||", "M1|x"
        )


def _random_booking(rng):
    def random_scan():
        time = (
            _random_time(rng).replace(hour=0, minute=0) + rng.choice([0, 24, 48]) * HOUR
        )
        code = _choose_with_edge_cases(
            rng,
            rng.choice(["BKD", "HUB", "HUB", "HUB", "OFD", "FAI"]),
            "DLV",
            "DLV",
            "DLV",
            "RTS",
            None,
            "",
        )
        occurred_at = _choose_with_edge_cases(
            rng, _to_random_timezone(rng, time).isoformat(), time.date(), None
        )
        return payloads.scan(
            code,
            occurred_at,
            rng.choice(["A<note/>", "é", "", None]),
            rng.choice([None, " a\nb&#13;", "&lt;B&gt;"]),
        )

    return payloads.make_booking_xml(
        _random_consignment(rng),
        _choose_with_edge_cases(
            rng, [random_scan() for _ in range(rng.randrange(5))], None
        ),
    )


def _generate_tracking_messages(rng):
    for _ in range(90):
        booking_list = payloads.make_booking_list_xml(
            *(_random_booking(rng) for _ in range(rng.randrange(4)))
        )
        yield _random_time(rng), rng.choice([_random_booking(rng), booking_list])


def _generate_tracking_files(rng):
    for file_index in range(10):
        xml = payloads.make_booking_list_xml(*(_random_booking(rng) for _ in range(6)))
        offset = len(xml) * 2 // 3
        corrupted_by_index = {
            0: "",
            1: xml[:offset],
            2: f"{xml[:offset]}&{xml[offset:]}",
            3: xml + "trailing",
        }
        yield f"export-{file_index}.xml", _random_time(rng), corrupted_by_index.get(
            file_index, xml
        )


def _generate_category_lines(rng):
    for file_index, day in enumerate((0, 9, 9, 15, 21)):
        for line_no in range(1, 22):
            product = _choose_with_edge_cases(
                rng, rng.choice(PRODUCTS), "\ufeffproductId", " MK1 ", ""
            )
            category = _choose_with_edge_cases(rng, rng.randrange(3), "")
            line = f"{product};{category};{rng.choice(['Home/Bed', 'Kids', '', '/x'])};d{line_no}"
            yield f"categories-{file_index}.csv", START_TIME + timedelta(
                days=day
            ), line_no, _choose_with_edge_cases(rng, line, "", f"{line};;", f"{line};x")
