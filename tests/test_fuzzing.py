"""Fuzz the decoders with corrupted payloads: they must never raise and must match the Python reference parsers."""

import re
from operator import itemgetter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests import payloads
from tests.brute_force import decoding
from tests.compare import assert_rows_equal
from tests.payloads import (
    make_booking_xml,
    make_booking_list_xml,
    generate_corrupted_payloads,
    create_messages_df,
    scan,
)
from tillstream.operators import categories, navigation, pixel, shipments, tracking
from tillstream.schemas import NAVIGATION_SCHEMA, SHIPMENT_TABLE_SCHEMAS

# Each example is a batch of payloads, because the overhead of one Spark job equals processing thousands of rows.
batch_fuzz_settings = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)


def text_batch_strategy(*tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=12).map("".join),
        min_size=150,
        max_size=150,
    )


def try_decode(decode, payload):
    try:
        return decode(payload), None
    except decoding.RecordRejectedError as error:
        return None, error.args[0]


def assert_same_reject_reasons(spark, decode, reference_decode, values):
    expected = [(value, try_decode(reference_decode, value)[1]) for value in values]
    assert_rows_equal(
        decode(create_messages_df(spark, values)).select("value", "reject_reason"),
        expected,
    )


@batch_fuzz_settings
@given(
    text_batch_strategy(
        "a",
        "B",
        "=",
        "=",
        "&",
        "&",
        "%",
        "%41",
        "%c3%a9",
        "%ff",
        "+",
        "?",
        "#",
        "é",
        "\n",
    )
)
def test_query_string_parsing_matches_reference(spark, queries):
    entries = [payloads.make_log_entry(query) for query in queries]
    requests = [
        try_decode(decoding.request_with_parameters, entry)[0] or {"parameters": {}}
        for entry in entries
    ]
    expected = [
        (message_id, *param)
        for message_id, request in enumerate(requests)
        for param in request["parameters"].items()
    ]
    assert_rows_equal(
        pixel.parameters(
            pixel.filter_valid_queries(create_messages_df(spark, entries)), "message_id"
        ),
        expected,
    )


@batch_fuzz_settings
@given(text_batch_strategy(";", ";", "a", " ", '"', ",", "\\"))
def test_delimited_line_parsing_matches_reference(spark, lines):
    expected = [
        row["fields"]
        for line in lines
        if (row := try_decode(decoding.category_line, line)[0])
    ]
    assert_rows_equal(
        categories.to_table_rows(
            categories.decode(
                create_messages_df(spark, lines).selectExpr("value AS line")
            )
        ),
        expected,
    )


def test_corrupted_json_reject_reasons_match_reference(spark):
    tokens = ('"', "}", "]", ",", "\\", "1", "\n")
    assert_same_reject_reasons(
        spark,
        pixel.decode,
        decoding.clickstream_row,
        generate_corrupted_payloads(payloads.make_checkout_hit(7), *tokens),
    )
    event = payloads.navigation(
        type=None, extra=[{"a": 1}], transaction={"amount": 1.5, "tx_id": "2"}
    )
    assert_same_reject_reasons(
        spark,
        navigation.decode,
        decoding.navigation_row,
        generate_corrupted_payloads(event, *tokens),
    )


def test_corrupted_xml_reject_reasons_match_reference(spark):
    tokens = ("&", "<", "</x>", "<!--")
    bookings_xml = make_booking_list_xml(
        make_booking_xml("A", [scan(details="<![CDATA[<b>]]>")]),
        "<weight>1</weight>",
        make_booking_xml("B", None),
    )
    assert_same_reject_reasons(
        spark,
        shipments.decode,
        decoding.response,
        generate_corrupted_payloads(payloads.make_response_xml(), *tokens),
    )
    assert_same_reject_reasons(
        spark,
        tracking.decode_messages,
        decoding.tracking_message,
        generate_corrupted_payloads(bookings_xml, *tokens),
    )


def assert_same_rows(actual_df, reference_decode, values):
    rows_per_message = [
        try_decode(reference_decode, value)[0] or [] for value in values
    ]
    assert_rows_equal(
        actual_df,
        [
            (message_id, *row)
            for message_id, rows in enumerate(rows_per_message)
            for row in rows
        ],
    )


def test_duplicate_and_injected_json_keys_match_reference(spark):
    def parse_request(text):
        return [itemgetter("url", "USER_AGENT", "DATE")(decoding.request(text))]

    def parse_event(text):
        return [itemgetter(*NAVIGATION_SCHEMA.names)(decoding.navigation_row(text))]

    injections = ['],"x":[1', '],"body":[{}', ',{"closed":true}]}']
    keys = [
        "httpRequest",
        "userAgent",
        "receiveTimestamp",
        "type",
        "transaction",
        "amount",
    ]
    fragments = [
        f',"{key}":{value}'
        for key in keys
        for value in ("5", "null", '"7"', "[]", '{"a":1,"a":2}')
    ] + injections
    entries, events = (
        [
            text[: match.start()] + fragment + text[match.start() :]
            for match in re.finditer("[,}]|$", text)
            for fragment in fragments
        ]
        for text in (
            payloads.make_log_entry("a=1"),
            payloads.navigation(type="t", transaction={"amount": 1}),
        )
    )
    requests_df = pixel.parse_requests(create_messages_df(spark, entries)).select(
        "message_id", "url", "USER_AGENT", "DATE"
    )
    assert_same_rows(requests_df, parse_request, entries)
    assert_same_rows(
        navigation.table_rows(
            navigation.decode(create_messages_df(spark, events)), "message_id"
        ),
        parse_event,
        events,
    )


def test_transaction_amounts_preserve_precision(spark):
    def parse_amount(text):
        return [[decoding.navigation_row(text)["transactionAmount"]]]

    numbers = [
        "12345678901234567890e0",
        "0." + "1234567890" * 4,
        "1e-330",
        "1e309",
        "1.50E1",
        "1e3",
        "12.00",
        "-7",
    ]
    literals = [
        *numbers,
        *(f'"{number}"' for number in [*numbers, "+012.50", "1e", " 1", ""]),
        "true",
        "[1]",
    ]
    events = [
        payloads.navigation(transaction={"amount": "?"}).replace('"?"', literal)
        for literal in literals
    ]
    actual_df = navigation.table_rows(
        navigation.decode(create_messages_df(spark, events)), "message_id"
    )
    assert_same_rows(
        actual_df.select("message_id", "transactionAmount"), parse_amount, events
    )


def test_unknown_and_foreign_namespace_elements_are_ignored_at_any_position(spark):
    def inject_elements(payload):
        tags = dict.fromkeys(re.findall(r"<(\w+)[ >]", payload))
        fragments = [
            "<note/>",
            "<note>x<b>y</b></note>",
            *(f"<{tag}>9</{tag}>" for tag in ("OrderId", "Label")),
        ]
        fragments += [f'<{tag} xmlns="urn:other">BAD</{tag}>' for tag in tags]
        offsets = [match.start() for match in re.finditer(r"(?=\w?</)", payload)]
        return [
            payload[:offset] + fragment + payload[offset:]
            for offset in offsets
            for fragment in fragments
        ]

    def parse_booking_rows(text):
        candidate_rows = decoding.build_booking_table_rows(decoding.response(text))
        return [
            row
            for table, row, is_complete in candidate_rows
            if is_complete and table == table_name
        ]

    responses = inject_elements(
        payloads.make_response_xml(
            CustomerId="<![CDATA[<b>]]>&lt;i/>", SortingFilter=" ", CarrierName=""
        )
    )
    decoded_df = shipments.decode(create_messages_df(spark, responses)).cache()
    for table_name in SHIPMENT_TABLE_SCHEMAS:
        assert_same_rows(
            shipments.table_rows(decoded_df, table_name, "message_id"),
            parse_booking_rows,
            responses,
        )
    tracking_messages = inject_elements(make_booking_list_xml(make_booking_xml()))
    tracking_df = tracking.table_rows(
        tracking.decode_messages(create_messages_df(spark, tracking_messages)),
        "message_id",
    )
    assert_same_rows(
        tracking_df,
        lambda text: decoding.flatten_tracking_rows(decoding.tracking_message(text)),
        tracking_messages,
    )


def test_corrupted_export_files_match_reference(spark):
    files = generate_corrupted_payloads(
        make_booking_list_xml(
            make_booking_xml("A"),
            "<booking/>",
            "<!-- </booking> -->",
            make_booking_xml("B"),
        ),
        "&",
        "</x>",
        "<!--",
    )
    decoded_df = tracking.decode_exports(
        create_messages_df(spark, files).withColumnRenamed("value", "content")
    )
    expected = [
        (message_id, booking[1])
        for message_id, file in enumerate(files)
        for booking in decoding.tracking_file(file)["bookings"]
    ]
    assert_rows_equal(
        tracking.bookings(decoded_df).select("message_id", "booking.consignmentNumber"),
        expected,
    )


def test_malicious_payloads_are_rejected_without_hanging(spark):
    depth = 20_000
    xml_payloads = [
        "<bookings>" + opener * 200_000 for opener in ("<!--", "<?", "<![CDATA[")
    ]
    xml_payloads += [
        "<booking><bookingId>" + "<a>" * depth,
        "<booking>" + "<a>" * depth,
    ]
    xml_payloads.append(
        '<!DOCTYPE booking [<!ENTITY outside SYSTEM "file:///nowhere">]><booking>&outside;</booking>'
    )
    for decoded_df in (
        tracking.decode_messages(create_messages_df(spark, xml_payloads)),
        tracking.decode_exports(
            create_messages_df(spark, xml_payloads).withColumnRenamed(
                "value", "content"
            )
        ),
        pixel.decode(
            create_messages_df(spark, ['{"insertId":' * depth, '{"a":' + "[" * depth])
        ),
    ):
        assert_rows_equal(
            decoded_df.select("reject_reason").distinct(), [("malformed",)]
        )
