"""Test each decoder's parsing and validation rules on hand-written synthetic payloads, many intentionally invalid."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tests import payloads
from tests.compare import assert_rows_equal, collect_rows
from tests.payloads import (
    make_booking_xml,
    make_booking_list_xml,
    make_log_entry,
    create_messages_df,
    make_response_xml,
    scan,
    shipment,
)
from tillstream.operators import (
    categories,
    manifests,
    navigation,
    pixel,
    quality,
    shipments,
    tracking,
    windows,
)
from tillstream.schemas import SHIPMENT_TABLE_SCHEMAS


def assert_decodes(spark, decode, cases):
    """Assert that each payload in ``cases`` decodes to its expected reject reason or subset of column values."""
    rows = decode(create_messages_df(spark, cases)).orderBy("message_id").collect()
    for row, (payload, expected) in zip(rows, cases.items(), strict=True):
        actual = row.reject_reason or {
            name: row[name] for name in expected if name in row
        }
        assert actual == expected, payload


def test_pixel_rules(spark):
    basket_params = "order_products_number=1&order_amount_tf_without_sf=5&order_id=9&order_shipping_method=s"
    cases = {
        "add%2520to%2520cart&add_product_id=AB%43": {
            "PRODUCT_ID": "abC",
            "HOST_EXTENSION": "Xa",
            "PLATFORM": "Web",
        },
        "add+to+cart&product_id=1": "contract",
        "search&search_keywords=Robe+%C3%89T%C3%89": {
            "KEYWORDS": "robe ÉtÉ",
            "IS_SERP": False,
        },
        "search&search_keywords=a&search_keywords": {"KEYWORDS": None},
        "search&search_keywords=a=100%&user_agent=other": {
            "KEYWORDS": "a",
            "USER_AGENT": "Agent/1",
        },
        "search&&=x&search_keywords==b&my_search_keywords=c": {"KEYWORDS": ""},
        "search&search_keywords=a?b#c": {
            "KEYWORDS": "a?b#c",
            "DATE": "2024-03-11T10:00:00.123456789Z",
        },
        "pdp&product_id=1&product_id=02&product_multi_ids=|2|3||": {
            "PRODUCT_ID": "02",
            "MULTI_PRODUCT_IDS": "|2|3",
        },
        "plp&page_breadcrumb_id=a||c|": {
            "CATEGORY_2": "",
            "CATEGORY_3": "c",
            "CATEGORY_4": None,
        },
        "plp&page_breadcrumb_id==x": {"CATEGORY_1": "", "IS_LANDING": False},
        "plp&page_breadcrumb_id=||": "missing_field",
        f"basket,+step+1&{basket_params}": {
            "PRODUCT_IDS": "",
            "ORDER_ID": None,
            "SHIPPING_METHOD": None,
            "PRICE": 5.0,
        },
        f"basket,+payment+selection&{basket_params}&order_product_id=1|": {
            "ORDER_ID": None,
            "SHIPPING_METHOD": "s",
        },
        f"basket,+checkout&{basket_params}": "missing_field",
        "basket,+step+1&order_products_number=1.5": "bad_number",
        "basket,+step+1&order_products_number=1": "contract",
        "search&unused=100%&unused=1": "bad_param",
        "search&==": "bad_param",
        "search&host=m.shop.xa": "bad_host",
        "search&host=www..": "bad_host",
        "hp": "unknown_template",
        "search%25": "unknown_template",
    }
    entries = {
        make_log_entry(f"host=www.shop.xa&env_template={query}"): expected
        for query, expected in cases.items()
    }
    valid_entry = make_log_entry("host=www.shop.xa&env_template=search")
    entries |= {
        '{"httpRequest": 5, "receiveTimestamp": 1,'
        + valid_entry[1:]: {"page_type": "SearchResultPage"},
        make_log_entry(
            "host=www.shop.xa&env_template=search", agent=7
        ): "missing_field",
        valid_entry.replace("?", "/"): "no_query",
        '{"httpRequest": "text"}': "missing_field",
        valid_entry + "}": "malformed",
        None: "malformed",
    }
    assert_decodes(spark, pixel.decode, entries)


def test_extended_pixel_rules_are_opt_in(spark):
    rules = pixel.PixelRules(
        host_labels=("www", "m"), extra_templates=True, landing_template="landing"
    )
    cases = {
        payloads.make_hit("SERP", host="m.shop.xa"): {
            "IS_SERP": True,
            "PLATFORM": "Mobile",
        },
        payloads.make_hit(
            "Landing", referer="https://www.shop.xa/pplp/1", page_breadcrumb_id=1
        ): {"IS_LANDING": True},
        payloads.make_hit("HP"): "no_table",
    }
    assert_decodes(spark, lambda log_df: pixel.decode(log_df, rules), cases)
    assert quality.accepted(pixel.decode(create_messages_df(spark, cases))).isEmpty()


def test_navigation_rules(spark):
    amounts = {
        "12.50": "12.5",
        "12.00": "12.0",
        "12": "12",
        '"012.50"': "12.50",
        '"+7"': "7",
        "1e3": "1000.0",
    }
    amounts |= {
        number: number
        for number in ("12345678.5", "0.1234567890123456789012", "9" * 45)
    }
    cases = {
        f'"transaction": {{"amount": {raw}}}': {"transactionAmount": parsed}
        for raw, parsed in amounts.items()
    }
    cases |= {
        '"transaction": 1, "transaction": {"tx_id": "x", "tx_id": 42}': {
            "transactionId": "42"
        },
        '"transaction": null, "localUid": "ignored"': {
            "transactionId": None,
            "localUid": None,
        },
        '"transaction": {"amount": false}': "bad_number",
        '"transaction": {"tx_id": " 1"}': "bad_number",
        '"transaction": {"tx_id": "12E3"}': {"transactionId": "12000"},
        '"transaction": "{}"': "wrong_type",
        '"transaction": []': "wrong_type",
        '"referer": 5': "wrong_type",
        '"sessionId": null': "missing_field",
    }
    prefix = payloads.navigation()[:-1]
    assert_decodes(
        spark,
        navigation.decode,
        {f"{prefix}, {fields}}}": expected for fields, expected in cases.items()},
    )


def test_shipment_message_rules(spark):
    valid_xml = make_response_xml()
    extra_elements = "<orderid>x</orderid><Old><OrderId>y</OrderId></Old><CustomerId>"
    cases = {
        valid_xml: {
            "OrderId": "O1",
            "CustomerId": "007",
            "SortingFilter": None,
            "Date": "2024-03-11T23:30:00.250Z",
        },
        valid_xml.replace("OK", "ERROR").replace("<CustomerId>", extra_elements): {
            "OrderId": "O1"
        },
        make_response_xml(OrderId="0</OrderId><OrderId> a<![CDATA[<orderid>]]>&amp;"): {
            "OrderId": " a<orderid>&"
        },
        make_response_xml([]): {"booked": []},
        make_response_xml(OrderId="a & b"): "malformed",
        valid_xml.replace("Get", "Cancel"): "wrong_root",
        valid_xml.replace("example:shipment", "example:sandbox"): "wrong_root",
        valid_xml.replace("s:Get", "Get").replace("xmlns:s", "xmlns"): "missing_field",
        make_response_xml(time=None): "missing_field",
        make_response_xml(time="2024-03-12T00:30:00+01:00"): "bad_timestamp",
        make_response_xml(
            [shipment(), shipment().replace("Labels>", "Other>")]
        ): "incomplete",
        make_response_xml(["<ShipmentBooked/>"]): "incomplete",
    }
    assert_decodes(spark, shipments.decode, cases)


def test_missing_required_value_rejects_only_that_row(spark):
    lines = [(1, " 2 ", "0017", -3), (2, 1, "0018", "1.5")]
    shipment_xmls = [
        shipment(kind=None, labels=["a", "a", None], lines=lines),
        shipment("", labels=[], lines=[]),
    ]
    decoded_df = shipments.decode(
        create_messages_df(spark, [make_response_xml(shipment_xmls, CustomerId=None)])
    )
    assert {
        table: collect_rows(shipments.table_rows(decoded_df, table))
        for table in SHIPMENT_TABLE_SCHEMAS
    } == {
        "booking_orders": [],
        "booking_shipments": [("O1", "", "shipment", "C1")],
        "booking_labels": [("S1", "a"), ("S1", "a")],
        "booking_details": [("S1", 1, 2, "0017", -3)],
    }
    rejects = {
        row.target: json.loads(row.payload)
        for row in shipments.quarantine(decoded_df).collect()
    }
    assert rejects.keys() == SHIPMENT_TABLE_SCHEMAS.keys()
    assert rejects["booking_labels"] == {"ShipmentIdRef": "S1", "Type": None}


def test_manifest_rules(spark):
    line = "O1| C1|SHIPPED|2024-01-01T00:30:00.250+01:00||E10"
    expected = {
        "CARRIER_CONSIGNMENT_NUMBER": " C1",
        "EVENT_TYPE": "shipped",
        "EVENT_LABEL": "",
        "EVENT_CODE": "E10",
    }
    cases = {
        line + "||": expected,
        line + "|x": "field_count",
        "": "field_count",
        line.replace(".250", ""): "bad_timestamp",
    }
    assert_decodes(spark, manifests.decode, cases)
    assert manifests.decode(create_messages_df(spark, [None, "<" + line])).isEmpty()


@pytest.mark.parametrize("delimiter", [";", ".", "\\"])
def test_category_lines_split_on_literal_delimiter_without_csv_quoting(
    spark, delimiter
):
    cases = {
        "a;; c;d;;": {"categoryId": "", "arbo": " c"},
        "a;b;c;": "field_count",
        '"a;1";b;c;d': "field_count",
    }
    cases = {line.replace(";", delimiter): expected for line, expected in cases.items()}
    assert_decodes(
        spark,
        lambda df: categories.decode(df.withColumnRenamed("value", "line"), delimiter),
        cases,
    )


def test_missing_history_rejects_only_that_booking(spark):
    bookings_xml = make_booking_list_xml(
        make_booking_xml("A", None),
        make_booking_xml("B", []),
        make_booking_xml("C", [scan("", None, " a\n&amp; ")]),
    )
    decoded_df = tracking.decode_messages(
        create_messages_df(
            spark,
            [
                bookings_xml,
                f"<parcels>{make_booking_xml()}</parcels>",
                make_booking_xml() * 2,
                None,
            ],
        )
    )
    assert_rows_equal(
        tracking.table_rows(decoded_df), [("001", "C", " a\n& ", None, None, "")]
    )
    assert_rows_equal(
        tracking.quarantine(decoded_df).select("message_id", "target", "reason"),
        [
            (0, "booking", "incomplete"),
            (1, "message", "wrong_root"),
            (2, "message", "malformed"),
            (3, "message", "malformed"),
        ],
    )


def test_malformed_file_keeps_bookings_before_parse_error_and_quarantines_remainder(
    spark,
):
    valid_prefix = (
        "<bookings>"
        + make_booking_xml("A", [scan(status="<![CDATA[</booking>]]>")])
        + "<!-- </booking> --><booking/>"
    )
    malformed_suffix = make_booking_xml("B & B") + make_booking_xml("C") + "</bookings>"
    files_df = create_messages_df(
        spark, [valid_prefix + malformed_suffix, " \n"]
    ).selectExpr("value AS content")
    result_df = tracking.decode_exports(files_df).select(
        "bookings.consignmentNumber", "reject_reason", "value"
    )
    assert_rows_equal(result_df, [(["A", None], "malformed", malformed_suffix)])


def test_large_payloads_are_not_truncated(spark):
    scans = [scan(details="x" * 50)] * 20_000
    decoded_df = tracking.decode_messages(
        create_messages_df(spark, [make_booking_xml(scans=[*scans, scan("LAST")])])
    )
    assert tracking.table_rows(decoded_df).agg(
        count("*"), F.max("trackingCode")
    ).first() == (20_001, "LAST")
    keywords = "é" * 200_000
    searches_df = pixel.decode(
        create_messages_df(
            spark, [payloads.make_hit("Search", search_keywords=keywords)]
        )
    )
    assert searches_df.first().KEYWORDS == keywords


def test_schema_validation_rejects_rows_with_uncastable_values(spark):
    df = create_messages_df(spark, ["1.5", "x", None]).selectExpr(
        "message_id AS id", "value AS price"
    )
    validated_df = quality.validate_schema(
        df, StructType.fromDDL("id BIGINT NOT NULL, price DOUBLE")
    )
    assert_rows_equal(
        validated_df, [(0, 1.5, None), (1, None, "contract"), (2, None, None)]
    )


def test_each_row_is_assigned_to_two_end_exclusive_sliding_windows(spark):
    windowed_df = windows.TRACKING_WINDOWS.assign(
        create_messages_df(spark, ["at midnight"])
    )
    start_offsets = [
        row[0] - payloads.START_TIME
        for row in collect_rows(windowed_df.select("window_start"))
    ]
    assert sorted(offset.total_seconds() for offset in start_offsets) == [-30, 0]
