"""Test the batch jobs: order-independent merges, table maintenance and the CLI."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import day, expr, lit

from tests import payloads
from tests.brute_force import reports
from tests.brute_force import tables as expected
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up_shop import HOUR
from tests.payloads import START_TIME, make_checkout_hit, make_hit, create_messages_df
from tillstream import cli, schemas
from tillstream.jobs import merges, upkeep, writers
from tillstream.operators import pixel, tracking
from tillstream.sources.archive import Archive
from tillstream.tables.append import AppendTable


def split_into_random_batches(spark, shop, table_name):
    """Yield a table as three random (DataFrame, load ID) batches, then repeat the first under a new load ID."""
    rows = [tuple(vars(record).values()) for record in shop.table(table_name)]
    random.Random(4).shuffle(rows)
    for batch_index, offset in enumerate((0, 1, 2, 0)):
        yield spark.createDataFrame(
            payloads.to_arrow_table(rows[offset::3], payloads.SCHEMAS[table_name])
        ), f"{table_name}-{batch_index}"


@pytest.mark.parametrize(
    ("stored_table", "source", "brute_force"),
    [
        (merges.OrderTable, "pixel_log", expected.checkout_orders),
        (merges.ShipmentTable, "shipment_feed", expected.shipment_register),
        (merges.Catalog, "category_lines", expected.catalog_upsert),
        (merges.CatalogHistory, "category_lines", expected.catalog_history),
    ],
)
def test_merges_are_order_independent_and_idempotent(
    spark, shop, tmp_path, stored_table, source, brute_force
):
    table = stored_table(spark, str(tmp_path))
    for batch_df, load_id in split_into_random_batches(spark, shop, source):
        table.merge(batch_df, load_id)
    assert_rows_equal(table.read(), brute_force(shop))


def test_event_merges_are_order_independent_and_idempotent(spark, shop, tmp_path):
    table = merges.EventTable(spark, str(tmp_path))
    for batch_df, load_id in split_into_random_batches(spark, shop, "pixel_log"):
        table.merge(batch_df, load_id)
    assert_rows_equal(table.read_core(), expected.pixel_events(shop))


def test_scan_merges_are_order_independent_and_quarantine_invalid_entries(
    spark, shop, tmp_path
):
    table = merges.ScanTable(spark, f"{tmp_path}/scans", f"{tmp_path}/rejects")
    table.merge(
        tracking.decode_exports(Archive(spark, shop.path).scan("tracking_files")),
        "files",
    )
    for batch_df, load_id in split_into_random_batches(spark, shop, "tracking_feed"):
        table.merge(tracking.decode_messages(batch_df), load_id)
    assert_rows_equal(table.read(), expected.parcel_scans(shop))
    invalid_count = len(expected.job_tracking_files(shop)) - len(
        shop.scan_reports(shop.tracking_files)
    )
    assert (
        spark.read.parquet(f"{tmp_path}/rejects").where("file_name IS NOT NULL").count()
        == invalid_count
        > 0
    )


def test_order_is_deleted_when_its_only_hit_is_deduplicated_by_a_later_load(
    spark, tmp_path
):
    table = merges.OrderTable(spark, str(tmp_path))
    first_batch = [
        (5, START_TIME, make_checkout_hit("gone", insert_id="x")),
        (6, START_TIME, make_checkout_hit("kept", time=START_TIME + HOUR)),
    ]
    second_batch = [
        (1, START_TIME, make_hit("Search", insert_id="x")),
        (7, START_TIME, make_checkout_hit("kept", time=START_TIME)),
    ]
    for load_id, rows in {"first": first_batch, "second": second_batch}.items():
        table.merge(spark.createDataFrame(payloads.to_arrow_table(rows)), load_id)
    assert_rows_equal(
        table.read().select("order_id", "order_time", "confirmations"),
        [("kept", START_TIME, 2)],
    )


def test_interrupted_or_repeated_replay_recovers_each_reject_exactly_once(
    spark, tmp_path, stop_at
):
    locations = {name: f"{tmp_path}/{name}" for name in schemas.PIXEL_TABLE_SCHEMAS}
    destination = writers.Destination.at(
        spark, schemas.PIXEL_TABLE_SCHEMAS, locations, f"{tmp_path}/rejects"
    )
    mobile_hit = make_hit("Search", host="m.shop.xa")
    hits = [
        make_hit("Search"),
        mobile_hit,
        mobile_hit,
        make_hit("PDP", host="m.shop.xa"),
        None,
    ]
    writers.write_pixels(
        pixel.decode(create_messages_df(spark, hits)), "first", destination
    )
    rules = pixel.PixelRules(host_labels=("www", "m"))
    with stop_at("make", "ready"):
        upkeep.replay_quarantined_pixels(destination, rules)
    for _ in range(2):
        upkeep.replay_quarantined_pixels(destination, rules)
        assert_rows_equal(
            destination.tables["search"].read().select("PLATFORM"),
            zip(["Web", "Mobile", "Mobile"]),
        )
        assert_rows_equal(
            destination.quarantine.read().select("reason", "payload"),
            [("contract", hits[3]), ("malformed", None)],
        )


def test_reload_overwrites_only_its_day_partition_and_is_idempotent(
    spark, shop, tmp_path
):
    log_df = Archive(spark, shop.path).scan("pixel_log")
    table = upkeep.product_views_table(spark, str(tmp_path))
    table.append(upkeep.build_product_views(log_df), "first")
    other_partition_files = {
        file
        for file in tmp_path.glob("day=*/*/*.parquet")
        if "2024-03-20" not in str(file)
    }
    for _ in range(2):
        upkeep.reload_product_views(log_df, table, date(2024, 3, 20))
    upkeep.reload_product_views(log_df.limit(0), table, date(2024, 3, 11))
    assert_rows_equal(table.read(), expected.pixel_day_reload(shop))
    assert other_partition_files and all(map(Path.exists, other_partition_files))


@pytest.fixture
def fragmented(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "text STRING", by_day=True)
    for batch_index in range(5):
        table.append(
            spark.range(500).select(
                lit(START_TIME.date()).alias("day"), expr("uuid() AS text")
            ),
            f"load-{batch_index}",
        )
    return table


def test_compaction_uses_target_file_size_and_recovers_from_interruption(
    fragmented, stop_at
):
    rows, (initial_usage,) = (
        collect_rows(fragmented.read()),
        fragmented.usage_by_day().values(),
    )
    with stop_at("move", "load=load-3"):
        upkeep.compact(fragmented, target_file_bytes=initial_usage.bytes // 2 + 1)
    upkeep.compact(fragmented)
    assert [usage.files for usage in fragmented.usage_by_day().values()] == [2]
    assert_rows_equal(fragmented.read(), rows)


def test_compaction_aborts_if_rows_would_change(fragmented, monkeypatch):
    original_write = AppendTable._write
    monkeypatch.setattr(
        AppendTable,
        "_write",
        lambda table, df, *args: original_write(table, df.limit(2499), *args),
    )
    with pytest.raises(RuntimeError, match="would change"):
        upkeep.compact(fragmented)
    assert fragmented.read().count() == 2500


def test_file_loads_append_unless_load_id_is_reused(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b"p1,c1,Home/Bed,d1\r\np2,c1\r\n")
    command = f"load-categories --input {tmp_path}/export.csv --table {tmp_path}/t --quarantine {tmp_path}/q"
    for load_option in ("", "", "--load monday", "--load monday"):
        cli.main(f"{command} --delimiter , {load_option}".split(), spark)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/t").drop("load"),
        [("p1", "c1", "Home/Bed", "d1")] * 3,
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/q").select("reason", "payload"),
        [("field_count", "p2,c1")] * 3,
    )


def test_exports_replayed_through_text_topic_append_to_batch_loaded_table(
    spark, tmp_path
):
    (tmp_path / "export.xml").write_text(
        payloads.make_booking_list_xml(
            payloads.make_booking_xml("A"), payloads.make_booking_xml("B", None)
        )
    )
    output_options = f"--table {tmp_path}/t --quarantine {tmp_path}/q"
    for command in (
        f"load-tracking --input {tmp_path}/export.xml {output_options}",
        f"publish-bookings --input {tmp_path}/export.xml --form xml --target {tmp_path}/topic --target-format text",
        f"stream-tracking --source {tmp_path}/topic --source-format text {output_options} --checkpoint {tmp_path}/c",
    ):
        cli.main(command.split(), spark)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/t").select("consignmentNumber"), zip("AA")
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/q").select("target", "reason"),
        [("booking", "incomplete")] * 2,
    )


def test_plans_are_listed_and_run_by_name(spark, shop, tmp_path, capsys):
    cli.main(["list"])
    assert "manifest_rows: " in capsys.readouterr().out
    cli.main(
        ["run", "manifest_rows", "--archive", shop.path, "--output", f"{tmp_path}/out"],
        spark,
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), expected.manifest_rows(shop)
    )


def test_day_partitioned_clickstream_tables_can_be_repaired_and_compacted(
    spark, tmp_path
):
    web_hit = make_hit("PDP", product_id="web")
    mobile_hit = make_hit("PDP", host="m.shop.xa", product_id="mobile")
    messages = [
        (1, START_TIME, web_hit),
        (1, START_TIME, web_hit),
        (2, START_TIME + 24 * HOUR, web_hit),
        (3, START_TIME + 24 * HOUR, mobile_hit),
    ]
    payloads.publish_messages(tmp_path / "topic", messages)
    output_options = f"--tables {tmp_path}/t --quarantine {tmp_path}/q --by-day"
    views_path = f"{tmp_path}/t/product_details"
    for command in (
        f"stream-pixels --source {tmp_path}/topic --checkpoint {tmp_path}/c {output_options}",
        f"replay-rejects {output_options} --host-labels www m",
        f"reload-day 2024-03-11 --archive {payloads.write_archive(tmp_path, pixel_log=messages)} --table {views_path}",
        f"compact --table {views_path}",
    ):
        cli.main(command.split(), spark)
    stored_df = spark.read.parquet(views_path)
    assert_rows_equal(
        stored_df.select(day("day"), "PRODUCT_ID"),
        [(11, "web"), (12, "web"), (12, "mobile")],
    )
    assert len(stored_df.inputFiles()) == 2


@pytest.mark.parametrize(
    ("command", "table", "payload"),
    [
        ("stream-shipments --tables", "/booking_details", payloads.make_response_xml()),
        (
            "stream-manifests --table",
            "",
            "O1|C1|packed|2024-03-11T00:30:00.250Z|Packed|M1",
        ),
        ("stream-navigation --table", "", payloads.navigation()),
    ],
    ids=["shipments", "manifests", "navigation"],
)
def test_cli_starts_streams(spark, tmp_path, command, table, payload):
    payloads.publish_messages(
        tmp_path / "topic", payloads.to_message_rows([payload, "junk"])
    )
    options = f"--source {tmp_path}/topic --checkpoint {tmp_path}/c --quarantine {tmp_path}/q --by-day"
    cli.main(f"{command} {tmp_path}/t {options}".split(), spark)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/t{table}").select("day"), [(START_TIME.date(),)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/q").select("message_id", "payload"),
        [(1, "junk")],
    )


def test_cli_loads_and_compacts_catalog_tables_and_quarantines(spark, tmp_path):
    (tmp_path / "export.csv").write_text("p;c;a;d\njunk\n")
    load_command = f"load-categories --input {tmp_path}/export.csv --table shop.listed --named orc --quarantine {tmp_path}/q"
    for command in (
        load_command,
        load_command,
        load_command,
        "compact --table shop.listed --named orc",
        f"compact --table {tmp_path}/q",
    ):
        cli.main(command.split(), spark)
    for stored_df in (spark.table("shop.listed"), spark.read.parquet(f"{tmp_path}/q")):
        assert (stored_df.count(), len(stored_df.inputFiles())) == (3, 1)


def test_erasure_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, stop_at, capsys
):
    cutoff = START_TIME + 24 * HOUR
    old_payloads = [
        make_hit("Search", user=user) for user in ("lapsed", "lapsed", "active", None)
    ] + ["old junk of lapsed"]
    messages = [
        *payloads.to_message_rows(old_payloads),
        (8, cutoff, make_hit("PDP", user="active", product_id="p")),
        (9, cutoff, "new junk"),
    ]
    payloads.publish_messages(tmp_path / "topic", messages)
    output_options = f"--tables {tmp_path}/out --quarantine {tmp_path}/out/rejects"
    cli.main(
        f"stream-pixels --source {tmp_path}/topic --checkpoint {tmp_path}/c --retained {output_options}".split(),
        spark,
    )
    erase_args = f"erase-visitors {cutoff.isoformat()} {output_options}".split()
    with stop_at("make", "search/_loads"):
        cli.main(erase_args, spark)
    for _ in range(2):
        cli.main(erase_args, spark)
        searches_df = spark.read.parquet(f"{tmp_path}/out/search").select(
            "USER_ID", "USER_AGENT"
        )
        assert_rows_equal(searches_df, [(None, "")] * 3 + [("active", "Agent/1")])
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/out/rejects").select("payload"),
            [("new junk",)],
        )
    reported_paths = capsys.readouterr().out.split()
    unreported_files = [
        file
        for file in tmp_path.glob("out/**/*.parquet")
        if not any(map(file.is_relative_to, reported_paths))
    ]
    assert unreported_files and not any(
        "lapsed" in str(pq.ParquetFile(file).read().to_pylist())
        for file in unreported_files
    )


def test_reports_can_read_stored_events_instead_of_raw_log(spark, shop, tmp_path):
    cli.main(
        f"merge-events first --archive {shop.path} --events {tmp_path}/events".split(),
        spark,
    )
    options = f"--archive {tmp_path}/absent --events {tmp_path}/events --output {tmp_path}/out"
    cli.main(f"run visitor_sessions {options}".split(), spark)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), reports.visitor_sessions(shop)
    )
