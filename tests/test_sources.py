"""Tests for topics, export files and the archive. The XML is synthetic, and some of it is deliberately malformed."""

import re
from collections import Counter
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import payloads
from tests.brute_force import decoding
from tests.compare import assert_rows_equal, collect_rows
from tests.payloads import (
    SCHEMAS,
    START_TIME,
    make_booking_xml,
    make_booking_list_xml,
    generate_corrupted_payloads,
    create_messages_df,
)
from tillstream import session
from tillstream.operators import lookups, quality, tracking
from tillstream.operators.frames import union_by_name
from tillstream.sources import exports, topics
from tillstream.sources.archive import Archive
from tillstream.tables.folders import Folder, ScratchFolder

SAMPLE_BOOKINGS = [make_booking_xml(f"C{i}") for i in range(60)]


@pytest.fixture
def small_splits(spark):
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    split_session.conf.set("spark.sql.files.openCostInBytes", 0)
    return split_session


COMPLETE_XML = make_booking_list_xml(*SAMPLE_BOOKINGS)
VALID_FILES = {
    "plain": COMPLETE_XML,
    "empty": "",
    "no_bookings": "<bookings/>",
    "tag_in_text": make_booking_list_xml(
        *SAMPLE_BOOKINGS,
        make_booking_xml(
            f"<![CDATA[</booking></bookings>{''.join(SAMPLE_BOOKINGS)}]]>"
        ),
        *SAMPLE_BOOKINGS,
    ),
    "commented_out": make_booking_list_xml(
        *SAMPLE_BOOKINGS,
        f"<!-- {''.join(SAMPLE_BOOKINGS)} -->",
        "<!-- </bookings> -->",
        *SAMPLE_BOOKINGS,
    ),
    "nested": make_booking_list_xml(
        make_booking_xml(
            booking_id=f"1</bookingId><old>{''.join(SAMPLE_BOOKINGS)}</old><bookingId>2"
        ),
        *SAMPLE_BOOKINGS,
    ),
    "in_unknown_element": make_booking_list_xml(
        *SAMPLE_BOOKINGS,
        f"<cancelled>{''.join(SAMPLE_BOOKINGS)}</cancelled>",
        *SAMPLE_BOOKINGS,
    ),
    "longer_name": make_booking_list_xml(
        *SAMPLE_BOOKINGS,
        make_booking_xml(
            "R</consignmentNumber><bookingsRef>1</bookingsRef><consignmentNumber>"
        ),
    ),
    "odd_tags": make_booking_list_xml(
        *SAMPLE_BOOKINGS,
        '<booking kind="x"></booking >',
        "<booking/>",
        *SAMPLE_BOOKINGS,
    ),
    "attributes": COMPLETE_XML.replace("<booking>", '<booking kind="a>b">'),
}
# Each value is a pair: the valid bookings before the first parse error, and the remainder of the file.
MALFORMED_FILES = {
    "cut_in_booking": (
        COMPLETE_XML.removesuffix("\n</bookings>\n"),
        SAMPLE_BOOKINGS[0][:-30],
    ),
    "cut_before_end_tag": (
        COMPLETE_XML.removesuffix("\n</bookings>\n"),
        SAMPLE_BOOKINGS[0].removesuffix("</booking>"),
    ),
    "cut_in_end_tag": (
        COMPLETE_XML.removesuffix("\n</bookings>\n"),
        SAMPLE_BOOKINGS[0][:-1],
    ),
    "cut_after_booking": (COMPLETE_XML.removesuffix("\n</bookings>\n"), ""),
    "ampersand": (
        f"<bookings>{''.join(SAMPLE_BOOKINGS)}",
        f"{make_booking_xml('A & B')}{''.join(SAMPLE_BOOKINGS)}{make_booking_xml('&')}</bookings>",
    ),
    "open_comment": (
        f"<bookings>{''.join(SAMPLE_BOOKINGS)}",
        f"<!-- {''.join(SAMPLE_BOOKINGS)}</bookings>",
    ),
    "two_roots": (
        f"<bookings>{''.join(SAMPLE_BOOKINGS)}",
        f"</bookings><bookings>{''.join(SAMPLE_BOOKINGS)}</bookings>",
    ),
    "other_root": ("", COMPLETE_XML.replace("bookings", "parcels")),
}


def decode_files(spark, directory, files, source):
    """Decode ``files``, a ``{name: content}`` mapping, through the folder or table source."""
    if source == "folder":
        for name, content in files.items():
            (directory / name).write_bytes(content.encode())
        decoded_df = exports.read_booking_exports(spark, str(directory))
    else:
        arrow_table = payloads.to_arrow_table(
            [(name, START_TIME, text) for name, text in files.items()],
            SCHEMAS["tracking_files"],
        )
        decoded_df = exports.decode_stored_exports(spark.createDataFrame(arrow_table))
    return decoded_df.selectExpr(
        "substring_index(file_name, '/', -1) AS name",
        "value",
        "bookings",
        "reject_reason",
    )


def assert_same_bookings(decoded_df, files):
    expected = [
        (name, booking[1])
        for name, text in files.items()
        for booking in decoding.tracking_file(text)["bookings"]
    ]
    assert_rows_equal(
        tracking.bookings(decoded_df).select("name", "booking.consignmentNumber"),
        expected,
    )


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("source", ["folder", "table"])
def test_file_size_does_not_affect_decoded_or_quarantined_rows(
    spark, small_splits, tmp_path, monkeypatch, source, large
):
    if large:
        monkeypatch.setattr(exports, "SPREAD_FROM_BYTES", 100)
        monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    files = VALID_FILES | {
        name: "".join(parts) for name, parts in MALFORMED_FILES.items()
    }
    decoded_df = decode_files(small_splits if large else spark, tmp_path, files, source)
    assert_same_bookings(decoded_df, files)
    rejected_by_file = {
        name: re.findall("(?s).*?</booking>|.+", remainder)
        for name, (_, remainder) in MALFORMED_FILES.items()
    }
    expected = [
        (name, record)
        for name, records in rejected_by_file.items()
        for record in records or [""]
    ]
    assert_rows_equal(
        quality.filter_rejected(decoded_df).select("name", "value"), expected
    )


def test_corrupted_files_keep_bookings_before_first_error(spark, tmp_path):
    minimal_bookings = [make_booking_xml(name, None, None) for name in "ABCDEF"]
    xml = make_booking_list_xml(
        *minimal_bookings[:3],
        f"<!--{minimal_bookings[3] * 2}-->",
        "<booking/>",
        *minimal_bookings[4:],
    )
    files = {
        str(i): text
        for i, text in enumerate(
            generate_corrupted_payloads(xml, "&", "<x>", "<![CDATA[", "</booking>")
        )
    }
    assert_same_bookings(decode_files(spark, tmp_path, files, "table"), files)


def test_large_file_is_decoded_in_parallel_despite_attributes_and_parse_error(
    small_splits, tmp_path
):
    xml = make_booking_list_xml(
        *SAMPLE_BOOKINGS,
        "<!-- </booking> -->",
        *SAMPLE_BOOKINGS,
        make_booking_xml("&"),
        *SAMPLE_BOOKINGS,
    ).replace("<booking>", "<booking a=''>")
    decoded_df = decode_files(small_splits, tmp_path, {"export": xml}, "folder")
    partition_sizes = (
        tracking.bookings(decoded_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_sizes)
        == 2 * len(SAMPLE_BOOKINGS)
        > 5 * max(count for _, count in partition_sizes)
    )


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    files = {str(i): make_booking_list_xml(*SAMPLE_BOOKINGS[:3]) for i in range(500)}
    decoded_df = decode_files(spark, tmp_path, files, "folder")
    assert_same_bookings(decoded_df, files)
    num_partitions = (
        tracking.bookings(decoded_df)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
    )
    assert num_partitions <= spark.sparkContext.defaultParallelism + 1


@pytest.mark.parametrize("mounted", [True, False])
def test_restore_writes_one_file_per_archived_export(
    spark, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(Folder, "mounted_path", None)
    contents = [COMPLETE_XML, COMPLETE_XML, "\ufeff<bookings>é\r\n", "", None]
    arrow_table = payloads.to_arrow_table(
        [("../same.xml", START_TIME, text) for text in contents],
        SCHEMAS["tracking_files"],
    )
    for _ in range(2):
        spark.createDataFrame(arrow_table).coalesce(1).write.parquet(
            f"{tmp_path}/tracking_files.parquet", mode="append"
        )
    archive = Archive(spark, str(tmp_path))
    output_dir = tmp_path / "restored exports"
    archive.restore_tracking_files(f"file://{output_dir}")
    with pytest.raises(Exception, match="exists"):
        archive.restore_tracking_files(str(output_dir))
    # Checksum files are not written to a mounted directory, as they would double the number of files to create.
    restored_files = output_dir.iterdir() if mounted else output_dir.glob("part-*")
    assert sorted(map(Path.read_bytes, restored_files)) == sorted(
        f"{text or ''}\n".encode() for text in contents * 2
    )


@pytest.mark.parametrize("kind", [topics.ParquetTopic, topics.TextTopic])
def test_publish_is_atomic_and_idempotent(spark, tmp_path, stop_at, kind):
    topic = kind(str(tmp_path))
    messages_df = create_messages_df(spark, ["a", "é", "a"]).select("value")
    with stop_at("move", "_staging"):
        topic.publish(messages_df, "one")
    assert topic.read(spark).isEmpty()
    topic.publish(messages_df, "one")
    topic.publish(messages_df, "one")
    assert_rows_equal(
        topic.read(spark).dropna(subset=["message_id", "publish_time"]).select("value"),
        zip("aéa"),
    )


def test_text_topic_rejects_line_breaks(spark, tmp_path):
    with pytest.raises(Exception, match="line breaks"):
        topics.TextTopic(str(tmp_path)).publish(
            create_messages_df(spark, ["a\nb"]), "one"
        )


def test_kafka_records_get_distinct_ids(spark):
    rows = [
        (b"k", "é".encode(), partition, offset, START_TIME)
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    kafka_df = payloads.create_df(
        spark,
        rows,
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP",
    )
    messages_df = topics.from_kafka_records(kafka_df).dropDuplicates(["message_id"])
    assert_rows_equal(messages_df.drop("message_id"), [(START_TIME, "é", "k")] * 4)


def test_loads_cover_archive_exactly_once(spark, shop):
    archive = Archive(spark, shop.path)
    cases = [
        ("navigation_feed", archive.loads("navigation_feed", 4)),
        ("navigation_feed", archive.interleaved_loads("navigation_feed", 4)),
        ("category_lines", archive.exports("category_lines")),
    ]
    for table, loads in cases:
        assert len(loads) == 4
        assert Counter(union_by_name(loads.values()).collect()) == Counter(
            archive.scan(table).collect()
        )


def test_each_export_is_a_separate_load_with_a_stable_name(spark, tmp_path):
    lines = [
        (f"export-{day}", START_TIME + timedelta(days=day), 1, "p;c;a;d")
        for day in range(15)
    ]
    later_load_names = list(
        Archive(
            spark, payloads.write_archive(tmp_path, category_lines=lines[5:])
        ).exports("category_lines")
    )
    loads = Archive(
        spark, payloads.write_archive(tmp_path, category_lines=lines)
    ).exports("category_lines")
    assert [collect_rows(load_df) for load_df in loads.values()] == [
        [line] for line in lines
    ]
    assert list(loads)[5:] == later_load_names


def test_scratch_folder_remove_rejects_path_traversal(spark):
    with pytest.raises(ValueError, match="leads out"):
        ScratchFolder(spark, "run").remove("../*")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(session.CHECKPOINT_DIR_CONF_KEY))
    assert Path(session.new_scratch_path(spark, "run")).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialised_df = session.materialise(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialised_df.count() == 3


def test_defaults_do_not_override_explicit_config_or_modify_original_session(spark):
    original_session = spark.newSession()
    open_cost_key = "spark.sql.files.openCostInBytes"
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    original_session.conf.set(max_bytes_key, "5000")
    cloned_session = session.clone_session_with_defaults(
        original_session, {open_cost_key: "1", max_bytes_key: "2"}
    )
    assert (
        cloned_session.conf.get(open_cost_key),
        cloned_session.conf.get(max_bytes_key),
        original_session.conf.get(open_cost_key, None),
    ) == ("1", "5000", None)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR_CONF_KEY):
        session.get_shared_dir(cluster_session)
