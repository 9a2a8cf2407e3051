"""Tests for table appends, merges and rewrites, including retries and recovery from injected failures."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tests.compare import assert_rows_equal
from tests.payloads import create_df
from tillstream.tables.append import AppendTable
from tillstream.tables.distinct import DeduplicatedTable
from tillstream.tables.folders import Folder
from tillstream.tables.merge import MergeTable, UpsertTable, list_superseded_parts

SCHEMA = "key STRING, amount BIGINT"
MONDAY = date(2024, 3, 11)
TUESDAY = date(2024, 3, 12)


def create_daily_df(spark, *rows):
    return create_df(spark, rows, f"day DATE, {SCHEMA}")


def test_append_is_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/new", SCHEMA)
    assert table.read().isEmpty()
    for load_name in ("first", "second", "first"):
        table.append(create_df(spark, [("a", 1)], SCHEMA), load_name)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/new"), [("a", 1, "first"), ("a", 1, "second")]
    )
    with pytest.raises(ValueError, match="not divided by day"):
        AppendTable(spark, f"{tmp_path}/new", SCHEMA, by_day=True)


@pytest.mark.parametrize(
    ("operation", "text"),
    [("make", "ready"), ("move", f"day={TUESDAY}"), ("make", "_loads")],
)
def test_interrupted_append_completes_on_retry(
    spark, tmp_path, stop_at, operation, text
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, by_day=True)
    rows = [(MONDAY, "a", 1), (TUESDAY, "b", 2)]
    with stop_at(operation, text):
        table.append(create_daily_df(spark, *rows), "one")
    table.append(create_daily_df(spark, *rows), "one")
    assert_rows_equal(table.read(), rows)


def test_append_rejects_schema_violations_and_invalid_load_names(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "key STRING NOT NULL, amount BIGINT")
    with pytest.raises(TypeError, match="amount"):
        table.append(
            create_df(spark, [("a", "1")], "key STRING, amount STRING"), "mistyped"
        )
    with pytest.raises(Exception, match="required column key"):
        table.append(create_df(spark, [("a", 1), (None, 1)], SCHEMA), "incomplete")
    with pytest.raises(ValueError, match="name"):
        table.append(create_df(spark, [("a", 1)], SCHEMA), "../elsewhere")
    assert table.read().isEmpty()


@pytest.mark.parametrize(
    ("operation", "text"),
    [
        ("make", "ready"),
        ("move", "load=two"),
        ("move", "/attempt-"),
        ("make", "_loads"),
    ],
)
def test_interrupted_rewrite_completes_on_retry_and_skips_new_loads(
    spark, tmp_path, stop_at, operation, text
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, by_day=True)
    table.append(create_daily_df(spark, (MONDAY, "a", 1), (TUESDAY, "b", 2)), "one")
    table.append(create_daily_df(spark, (MONDAY, "c", 3)), "two")

    def negate_amounts():
        table.rewrite(
            "negate", lambda df, load: df.withColumn("amount", -col("amount")), [MONDAY]
        )

    with stop_at(operation, text):
        negate_amounts()
    assert_rows_equal(
        table.read(), [(MONDAY, "a", 1), (TUESDAY, "b", 2), (MONDAY, "c", 3)]
    )
    table.append(create_daily_df(spark, (MONDAY, "d", 4)), "three")
    with pytest.raises(RuntimeError, match="must finish"):
        table.rewrite("other", lambda df, load: df)
    negate_amounts()
    table.append(create_daily_df(spark, (MONDAY, "c", 3)), "two")
    assert_rows_equal(
        table.read(),
        [(MONDAY, "a", -1), (TUESDAY, "b", 2), (MONDAY, "c", -3), (MONDAY, "d", 4)],
    )


def test_merge_is_idempotent_and_compacts_parts(spark, tmp_path, stop_at):
    table = MergeTable(
        spark,
        str(tmp_path),
        SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("amount").alias("amount")),
    )
    load_df = create_df(spark, [("a", 1), ("a", 1), (None, 5)], SCHEMA)
    with stop_at("move", "_versions"):
        table.merge(load_df, "load-0")
    assert table.read().isEmpty()
    for i in (0, 1, 2, 1, 3, 4, 5, 0):
        table.merge(load_df, f"load-{i}")
    assert_rows_equal(table.read(), [("a", 12), (None, 30)])
    active_parts = {
        str(Path(file.removeprefix("file://")).parent)
        for file in table.read().inputFiles()
    }
    assert len(active_parts) <= 2
    # Six committed loads plus the interrupted attempt.
    assert len(list_superseded_parts(spark, str(tmp_path))) + len(active_parts) == 7
    assert active_parts.isdisjoint(list_superseded_parts(spark, str(tmp_path)))


def test_small_loads_do_not_rewrite_large_base(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, lambda df: df.distinct())
    table.merge(
        spark.range(5000).selectExpr("sha1(string(id)) AS key", "id AS amount"), "base"
    )
    for i in range(4):
        table.merge(create_df(spark, [("new", i)], SCHEMA), f"small-{i}")
    assert not any(
        path.endswith("base") for path in list_superseded_parts(spark, str(tmp_path))
    )
    table.merge(create_df(spark, [("new", 0)], SCHEMA), "last")
    table.compact()
    assert table.read_unmerged().count() == 5004


def test_upsert_updates_deletes_and_reinserts_keys(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    initial_df = create_df(spark, [("a", 1), ("b", 1), ("c", 1), (None, 1)], SCHEMA)
    table.upsert(initial_df, "one")
    table.upsert(
        create_df(spark, [("a", None), ("d", 2)], SCHEMA), "two", removed=initial_df
    )
    table.upsert(create_df(spark, [("b", 3)], SCHEMA), "three")
    table.upsert(initial_df, "one")
    for _ in ("as merged", "compacted"):
        assert_rows_equal(table.read(), [("a", None), ("b", 3), ("d", 2)])
        table.compact()
    assert spark.read.parquet(*table.read().inputFiles()).count() == 3


def test_merge_does_not_list_previous_loads(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Folder, "glob")
    table = MergeTable(spark, str(tmp_path), SCHEMA, lambda df: df)
    for i in range(9):
        assert table.version() == i
        table.merge(create_df(spark, [("a", i)], SCHEMA), f"load-{i}")
    assert [table.has_load(f"load-{i}") for i in (0, 8, 9)] == [True, True, False]
    assert_rows_equal(table.read().select("amount"), zip(range(9)))


def test_deduplicated_table_returns_only_new_rows_even_on_retry(spark, tmp_path):
    table = DeduplicatedTable(spark, str(tmp_path), SCHEMA, xxhash64("key"))
    initial_rows = [("a", 1), ("a", None), (None, 2)]
    new_rows = [("a", 2), (None, None)]
    assert_rows_equal(
        table.add(create_df(spark, initial_rows * 2, SCHEMA), "one"), initial_rows
    )
    for _ in range(2):
        assert_rows_equal(
            table.add(create_df(spark, initial_rows + new_rows, SCHEMA), "two"),
            new_rows,
        )
    assert table.add(create_df(spark, [], SCHEMA), "three").isEmpty()
    assert_rows_equal(table.read(), initial_rows + new_rows)
    assert_rows_equal(
        table.read_clusters(create_df(spark, [(None, 0)], SCHEMA)),
        [(None, 2, "one"), (None, None, "two")],
    )


def test_orc_dictionary_encodes_only_low_cardinality_columns(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), "kind STRING, visitor STRING", file_format="orc"
    )
    df = spark.range(1000, numPartitions=1).selectExpr(
        "string(id % 3) AS kind", "string(id % 300) AS visitor"
    )
    table.append(df, "one")
    assert_rows_equal(table.read(), [(str(i % 3), str(i % 300)) for i in range(1000)])
    apache, (orc_file,) = spark._jvm.org.apache, table.read().inputFiles()
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(orc_file), options)
    _, *encodings = (
        reader.rows().readStripeFooter(reader.getStripes()[0]).getColumnsList()
    )
    assert [encoding.getKind().name() for encoding in encodings] == [
        "DICTIONARY_V2",
        "DIRECT_V2",
    ]
