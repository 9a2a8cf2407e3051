"""Test that sketch estimates stay within their error bounds when cardinality exceeds sketch capacity."""

import pytest
from pyspark.sql.functions import expr, lit, replace

from tests import payloads
from tillstream.analytics import feeds, visitors
from tillstream.functions.times import timestamp_literal


def test_heavy_hitters_are_detected_in_long_tailed_data(spark):
    user_id = expr(
        "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 400 = 1 THEN 'light' ELSE string(id) END"
    )
    payload = replace(lit(payloads.make_hit("HP", user="USER")), lit("USER"), user_id)
    (heavy_hitter,) = feeds.find_heavy_hitters(
        spark.range(80_000).select(payload.alias("value"))
    ).collect()
    assert tuple(heavy_hitter) == (
        "user_id",
        "heavy",
        pytest.approx(400, abs=40),
        80_000,
    )


def test_unique_visitors_are_deduplicated_across_days(spark):
    events_df = spark.range(300_000).select(
        lit("Xa").alias("site"),
        (
            timestamp_literal(payloads.START_TIME)
            + expr("make_dt_interval(int(id / 100000))")
        ).alias("event_time"),
        expr("string(id % 150000)").alias("user_id"),
    )
    estimates = visitors.estimate_unique_visitors(
        visitors.build_daily_sketches(events_df)
    ).collect()
    assert sorted(row.grain for row in estimates) == [
        "all",
        "day",
        "day",
        "day",
        "week",
    ]
    for row in estimates:
        assert row.visitors == pytest.approx(
            100_000 if row.grain == "day" else 150_000, rel=0.03
        )
