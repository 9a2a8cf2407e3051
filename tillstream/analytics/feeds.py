"""Health reports on the raw feeds: completeness, schema drift, volume and ingestion lag."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from tillstream.functions import json_text
from tillstream.functions.text import empty_to_null, null_to_empty
from tillstream.functions.times import (
    HOUR,
    SECOND,
    time_diff,
    parse_rfc3339,
    time_bucket_start,
    time_bucket,
    utc_day,
)
from tillstream.operators import (
    categories,
    manifests,
    navigation,
    pixel,
    quality,
    shipments,
    tracking,
)
from tillstream.operators.frames import evaluate_once, union_by_name
from tillstream.sources import exports

_DECODERS = {
    "pixel_log": pixel.decode,
    "navigation_feed": navigation.decode,
    "shipment_feed": shipments.decode,
    "tracking_feed": tracking.decode_messages,
    "manifests": manifests.decode,
    "tracking_files": exports.check_stored_exports,
    "category_lines": categories.decode,
}

_BASELINE_DAYS = 7


def reconcile_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile messages received with messages accepted and rows written, per feed and publish day."""
    tracking_entries = flatten(
        array_compact("bookings.trackingHistories.trackingHistory")
    )
    rows_per_message = {
        "pixel_log": lit(1),
        "navigation_feed": lit(1),
        "shipment_feed": shipments.output_row_count(),
        "tracking_feed": zeroifnull(array_size(tracking_entries)),
    }

    def get_output_counts(feed: str) -> DataFrame:
        rows_written = when(isnull(quality.REASON), rows_per_message[feed])
        return _DECODERS[feed](feeds[feed]).select(
            *_source_columns(feed), rows_written.alias("written")
        )

    received = count("*")
    accepted = count("written")
    return (
        union_by_name(map(get_output_counts, feeds))
        .groupBy("feed", _publish_day())
        .agg(
            received.alias("received"),
            (received - count_distinct("message_id")).alias("redelivered"),
            accepted.alias("accepted"),
            (received - accepted).alias("rejected"),
            zeroifnull(F.sum("written")).alias("rows_written"),
        )
    )


def summarise_rejects(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Count fully rejected messages, files or lines per input and reason, with their share of the input."""
    reasons_df = union_by_name(
        _DECODERS[name](df).select(
            lit(name).alias("input"), col(quality.REASON).alias("reason")
        )
        for name, df in inputs.items()
    )
    counts_df = reasons_df.groupBy("input", "reason").agg(count("*").alias("records"))
    share = col("records") / F.sum("records").over(Window.partitionBy("input"))
    return counts_df.withColumn("share", share).where(isnotnull("reason"))


def _source_columns(feed: str) -> tuple[Column | str, ...]:
    return lit(feed).alias("feed"), "message_id", "publish_time"


def _publish_day() -> Column:
    return utc_day(col("publish_time")).alias("day")


def detect_schema_drift(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return every key path and JSON type per feed, with its message count and first and last seen times.

    Messages are first grouped by JSON structure, so key paths are extracted only from the few distinct structures.
    """
    value = col("value")
    shape = evaluate_once(
        when(json_text.is_object(value), json_text.to_skeleton(value))
    ).alias("shape")
    shapes_df = union_by_name(
        df.select(*_source_columns(feed), shape) for feed, df in feeds.items()
    )
    return (
        shapes_df.where(isnotnull("shape"))
        .distinct()
        .groupBy("feed", "shape")
        .agg(
            count("*").alias("messages"),
            F.min("publish_time").alias("first"),
            F.max("publish_time").alias("last"),
        )
        .select("*", inline(json_text.extract_key_paths(col("shape"))))
        .groupBy("feed", "path", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def detect_volume_anomalies(
    feeds: Mapping[str, DataFrame], factor: int = 3, margin: int = 10
) -> DataFrame:
    """Compare each feed's hourly message count with the median for the same hour over the previous seven days."""
    hourly_counts_df = (
        union_by_name(df.select(*_source_columns(feed)) for feed, df in feeds.items())
        .groupBy("feed", time_bucket(col("publish_time"), HOUR).alias("busy_hour"))
        .agg(count_distinct("message_id").alias("messages"))
    )
    active_hour = col("busy_hour")
    message_count = col("messages")
    baseline = col("baseline")
    gap_end = coalesce(
        lead(active_hour).over(Window.partitionBy("feed").orderBy(active_hour)) - 1,
        active_hour,
    )
    baseline_window = (
        Window.partitionBy("feed", pmod("hour", lit(24)))
        .orderBy("hour")
        .rowsBetween(-_BASELINE_DAYS, -1)
    )
    alert = when(message_count > factor * baseline + margin, "surge").when(
        baseline > factor * message_count + margin, "stall"
    )
    return (
        hourly_counts_df.withColumn("silent_until", gap_end)
        .withColumn("hour", explode(sequence(active_hour, "silent_until")))
        .withColumn(
            "messages", when(col("hour") == active_hour, message_count).otherwise(0)
        )
        .withColumn(
            "earlier", sort_array(collect_list(message_count).over(baseline_window))
        )
        .where(array_size("earlier") == _BASELINE_DAYS)
        .withColumn("baseline", get("earlier", _BASELINE_DAYS // 2))
        .select(
            "feed",
            time_bucket_start(col("hour"), HOUR).alias("hour_start"),
            message_count,
            baseline,
            alert.otherwise("none").alias("alert"),
        )
    )


def compute_ingest_lag(
    pixel_log: DataFrame, navigation_feed: DataFrame, shipment_feed: DataFrame
) -> DataFrame:
    """Return daily percentiles of the lag from event time to publish time in seconds, with at most 0.01% rank error."""
    sources = {
        "pixel_log": (pixel.parse_requests(pixel_log), parse_rfc3339(col("DATE"))),
        "navigation_feed": (
            quality.accepted(navigation.decode(navigation_feed)),
            parse_rfc3339(col("date")),
        ),
        "shipment_feed": (
            quality.accepted(shipments.decode(shipment_feed)),
            col("booked_at"),
        ),
    }
    lags_df = union_by_name(
        df.select(
            *_source_columns(feed),
            evaluate_once(time_diff(event_time, col("publish_time"), SECOND)).alias(
                "lag"
            ),
        )
        for feed, (df, event_time) in sources.items()
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("lag", list(quantiles.values()), 10_000)
    return (
        lags_df.where(isnotnull("lag"))
        .distinct()
        .groupBy("feed", _publish_day())
        .agg(
            count("*").alias("messages"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("lag").alias("max_lag"),
        )
    )


def compute_platform_traffic(pixel_log: DataFrame) -> DataFrame:
    """Count daily hits and visitors on all hosts, including traffic that the default host filter excludes."""
    return (
        pixel.extract_hits(pixel_log, pixel.PixelRules(host_labels=None))
        .groupBy(_publish_day(), "PLATFORM", "HOST_EXTENSION", "page_type")
        .agg(
            count("*").alias("hits"),
            count_distinct(empty_to_null(col("USER_ID"))).alias("visitors"),
        )
    )


def profile_parameters(pixel_log: DataFrame) -> DataFrame:
    """Return request, null and distinct counts and maximum value length per raw template and query parameter."""
    queries_df = (
        pixel.filter_valid_queries(pixel_log).select("message_id", "pairs").distinct()
    )
    return (
        pixel.parameters(
            queries_df.withColumn(
                "template", null_to_empty(pixel.query_param("env_template"))
            ),
            "template",
        )
        .groupBy("template", "name")
        .agg(
            count("*").alias("requests"),
            count_if(isnull("value")).alias("null_values"),
            count_distinct("value").alias("distinct_values"),
            F.max(length("value")).cast("bigint").alias("max_length"),
        )
    )


def find_heavy_hitters(
    pixel_log: DataFrame,
    param_names: tuple[str, ...] = ("user_id", "product_id", "search_keywords"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a parameter's occurrences.

    Uses one frequent-items sketch per parameter, sized to keep the error below ``0.1 * min_share``.
    Values with an estimated share of at least ``0.9 * min_share`` are reported, so there are no false
    negatives at or above ``min_share`` and no false positives below ``0.8 * min_share``.
    """
    param_map = create_map(
        *(item for name in param_names for item in (lit(name), pixel.query_param(name)))
    )
    values_df = (
        pixel.filter_valid_queries(pixel_log)
        .select(explode(param_map).alias("name", "value"))
        .where(col("value") != "")
    )
    sketch = call_function(
        "approx_top_k",
        col("value"),
        lit(round(2 / min_share)),
        lit(round(50 / min_share)),
    )
    return (
        values_df.groupBy("name")
        .agg(sketch.alias("top"), count("*").alias("total"))
        .select("name", inline("top").alias("value", "estimate"), "total")
        .where(col("estimate") >= 0.9 * min_share * col("total"))
    )
