"""Visitor reports: checkout funnel, bots, cohort retention, attribution, identity resolution and unique counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillstream.curated import sessions
from tillstream.curated.events import EVENT_ORDER, filter_identified
from tillstream.functions.text import lookup_value
from tillstream.functions.times import SECOND, truncate_to_week, utc_day
from tillstream.functions.urls import extract_host
from tillstream.operators.frames import union_by_name
from tillstream.operators.graph import connected_components
from tillstream.operators.sequences import find_peak_window
from tillstream.operators.skew import salted_join
from tillstream.session import materialise, materialise_with_count

FUNNEL_STAGES = ("view", "cart", "basket", "delivery", "payment", "checkout")

SKETCH_SCHEMA = "site STRING, day DATE, events BIGINT, visitors BINARY"

# 2^14 registers: about 8 KB per sketch, and a standard error of 0.8%.
_SKETCH_PRECISION = 14


def compute_checkout_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel stage in order, per day and site.

    A session can be too large for one task, so each time bucket is pre-aggregated separately. For every
    stage, ``needs`` holds the minimum progress a session must have on entering the bucket to reach that
    stage within it. The session's final progress is then a fold over its buckets.
    """
    stage_numbers = range(1, len(FUNNEL_STAGES) + 1)
    stage = col("stage")
    required_progress = col("needs")
    event_stage = lookup_value(col("kind"), dict(zip(FUNNEL_STAGES, stage_numbers)))
    bucketed_df = sessions.assign_time_buckets(
        events, "site", event_stage.alias("stage")
    ).withColumn("needs", stage - 1)
    preceding_window = (
        Window.partitionBy("user_id", "slice")
        .orderBy(*EVENT_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for number in stage_numbers[1:]:
        prev_stage_required = F.min(when(stage == number - 1, required_progress)).over(
            preceding_window
        )
        bucketed_df = bucketed_df.withColumn(
            "needs",
            least(required_progress, when(stage == number, prev_stage_required)),
        )
    bucket_summary_df = sessions.sessionize_buckets(
        bucketed_df,
        min_by("site", struct(*EVENT_ORDER)).alias("site"),
        array(
            *(
                F.min(when(stage == number, required_progress))
                for number in stage_numbers
            )
        ).alias("needs"),
    )

    def update_progress(progress: Column, bucket: Column) -> Column:
        reachable_stages = transform(
            bucket["needs"],
            lambda required, index: when(required <= progress, index + 1),
        )
        return greatest(progress, array_max(reachable_stages))

    # The collected list stays small: one entry per bucket, or 144 for a full day, regardless of event volume.
    sorted_buckets = sort_array(collect_list(struct("slice", "needs")))
    return (
        bucket_summary_df.groupBy(*sessions.SESSION_KEY)
        .agg(
            min_by("site", "slice").alias("site"),
            aggregate(sorted_buckets, lit(0), update_progress).alias("progress"),
        )
        .groupBy(utc_day(col("session_start")).alias("day"), "site")
        .agg(
            count("*").alias("sessions"),
            *(
                count_if(col("progress") >= number).alias(f"reached_{kind}")
                for kind, number in zip(FUNNEL_STAGES, stage_numbers)
            ),
        )
    )


def detect_bots(events: DataFrame, min_burst: int = 30) -> DataFrame:
    """Return the (user, user agent) pairs with at least ``min_burst`` events in any one-minute window."""
    peaks_df = find_peak_window(
        filter_identified(events), ["user_id", "user_agent"], "event_time", 60 * SECOND
    )
    return peaks_df.where(col("peak") >= min_burst).withColumnRenamed("rows", "events")


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active visitors, buyers and retention rate for each first-seen-week cohort."""
    user_weeks_df = (
        filter_identified(events)
        .groupBy("user_id", truncate_to_week(utc_day(col("event_time"))).alias("week"))
        .agg(bool_or(col("kind") == "checkout").alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks_df.groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(count("*").alias("visitors"), count_if("bought").alias("buyers"))
        .withColumn(
            "retention",
            col("visitors") / F.max("visitors").over(Window.partitionBy("cohort_week")),
        )
    )


def compute_referrer_attribution(navigation: DataFrame) -> DataFrame:
    """Attribute sessions, transactions and revenue to the first-touch referrer host; duplicates have no effect."""
    source = coalesce(extract_host(col("referer")), lit("(direct)")).alias("source")
    return (
        navigation.groupBy("session_id", "transaction_id")
        .agg(
            F.min(struct("event_time", source)).alias("entry"),
            F.max("amount").alias("amount"),
        )
        .groupBy("session_id")
        .agg(
            F.min("entry").alias("entry"),
            count("transaction_id").alias("transactions"),
            _sum_revenue().alias("revenue"),
        )
        .groupBy("entry.source")
        .agg(
            count("*").alias("sessions"),
            count_if(col("transactions") > 0).alias("buying_sessions"),
            F.sum("transactions").alias("transactions"),
            zeroifnull(F.sum("revenue")).alias("revenue"),
        )
    )


def _sum_revenue() -> Column:
    return F.sum(when(isnotnull("transaction_id"), col("amount")))


def resolve_identities(navigation: DataFrame) -> DataFrame:
    """Assign one identity to all sessions that are transitively connected by shared browser ids.

    The graph's nodes are browser ids. Edges come only from the few sessions that have more than one id.
    """
    session_browsers_df, row_count = materialise_with_count(
        navigation.select("session_id", "local_uid").distinct()
    )
    session_nodes_df = session_browsers_df.groupBy("session_id").agg(
        F.min("local_uid").alias("node"), count("local_uid").alias("ids")
    )
    edges_df = salted_join(
        session_browsers_df,
        session_nodes_df.where("ids > 1"),
        "session_id",
        "inner",
        row_count,
    )
    components_df = connected_components(
        edges_df.selectExpr("local_uid AS source", "node AS target")
    )
    session_components_df = salted_join(
        session_nodes_df.where("ids > 0"), components_df, "node", "left", row_count
    )
    session_components_df = materialise(
        session_components_df.select(
            "session_id", coalesce("component", "node").alias("component")
        )
    )
    identities_df = (
        union_by_name([session_components_df, components_df])
        .groupBy("component")
        .agg(
            F.min("session_id").alias("identity"),
            count("session_id").alias("sessions"),
            (count("node") + 1).alias("browser_ids"),
        )
    )
    no_browser_id_df = session_nodes_df.where("ids = 0").selectExpr(
        "session_id", "session_id AS identity", "1L AS sessions", "0L AS browser_ids"
    )
    return (
        salted_join(
            session_components_df, identities_df, "component", "inner", row_count
        )
        .drop("component")
        .unionByName(no_browser_id_df)
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of user ids per site and day."""
    return (
        filter_identified(events)
        .groupBy("site", utc_day(col("event_time")).alias("day"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("visitors"),
        )
    )


def estimate_unique_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time distinct visitors per site from :func:`build_daily_sketches` output."""
    day = col("day")
    period_by_grain = create_map(
        lit("day"), day, lit("week"), truncate_to_week(day), lit("all"), lit(None)
    )
    visitor_estimate = hll_sketch_estimate(hll_union_agg("visitors"))
    return (
        sketches.select("*", explode(period_by_grain).alias("grain", "period"))
        .groupBy("site", "grain", "period")
        .agg(
            coalesce("period", F.min(day)).alias("period_start"),
            F.sum("events").alias("events"),
            visitor_estimate.alias("visitors"),
        )
        .drop("period")
    )
