"""Reports on site search."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lead,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tillstream.curated import sessions
from tillstream.curated.events import EVENT_ORDER, filter_by_kind
from tillstream.functions.text import normalise_search_phrase
from tillstream.functions.times import truncate_to_week, utc_day
from tillstream.operators.ranking import top_n_per_key
from tillstream.operators.similarity import explode_edit_keys
from tillstream.session import materialise


def _get_search_events(events: DataFrame) -> DataFrame:
    return (
        filter_by_kind(events, "search")
        .withColumn("phrase", normalise_search_phrase(col("keywords")))
        .where(isnotnull("phrase"))
    )


def rank_top_phrases(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most searched phrases per site and week."""
    counts_df = (
        _get_search_events(events)
        .groupBy(
            "site", truncate_to_week(utc_day(col("event_time"))).alias("week"), "phrase"
        )
        .agg(count("*").alias("searches"), count_distinct("user_id").alias("searchers"))
    )
    ranked_df = top_n_per_key(
        counts_df, ["site", "week"], [desc("searches"), "phrase"], top_n
    )
    return ranked_df.select("site", "week", "rank", "phrase", "searches", "searchers")


def summarise_outcomes(events: DataFrame) -> DataFrame:
    """Count, per phrase, the searches that led to a product view, another search, a session exit or an order."""
    kind = col("kind")
    sort_key = struct(*EVENT_ORDER)
    bucketed_df = materialise(
        sessions.assign_time_buckets(
            events, kind, normalise_search_phrase(col("keywords")).alias("phrase")
        )
    )
    session_window = Window.partitionBy(*sessions.SESSION_KEY)
    bucket_summary_df = sessions.sessionize_buckets(
        bucketed_df,
        min_by(kind, sort_key).alias("first_kind"),
        F.max(when(kind == "checkout", sort_key)).alias("checkout"),
    ).select(
        "user_id",
        "slice",
        lead("first_kind").over(session_window.orderBy("slice")).alias("after_slice"),
        F.max("checkout").over(session_window).alias("last_checkout"),
    )
    next_kind = coalesce("next_in_slice", "after_slice")
    return (
        bucketed_df.withColumn(
            "next_in_slice",
            lead(kind).over(
                Window.partitionBy("user_id", "slice").orderBy(*EVENT_ORDER)
            ),
        )
        .where(isnotnull("phrase"))
        .join(bucket_summary_df, ["user_id", "slice"])
        .groupBy("phrase")
        .agg(
            count("*").alias("searches"),
            count_if(next_kind == "view").alias("opened"),
            count_if(next_kind == "search").alias("searched_again"),
            count_if(next_kind.isNull()).alias("exited"),
            count_if(col("last_checkout") > sort_key).alias("converted"),
        )
    )


def suggest_corrections(events: DataFrame, min_ratio: float = 5) -> DataFrame:
    """For each phrase, suggest the most searched phrase that is one edit away and at least ``min_ratio`` times as frequent.

    Phrases are partitioned by edit key and only the top phrase per key is a candidate, which avoids a pairwise
    self-join. Each key is shared by at most one phrase per character of the alphabet.
    """
    if min_ratio <= 1:
        raise ValueError("a suggestion must be more common than the phrase")
    counts_df = (
        _get_search_events(events).groupBy("phrase").agg(count("*").alias("searches"))
    )
    phrases_df = materialise(
        counts_df.orderBy(desc("searches"), "phrase").withColumn(
            "place", monotonically_increasing_id()
        )
    )
    best_candidate = F.min(struct("place", "searches")).over(
        Window.partitionBy("edit_key")
    )
    best_matches_df = (
        explode_edit_keys(phrases_df, "place", "phrase")
        .withColumn("best", best_candidate)
        .where(col("best.searches") >= min_ratio * col("searches"))
        .groupBy("place")
        .agg(F.min("best.place").alias("suggested"))
    )
    suggestions_df = phrases_df.selectExpr(
        "place AS suggested", "phrase AS suggestion", "searches AS suggestion_searches"
    )
    return (
        phrases_df.join(best_matches_df, "place")
        .join(suggestions_df, "suggested")
        .drop("place", "suggested")
    )
