"""Predict a session's purchase probability from its first few events."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_or,
    col,
    collect_list,
    count_if,
    exp,
    flatten,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tillstream.curated import sessions
from tillstream.curated.events import EVENT_ORDER, KIND_BY_PAGE_TYPE
from tillstream.functions.times import timestamp_literal
from tillstream.models.features import OneHot
from tillstream.session import materialise

OPENING_EVENTS = 3


def score_sessions(
    events: DataFrame, cutoff: datetime, max_earlier_orders: int = 3
) -> DataFrame:
    """Train a logistic regression on sessions that end before ``cutoff``, and score those that start at or after it.

    Sessions with fewer than ``OPENING_EVENTS`` events, or with a checkout among those first events, are excluded.
    The prior order count is capped at ``max_earlier_orders`` to keep the features categorical and low-cardinality.
    """
    examples = materialise(_build_session_examples(events, max_earlier_orders))
    # The features are low-cardinality, so train on weighted counts instead of individual sessions.
    training_examples = examples.where(col("session_end") < timestamp_literal(cutoff))
    training_counts = materialise(
        training_examples.groupBy("opening", "earlier_orders", "converted").count()
    )
    label_counts = dict(training_counts.groupBy("converted").sum("count").collect())
    total = sum(label_counts.values())
    if len(label_counts) < 2:
        score = lit((label_counts.get(True, 0) + 1) / (total + 2))
    else:
        encoder = _build_feature_encoder(max_earlier_orders)
        estimator = LogisticRegression(
            weightCol="count", regParam=1 / total, maxIter=25, tol=1e-4
        )
        labelled = training_counts.select(
            "count", col("converted").cast("double").alias("label"), encoder.vector()
        )
        score = 1 / (1 + exp(-encoder.linear_score(estimator.fit(labelled))))
    scoring_examples = examples.where(col("session_start") >= timestamp_literal(cutoff))
    return scoring_examples.select(
        *sessions.SESSION_KEY, "converted", score.alias("score")
    )


def _build_feature_encoder(max_earlier_orders: int) -> OneHot:
    event_categories = {
        f"opening[{position}]": list(KIND_BY_PAGE_TYPE.values())
        for position in range(OPENING_EVENTS)
    }
    return OneHot(
        event_categories | {"earlier_orders": list(range(max_earlier_orders + 1))}
    )


def _build_session_examples(events: DataFrame, max_earlier_orders: int) -> DataFrame:
    """Build one row per session, with features from only its opening events and the user's earlier sessions.

    Each time bucket contributes only its first events, so the collected list is bounded by the session's duration.
    """
    kind, opening = col("kind"), col("opening")
    position = row_number().over(
        Window.partitionBy("user_id", "slice").orderBy(*EVENT_ORDER)
    )
    opening_event = when(
        col("position") <= OPENING_EVENTS, struct("slice", "position", kind)
    )
    session_buckets = sessions.sessionize_buckets(
        sessions.assign_time_buckets(events, kind).withColumn("position", position),
        collect_list(opening_event).alias("opening"),
        bool_or(kind == "checkout").alias("converted"),
    )
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("session_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        session_buckets.groupBy(*sessions.SESSION_KEY)
        .agg(
            F.slice(
                sort_array(flatten(collect_list(opening)))["kind"], 1, OPENING_EVENTS
            ).alias("opening"),
            F.max("span_end").alias("session_end"),
            bool_or("converted").alias("converted"),
        )
        .withColumn(
            "earlier_orders",
            least(count_if("converted").over(history_window), lit(max_earlier_orders)),
        )
        .where(
            (array_size(opening) == OPENING_EVENTS)
            & ~array_contains(opening, "checkout")
        )
    )
