"""Test model accuracy on the held-out last week of the sample archive, and behaviour on edge-case or empty input."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_set

from tests.brute_force.reports import count_events_of_kind
from tests.brute_force.shop import distinct, group_by
from tests.compare import assert_rows_equal, collect_rows
from tests.payloads import START_TIME
from tillstream.functions.times import timestamp_literal
from tillstream.models import forecast, propensity, recommendations, segments
from tillstream.plans.entities import EntityArchive
from tillstream.plans.workspace import TRAINING_CUTOFF as CUTOFF
from tillstream.session import materialise

HOUR = timedelta(hours=1)
EARLY_CUTOFF = START_TIME - 24 * HOUR


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return EntityArchive(spark, str(data_dir / "sf0.1"))


@pytest.fixture(scope="module")
def events(sample):
    return materialise(sample.events())


@pytest.fixture(scope="module")
def odd_events(spark, shop):
    return materialise(EntityArchive(spark, shop.path).events())


def test_propensity_ranks_buyers_above_non_buyers(events):
    scores_pdf = (
        propensity.score_sessions(events, CUTOFF)
        .select("converted", "score")
        .toPandas()
    )
    positives = scores_pdf.converted.sum()
    negatives = (~scores_pdf.converted).sum()
    roc_auc = (
        scores_pdf.score.rank()[scores_pdf.converted].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert min(positives, negatives) >= 100
    assert roc_auc > 0.68
    assert scores_pdf.score.mean() == pytest.approx(
        scores_pdf.converted.mean(), abs=0.03
    )


def test_propensity_score_has_no_leakage_from_later_session_events(shop, odd_events):
    holdout_sessions = [
        events for events in shop.sessions if events[0].event_time >= CUTOFF
    ]
    session = next(
        s
        for s in holdout_sessions
        if count_events_of_kind(s, "checkout")
        and not count_events_of_kind(s[:3], "checkout")
    )
    excluded_ids = [
        event.message_id
        for events in holdout_sessions
        if events[0].user_id != session[0].user_id
        for event in events
    ]
    excluded_ids += [event.message_id for event in session[3:]]

    def score_session(events_df):
        scores = {
            row[:2]: row[3]
            for row in collect_rows(propensity.score_sessions(events_df, CUTOFF))
        }
        return scores[session[0].pick("user_id event_time")]

    assert score_session(odd_events) == pytest.approx(
        score_session(odd_events.where(~col("message_id").isin(excluded_ids))), abs=1e-6
    )


def test_recommendations_beat_popularity_baseline(events):
    interactions_df = events.where("kind IN ('view', 'cart')").dropna(
        subset=["user_id", "product_id"]
    )
    train_items, holdout_items = (
        dict(
            interactions_df.where(period_filter)
            .groupBy("user_id")
            .agg(collect_set("product_id"))
            .collect()
        )
        for period_filter in (
            col("event_time") < timestamp_literal(CUTOFF),
            col("event_time") >= timestamp_literal(CUTOFF),
        )
    )
    popularity = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(popularity, key=lambda item: (-popularity[item], item))
    baseline = {
        user: list(islice((item for item in popular_items if item not in seen), 10))
        for user, seen in train_items.items()
    }
    recommended = dict(
        recommendations.recommend(events, CUTOFF)
        .groupBy("user_id")
        .agg(collect_set("product_id"))
        .collect()
    )
    assert {user: len(items) for user, items in recommended.items()} == dict.fromkeys(
        train_items, 10
    )

    def count_hits(items_by_user):
        return sum(
            not set(items).isdisjoint(holdout_items.get(user, ()))
            for user, items in items_by_user.items()
        )

    assert count_hits(recommended) > 1.3 * count_hits(baseline)


def test_recommendations_match_brute_force_top_k(spark, shop):
    train_events = [
        e
        for e in shop.events_of("view", "cart")
        if e.user_id and e.product_id and e.event_time < CUTOFF
    ]
    histories = group_by(
        sorted(train_events, key=lambda event: (event.event_time, event.message_id)),
        "user_id",
    )
    seen_items = {
        user: distinct(history, "product_id") for user, history in histories.items()
    }
    popularity = Counter(item for items in seen_items.values() for item in items)
    transitions = defaultdict(Counter)
    for source, target in (
        pair
        for history in histories.values()
        for pair in pairwise(e.product_id for e in history)
    ):
        transitions[source][target] += source != target
        transitions[target][source] += source != target

    def score(user, item):
        return popularity[item] / popularity.total() + max(
            transitions[s][item] / (transitions[s].total() + 5)
            for s in seen_items[user]
        )

    top_items = {
        user: sorted(
            popularity.keys() - seen_items[user],
            key=lambda item: (-score(user, item), item),
        )[:2]
        for user in seen_items
    }
    expected = [
        (user, rank, item, score(user, item))
        for user in seen_items
        for rank, item in enumerate(top_items[user], 1)
    ]
    assert_rows_equal(
        recommendations.recommend(
            EntityArchive(spark, shop.path).events(), CUTOFF, count=2
        ),
        expected,
    )


def test_segments_explain_over_half_of_the_variance(events):
    users_pdf = segments.segment_visitors(events).toPandas()
    features = np.log1p(users_pdf.drop(columns=["user_id", "segment"]))
    within_cluster_sse = (
        ((features - features.groupby(users_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(users_pdf.segment) == set(range(5))
    assert (
        within_cluster_sse < 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_forecast_beats_site_mean_baseline(events):
    train_df = events.where(
        (col("event_time") >= timestamp_literal(CUTOFF - 504 * HOUR))
        & (col("event_time") < timestamp_literal(CUTOFF))
    )
    site_totals = dict(train_df.groupBy("site").count().collect())
    hourly_pdf = forecast.forecast_week(events, CUTOFF).drop("hour_start").toPandas()
    assert math.dist(hourly_pdf.actual, hourly_pdf.forecast) < 0.78 * math.dist(
        hourly_pdf.actual, hourly_pdf.site.map(site_totals) / 504
    )


def test_models_handle_empty_or_insufficient_training_data(odd_events):
    assert_rows_equal(
        propensity.score_sessions(odd_events, EARLY_CUTOFF).select("score").distinct(),
        [(0.5,)],
    )
    assert recommendations.recommend(odd_events, EARLY_CUTOFF).isEmpty()
    assert forecast.forecast_week(odd_events, EARLY_CUTOFF).isEmpty()
    assert segments.segment_visitors(odd_events.limit(0)).isEmpty()
    two_users_df = odd_events.where("user_id IN ('shared', 'crawler')")
    assert (
        segments.segment_visitors(two_users_df).select("segment").distinct().count()
        == 2
    )
