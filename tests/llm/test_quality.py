"""Tests for the quality classifier on held-out texts. Low-quality samples are deliberately corrupted synthetic prose."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_prose
from tests.payloads import create_df
from tillstream.llm import quality
from tillstream.llm.quality import FourierFeatures, QualityClassifier
from tillstream.llm.text_statistics import STATISTIC_NAMES, compute_statistics
from tillstream.operators import lookups

LABEL_SCHEMA = "doc_id BIGINT, quality INT"
WORD_CORRUPTIONS = [
    str.upper,
    lambda word: f"{word} |",
    lambda word: f"{word}### ",
    lambda word: " ".join([word] * 4),
]


def sample(doc_id):
    """Return a (text, label) pair. Every third document is corrupted and labeled 0."""
    text = generate_prose(doc_id, 20 + doc_id * 37 % 400)
    return (
        (" ".join(map(WORD_CORRUPTIONS[doc_id % 4], text.split())), 0)
        if doc_id % 3 == 0
        else (text, 1)
    )


def fit(spark, flip_every=None):
    doc_ids = range(100, 700)
    labels = [
        (n, sample(n)[1] ^ bool(flip_every and n % flip_every == 0)) for n in doc_ids
    ]
    labels += [(None, 1), (101, None), labels[5], (10**6, 0)]
    return QualityClassifier.fit(
        create_documents_df(spark, [(n, sample(n)[0]) for n in doc_ids]),
        create_df(spark, labels, LABEL_SCHEMA),
    )


def score_held_out_documents(spark, classifier):
    scored_df = classifier.score(
        create_documents_df(spark, [(n, sample(n)[0]) for n in range(1000, 1300)])
    )
    return np.array(
        [(row.score, sample(row.doc_id)[1]) for row in scored_df.collect()]
    ).T


@pytest.fixture(scope="module")
def classifier(spark):
    return fit(spark)


def test_statistics_are_computed_independently_per_text():
    texts = ["go go go Go\n| 12, ÉÉ\ngo go go Go", "", "go go"]
    stats = compute_statistics(pa.array(texts))
    ratios = dict(zip(STATISTIC_NAMES, stats[0] ** 2))
    assert np.expm1(stats[0, :3]) == pytest.approx([11, 2, 11 / 3])
    assert [ratios[name] for name in STATISTIC_NAMES[3:]] == pytest.approx(
        [18 / 22, 4 / 18, 2 / 22, 1 / 22, 1 / 22, 1 / 11, 4 / 11, 6 / 11, 2 / 11, 1 / 3]
    )
    assert np.array_equal(
        stats, np.vstack([compute_statistics(pa.array([text])) for text in texts])
    )
    assert not stats[1].any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(10, 3))
    bandwidths = np.array([1, 2, 0.5])
    features = FourierFeatures.draw(np.array([-9, 9]), bandwidths, 20_000, seed=1)(
        points
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_held_out_texts_are_classified_correctly(spark, classifier):
    scores, labels = score_held_out_documents(spark, classifier)
    assert np.mean((scores >= 0.5) == labels) >= 0.99


def test_scores_are_calibrated_with_20_percent_label_noise(spark):
    scores, labels = score_held_out_documents(spark, fit(spark, flip_every=5))
    assert [scores[labels == 0].mean(), scores[labels == 1].mean()] == pytest.approx(
        [0.2, 0.8], abs=0.08
    )


def test_shuffle_join_and_tree_aggregation_produce_same_model(
    spark, classifier, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(quality, "_ROWS_PER_TASK", 100)
    monkeypatch.setattr(quality, "_SUMS_PER_TASK", 3)
    assert fit(spark).weights == pytest.approx(classifier.weights, abs=1e-6)


def test_fit_collects_weights_but_not_normal_equations(spark, empty, monkeypatch):
    original_collect = type(empty).collect
    collected_sizes = []

    def collect_and_record_size(df):
        rows = original_collect(df)
        collected_sizes.append(len(pickle.dumps(rows)))
        return rows

    monkeypatch.setattr(type(empty), "collect", collect_and_record_size)
    weights = fit(spark).weights
    assert weights.nbytes < sum(collected_sizes) < 20 * weights.nbytes


def test_labels_and_calibration_use_at_most_two_wide_stages(spark, wide_stages):
    fit(spark)
    assert 0 < wide_stages() <= 2


def test_edge_case_scores_depend_only_on_text(classifier, odd):
    rows = classifier.score(odd).select("text", "score").collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and len(set(rows)) == len(
        {text for _, text in EDGE_CASE_DOCUMENTS}
    )
    assert all(0 <= score <= 1 and (score == 0 or text.strip()) for text, score in rows)
    assert dict(rows)[generate_prose(8, 30_000)] >= 0.5


def test_scores_are_constant_with_no_labels_or_single_class(spark, odd, empty):
    for training_df, labels, expected_score in [
        (empty, [], 0.5),
        (odd, [(5, 1), (8, 1), (1, 0)], 1),
    ]:
        model = QualityClassifier.fit(
            training_df, create_df(spark, labels, LABEL_SCHEMA)
        )
        assert {
            row.score for row in model.score(odd.where("doc_id > 3")).collect()
        } == {expected_score}
        assert model.score(empty).collect() == []
