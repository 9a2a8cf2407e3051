"""Tests for the Kneser-Ney n-gram model against an in-memory reference model and probability invariants."""

import pytest

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_prose
from tillstream.llm.kneser_ney import LanguageModel

HELD_OUT_DOCUMENTS = [
    (20, generate_prose(20)),
    (21, "Wholly UNKNOWN words"),
    (22, generate_prose(5) + " " + generate_prose(6)),
]


@pytest.mark.usefixtures("many_buckets")
@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model_on_edge_cases(spark, odd, tmp_path, order):
    LanguageModel.train(odd, f"{tmp_path}/model", order)
    model = LanguageModel.load(spark, f"{tmp_path}/model")
    reference = brute_force.KneserNey([t for _, t in EDGE_CASE_DOCUMENTS], order)
    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS + HELD_OUT_DOCUMENTS:
        tokens = [*brute_force.split_lowercase_words(text), brute_force.END]
        n_known = sum(token in reference.tokens for token in tokens)
        score = reference.score(text)
        expected.append(
            (
                doc_id,
                len(tokens),
                n_known,
                reference.base_score(text),
                score,
                10 ** (-score / len(tokens)),
            )
        )
    scored_df = model.score(
        odd.unionByName(
            create_documents_df(spark, HELD_OUT_DOCUMENTS), allowMissingColumns=True
        )
    )
    assert_rows_equal(
        scored_df.select(
            "doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"
        ),
        expected,
    )
    assert model.training_tokens == reference.tokens.total()


def test_reference_model_probabilities_sum_to_one_with_estimated_discounts():
    reference = brute_force.KneserNey([text for _, text in EDGE_CASE_DOCUMENTS], 3)
    first, second = brute_force.split_lowercase_words(generate_prose(8, 2))
    assert reference.discounts[2] != [0, 0.5, 1, 1.5]
    for context in [
        (brute_force.BEGIN, brute_force.BEGIN),
        (first, second),
        ("unknown", second),
        (first, "unknown"),
    ]:
        assert sum(
            reference.probability((*context, token))
            for token in [*reference.tokens, "unknown"]
        ) == pytest.approx(1)


def test_natural_word_order_lowers_held_out_perplexity(spark, tmp_path):
    phrases = [generate_prose(seed, 6) for seed in range(40)]
    texts = [
        " ".join(phrases[(i * step) % 40] for step in (1, 7, 11, 23)) for i in range(40)
    ]
    model = LanguageModel.train(
        create_documents_df(spark, enumerate(texts)), f"{tmp_path}/model"
    )
    held_out_text = " ".join(phrases[::5])
    scored_df = model.score(
        create_documents_df(
            spark, [(1, held_out_text), (2, " ".join(reversed(held_out_text.split())))]
        )
    )
    natural_row, reversed_row = sorted(scored_df.collect())
    assert natural_row.base_score == pytest.approx(reversed_row.base_score)
    assert natural_row.score > natural_row.base_score > reversed_row.score


def test_empty_input_trains_model_with_empty_vocabulary(spark, empty, tmp_path):
    model = LanguageModel.train(empty, f"{tmp_path}/model")
    assert model.score(empty).collect() == []
    assert_rows_equal(
        model.score(create_documents_df(spark, [(1, "a b")])).drop("text"),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )
    with pytest.raises(FileExistsError):
        LanguageModel.train(empty, f"{tmp_path}/model")
