"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.payloads import create_df
from tillstream.llm.boosting import BoostedTrees
from tillstream.llm.pii import default_detector
from tillstream.llm.pii_examples import generate_synthetic_examples

REDACTION_CASES = {
    "Write to ana.b+x@mail.example.org, please": "Write to [EMAIL], please",
    "\ufeff😀 192.0.2.7\ufeff and 2001:db8::8a2e:7334 é": "\ufeff😀 [IP]\ufeff and [IP] é",
    "4111 1111 1111 1111": "[CARD]",
    "my card 4111-1111-1111-1112 was refused": "my card [CARD] was refused",
    "+1 (202) 555-0143 4111111111111111 end": "[PHONE] [CARD] end",
    "Reach us on (202) 555-0143 today": "Reach us on [PHONE] today",
    "Call 2025550143 now": "Call [PHONE] now",
    "ask jo [at] example [dot] com": "ask [EMAIL]",
    "de señor.muñoz@example.es ayer": "de [EMAIL] ayer",
}
NON_PII_TEXTS = [
    "There were 2025550143 visits",
    "Your order number 4111111111111112 has shipped",
    "See ticket 202-555-0143 for details",
    "From 2024-03-11 10:15:00 until 11.04.2024, version 4.0.",
    "ISBN 978-3-16-148410-1 costs 1 250 000 EUR",
    "pi is 3.141592653589793 or so, at 999.1.1.300",
]


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


def detect_spans(spark, detector, texts):
    return [
        row.spans
        for row in sorted(
            detector.find(create_documents_df(spark, enumerate(texts)))
            .drop("text")
            .collect()
        )
    ]


def test_boosted_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 100, (600, 3))
    labels = (features[:, 0] > 20) ^ (features[:, 2] > 50)
    model = BoostedTrees.fit(features[:400], labels[:400], count=20, depth=3)
    assert np.mean((model.margins(features[400:]) > 0) == labels[400:]) > 0.95
    margin_rows = (
        create_df(spark, zip(features.tolist()), "row ARRAY<INT>")
        .select(model.margin(col("row")))
        .collect()
    )
    assert [row[0] for row in margin_rows] == pytest.approx(model.margins(features))


def test_unambiguous_spans_match_brute_force_on_random_texts(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"..--  +@_()aé0",
        "1",
        "00",
        "255",
        "256",
        "4111",
        "1111",
        "1.2.",
        "a@b.c",
        "+1 ",
        "\n",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += ["".join(rng.choices("0123456789 -", k=30)) for _ in range(500)]
    expected = [brute_force.find_unambiguous_pii_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert [
        [span[:3] for span in spans if span.certain]
        for spans in detect_spans(spark, detector, texts)
    ] == expected


def test_redaction_depends_on_format_and_context(spark, detector):
    expected = REDACTION_CASES | {text: text for text in NON_PII_TEXTS}
    assert_rows_equal(
        detector.redact(create_documents_df(spark, enumerate(expected))),
        enumerate(expected.values()),
    )


def test_model_improves_recall_over_patterns_on_held_out_examples(spark, detector):
    examples = generate_synthetic_examples(1000, seed=1)
    true_spans = {
        (doc_id, *span.values())
        for doc_id, example in enumerate(examples)
        for span in example["spans"]
    }
    detected = detect_spans(spark, detector, [example["text"] for example in examples])
    pattern_spans, model_spans = (
        {
            (doc_id, *span[:3])
            for doc_id, spans in enumerate(detected)
            for span in spans
            if span.certain == is_certain
        }
        for is_certain in (True, False)
    )
    assert len(true_spans & pattern_spans) < 0.4 * len(true_spans)
    assert len(true_spans & (pattern_spans | model_spans)) > 0.85 * len(true_spans)
    assert len(true_spans & model_spans) > 0.95 * len(model_spans)


def test_handles_long_character_runs_and_many_spans(spark, detector):
    long_runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "1." * 100 + "a" * 300_000 + "@",
        "+1" + " " * 300_000,
        "f:" * 150_000,
    ]
    many_emails = "é a@b.org " * 20_000
    result_df = detector.redact(
        create_documents_df(
            spark, enumerate([*long_runs, "a@" + "b." * 150_000, many_emails])
        )
    )
    texts = [row.text for row in sorted(result_df.collect())]
    assert texts[:2] + texts[3:] == [
        *long_runs[:2],
        *long_runs[3:],
        "[EMAIL].",
        "é [EMAIL] " * 20_000,
    ]


def test_handles_edge_cases_and_empty_input_without_python_udf_or_shuffle(
    spark, detector, odd, empty, tmp_path, capsys
):
    odd.write.parquet(f"{tmp_path}/odd")
    result_df = detector.find(detector.redact(spark.read.parquet(f"{tmp_path}/odd")))
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert result_df.columns == odd.columns
    assert_rows_equal(
        result_df.select("doc_id", "text", "spans"),
        [(*row, []) for row in EDGE_CASE_DOCUMENTS],
    )
    assert detector.find(empty).collect() == []
