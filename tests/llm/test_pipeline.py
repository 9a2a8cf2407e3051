"""End-to-end corpus pipeline tests. All texts and addresses are synthetic; low-quality texts are corrupted on purpose."""

import numpy as np

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.payloads import create_df
from tillstream.llm import queries

CLEAN_DOCUMENTS = [
    (doc_id, generate_prose(doc_id, 30 + 7 * doc_id)) for doc_id in range(100)
]
CLEAN_DOCUMENTS += [(100, generate_prose(100, 20_000)), (None, generate_prose(101))]
LOW_QUALITY_DOCUMENTS = [
    (
        200 + index,
        " | ".join(generate_prose(200 + index, 20 + 9 * index).upper().split()),
    )
    for index in range(40)
]
BLANK_DOCUMENTS = [(300, None), (301, "")]
DUPLICATE_DOCUMENTS = [
    CLEAN_DOCUMENTS[1],
    (400, CLEAN_DOCUMENTS[2][1]),
    (401, CLEAN_DOCUMENTS[100][1] + " One more line."),
]
CONTAMINATED_DOCUMENTS = [
    (500, f"{generate_prose(500)} {generate_prose(501, 30)} {generate_prose(502)}")
]
PRIVATE, REDACTED = (
    [(600, f"{generate_prose(600)} {address} {generate_prose(601)}")]
    for address in ("jo@mail.example.org", "[EMAIL]")
)


def write_corpus(spark, data_dir, rows):
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "string(NULL) AS lang"
    )
    labels = (
        [(doc_id, 1) for doc_id, _ in CLEAN_DOCUMENTS[:100]]
        + [(doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCUMENTS]
        + [(600, None)]
    )
    with_conflicting_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(
        spark, [(1, generate_prose(501, 30))], "item_id BIGINT, text STRING"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, ids_of):
    data_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCUMENTS
        + LOW_QUALITY_DOCUMENTS
        + BLANK_DOCUMENTS
        + DUPLICATE_DOCUMENTS
        + CONTAMINATED_DOCUMENTS
        + PRIVATE,
    )
    docs_df = input_df = queries.table(spark, data_dir, "documents")
    expected_by_stage = [
        CLEAN_DOCUMENTS + DUPLICATE_DOCUMENTS + CONTAMINATED_DOCUMENTS + PRIVATE,
        CLEAN_DOCUMENTS + CONTAMINATED_DOCUMENTS + PRIVATE,
        CLEAN_DOCUMENTS + PRIVATE,
        CLEAN_DOCUMENTS + REDACTED,
        None,
    ]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=True
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        if expected:
            assert docs_df.dtypes == input_df.dtypes
            assert_rows_equal(
                docs_df.select("doc_id", "text", "n_chars"),
                [(*row, len(row[1])) for row in expected],
            )
    tokens_by_doc = {}
    for row in sorted(docs_df.collect(), key=lambda row: row.piece):
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {
        doc_id: [*ids_of(text), 1] for doc_id, text in CLEAN_DOCUMENTS + REDACTED
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
