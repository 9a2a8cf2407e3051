"""Queries that run each operator on a corpus directory with production settings and return compact summaries.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables, each as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from tillstream.llm import (
    decontamination,
    main_text,
    packing,
    pii,
    simhash,
    substrings,
    token_files,
)
from tillstream.llm.kneser_ney import LanguageModel
from tillstream.llm.pii_candidates import KINDS
from tillstream.llm.quality import QualityClassifier
from tillstream.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_FILE_END_ID = 2
SEQUENCE_END_ID = 1
SEQUENCE_TOKENS = 4096
MIN_QUALITY = 0.5

# DuckDB equivalent of :func:`repeated_passages`. It compares the word windows directly instead of their hashes.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
    FROM positions
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, width = 50 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
), kept AS (
    SELECT * FROM judged QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
), remains AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN remains USING (doc_id)
"""


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out(num_folds: int) -> Column:
    """Check whether a document is in the one fold of ``num_folds`` held out of training; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        table(spark, corpus_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return, per document, the counts and a digest of the format-validated PII spans, plus all spans to redact."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    spans_df = pii.default_detector(spark).find(table(spark, corpus_dir, "documents"))
    count_columns = [
        expr(
            f"bigint(size(filter(spans, s -> s.certain AND s.kind = '{kind}'))) n_{kind}"
        )
        for kind in KINDS
    ]
    digest = sha2(format_spans(F.filter("spans", lambda span: span.certain)), 256)
    return spans_df.select(
        "doc_id",
        *count_columns,
        digest.alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words and return each document's word counts and remaining-text digest."""
    deduplicated_df = substrings.remove_repeated_passages(
        table(spark, corpus_dir, "documents"), window_words=50
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def token_file_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    path = new_scratch_path(spark, "token-files")
    documents = table(spark, corpus_dir, "documents")
    token_files.write_token_files(
        documents, path, resolve_tokenizer_path(tokenizer_dir), TOKEN_FILE_END_ID
    )
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log probability under trigram and unigram models trained on 80% of the corpus."""
    documents = table(spark, corpus_dir, "documents").withColumn(
        "held_out", held_out(5)
    )
    model = LanguageModel.train(
        documents.where("NOT held_out"),
        new_scratch_path(spark, "language-model"),
        order=3,
    )
    scored_df = model.score(documents).withColumn(
        "train_tokens", lit(model.training_tokens).cast("long")
    )
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scored_df.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "perplexity"
    )


def train_quality_classifier(
    documents: DataFrame, corpus_dir: str
) -> QualityClassifier:
    """Train a quality classifier on two thirds of ``documents``, holding out the rest for evaluation."""
    return QualityClassifier.fit(
        documents.where(~held_out(3)),
        table(documents.sparkSession, corpus_dir, "labels"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at a threshold of 0.5."""
    documents = table(spark, corpus_dir, "documents")
    scored_df = train_quality_classifier(documents, corpus_dir).score(documents)
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id", held_out(3).alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages_df = main_text.extract_main_text(table(spark, corpus_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum question and answer overlap."""
    documents, benchmark = (
        table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "array_distinct(matches.item_id) AS item_ids",
        "coalesce(array_max(matches.question_overlap), 0) AS question_overlap",
        "coalesce(array_max(matches.answer_overlap), 0) AS answer_overlap",
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the position and checksum of each piece."""
    documents = table(spark, corpus_dir, "documents")
    pieces_df = packing.split_into_pieces(
        documents,
        resolve_tokenizer_path(tokenizer_dir),
        SEQUENCE_END_ID,
        SEQUENCE_TOKENS,
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
