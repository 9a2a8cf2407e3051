"""Turn raw documents into packed training sequences in five stages, each consuming the previous stage's output.

A stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the ``documents``,
``labels`` and ``benchmark`` tables. Every stage but the last preserves its input columns, including extra ones. All
stages accept nulls, duplicate rows and empty input; see the stage and operator docstrings for how each is handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.packing import split_into_pieces, pack_pieces, build_sequences
from tillstream.llm.pii import default_detector
from tillstream.llm.queries import (
    MIN_QUALITY,
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    train_quality_classifier,
    table,
    resolve_tokenizer_path,
)
from tillstream.llm.runtime import checkpoint_to_storage, temp_column_name
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.session import build_session


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score. Null and blank texts are always dropped; without labels, all other rows are kept."""
    score_col = temp_column_name()
    return (
        train_quality_classifier(docs, sf_dir)
        .score(docs, score_col)
        .where(col(score_col) >= MIN_QUALITY)
        .drop(score_col)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id per group. Blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for the redacted rows. All other rows are unchanged."""
    original_text_col = temp_column_name()
    redacted_df = default_detector(spark).redact(
        docs.withColumn(original_text_col, col("text"))
    )
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return (
        redacted_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else redacted_df
    ).drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position. Null text yields only the end token."""
    return pack_pieces(
        split_into_pieces(
            docs, resolve_tokenizer_path(), SEQUENCE_END_ID, SEQUENCE_TOKENS
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, checkpointing each stage's output to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline over a corpus folder, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args()
    build_sequences(run(build_session("corpus pipeline"), args.corpus)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
