"""Helpers for running NumPy code on executors and adding the results to a DataFrame."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, substring_index, xxhash64

import tillstream
from tillstream.llm import ragged
from tillstream.session import new_scratch_path
from tillstream.tables.folders import Folder

# Bytes of text that a task processes at a time. Intermediate arrays use roughly 40 times as much memory.
CHUNK_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors' Python workers, so it does not need to be installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files(tillstream), tillstream.__name__
        ):
            archive.writestr(name, source)
    folder = Folder(spark, new_scratch_path(spark, "library"))
    name = f"library-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder / name)


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` bytes in ``column``; a larger row gets its own chunk."""
    for batch in batches:
        for row_slice in ragged.chunk_slices(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def with_text_columns(
    documents: DataFrame,
    compute: Callable[..., dict],
    types: dict[str, str],
    *arguments: Column,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns that ``compute(texts, *arguments)`` returns as a dict keyed by column name.

    ``compute`` receives Arrow arrays of bounded size, with null texts replaced by empty strings. ``types`` maps each
    output column to its SQL type. Only ``text`` and ``arguments`` are sent from the JVM to the Python workers.
    """

    def compute_in_chunks(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            [texts.fill_null(""), *extra_arrays],
            names=["text", *map(str, range(len(extra_arrays)))],
        )
        results = [
            compute(*chunk.columns)
            for chunk in chunk_batches([batch], "text", portion_bytes)
        ]
        return pa.concat_arrays(
            [
                pa.record_batch(result).select(list(types)).to_struct_array()
                for result in results
            ]
        )

    ship_library(documents.sparkSession)
    schema = f"struct<{', '.join(f'{name}: {sql_type}' for name, sql_type in types.items())}>"
    # Catalyst would inline a deterministic UDF into every filter on its result and re-evaluate it for each one.
    compute_udf = arrow_udf(compute_in_chunks, schema).asNondeterministic()
    return with_struct_fields(
        documents, compute_udf(col("text").cast("string"), *arguments)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column of the same name."""
    temp_column = temp_column_name()
    struct_df = df.withColumn(temp_column, struct)
    return struct_df.withColumns(
        {
            name: col(temp_column)[name]
            for name in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def checkpoint_to_storage(df: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint a large DataFrame to shared storage as compressed Parquet to avoid recomputation on executor loss."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in the block finishes, instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def row_position_hash(checkpointed_df: DataFrame) -> Column:
    """Hash each row's position in a :func:`checkpoint_to_storage` table.

    The hash distinguishes duplicate rows and is stable across task retries.
    """
    metadata = checkpointed_df.metadataColumn("_metadata")
    # Only the file name's task number prefix, such as "part-00003", is stable across runs.
    return xxhash64(
        substring_index(metadata["file_name"], "-", 2), metadata["row_index"]
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
