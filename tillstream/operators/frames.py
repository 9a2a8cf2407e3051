"""Helpers for building and executing DataFrame query plans."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, reduce, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.types import StructType

_T = TypeVar("_T")


def built_once(build: Callable[..., _T]) -> Callable[..., _T]:
    """Memoise the Columns that ``build`` returns, per active SparkContext.

    Every operator in an expression costs several calls into the JVM, which adds up to about a second
    for a decoder.
    """
    cached_build = lru_cache(lambda context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def evaluate_once(column: Column) -> Column:
    """Wrap a top-level ``column`` so that it is evaluated once per row, however it is used downstream.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would re-parse
    a payload for every predicate on it. A generator acts as a pushdown barrier.
    """
    return explode(array(column))


def with_sequential_columns(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns in order, so that each can reference the previous ones."""
    return reduce(lambda df, item: df.withColumn(*item), columns.items(), rows)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], _T]]
) -> list[_T]:
    """Run independent Spark actions concurrently and return their results in order, or raise the first failure."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
