"""Data quality helpers for flagging invalid records, validating schemas and building quarantine rows.

Decoders never raise or drop a row. They add a ``reject_reason`` column, which is null for valid records.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from tillstream.schemas import QUARANTINE_SCHEMA

REASON = "reject_reason"


def first_failure_reason(*checks: tuple[Column, str]) -> Column:
    """Return the reason of the first ``(failed, reason)`` check that fails, or null if none does."""
    return coalesce(*(when(failed, reason) for failed, reason in checks))


def any_null(*column_names: str) -> Column:
    """Return whether any of the named columns is null."""
    return reduce(or_, map(isnull, column_names))


def accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the records that passed every check."""
    return decoded_df.where(isnull(REASON))


def filter_rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the records that failed a check."""
    return decoded_df.where(isnotnull(REASON))


def get_required_columns(schema: StructType) -> list[str]:
    """Return the names of the schema's non-nullable columns."""
    return [field.name for field in schema if not field.nullable]


def validate_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the types in ``schema`` and flag the rows that violate it.

    Parquet does not enforce non-nullable columns, so they are checked here. A failed cast also
    rejects the row, rather than silently producing a null.
    """
    mismatched_fields = [
        field for field in schema if df.schema[field.name].dataType != field.dataType
    ]
    cast_columns = {
        field.name: col(field.name).try_cast(field.dataType)
        for field in mismatched_fields
    }
    violations = [isnull(name) for name in get_required_columns(schema)]
    violations += [
        isnotnull(name) & cast_value.isNull()
        for name, cast_value in cast_columns.items()
    ]
    return df.withColumns(
        {REASON: when(reduce(or_, violations, lit(False)), "contract"), **cast_columns}
    )


def quarantine(
    decoded_df: DataFrame, target: str | Column, payload: Column
) -> DataFrame:
    """Build a quarantine row for each rejected record with its source, target, reject reason and payload."""
    source_columns = [
        (
            col(field.name)
            if field.name in decoded_df.columns
            else lit(None).cast(field.dataType).alias(field.name)
        )
        for field in QUARANTINE_SCHEMA.fields[:3]
    ]
    return filter_rejected(decoded_df).select(
        *source_columns,
        lit(target).alias("target"),
        col(REASON).alias("reason"),
        payload.alias("payload")
    )


def build_quarantine_rows(decoded_df: DataFrame) -> DataFrame:
    """Build a quarantine row for each rejected message, preserving its raw payload."""
    return quarantine(decoded_df, "message", col("value"))
