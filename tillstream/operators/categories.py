"""Decodes the lines of product-category exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, get, when

from tillstream.functions.text import split_fields
from tillstream.operators.frames import evaluate_once
from tillstream.operators.quality import REASON, accepted
from tillstream.schemas import CATEGORY_SCHEMA


def decode(lines: DataFrame, delimiter: str = ";") -> DataFrame:
    """Parse each ``line`` into the category columns and a ``reject_reason``.

    The exports are not CSV: quotes are literal, whitespace is preserved and a header is treated as data.
    """
    split_lines = lines.withColumn(
        "fields", evaluate_once(split_fields(col("line"), delimiter))
    )
    columns = {
        name: get("fields", position)
        for position, name in enumerate(CATEGORY_SCHEMA.names)
    }
    columns[REASON] = when(array_size("fields") != len(CATEGORY_SCHEMA), "field_count")
    return split_lines.withColumns(columns).drop("fields")


def to_table_rows(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Select any ``extra_columns``, then the categories table columns, from the accepted rows."""
    return accepted(decoded).select(*extra_columns, *CATEGORY_SCHEMA.names)
