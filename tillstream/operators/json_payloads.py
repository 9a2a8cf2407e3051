"""Parses the JSON object in each message's ``value``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillstream.functions import json_text
from tillstream.operators.frames import built_once, evaluate_once


def with_json_object(messages: DataFrame, name: str, fields: str) -> DataFrame:
    """Add column ``name`` with the :func:`tillstream.functions.json_text.unwrap_envelope` result for ``fields`` (DDL)."""
    for step in _parse_steps(name, fields):
        messages = messages.withColumn(name, step)
    return messages


@built_once
def _parse_steps(name: str, fields: str) -> tuple[Column, ...]:
    """Split parsing into separate projections, so that the expressions around the parser can use codegen."""
    value, previous = col("value"), col(name)
    return (
        json_text.parse_in_envelope(value, fields),
        json_text.unwrap_envelope(previous, value, fields),
        evaluate_once(previous),
    )
