"""Column expressions for plain and delimited text."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    create_map,
    left,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    split,
    substr,
    trim,
    try_element_at,
    upper,
)


def strip_trailing(text: Column, character: str) -> Column:
    """Remove all trailing occurrences of ``character`` from ``text``."""
    if len(character) != 1:
        raise ValueError(f"expected a single character, got {character!r}")
    return rtrim(text, lit(character))


def split_fields(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter and drop trailing empty fields, without handling quotes or trimming whitespace."""
    return split(strip_trailing(text, delimiter), re.escape(delimiter))


def split_pipe_list(text: Column) -> Column:
    """Split a ``|``-separated list into its non-empty entries, preserving order and duplicates."""
    return array_remove(split(text, r"\|"), "")


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def capitalise(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest; unlike ``initcap``, later words are not capitalised."""
    return concat(upper(left(text, lit(1))), substr(lower(text), lit(2)))


def lookup_value(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small ``mapping``; return null if it is missing."""
    literals = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*literals), key) if literals else lit(None)


def normalise_search_phrase(keywords: Column) -> Column:
    """Lowercase the keywords, then collapse and trim whitespace; return null if the result is empty."""
    return empty_to_null(trim(regexp_replace(lower(keywords), r"[ \t\r\n]+", " ")))
