"""Column expressions for parsing URLs and query strings.

``parse_url`` and ``str_to_map`` are unsuitable for tracking pixels: they fail on unescaped pipes or
duplicate parameter names, or return the first duplicate when the last should take precedence.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    concat,
    get,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from tillstream.functions.arrays import deduplicate_by_key
from tillstream.functions.text import empty_to_null, split_fields

_INVALID_ESCAPE_PATTERN = r"%(?![0-9a-fA-F]{2})"


def percent_decode(text: Column) -> Column:
    """URL-decode once as UTF-8, treating ``+`` as a space; return null if a ``%`` is not followed by two hex digits."""
    # Spark accepts some invalid escapes such as %+1, so replace them all with one it always rejects.
    return try_url_decode(regexp_replace(text, _INVALID_ESCAPE_PATTERN, "%zz"))


def extract_query_pairs(url: Column) -> Column:
    """Return the query string after the first ``?`` with each pair formatted as ``&pair=``, or null if there is none.

    Trailing ``=`` signs are ignored, so appending one does not change any value. It allows a
    substring search for ``&name=`` to find a parameter even when it was sent without a value.
    """
    separator_pos = instr(url, "?")
    query = replace(substr(url, separator_pos + 1), lit("&"), lit("=&"))
    return when(separator_pos > 1, concat(lit("&"), query, lit("=")))


def has_invalid_pair(pairs: Column) -> Column:
    """Check whether any pair is only ``=`` signs or any value has an invalid escape; cheap checks run first."""
    has_equals_only_pair = pairs.contains("&==") & pairs.rlike("&==++(?![^&])")
    has_invalid_escape = pairs.contains("%") & pairs.rlike(_INVALID_ESCAPE_PATTERN)
    return has_equals_only_pair | (
        has_invalid_escape & pairs.rlike(rf"&[^&=]*+=[^&=]*?{_INVALID_ESCAPE_PATTERN}")
    )


def get_query_parameter(pairs: Column, name: str) -> Column:
    """Return the decoded value of the last parameter called ``name``, or null if it is missing or has no value."""
    return decode_pair_value(
        substring_index(substring_index(pairs, f"&{name}=", -1), "&", 1)
    )


def extract_raw_parameters(pairs: Column) -> Column:
    """Return an array of ``(key, value)`` structs, keeping the last pair for each key.

    The values still need to be decoded with :func:`decode_pair_value`.
    """
    keys, raw_values = (
        regexp_extract_all(pairs, lit("&([^&=]++)=([^&]*+)"), group) for group in (1, 2)
    )
    return deduplicate_by_key(arrays_zip(keys.alias("key"), raw_values.alias("value")))


def decode_pair_value(raw_value: Column) -> Column:
    """Decode a parameter value up to the next ``=``; return null if only ``=`` signs follow the parameter name."""
    return try_url_decode(get(split_fields(concat(lit("="), raw_value), "="), 1))


def extract_host(url: Column) -> Column:
    """Return the lowercased host after the first ``://``, or null if there is none."""
    return empty_to_null(lower(regexp_extract(url, r"://([^/?#:]*)", 1)))


def extract_first_path_segment(url: Column) -> Column:
    """Return the first path segment of an ``http(s)://`` URL, or an empty string if there is none."""
    return regexp_extract(url, r"https?://[^/]*+/?([^/]*)", 1)
