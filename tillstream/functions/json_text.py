"""Strict parsing and null-preserving serialisation of JSON objects."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    coalesce,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    is_variant_null,
    left,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillstream.functions.arrays import bind, deduplicate_by_key
from tillstream.functions.text import lookup_value

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}

# The key is random to prevent injection: a payload cannot close the envelope early and forge the sentinel.
_SENTINEL_KEY = f"sealed_{uuid.uuid4().hex[:16]}"

_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'

# JSON type by the first character of a skeleton value parsed as a string. JSON null is parsed as SQL null.
_SKELETON_TYPES = {
    "{": "object",
    "[": "array",
    " ": "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
}


def parse_in_envelope(text: Column, fields: str) -> Column:
    """Parse the ``fields`` (DDL) of a JSON object. Store the result in a column and pass it to :func:`unwrap_envelope`.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is wrapped in an array and
    followed by a sentinel, which parses as the second element only if the payload is exactly one value.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    element_ddl = ", ".join(filter(None, [fields, f"{_SENTINEL_KEY}: BOOLEAN"]))
    return from_json(
        envelope,
        f"{_SENTINEL_KEY} ARRAY<STRUCT<{element_ddl}>>, unread STRING",
        _STRICT_JSON_OPTIONS,
    )


def unwrap_envelope(envelope: Column, text: Column, fields: str) -> Column:
    """Return the parsed ``fields`` and a ``fits`` schema-match flag, or null unless the text is exactly one JSON object.

    Each field must be a variant or a struct of such fields. Duplicate keys keep their last value. The text is reparsed
    only on a schema mismatch; then non-object values of structs become null and non-string variants become ``true``.
    """
    matched_result = make_struct(
        fields=get(envelope[_SENTINEL_KEY], 0).dropFields(_SENTINEL_KEY), fits=lit(True)
    )
    fallback_result = make_struct(
        fields=_parse_last_values(
            tag_value_types(text), StructType.fromDDL(f"STRUCT<{fields}>")
        ),
        fits=lit(False),
    )
    return when(_is_envelope_valid(envelope), matched_result).when(
        is_object(text), fallback_result
    )


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object, regardless of its schema."""
    return bind(parse_in_envelope(text, ""), _is_envelope_valid)


def _is_envelope_valid(envelope: Column) -> Column:
    elements = envelope[_SENTINEL_KEY]
    return (
        envelope["unread"].isNull()
        & get(elements, 0).isNotNull()
        & get(elements, 1)[_SENTINEL_KEY]
    ).eqNullSafe(True)


def tag_value_types(text: Column) -> Column:
    """Prefix string values in well-formed JSON with ``s``, and convert numbers to strings prefixed with ``n``.

    Any value can then be parsed as a string without losing its type or numeric precision.
    """
    string_pattern = (
        rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}\s*+:)*+)"({_STRING_TAIL_PATTERN})'
    )
    number_pattern = rf'\G((?:[^"0-9-]++|"{_STRING_TAIL_PATTERN})*+)([0-9.eE+-]++)'
    return regexp_replace(
        regexp_replace(text, string_pattern, '$1"s$2'), number_pattern, '$1"n$2"'
    )


def _parse_last_values(tagged_object: Column, schema: StructType) -> Column:
    def convert_value(value: Column, field: StructField) -> Column:
        if isinstance(field.dataType, StructType):
            return when(
                value.startswith("{"), _parse_last_values(value, field.dataType)
            )
        string_variant = substr(value, lit(2)).cast("variant")
        placeholder_variant = lit(True).cast("variant")
        return when(value.startswith("s"), string_variant).when(
            value.isNotNull(), placeholder_variant
        )

    raw_fields = from_json(
        tagged_object, ", ".join(f"{name} STRING" for name in schema.names)
    )
    return bind(
        raw_fields,
        lambda parsed: make_struct(
            **{field.name: convert_value(parsed[field.name], field) for field in schema}
        ),
    )


def get_string_value(variant: Column) -> Column:
    """Return a JSON string's value, or null for other types. Any type casts to STRING, but only strings to BINARY."""
    return variant.try_cast("binary").cast("string")


def is_missing_or_null(variant: Column) -> Column:
    """Check whether the key was missing or its value was JSON null."""
    return variant.isNull() | is_variant_null(variant)


def to_skeleton(text: Column) -> Column:
    """Replace numbers with ``0`` and string values with ``" 0"`` in well-formed JSON, preserving keys and types."""
    prefix_pattern = rf'(?:[^"0-9-]++|"{_STRING_TAIL_PATTERN}\s*+:)*+'
    return regexp_replace(
        text,
        rf'\G({prefix_pattern})(?:("){_STRING_TAIL_PATTERN}|[0-9.eE+-]++)',
        "$1$2 0$2",
    )


def extract_key_paths(skeleton: Column) -> Column:
    """Return distinct ``(path, json_type)`` pairs of :func:`to_skeleton` output, traversing objects but not arrays."""

    def get_children(node: Column) -> Column:
        entries = deduplicate_by_key(
            map_entries(from_json(node["value"], "MAP<STRING, STRING>"))
        )
        return transform(
            entries,
            lambda e: make_struct(
                path=concat_ws(".", node["path"], e["key"]), value=e["value"]
            ),
        )

    def to_typed_path(node: Column) -> Column:
        json_type = lookup_value(left(node["value"], lit(1)), _SKELETON_TYPES)
        return make_struct(
            path=node["path"], json_type=coalesce(json_type, lit("null"))
        )

    def expand_level(state: Column, _: Column) -> Column:
        def build_next_state(nodes: Column) -> Column:
            objects = F.filter(nodes, lambda node: node["value"].startswith("{"))
            return make_struct(
                objects=objects,
                found=concat(state["found"], transform(nodes, to_typed_path)),
            )

        children = flatten(transform(state["objects"], get_children))
        return when(
            array_size(state["objects"]) > 0, bind(children, build_next_state)
        ).otherwise(state)

    initial_state = struct(array(struct(lit(None), skeleton)), array()).cast(
        "STRUCT<objects ARRAY<STRUCT<path STRING, value STRING>>, found ARRAY<STRUCT<path STRING, json_type STRING>>>"
    )
    max_depth_steps = regexp_extract_all(skeleton, lit(r"\{"), 0)
    return array_distinct(
        aggregate(max_depth_steps, initial_state, expand_level)["found"]
    )


def make_struct(**fields: Column) -> Column:
    """Build a struct from the keyword arguments, preserving their order."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def to_json_line(value: Column) -> Column:
    """Serialise a value to single-line JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
