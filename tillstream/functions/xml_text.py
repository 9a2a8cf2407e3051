"""Strict XML parsing.

``from_xml`` ignores the root name, namespaces, the case of element names and any content after the root, and it
copies unknown elements into a field's text. The expressions in this module work around those limitations.
"""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_xml,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_xml,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tillstream.functions.arrays import bind

_OPTIONS = {"ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_unread"}
_TRIMMING = _OPTIONS | {"ignoreSurroundingSpaces": "true"}

# Possessive quantifiers keep matching linear in time and avoid stack growth on long inputs. For long runs of a
# single character class, Java's greedy quantifier inside an atomic group is faster than its possessive one.
_COMMENT_OR_PI = r"<!--.*?-->|<\?.*?\?>"
_CHARACTER_DATA = rf"(?>[^<]+)|<!\[CDATA\[.*?\]\]>|{_COMMENT_OR_PI}"
_SECTION_START = r"!--|!\[|\?"
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_NAME = r"[^\s/>=]++"
_ATTRIBUTE = rf"\s++{_NAME}\s*+=\s*+{_QUOTED}"
_ATTRIBUTES = rf"(?:{_ATTRIBUTE})*+\s*+"
_NO_NAMESPACE = rf"(?:(?!\s++xmlns[\s=]){_ATTRIBUTE})*+\s*+"
_BAD_ENCODING = r"""<\?xml\s[^>]*?encoding\s*+=\s*+(?!["'][A-Za-z][\w.-]*+["'])"""
_PROLOG = rf"(?s)\A\uFEFF?+(?!{_BAD_ENCODING})(?:\s++|{_COMMENT_OR_PI}|<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*+)?>)*+"
_EPILOG = rf"(?:\s++|{_COMMENT_OR_PI})*+\z"


def parse_xml_document(text: Column, fields_ddl: str) -> Column:
    """Parse the root's children into ``root``, a struct defined by ``fields_ddl``; attributes are named ``_attribute``.

    Elements that are unknown or declare a default namespace are ignored, even inside a field's text. A single regex
    match flags nearly every document as ``plain``: no such element affects parsing, no element name differs from a
    field name only by case, and the text ends with the first end tag matching the root name. Plain documents take
    the fast path; only the rest need the slower fallback.
    """
    schema = StructType.fromDDL(f"STRUCT<{fields_ddl}, _unread: STRING>")
    elements = list(_iter_schema_elements(schema))
    leaves, parents = (
        {name for name, is_parent in elements if is_parent == expected}
        for expected in (False, True)
    )

    def parse(is_plain: Column) -> Column:
        raw_root = from_xml(
            _normalize_elements(text, leaves | parents),
            _raw_parse_ddl(schema),
            _OPTIONS,
        )
        fallback_root = bind(
            raw_root,
            lambda root: when(root.isNotNull(), _convert_to_type(root, schema)),
        )
        root = when(is_plain, from_xml(text, schema, _OPTIONS)).otherwise(fallback_root)
        return struct(root.alias("root"), is_plain.alias("plain"))

    return bind(text.rlike(_simple_document_pattern(leaves, parents)), parse)


def _tag_name_pattern(names: set[str]) -> str:
    return rf"(?:{'|'.join(sorted(names)) or '(?!)'})(?=[\s/>])"


def _simple_document_pattern(leaves: set[str], parents: set[str]) -> str:
    text_only_pattern = rf"{_NO_NAMESPACE}(?:/>|>(?:{_CHARACTER_DATA})*+(?=</))"
    tag_patterns = [
        r"/(?!\1\s*+>)",
        _tag_name_pattern(leaves) + text_only_pattern,
        rf"{_tag_name_pattern(parents - leaves)}{_NO_NAMESPACE}/?>",
        rf"({_tag_name_pattern(parents & leaves)}){_NO_NAMESPACE}>\s*+<\2{text_only_pattern}</\2>\s*+(?=</)",
        rf"(?![!?/]|(?i:{_tag_name_pattern(leaves | parents)}))",
    ]
    content_pattern = rf"(?:<(?:{'|'.join(tag_patterns)})[^<]*|{_CHARACTER_DATA})*+"
    return (
        rf"{_PROLOG}<({_NAME}){_ATTRIBUTES}(?:/>|>{content_pattern}</\1\s*+>){_EPILOG}"
    )


def _normalize_elements(text: Column, names: set[str]) -> Column:
    """Rename elements that differ from a field name only by case, and wrap each text run in a ``text_run`` element."""
    name_conflict = (
        rf"(?!{_tag_name_pattern(names)})(?i:{_tag_name_pattern(names | {'text_run'})})"
    )
    before_conflict = rf"(?:{_CHARACTER_DATA}|</?+(?!{_SECTION_START}|{name_conflict}))*+</?(?={name_conflict})"
    renamed = regexp_replace(text, rf"(?s)\G({before_conflict})", "$1other-")
    tags_pattern = rf"(?:{_PROLOG})?+(?:<(?![!?])/?{_NAME}{_ATTRIBUTES}/?>)++"
    return regexp_replace(
        renamed,
        rf"(?s)\G({tags_pattern})((?:{_CHARACTER_DATA})++)",
        "$1<text_run>$2</text_run>",
    )


def _unwrap_array_type(data_type: DataType) -> DataType:
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type


def _iter_schema_elements(schema: StructType) -> Iterator[tuple[str, bool]]:
    """Recursively yield the name of each element in ``schema`` and whether it has children."""
    for field in schema:
        is_parent = isinstance(
            element_type := _unwrap_array_type(field.dataType), StructType
        )
        if not field.name.startswith("_"):
            yield from [
                (field.name, is_parent),
                *(_iter_schema_elements(element_type) if is_parent else ()),
            ]


def _raw_parse_ddl(data_type: DataType) -> str:
    """Build a DDL schema that preserves every occurrence of each element, with its namespace and text runs."""
    fields = {"_xmlns": "STRING", "text_run": "ARRAY<STRING>"}
    for field in data_type if isinstance(data_type, StructType) else ():
        is_attribute = field.name.startswith("_")
        fields[field.name] = (
            "STRING"
            if is_attribute
            else f"ARRAY<{_raw_parse_ddl(_unwrap_array_type(field.dataType))}>"
        )
    return f"STRUCT<{', '.join(f'{name}: {type_ddl}' for name, type_ddl in fields.items())}>"


def _convert_to_type(element: Column, data_type: DataType) -> Column:
    """Convert an element parsed with :func:`_raw_parse_ddl` to ``data_type``.

    If a non-array field is repeated, the last occurrence is used.
    """

    def has_no_namespace(child: Column) -> Column:
        return coalesce(child["_xmlns"], lit("")) == ""

    def convert_field(name: str, field_type: DataType) -> Column:
        def keep_last(acc: Column, child: Column) -> Column:
            return when(
                has_no_namespace(child), _convert_to_type(child, field_type)
            ).otherwise(acc)

        if isinstance(field_type, ArrayType):
            return transform(
                F.filter(element[name], has_no_namespace),
                lambda child: _convert_to_type(child, field_type.elementType),
            )
        return aggregate(element[name], lit(None).cast(field_type), keep_last)

    if not isinstance(data_type, StructType):
        return concat_ws("", element["text_run"])
    values = (
        (
            element[field.name]
            if field.name[0] == "_"
            else convert_field(field.name, field.dataType)
        )
        for field in data_type
    )
    return struct(*(value.alias(name) for value, name in zip(values, data_type.names)))


def is_parsed(document: Column) -> Column:
    """Check whether :func:`parse_xml_document` parsed the entire root element without errors."""
    return document["root"].isNotNull() & document["root"]["_unread"].isNull()


def is_well_formed(text: Column, document: Column) -> Column:
    """Check whether the root was parsed and is followed only by whitespace, comments and processing instructions."""

    def has_single_root(wrapper: Column) -> Column:
        return (
            wrapper["_unread"].isNull()
            & wrapper["_VALUE"].isNull()
            & array_size(wrapper["xs_any"]).eqNullSafe(1)
        )

    wrapped = concat(
        lit("<document>"), regexp_replace(text, _PROLOG, ""), lit("</document>")
    )
    top_level = from_xml(
        wrapped, "xs_any ARRAY<STRING>, _VALUE STRING, _unread STRING", _TRIMMING
    )
    return is_parsed(document) & (document["plain"] | bind(top_level, has_single_root))


def root_name(text: Column) -> Column:
    """Return the root element's name without its prefix, or an empty string if the text does not start with a tag."""
    return regexp_extract(text, rf"{_PROLOG}<(?:[^\s/>:]++:)?({_NAME})", 1)


def root_namespace(text: Column) -> Column:
    """Return the root element's namespace URI, or an empty string if it is not declared."""
    xmlns_pattern = r"""\s++xmlns(?:\2|:\1)\s*+=\s*+(["'])(.*?)\3"""
    return regexp_extract(
        text,
        rf"{_PROLOG}<(?>([^\s/>:]++):|()){_NAME}(?:{_ATTRIBUTE})*?{xmlns_pattern}",
        4,
    )


def split_after_element(text: Column, tag: str) -> Column:
    """Split the text after the end of each ``tag`` element; any remaining text becomes the last chunk."""
    end_tag_pattern = rf"/{tag}\s*+>|{tag}{_ATTRIBUTES}/>"
    chunk_pattern = rf"(?s)\G(?!\z)(?:{_CHARACTER_DATA}|<(?!{_SECTION_START}|{end_tag_pattern}))*+(?:<(?:{end_tag_pattern})|\z)"
    return regexp_extract_all(text, lit(chunk_pattern), 0)


def starts_with_element(text: Column, tag: str) -> Column:
    """Check whether the text starts with a ``tag`` element, ignoring whitespace, comments and processing instructions."""
    return text.rlike(rf"(?s)\A(?:\s++|{_COMMENT_OR_PI})*+<{tag}[\s/>]")


def extract_special_sections(text: Column) -> Column:
    """Concatenate a document's comments, processing instructions and CDATA sections."""
    section_pattern = rf"(?s)\G(?:[^<]++|<(?!{_SECTION_START}))*+({_CHARACTER_DATA})"
    return array_join(regexp_extract_all(text, lit(section_pattern), 1), "")


def serialize_xml(value: Column, tag: str) -> Column:
    """Serialise a struct as a single XML element that round-trips: nulls are omitted and ``''`` is preserved."""
    return btrim(to_xml(value, {"rowTag": tag, "indent": ""}), lit("\n"))
