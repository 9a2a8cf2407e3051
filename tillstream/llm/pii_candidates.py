"""Generate candidate PII spans and the format and context features used to classify them.

Every pattern is possessive or bounded, and only starts matching at the beginning of a run of its characters.
Matching therefore takes linear time and constant stack space, even on very long runs of letters or digits.
"""

import operator
from collections.abc import Callable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillstream.functions.arrays import bind, prefix_scan

KINDS = ("email", "ip", "card", "phone")

# English, German, French and Spanish keywords that indicate the kind of number that follows; "other" means non-PII.
CONTEXT_KEYWORDS = {
    "ip": ["ip", "host", "server", "client", "address", "adresse", "dirección"],
    "card": [
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "kreditkarte",
        "carte",
        "tarjeta",
    ],
    "phone": [
        "call",
        "phone",
        "tel",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
        "móvil",
    ],
    "other": [
        *[
            "order",
            "invoice",
            "tracking",
            "serial",
            "isbn",
            "ean",
            "sku",
            "part",
            "model",
            "version",
            "build",
        ],
        *[
            "ticket",
            "ref",
            "timestamp",
            "checksum",
            "bestellung",
            "rechnung",
            "commande",
            "facture",
            "pedido",
        ],
    ],
}

# Units that identify the preceding number as a quantity.
UNITS = [
    "usd",
    "eur",
    "dollars",
    "euros",
    "bytes",
    "km",
    "kg",
    "ms",
    "points",
    "people",
    "units",
]

_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 40, 12
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPELT_AT, _SPELT_DOT = (
    rf" ?[\[({{] ?(?i:{word}) ?[\])}}] ?" for word in ("at", "dot")
)
_ANY_NAME = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++"
_ANY_LABEL = r"[\p{L}\p{N}-]++"


class CandidateGenerator(NamedTuple):
    """A rule that generates candidates from the leftmost, non-overlapping matches of ``pattern``.

    ``trigger`` is a prefilter regex: every match of ``pattern`` must contain a match of it. A candidate that passes
    the optional validator ``proof(value, digits)`` is always treated as PII.
    """

    kind: str
    trigger: str
    pattern: str
    proof: Callable[[Column, Column], Column] | None = None


def _is_card_number(digits: Column) -> Column:
    """Check that ``digits`` has 12 to 19 digits and passes the Luhn check."""

    def add_digit(acc: Column, position: Column) -> Column:
        value = substr(digits, -1 - position, lit(1)).cast("int") * (1 + position % 2)
        return acc + when(value > 9, value - 9).otherwise(value)

    checksum = aggregate(sequence(lit(0), length(digits) - 1), lit(0), add_digit)
    return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value, digits: lit(True),
    ),
    CandidateGenerator("email", "@", rf"{_ANY_NAME}@{_ANY_LABEL}(?:\.{_ANY_LABEL})*+"),
    CandidateGenerator(
        "email",
        r"[\[({]",
        rf"{_ANY_NAME}{_SPELT_AT}{_ANY_LABEL}(?:(?:\.|{_SPELT_DOT}){_ANY_LABEL})*+",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
        lambda value, digits: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        lambda value, digits: _is_card_number(digits),
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value, digits: length(digits).between(9, 15),
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[.-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"(?<![\w.+-])\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"
    ),
)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans, which may overlap, as ``(start, end, kind, certain, features)``.

    Offsets are zero-based code point positions, with ``end`` exclusive. ``kind`` is an index into ``KINDS``.
    """
    matches_by_trigger = [
        when(
            text.rlike(trigger),
            _concat_non_null_arrays(
                [_matches(text, *indexed_generator) for indexed_generator in generators]
            ),
        )
        for trigger, generators in groupby(
            enumerate(CANDIDATE_GENERATORS),
            lambda indexed_generator: indexed_generator[1].trigger,
        )
    ]
    return transform(_concat_non_null_arrays(matches_by_trigger), _build_candidate)


def _concat_non_null_arrays(arrays: list[Column]) -> Column:
    return flatten(F.filter(F.array(arrays), lambda array: array.isNotNull()))


def _matches(
    text: Column, generator_index: int, generator: CandidateGenerator
) -> Column:
    """Return the generator's matches with their end offsets and surrounding context, or null if there are none.

    Spark returns the matches and the gaps between them but no offsets, so these come from a prefix sum of lengths.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return struct(
                lit(generator_index).alias("generator"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(_CHARACTERS_BEFORE)).alias("before"),
                left(gaps[index + 1], lit(_CHARACTERS_AFTER)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_match)

    def locate_if_any(values: Column) -> Column:
        return when(
            size(values) > 0,
            bind(
                split(text, generator.pattern),
                lambda gaps: locate_matches(values, gaps),
            ),
        )

    return bind(regexp_extract_all(text, lit(generator.pattern), 0), locate_if_any)


def _build_candidate(match: Column) -> Column:
    value = match["value"]
    generator_index = match["generator"]
    kind = get(
        lit([KINDS.index(gen.kind) for gen in CANDIDATE_GENERATORS]), generator_index
    )

    def build_struct(digits: Column) -> Column:
        validations = [
            when(generator_index == i, gen.proof(value, digits))
            for i, gen in enumerate(CANDIDATE_GENERATORS)
            if gen.proof
        ]
        features = [
            generator_index,
            kind,
            *_format_features(value, digits),
            *_context_features(match),
        ]
        return struct(
            (match["end"] - length(value)).alias("start"),
            match["end"].alias("end"),
            kind.alias("kind"),
            coalesce(*validations, lit(False)).alias("certain"),
            F.array([feature.cast("int") for feature in features]).alias("features"),
        )

    return bind(regexp_replace(value, "[^0-9]+", ""), build_struct)


def _format_features(value: Column, digits: Column) -> list[Column]:
    # Capture the first, second and last groups of digits.
    digit_group_patterns = ["([0-9]+)", r"^\D*+\d++\D++(\d++)", r"(?<!\d)(\d++)\D*+$"]
    date_pattern = r"^(?:\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{4})\b"
    years_pattern = r"^(?:(?:19|20)\d\d\D*+)++$"
    return [
        length(value),
        length(digits),
        regexp_count(value, lit("[0-9]+")),
        *(
            length(regexp_extract(value, pattern, 1))
            for pattern in digit_group_patterns
        ),
        *(regexp_count(value, lit(rf"\{char}")) for char in " .-/:(+"),
        *(
            value.rlike(pattern)
            for pattern in (
                date_pattern,
                years_pattern,
                "::",
                rf"(?:\.|{_SPELT_DOT})\p{{L}}{{2,}}+$",
            )
        ),
        greatest(F.ascii(digits) - ord("0"), lit(0)),
        _is_card_number(digits),
    ]


def _context_features(match: Column) -> list[Column]:
    keyword_patterns = [
        rf"(?iU)\b(?:{'|'.join(keywords)})\b\D{{0,20}}\z"
        for keywords in CONTEXT_KEYWORDS.values()
    ]
    before_patterns = [
        *keyword_patterns,
        r"[\p{L}\d_]\z",
        r"\d[.,/:-]\z",
        r"[$€£#=] ?\z",
    ]
    after_patterns = [
        r"^[\p{L}\d_]",
        r"^[.,/:-]\d",
        rf"(?i)^ ?(?:[%€]|(?:{'|'.join(UNITS)})\b)",
    ]
    return [
        *map(match["before"].rlike, before_patterns),
        *map(match["after"].rlike, after_patterns),
    ]
