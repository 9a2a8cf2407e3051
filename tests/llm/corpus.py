"""Builders for small test corpora. All words, addresses and numbers in these tests are synthetic."""

import random
from itertools import accumulate

from pyspark.sql.functions import create_map, lit

from tests.payloads import create_df

_SYLLABLES = [
    "ta",
    "ler",
    "mon",
    "é",
    "sch",
    "ri",
    "on",
    "ba",
    "que",
    "ño",
    "ul",
    "de",
    "is",
    "för",
    "ka",
]
_VOCABULARY = [
    "".join(random.Random(rank).choices(_SYLLABLES, k=1 + len(str(rank))))
    for rank in range(6000)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, 6003)))

# Names that the operators use for output columns or might use for intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *[
        "fingerprint",
        "component_id",
        "group",
        "salt",
        "identity",
        "key",
        "bucket",
        "hashes",
        "n_words",
        "spans",
    ],
    *[
        "ids",
        "start",
        "length",
        "offset",
        "score",
        "label",
        "words",
        "held_out",
        "matches",
        "host",
        "wrapper",
        "a.b",
    ],
]


def generate_prose(seed, num_words=120):
    """Generate sentences of Zipf-distributed words. For a given seed, a shorter text is a prefix of a longer one."""
    rng, tokens = random.Random(seed), []
    for _ in range(num_words):
        word = rng.choices(_VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS)[0]
        word = word.capitalize() if not tokens or "." in tokens[-1] else word
        tokens.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(tokens).rstrip()


def generate_cjk_text(seed, num_chars):
    """Generate CJK text without whitespace."""
    return "".join(
        map(
            chr,
            random.Random(seed).choices(
                range(0x4E00, 0x4E00 + 6000), cum_weights=_ZIPF_CUM_WEIGHTS, k=num_chars
            ),
        )
    )


def generate_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, generate_prose(5)),
    (5, generate_prose(5)),
    (6, generate_prose(6)),
    (6, generate_prose(7)),
    (-7, generate_prose(6).upper()),
    (8, generate_prose(8, 30_000)),
    (9, "x" * 100_000 + " no\xa0break \U0001f600 \x00 日本語 ÉTÉ \ufeff"),
    (10, generate_prose(5)),
    (2**62, generate_prose(8, 70)),
    (None, generate_prose(5)),
    (None, generate_prose(11)),
    (None, None),
]


def create_documents_df(spark, rows):
    return create_df(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df):
    """Add columns with conflicting names. They are map-typed, so Spark can neither compare nor hash them."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, create_map(lit("extra"), lit(1)))
    )
