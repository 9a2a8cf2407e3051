"""Generate synthetic sentences with labelled PII spans, for training a detector when no annotated data exists."""

import random
import re
import string

from tillstream.llm.pii_candidates import CONTEXT_KEYWORDS, UNITS

# Template placeholders: # is a digit, H a hex digit, O an octet (0-255), Y a year, D a day or month, W a word and
# U a word with accented characters.

# Formats that are PII unless the context identifies the number as something else.
_PII_TEMPLATES = {
    "email": [
        "W@W.com",
        "W.##@W#.W.org",
        "U@W.fr",
        "W.U@U.de",
        "W [at] W [dot] com",
        "W(at)W.net",
        "W.W {at} W.es",
    ],
    "ip": [
        "O.O.O.O",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
        "2HHH:HHH:HH:H:HHHH:HH:HHH:HHHH",
        "2HHH:HHH::HH:HHHH",
    ],
    "card": [
        *[
            "4###############",
            "################",
            "#### #### #### ####",
            "####-####-####-####",
        ],
        *["5###.####.####.####", "3### ###### #####"],
    ],
    "phone": [
        *[
            "+1 (###) ###-####",
            "+## ### #######",
            "+1-###-###-####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
        ],
        *[
            "0# ## ## ## ##",
            "0#.##.##.##.##",
            "0## #### ####",
            "0###/#######",
            "(0##) #### ####",
            "00## ### ### ####",
        ],
    ],
}

# Formats that are PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "card": ["#############", "###############", "###################"],
    "phone": ["##########", "###########", "###-####", "### ### ###", "#### ####"],
}

# Negative examples: dates, times, amounts, versions, ISBNs, postcodes, hashes, handles and code.
_NON_PII_TEMPLATES = [
    *[
        "Y-D-D",
        "D.D.Y",
        "D/D/Y",
        "Y-D-D D:##:##",
        "D:##:##",
        "Y-Y",
        "Y Y Y Y",
        "(Y) ###-###",
        "## ## # ### # ## ###",
    ],
    *[
        "# ### ###",
        "##.###.###",
        "3##.4##.5##.6##",
        "######.##",
        "#.###############",
        "0.################",
    ],
    *[
        "#######",
        "########",
        "############",
        "######################",
        "#.#.####.###",
        "##.#.####.##.#",
        "O.O.O",
    ],
    *[
        "978-#-###-#####-#",
        "#####-####",
        "HHa#############fHHH",
        "b################cHH",
        "HH:HH:HH:HH:HH:HH",
    ],
    *["W@W", "W (at) W", "add::face", "::bad", "#:#:#"],
]

_CONNECTORS = [" ", " ", ": ", " no. ", " number ", " is ", " me on ", " at "]


def generate_synthetic_examples(count: int, seed: int) -> list[dict]:
    """Generate ``count`` rows, each with a ``text`` and its ``spans`` of ``kind``, ``start`` and ``end``."""
    rng = random.Random(seed)
    examples = []
    for _ in range(count):
        text, spans = _random_filler(rng), []
        for _ in range(rng.randint(1, 3)):
            kind, prefix, value, suffix = _random_mention(rng)
            text += prefix
            if kind:
                spans.append(
                    {"kind": kind, "start": len(text), "end": len(text) + len(value)}
                )
            text += (
                value
                + suffix
                + rng.choice([" ", " ", " ", ". ", ", ", "\n", "! "])
                + _random_filler(rng)
            )
        examples.append({"text": text.rstrip(), "spans": spans})
    return examples


def _random_mention(rng: random.Random) -> tuple[str | None, str, str, str]:
    """Return a random ``(kind, prefix, value, suffix)``, where ``kind`` is None if the value is not PII."""

    def random_prefix(kind: str) -> str:
        return rng.choice([str.lower, str.title, str.upper])(
            rng.choice(CONTEXT_KEYWORDS[kind])
        ) + rng.choice(_CONNECTORS)

    kind, ambiguous_kind = rng.choice(
        [*_PII_TEMPLATES, *_AMBIGUOUS_TEMPLATES]
    ), rng.choice(list(_AMBIGUOUS_TEMPLATES))
    case_weights = {
        (kind, "", rng.choice(_PII_TEMPLATES[kind]), ""): 5,
        (
            kind,
            random_prefix(kind) if kind in CONTEXT_KEYWORDS else "",
            rng.choice(_PII_TEMPLATES[kind]),
            "",
        ): 2,
        (
            ambiguous_kind,
            random_prefix(ambiguous_kind),
            rng.choice(_AMBIGUOUS_TEMPLATES[ambiguous_kind]),
            "",
        ): 2,
        (None, "", rng.choice(_AMBIGUOUS_TEMPLATES[ambiguous_kind]), ""): 2,
        (
            None,
            "",
            rng.choice(
                _AMBIGUOUS_TEMPLATES[ambiguous_kind] + _PII_TEMPLATES["card"][:2]
            ),
            " " + rng.choice(UNITS),
        ): 1,
        (
            None,
            random_prefix("other"),
            rng.choice(
                _AMBIGUOUS_TEMPLATES[ambiguous_kind] + _PII_TEMPLATES[ambiguous_kind]
            ).lstrip("+"),
            "",
        ): 3,
        (
            None,
            rng.choice(["", "", "", random_prefix(rng.choice(list(CONTEXT_KEYWORDS)))]),
            rng.choice(_NON_PII_TEMPLATES),
            "",
        ): 6,
    }
    kind, prefix, template, suffix = rng.choices(
        list(case_weights), list(case_weights.values())
    )[0]
    return kind, prefix, _fill_template(template, rng), suffix


def _random_filler(rng: random.Random) -> str:
    return _fill_template("W " * rng.choice([0, 1, 3, 5, 8]), rng)


def _fill_template(template: str, rng: random.Random) -> str:
    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "H": lambda: f"{rng.randrange(16):x}",
        "O": lambda: str(rng.randrange(256)),
        "Y": lambda: str(rng.randint(1900, 2050)),
        "D": lambda: f"{rng.randint(1, 12):02}",
        "W": random_word,
        "U": lambda: random_word()
        + rng.choice("éèñüößç")
        + rng.choice(["", random_word()]),
    }
    return re.sub("[#HOYDWU]", lambda match: generators[match[0]](), template)
