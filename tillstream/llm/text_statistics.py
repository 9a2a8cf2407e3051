"""Language-independent text statistics for distinguishing prose from lists, noise and repetition."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm import ragged
from tillstream.llm.words import Words, extend_hashes

STATISTIC_NAMES = (
    "words",
    "characters_per_word",
    "words_per_line",
    "letters",
    "capitals",
    "digits",
    "stops_and_commas",
    "symbols",
    "words_starting_with_symbol",
    "words_equal_to_previous",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
)

_LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _SYMBOL = _KINDS = range(6)
_STOPS_AND_COMMAS = ".,、。，،।"

# Count repeats within tumbling windows of this many words or lines; otherwise every long text would look repetitive.
_REPEAT_WINDOW_SIZE = 100


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``STATISTIC_NAMES``.

    The first three columns are log-scaled sizes and the rest are square roots of ratios. All are 0 for an empty text.
    """
    words = Words.of(texts)
    class_counts = _count_char_classes(texts)
    lines = Words.marked(
        words.data, ragged.from_binary(texts)[1], words.data != ord("\n")
    )
    text_indices = ragged.parent_indices(words.counts)
    hashes = words.hashes()
    non_space_counts = class_counts.sum(axis=0) - class_counts[_SPACE]
    letter_counts = class_counts[_LETTER] + class_counts[_CAPITAL]

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[mask], minlength=len(texts))

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[words.offsets[:-1][words.counts > 0]] = 0
        return shifted

    def sqrt_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.sqrt(numerator / np.maximum(denominator, 1))

    first_bytes = words.data[words.starts]
    trigram_hashes = extend_hashes(lag(extend_hashes(lag(hashes), hashes)), hashes)
    columns = [
        np.log1p(words.counts),
        np.log1p(non_space_counts / np.maximum(words.counts, 1)),
        np.log1p(words.counts / np.maximum(lines.counts, 1)),
        sqrt_ratio(letter_counts, non_space_counts),
        sqrt_ratio(class_counts[_CAPITAL], letter_counts),
        sqrt_ratio(class_counts[_DIGIT], non_space_counts),
        sqrt_ratio(class_counts[_STOP], non_space_counts),
        sqrt_ratio(class_counts[_SYMBOL], non_space_counts),
        sqrt_ratio(
            count_per_text(
                (first_bytes < 128)
                & (_build_char_class_table()[first_bytes] == _SYMBOL)
            ),
            words.counts,
        ),
        sqrt_ratio(count_per_text(hashes == lag(hashes)), words.counts),
        sqrt_ratio(_count_repeats(hashes, words.counts), words.counts),
        sqrt_ratio(_count_repeats(trigram_hashes, words.counts), words.counts),
        sqrt_ratio(_count_repeats(lines.hashes(), lines.counts), lines.counts),
    ]
    return np.column_stack(columns)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a character class lookup table up to U+FFFF. Higher code points are clipped to U+FFFF, a symbol."""

    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return _CAPITAL if category == "Lu" else _LETTER
        if category[0] == "N":
            return _DIGIT
        return (
            _SPACE
            if character.isspace()
            else _STOP if character in _STOPS_AND_COMMAS else _SYMBOL
        )

    return np.array(
        [classify(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    """Return character counts with one row per character class and one column per text."""
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    bin_indices = np.repeat(
        np.arange(len(texts)) * len(_KINDS), pc.utf8_length(texts).to_numpy()
    )
    bin_indices += _build_char_class_table().take(code_points, mode="clip")
    return (
        np.bincount(bin_indices, minlength=len(texts) * len(_KINDS))
        .reshape(-1, len(_KINDS))
        .T
    )


def _count_repeats(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count each text's hashes that repeat within a window. Sort keys pack the window id above 32 bits of the hash."""
    window_counts = -(-counts // _REPEAT_WINDOW_SIZE)
    window_ids = (
        np.repeat(ragged.sizes_to_offsets(window_counts)[:-1], counts)
        + ragged.concat_ranges(0, counts) // _REPEAT_WINDOW_SIZE
    )
    keys = np.sort(window_ids << 32 | (hashes >> 32).view(np.int64))
    return np.bincount(
        ragged.parent_indices(window_counts)[keys[1:][keys[1:] == keys[:-1]] >> 32],
        minlength=len(counts),
    )
