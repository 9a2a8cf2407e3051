"""Detect and redact email addresses, IP addresses, card numbers and phone numbers using only Spark expressions.

High-recall generators produce overlapping candidate spans. Candidates that pass format validation are always kept.
The rest, such as national phone numbers, mistyped card numbers or obfuscated email addresses, are scored by boosted
trees on format and context features, with a threshold per PII kind calibrated on held-out examples. Applying a
detector requires no shuffle.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    format_string,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from tillstream.functions.arrays import bind, prefix_scan
from tillstream.llm.boosting import BoostedTrees
from tillstream.llm.isotonic import Calibration
from tillstream.llm.pii_candidates import KINDS, find_candidates
from tillstream.llm.pii_examples import generate_synthetic_examples
from tillstream.operators.frames import evaluate_once

_EXAMPLES_SCHEMA = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
_NUM_SYNTHETIC_EXAMPLES = 5000

# One in this many examples is held out of training and used for calibration.
_CALIBRATION_DIVISOR = 4


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees that predict a candidate's log odds, with a log-odds redaction threshold for each of ``KINDS``."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        min_probability: float = 0.5,
        max_candidates: int = 100_000,
    ) -> "PiiDetector":
        """Train a detector on ``text`` and its ground-truth ``spans`` of ``kind``, ``start`` and ``end``.

        At most ``max_candidates`` candidates, sampled by hash, are collected to the driver. A span is redacted if
        its calibrated probability of being an exact match is at least ``min_probability``.
        """
        candidates_df = examples.select(
            xxhash64("text").alias("digest"),
            col("spans").alias("truth"),
            inline(find_candidates(col("text"))),
        )
        span = F.struct(_kind_name(col("kind")), "start", "end")
        is_match = exists(
            "truth",
            lambda gold: F.struct(gold["kind"], gold["start"], gold["end"]) == span,
        )
        labelled_df = candidates_df.where("NOT certain").select(
            "digest", "start", "kind", is_match.eqNullSafe(True), "features"
        )
        sample = labelled_df.orderBy("digest", "start", "features").take(max_candidates)
        if not sample:
            raise ValueError("the examples hold no candidate that needs judging")
        digests, _, kinds, labels, features = map(np.array, zip(*sample))
        is_held_out = digests % _CALIBRATION_DIVISOR == 0
        trees = BoostedTrees.fit(features[~is_held_out], labels[~is_held_out])
        margins = trees.margins(features)
        calibration_masks = (
            is_held_out & (kinds == kind) for kind in range(len(KINDS))
        )
        return cls(
            trees,
            tuple(
                _threshold(margins[mask], labels[mask], min_probability)
                for mask in calibration_masks
            ),
        )

    def find(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``spans`` column (see :meth:`spans`). Every row is kept and scored independently."""
        return documents.withColumn("spans", evaluate_once(self.spans(col("text"))))

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

        Null texts, texts without PII and all other columns are unchanged.
        """
        return documents.withColumn(
            "text", redact_spans(col("text"), self.spans(col("text")))
        )

    def spans(self, text: Column) -> Column:
        """Return the detected spans as ``(kind, start, end, certain)``, sorted by start and then in ``KINDS`` order.

        Offsets are zero-based code point positions, with ``end`` exclusive. Spans may overlap, but a span that is
        not ``certain`` is dropped if another span contains it. Null or empty text yields an empty array.
        """

        def is_accepted(candidate: Column) -> Column:
            threshold = get(lit(list(self.thresholds)), candidate["kind"])
            return candidate["certain"] | (
                self.trees.margin(candidate["features"]) >= threshold
            )

        def with_sort_key(span: Column) -> Column:
            sort_key = [span["start"], -span["end"], ~span["certain"]]
            return F.struct(
                *sort_key,
                _fields(span, "start", "kind", "end", "certain").alias("span"),
            )

        def nullify_nested_spans(spans: Column) -> Column:
            return _map_with_max_prior_end(
                spans,
                lambda span, max_prior_end: when(
                    span["certain"] | (span["end"] > max_prior_end), span
                ),
            )

        def with_kind_name(span: Column) -> Column:
            return _fields(span, "kind", "start", "end", "certain").withField(
                "kind", _kind_name(span["kind"])
            )

        sorted_spans = sort_array(
            transform(F.filter(find_candidates(text), is_accepted), with_sort_key)
        )["span"]
        return transform(
            sort_array(array_compact(bind(sorted_spans, nullify_nested_spans))),
            with_kind_name,
        )


@lru_cache(maxsize=1)
def default_detector(spark: SparkSession) -> PiiDetector:
    """Return a detector trained on synthetic examples of common PII formats. It is identical across sessions."""
    examples = from_json(
        lit(json.dumps(generate_synthetic_examples(_NUM_SYNTHETIC_EXAMPLES, seed=0))),
        _EXAMPLES_SCHEMA,
    )
    return PiiDetector.fit(spark.range(0, 1, 1, 1).select(inline(examples)))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with the placeholder for its kind.

    ``spans`` must be sorted by start. Overlapping spans share one placeholder.
    """

    def replace_spans(bound_spans: Column, utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte-order mark (BOM) so the decoder does not consume one that is part of the text.
            segment = substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

        def build_redacted_segment(span: Column, max_prior_end: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= max_prior_end,
                concat(slice_text(max_prior_end, span["start"]), placeholder),
            )

        suffix = slice_text(array_max(bound_spans["end"]), length(text))
        return concat(
            array_join(
                _map_with_max_prior_end(bound_spans, build_redacted_segment), ""
            ),
            suffix,
        )

    def redact_if_any(bound_spans: Column) -> Column:
        # UTF-32 allows constant-time indexing, whereas UTF-8 would be scanned from the start for every span.
        redacted = bind(
            encode(make_valid_utf8(text), "UTF-32"),
            lambda utf32_text: replace_spans(bound_spans, utf32_text),
        )
        return when(size(bound_spans) > 0, redacted).otherwise(text)

    return bind(spans, redact_if_any)


def _map_with_max_prior_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(span, max_prior_end)`` to each span, passing the maximum end of the preceding spans, or 0."""

    def map_spans(max_ends: Column) -> Column:
        return transform(
            spans,
            lambda span, index: func(span, coalesce(get(max_ends, index - 1), lit(0))),
        )

    return bind(prefix_scan(spans["end"], greatest), map_spans)


def _fields(struct: Column, *names: str) -> Column:
    return F.struct([struct[name].alias(name) for name in names])


def _kind_name(kind_index: Column) -> Column:
    return get(lit(list(KINDS)), kind_index)


def _threshold(margins: np.ndarray, labels: np.ndarray, probability: float) -> float:
    """Return the margin at which the calibrated probability reaches ``probability``.

    Falls back to the uncalibrated log odds if ``labels`` does not contain both classes.
    """
    if labels.all() or not labels.any():
        return float(np.log(probability / (1 - probability)))
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    return Calibration.fit(
        zip(unique_margins, np.bincount(inverse, labels), np.bincount(inverse))
    ).threshold(probability)
