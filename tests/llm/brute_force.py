"""Pure-Python reference implementations of the corpus operators. Documents are ``(doc_id, text)`` pairs."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash

BEGIN, END = ("begin",), ("end",)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text):
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def simhash(text, width=4):
    tokens = split_lowercase_words(text)
    shingles = (
        [
            tokens[start : start + width]
            for start in range(max(1, len(tokens) - width + 1))
        ]
        if tokens
        else []
    )
    hash_counts = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def groups(fingerprints, max_distance):
    """Map each fingerprint to its connected component, linking all pairs within Hamming distance ``max_distance``."""
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for left, right in combinations(components, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_duplicate_positions(documents, width):
    """For each document, return the word positions covered by n-grams that also occur under a smaller document ID."""

    def get_ngrams(text):
        tokens = split_words(text)
        return [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    min_doc_id = {}
    for doc_id, text in documents:
        for ngram in get_ngrams(text) if doc_id is not None else []:
            min_doc_id[ngram] = min(doc_id, min_doc_id.get(ngram, doc_id))
    return [
        {
            start + offset
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_id[ngram] < doc_id
            for offset in range(width)
        }
        for doc_id, text in documents
    ]


def passes_luhn(digits):
    weighted_digits = [
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    ]
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def find_unambiguous_pii_spans(text):
    """Return ``(kind, start, end)`` spans of PII that can be identified by format alone."""

    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda v: all(int(octet) <= 255 for octet in v.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 12 <= len(extract_digits(v)) <= 19
            and passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


class KneserNey:
    """In-memory interpolated modified Kneser-Ney model. Texts are left-padded with ``order - 1`` ``BEGIN`` tokens."""

    def __init__(self, texts, order):
        self.order = order
        self.tokens = Counter(
            token for text in texts for token in [*split_lowercase_words(text), END]
        )
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self._grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.followers = defaultdict(Counter)
        for counts in self.counts.values():
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][count] += 1
        self.discounts = {
            n: self._discounts(Counter(counts.values()))
            for n, counts in self.counts.items()
        }

    def _grams(self, text):
        padded = [BEGIN] * (self.order - 1) + split_lowercase_words(text) + [END]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(padded) - self.order + 1)
        ]

    @staticmethod
    def _discounts(count_of_counts):
        if all(count_of_counts[count] for count in (1, 2, 3, 4)):
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimates = [
                count
                - (count + 1)
                * scale
                * count_of_counts[count + 1]
                / count_of_counts[count]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count_of_counts = self.followers.get(ngram[:-1])
        if not count_of_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = self.counts[len(ngram)][ngram]
        discounted_mass = sum(
            discounts[min(freq, 3)] * num_ngrams
            for freq, num_ngrams in count_of_counts.items()
        )
        total = sum(freq * num_ngrams for freq, num_ngrams in count_of_counts.items())
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self._grams(text))

    def base_score(self, text):
        total = self.tokens.total() + 0.5 * (len(self.tokens) + 1)
        return sum(
            math.log10((self.tokens[token] + 0.5) / total)
            for token in [*split_lowercase_words(text), END]
        )
