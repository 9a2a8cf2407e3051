"""Isotonic calibration: fit a non-decreasing mapping from model scores to probabilities."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """Piecewise-linear curve through the points ``(scores[i], probabilities[i])``, constant outside their range."""

    scores: tuple[float, ...]
    probabilities: tuple[float, ...]

    @classmethod
    def fit(cls, outcomes: Iterable[tuple[float, float, float]]) -> "Calibration":
        """Fit ``(score, positives, total)`` tuples with the pool adjacent violators algorithm (PAVA).

        Scores must be distinct. Empty input gives a constant probability of 0.5.
        """
        pools: list[tuple[float, float, float, float]] = []
        for score, positives, total in sorted(outcomes):
            min_score = score
            while pools and pools[-1][2] * total >= positives * pools[-1][3]:
                min_score, _, prev_positives, prev_total = pools.pop()
                positives, total = positives + prev_positives, total + prev_total
            pools.append((min_score, score, positives, total))
        points = {
            score: positives / total
            for *bounds, positives, total in pools
            for score in bounds
        } or {0.0: 0.5}
        return cls(tuple(points), tuple(points.values()))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)

    def threshold(self, probability: float) -> float:
        """Return the lowest score that reaches ``probability``: ``-inf`` if all scores do, ``inf`` if none does."""
        upper_idx = int(np.searchsorted(self.probabilities, probability))
        if upper_idx in (0, len(self.scores)):
            return np.inf if upper_idx else -np.inf
        segment = slice(upper_idx - 1, upper_idx + 1)
        return float(
            np.interp(probability, self.probabilities[segment], self.scores[segment])
        )
