"""Document quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, "Random Features for Large-Scale Kernel Machines", 2007) approximate a
Gaussian kernel, which reduces fitting to linear least squares. The normal equations have a fixed size and can be
summed across partitions, so the model trains on every labelled document. They are accumulated per fold to give each
document an out-of-fold score, and the isotonic calibration is fitted on those scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, stddev_pop, xxhash64

from tillstream.llm.isotonic import Calibration
from tillstream.llm.runtime import select_id_and_text, with_text_columns
from tillstream.llm.text_statistics import STATISTIC_NAMES, compute_statistics
from tillstream.operators import lookups
from tillstream.session import materialise

_FOLDS = 4
_ROWS_PER_TASK = 50_000
_SUMS_PER_TASK = 32

# Lower bound on the standard deviation, so that scaling does not amplify noise in near-constant statistics.
_LEAST_SPREAD = 0.1

# Calibration scores are clipped to [-1, 2] and binned in steps of 1/500 to bound the rows collected to the driver.
_STEPS_PER_UNIT = 500


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose dot products approximate a Gaussian kernel, plus a constant intercept term.

    The kernel extrapolates poorly beyond the training data, so statistics are first clipped to the lower and upper
    ``limits``.
    """

    limits: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, limits: np.ndarray, bandwidths: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``count`` random features for the kernel ``exp(-|(x - y) / bandwidths|**2 / 2)``."""
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((len(bandwidths), count)) / bandwidths[:, None]
        return cls(limits, directions, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        cosine_features = np.cos(
            rows.clip(*self.limits) @ self.directions + self.phases
        ) * math.sqrt(2 / len(self.phases))
        return np.column_stack([cosine_features, np.ones(len(rows))])


@dataclass(frozen=True)
class QualityClassifier:
    """Scores the quality of a document using only its text."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        n_features: int = 384,
        ridge: float = 0.05,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on all documents labelled 0 or 1 in ``labels``, a table of ``(doc_id, quality)``.

        Null ids, null labels and texts without words are ignored. Multiple labels for one id are averaged, and
        documents are not deduplicated. With no labelled documents the model predicts 0.5; with a single class, it
        predicts that class.
        """
        examples = materialise(_build_training_examples(documents, labels))
        agg_exprs = (
            agg_func(name)
            for agg_func in (F.min, F.max, stddev_pop)
            for name in STATISTIC_NAMES
        )
        count, *agg_values = examples.agg(F.count("*"), *agg_exprs).first()
        *limits, stddevs = np.nan_to_num(np.array(agg_values, float)).reshape(3, -1)
        bandwidths = np.maximum(stddevs, _LEAST_SPREAD) * math.sqrt(
            len(STATISTIC_NAMES)
        )
        features = FourierFeatures.draw(np.array(limits), bandwidths, n_features, seed)
        weights = _fit_ridge_weights(examples, count, features, ridge)
        return cls(features, weights[0], _calibrate(examples, features, weights[1:]))

    def score(self, documents: DataFrame, column: str = "score") -> DataFrame:
        """Add or replace ``column`` with the probability of label 1. Null, empty or blank texts score 0."""

        def predict_probabilities(texts: pa.Array) -> dict:
            stats = compute_statistics(texts)
            return {
                column: self.calibration(self.features(stats) @ self.weights)
                * (stats[:, STATISTIC_NAMES.index("words")] > 0)
            }

        return with_text_columns(documents, predict_probabilities, {column: "double"})


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the fold, label and statistics of each labelled document.

    The text column is never shuffled, regardless of the number of labels.
    """
    valid_labels_df = labels.where("quality IN (0, 1)")
    texts_df = select_id_and_text(documents)
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(
        avg("quality").alias("label")
    )
    add_statistics = partial(
        with_text_columns,
        compute=_compute_feature_columns,
        types=dict.fromkeys(STATISTIC_NAMES, "double"),
    )
    if valid_labels_df.count() <= lookups.MAX_BROADCAST_ROWS:
        labelled_df = add_statistics(texts_df.join(broadcast(mean_labels_df), "doc_id"))
    else:
        labelled_df = (
            add_statistics(texts_df).drop("text").join(mean_labels_df, "doc_id")
        )
    # Duplicate texts hash to the same fold, which prevents leakage into the out-of-fold scores.
    return labelled_df.where("words > 0").select(
        pmod(xxhash64(*STATISTIC_NAMES), lit(_FOLDS)), "label", *STATISTIC_NAMES
    )


def _compute_feature_columns(texts: pa.Array) -> dict:
    return dict(zip(STATISTIC_NAMES, compute_statistics(texts).T))


def _examples_to_numpy(
    examples: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    folds, labels, *stat_columns = (column.to_numpy() for column in examples.columns)
    return folds, labels, np.column_stack(stat_columns)


def _fit_ridge_weights(
    examples: DataFrame, count: int, features: FourierFeatures, ridge: float
) -> np.ndarray:
    """Return one row of weights trained on all folds, followed by one row trained with each fold held out.

    For features ``Z`` and labels ``y``, ``Z'[Z y]`` is summed per fold within each task and then merged by tree
    aggregation. The final task also solves the normal equations, because they take megabytes and collecting them
    to the driver would make Spark copy them many times.
    """
    shape = (_FOLDS, len(features.phases) + 1, len(features.phases) + 2)
    if not count:
        return np.zeros((_FOLDS + 1, shape[1]))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for folds, labels, stats in map(_examples_to_numpy, batches):
            for fold in range(_FOLDS):
                design_matrix = features(stats[folds == fold])
                sums[fold] += design_matrix.T @ np.column_stack(
                    [design_matrix, labels[folds == fold]]
                )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        buffers = (value.as_py() for batch in batches for value in batch["sums"])
        return sum(
            (np.frombuffer(buffer).reshape(shape) for buffer in buffers),
            np.zeros(shape),
        )

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"sums": [merge_partial_sums(batches).tobytes()]})

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold_sums = merge_partial_sums(batches)
        total = fold_sums.sum(axis=0)
        yield pa.record_batch(
            {
                "weights": [
                    _solve_ridge(equations, ridge)
                    for equations in (total, *(total - fold_sums))
                ]
            }
        )

    num_partitions = count // _ROWS_PER_TASK + 1
    partial_sums_df = examples.repartition(num_partitions).mapInArrow(
        accumulate, "sums binary"
    )
    while num_partitions > _SUMS_PER_TASK:
        num_partitions = math.ceil(num_partitions / _SUMS_PER_TASK)
        partial_sums_df = partial_sums_df.repartition(num_partitions).mapInArrow(
            combine, "sums binary"
        )
    weights_df = partial_sums_df.repartition(1).mapInArrow(
        solve, "weights array<double>"
    )
    return np.array([row.weights for row in weights_df.collect()])


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> Calibration:
    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for folds, labels, stats in map(_examples_to_numpy, batches):
            scores = (features(stats) @ out_of_fold_weights.T)[
                np.arange(len(folds)), folds
            ]
            bins = np.rint(scores.clip(-1, 2) * _STEPS_PER_UNIT).astype(np.int64)
            yield pa.record_batch({"step": bins, "label": labels})

    grouped_by_bin = examples.mapInArrow(
        score_out_of_fold, "step long, label double"
    ).groupBy(col("step") / _STEPS_PER_UNIT)
    return Calibration.fit(grouped_by_bin.agg(F.sum("label"), F.count("*")).collect())
