"""Quality scores from kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing the regression to a small
linear system that is accumulated per partition. Isotonic regression then calibrates the scores to probabilities.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwarden.llm.rows import sample_labelled_texts
from airwarden.llm.text_statistics import STATISTIC_NAMES, text_statistics
from airwarden.llm.texts import as_lists, make_chunked_text_udf
from airwarden.sources.files import Scratch

_ACCUMULATION_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose dot products approximate a Gaussian kernel on the standardised statistics."""

    means: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        means: np.ndarray,
        stddevs: np.ndarray,
        count: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(means), count // 2)
        )
        return cls(means, normal_samples / (bandwidth * stddevs[:, None]))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.means) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    """Ridge scores at the breakpoints of the piecewise linear calibration curve."""
    probabilities: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability that the full text is high quality. Requires no shuffle.

        Null, empty and blank texts score 0. Identical texts get identical scores.
        """
        features = self.features
        weights = self.weights
        knots = self.knots
        probabilities = self.probabilities

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            statistics = text_statistics(texts)
            scores = np.interp(
                (features(statistics) * weights).sum(axis=1), knots, probabilities
            )
            return pa.array(
                np.where(statistics[:, STATISTIC_NAMES.index("words")] > 0, scores, 0.0)
            )

        return docs.withColumn(
            "score",
            make_chunked_text_udf(predict_probabilities, "double")(
                F.make_valid_utf8(text_col)
            ),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_documents: int = 50_000,
    feature_count: int = 512,
    bandwidth: float = 5.0,
    penalty: float = 0.01,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model on the full texts of at most ``max_documents`` labelled documents; see ``sample_labelled_texts``.

    ``bandwidth`` is the kernel width in standard deviations. Calibration uses leave-one-out scores because in-sample
    scores would be overconfident. If the training set has only one class, every non-blank text gets that label as its
    score. If it is empty, every non-blank text scores 0.5.
    """
    with Scratch() as scratch:
        texts = sample_labelled_texts(
            docs, labels, label_col, max_documents, id_col, text_col
        )
        statistics_udf = make_chunked_text_udf(
            lambda chunk: as_lists(text_statistics(chunk)), "array<double>"
        )
        examples = scratch.materialize(
            texts.select(statistics_udf("text").alias("statistics"), "label")
        )
        count, positive_rate, means, stddevs = _compute_moments(examples)
        features = FourierFeatures.draw(means, stddevs, feature_count, bandwidth, seed)
        if not count or positive_rate in (0, 1):
            constant_score = np.array([positive_rate if count else 0.5])
            return QualityModel(
                features,
                np.zeros(2 * (feature_count // 2)),
                np.zeros(1),
                constant_score,
            )

        examples = examples.coalesce(math.ceil(count / _ACCUMULATION_BATCH_SIZE))
        partial_sums = examples.mapInArrow(
            functools.partial(_accumulate_normal_equations, features, positive_rate),
            "sums binary",
        )
        equations = sum(np.frombuffer(row.sums) for row in partial_sums.collect())
        equations = equations.reshape(2 * (feature_count // 2), -1)
        # Avoid np.linalg.inv: OpenBLAS can deadlock in LU factorisation after a fork, which launching the JVM requires.
        eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
        inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
        weights = inverse @ equations[:, -1]

        score_partition = functools.partial(
            _score_leave_one_out, features, positive_rate, weights, inverse
        )
        scores = scratch.materialize(
            examples.mapInArrow(score_partition, "score double, label double")
        )
        calibration = IsotonicRegression(featuresCol="score").fit(scores)
    return QualityModel(
        features,
        weights,
        calibration.boundaries.toArray(),
        calibration.predictions.toArray(),
    )


def _build_design_matrix(
    features: FourierFeatures, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    statistics = (
        batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
    )
    return features(statistics), batch["label"].to_numpy().astype(float)


def _compute_moments(
    examples: DataFrame,
) -> tuple[int, float | None, np.ndarray, np.ndarray]:
    """Return the example count, the positive label rate, and each statistic's mean and standard deviation."""
    statistic_cols = [
        F.col("statistics")[index] for index in range(len(STATISTIC_NAMES))
    ]
    count, positive_rate, means, stddevs = examples.agg(
        F.count("*"),
        F.avg("label"),
        F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in statistic_cols)),
        # Floor the standard deviation so that a near-constant statistic cannot dominate after standardisation.
        F.array(
            *(
                F.greatest(F.stddev_pop(column), F.lit(0.05))
                for column in statistic_cols
            )
        ),
    ).first()
    return count, positive_rate, np.array(means), np.array(stddevs)


def _accumulate_normal_equations(
    features: FourierFeatures, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's Gram matrix, with the right-hand side appended as the last column."""
    sums = None
    for batch in batches:
        for start in range(0, batch.num_rows, 2_000):
            design, labels = _build_design_matrix(features, batch.slice(start, 2_000))
            chunk_sums = design.T @ np.column_stack([design, labels - share])
            sums = chunk_sums if sums is None else sums + chunk_sums
    if sums is not None:
        yield pa.record_batch({"sums": [sums.tobytes()]})


def _score_leave_one_out(
    features: FourierFeatures,
    share: float,
    weights: np.ndarray,
    inverse: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the score that each example would get from a regression fitted without it."""
    for batch in batches:
        for start in range(0, batch.num_rows, 2_000):
            design, labels = _build_design_matrix(features, batch.slice(start, 2_000))
            leverage = (design @ inverse * design).sum(axis=1)
            scores = (design @ weights - leverage * (labels - share)) / (1 - leverage)
            yield pa.record_batch({"score": scores, "label": labels})
