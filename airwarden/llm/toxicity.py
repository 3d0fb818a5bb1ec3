"""Toxicity scores from a linear classifier on character n-grams scaled by naive Bayes ratios (Wang and Manning, 2012).

N-gram features are binary and are not normalised by text length, so an insult has the same weight in a long text as in
a short one. Digits and symbols are treated as ordinary characters, and the shorter n-grams cross word boundaries, so
the model can learn obfuscated spellings and word order.
"""

import functools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.llm.rows import sample_labelled_texts
from airwarden.llm.texts import (
    NgramSet,
    iter_character_ngrams,
    iter_text_chunks,
    count_ngrams,
    distinct,
    group_into_lists,
    offsets_to_parent_indices,
    make_chunked_text_udf,
)
from airwarden.sources.files import Scratch

# Chi-squared critical value for p = 0.0001 with one degree of freedom.
_SIGNIFICANCE_THRESHOLD = 15.14


@dataclass(frozen=True)
class ToxicityModel:
    orders: Sequence[int]
    spanning: int
    grams: np.ndarray
    """The sorted hashes of the n-grams in the model's vocabulary."""
    weights: np.ndarray
    """For each n-gram, its coefficient times its log-count ratio."""
    bias: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic, assuming equal class priors.

        Null and empty texts have no n-grams and are scored from the bias alone. Identical texts get identical scores.
        Does not require a shuffle.
        """
        vocabulary = NgramSet(self.grams)

        def predict_proba(texts: pa.Array) -> pa.Array:
            text_indices, feature_indices = _find_known_ngrams(
                texts, self.orders, self.spanning, vocabulary
            )
            return pa.array(
                _sigmoid(
                    self.bias
                    + np.bincount(
                        text_indices, self.weights[feature_indices], len(texts)
                    )
                )
            )

        return docs.withColumn(
            "score",
            make_chunked_text_udf(predict_proba, "double")(F.make_valid_utf8(text_col)),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    orders: Sequence[int] = (4, 5, 6, 7, 8),
    spanning: int = 5,
    max_documents: int = 20_000,
    smoothing: float = 8.0,
    penalty: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on the full texts of at most ``max_documents`` labelled documents; see ``sample_labelled_texts``.

    Spark counts every n-gram by class; those of up to ``spanning`` characters may cross word boundaries. N-grams whose
    counts differ significantly become the features of a logistic regression with the given L2 ``penalty``. The class
    balance of the training set says little about an individual text, so the prior log-odds are subtracted from the
    bias. With fewer than two classes, every text scores the smoothed fraction of toxic examples, which is 0.5 for an
    empty training set.
    """
    with Scratch() as scratch:
        train_df = scratch.materialize(
            sample_labelled_texts(
                docs, labels, label_col, max_documents, id_col, text_col
            )
        )
        count_batches = functools.partial(_count_ngrams, orders, spanning)
        partial_counts_df = train_df.mapInArrow(
            count_batches, "gram bigint, toxic bigint, clean bigint"
        )
        counts_df = partial_counts_df.groupBy("gram").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
        ngram_hashes, ratios = _log_count_ratios(
            scratch.materialize(counts_df), smoothing
        )
        vocabulary = NgramSet(ngram_hashes)

        def extract_features(texts: pa.Array) -> pa.Array:
            text_indices, feature_indices = _find_known_ngrams(
                texts, orders, spanning, vocabulary
            )
            return group_into_lists(
                text_indices, pa.array(feature_indices, pa.int32()), len(texts)
            )

        table = train_df.select(
            "label",
            make_chunked_text_udf(extract_features, "array<int>")("text").alias(
                "features"
            ),
        ).toArrow()
    feature_lists = table["features"].combine_chunks()
    row_indices = offsets_to_parent_indices(feature_lists.offsets.to_numpy())
    feature_indices = feature_lists.flatten().to_numpy()
    coefficients, bias = _logistic_regression(
        row_indices, feature_indices, ratios, table["label"].to_numpy(), penalty
    )
    balanced_bias = (
        bias - _log_odds(table["label"].to_numpy()) if len(ngram_hashes) else bias
    )
    return ToxicityModel(
        tuple(orders), spanning, ngram_hashes, coefficients * ratios, balanced_bias
    )


def _count_ngrams(
    orders: Sequence[int], spanning: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's n-gram document frequencies by class. Spark sums them, since it can spill to disk."""
    for batch in batches:
        labels = batch["label"].to_numpy().astype(np.int64)
        for row_slice, texts in iter_text_chunks(batch["text"]):
            text_indices, ngram_hashes, _ = count_ngrams(
                texts, orders, spanning=spanning
            )
            toxic = labels[row_slice][text_indices]
            yield from _sum_counts(
                pa.table({"gram": ngram_hashes, "toxic": toxic, "clean": 1 - toxic})
            ).to_batches()


def _sum_counts(counts: pa.Table) -> pa.Table:
    sums = counts.group_by("gram", use_threads=False).aggregate(
        [("toxic", "sum"), ("clean", "sum")]
    )
    return sums.select(["gram", "toxic_sum", "clean_sum"]).rename_columns(
        counts.column_names
    )


def _log_count_ratios(
    counts_df: DataFrame, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the n-grams that pass a G-test, and their toxic-to-clean log-count ratios."""
    toxic_total, clean_total = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return np.empty(0, np.int64), np.empty(0)
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_fraction = toxic_total / (toxic_total + clean_total)

    def g_test_term(observed: Column, expected_fraction: float) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / ((toxic + clean) * expected_fraction)),
        ).otherwise(0)

    # Smooth each class in proportion to its size, so that the log ratio is zero when there is no evidence.
    ratio = F.log(
        (toxic / toxic_fraction + smoothing)
        / (clean / (1 - toxic_fraction) + smoothing)
    )
    stats_df = counts_df.select(
        "gram",
        ratio.alias("ratio"),
        (
            g_test_term(toxic, toxic_fraction) + g_test_term(clean, 1 - toxic_fraction)
        ).alias("g"),
    )
    table = (
        stats_df.where(F.col("g") >= _SIGNIFICANCE_THRESHOLD).toArrow().sort_by("gram")
    )
    return table["gram"].to_numpy(), table["ratio"].to_numpy()


def _find_known_ngrams(
    texts: pa.Array, orders: Sequence[int], spanning: int, vocabulary: NgramSet
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs for the vocabulary n-grams found in the texts."""
    pairs = []
    for text_indices, ngram_hashes, is_valid in iter_character_ngrams(
        texts, orders, spanning
    ):
        positions, feature_indices = vocabulary.find(ngram_hashes)
        pairs.append(
            distinct(
                (text_indices[positions] << 32 | feature_indices)[is_valid[positions]]
            )
        )
    return np.divmod(distinct(np.concatenate(pairs)), 1 << 32)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _logistic_regression(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit coefficients and a bias on a sparse matrix with the value ``scales[feature]`` at each (row, feature) pair."""
    prior = np.append(np.zeros(len(scales)), _log_odds(labels))
    penalties = np.append(np.full(len(scales), penalty), 0.01)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        margins = parameters[-1] + np.bincount(
            row_indices, (parameters[:-1] * scales)[feature_indices], len(labels)
        )
        errors = _sigmoid(margins) - labels
        offset = parameters - prior
        loss = (
            np.logaddexp(0, margins) - labels * margins
        ).sum() + penalties @ offset**2 / 2
        return (
            loss,
            np.append(
                np.bincount(feature_indices, errors[row_indices], len(scales)) * scales,
                errors.sum(),
            )
            + penalties * offset,
        )

    parameters = _minimize(loss_and_gradient, prior) if len(scales) else prior
    return parameters[:-1], float(parameters[-1])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
) -> np.ndarray:
    """Minimize a smooth, strictly convex objective using L-BFGS with a backtracking line search."""
    point, (loss, gradient), history = initial_point, objective(initial_point), []
    for _ in range(300):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -(gradient @ direction) < 1e-7 * max(loss, 1):
            break
        while (trial := objective(point + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        history = [*history[-9:], (direction, trial[1] - gradient)]
        point, (loss, gradient) = point + direction, trial
    return point
