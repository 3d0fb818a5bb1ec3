"""Inverted lists with product-quantised residuals (Jégou, Douze and Schmid, 2011), for unit vectors."""

import math
from dataclasses import dataclass

import numpy as np

_SUBSPACE_WIDTH = 4
_CODEWORDS = 256
_SAMPLE_ROWS_PER_LIST = 8
_HELD_OUT_SHARE = 0.25
_CODEBOOK_ROWS = 8_192
_TRIAL_PAIRS = 4_096
_ROW_BATCH_SIZE = 1_024
_SKETCH_STEPS = 7
_SKETCH_ERROR_UNIT = 0.01


@dataclass(frozen=True)
class Quantizer:
    centroids: np.ndarray
    codebooks: np.ndarray
    """The codewords used to quantise residuals, one codebook per subspace."""
    probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        population: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> "Quantizer":
        """Fit on a shuffled sample, choosing enough probes to reach ``recall`` for pairs at the cosine threshold.

        The probe count is estimated on held-out rows. A training row pulls its centroid towards itself, so its
        neighbours fall in the same inverted list far more often than those of unseen rows do.
        """
        rng = np.random.default_rng(seed)
        points = sample.astype(np.float32)
        list_count = max(
            1,
            min(round(math.sqrt(population) / 2), len(points) // _SAMPLE_ROWS_PER_LIST),
        )
        held_out_points, train_points = np.split(
            points, [int(len(points) * _HELD_OUT_SHARE)]
        )
        centroids = _k_means(train_points, list_count, rng)
        subsample = points[:_CODEBOOK_ROWS]
        residuals = _split_subspaces(
            subsample - centroids[_nearest(subsample, centroids)]
        )
        codebooks = np.stack(
            [
                _k_means(subvectors, min(_CODEWORDS, len(subsample)), rng)
                for subvectors in residuals
            ]
        )
        return cls(
            centroids,
            codebooks,
            _estimate_probe_count(held_out_points, centroids, min_cosine, recall, rng),
        )

    def encode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted lists to probe (its assigned list first), PQ codes and reconstruction error."""
        points = unit_vectors.astype(np.float32)
        list_ids = np.argsort(
            _partial_squared_distances(points, self.centroids), axis=1
        )[:, : self.probes]
        residuals = _split_subspaces(points - self.centroids[list_ids[:, 0]])
        codes = np.stack(
            [
                _nearest(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks, strict=True)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            list_ids.astype(np.int32),
            codes.T.astype(np.uint8),
            np.sqrt((errors**2).sum(axis=(0, 2))),
        )

    def squared_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's encoded vectors to exact queries, with one lookup per subspace."""
        residuals = _split_subspaces(
            queries.astype(np.float32) - self.centroids[list_id]
        )
        distances = np.tile((residuals**2).sum(axis=(0, 2)), (len(codes), 1))
        for subvectors, codebook, subspace_codes in zip(
            residuals, self.codebooks, codes.T, strict=True
        ):
            lookup_table = (-2 * codebook) @ subvectors.T
            lookup_table += (codebook**2).sum(axis=1)[:, None]
            distances += lookup_table[subspace_codes]
        return distances


def encode_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Encode each vector as bytes: four bits per coordinate, followed by the reconstruction error, rounded up."""
    quantized = np.rint(
        unit_vectors * (_SKETCH_STEPS / np.abs(unit_vectors).max(axis=1, keepdims=True))
    )
    errors = np.linalg.norm(
        unit_vectors - quantized / np.linalg.norm(quantized, axis=1, keepdims=True),
        axis=1,
    )
    nibbles = np.pad(
        quantized + _SKETCH_STEPS, ((0, 0), (0, unit_vectors.shape[1] % 2))
    ).astype(np.uint8)
    error_bytes = np.ceil(errors / _SKETCH_ERROR_UNIT).astype(np.uint8)
    return np.column_stack([nibbles[:, ::2] << 4 | nibbles[:, 1::2], error_bytes])


def decode_sketches(
    sketches: np.ndarray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode sketches into unit vectors and an upper bound on each vector's reconstruction error."""
    nibbles = np.stack([sketches[:, :-1] >> 4, sketches[:, :-1] & 15], axis=2).reshape(
        len(sketches), -1
    )
    quantized = nibbles[:, :dimension].astype(np.float32) - _SKETCH_STEPS
    return quantized / np.linalg.norm(quantized, axis=1, keepdims=True), sketches[
        :, -1
    ] * np.float32(_SKETCH_ERROR_UNIT)


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    padded = np.pad(points, ((0, 0), (0, -points.shape[1] % _SUBSPACE_WIDTH)))
    return np.ascontiguousarray(
        padded.reshape(len(points), -1, _SUBSPACE_WIDTH).transpose(1, 0, 2)
    )


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances to the centroids, omitting each point's own squared norm."""
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    return distances


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    starts = range(0, len(points), _ROW_BATCH_SIZE)
    return np.concatenate(
        [
            _partial_squared_distances(
                points[start : start + _ROW_BATCH_SIZE], centroids
            ).argmin(axis=1)
            for start in starts
        ]
    )


def _k_means(
    points: np.ndarray,
    cluster_count: int,
    rng: np.random.Generator,
    iterations: int = 8,
) -> np.ndarray:
    centroids = points[rng.choice(len(points), cluster_count, replace=False)]
    for _ in range(iterations):
        assignments = _nearest(points, centroids)
        sizes = np.bincount(assignments, minlength=cluster_count)[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, column, cluster_count) for column in points.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids).astype(
            np.float32
        )
    return centroids


def _estimate_probe_count(
    points: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the probes needed for ``recall`` by rotating sample vectors towards others to form pairs at ``min_cosine``.

    A pair is found if either vector probes the other's list. If the sample is too small, all lists are probed.
    """
    if math.perm(len(points), 2) < _TRIAL_PAIRS:
        return len(centroids)
    indices = rng.integers(len(points), size=_TRIAL_PAIRS)
    anchors = points[indices]
    targets = points[
        (indices + rng.integers(1, len(points), size=_TRIAL_PAIRS)) % len(points)
    ]
    orthogonal = targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    neighbours = (
        min_cosine * anchors + math.sqrt(max(0.0, 1 - min_cosine**2)) * orthogonal
    )
    a = _partial_squared_distances(anchors, centroids)
    b = _partial_squared_distances(neighbours.astype(np.float32), centroids)

    def count_probes(
        query_distances: np.ndarray, target_distances: np.ndarray
    ) -> np.ndarray:
        return (
            query_distances
            <= np.take_along_axis(
                query_distances, target_distances.argmin(axis=1)[:, None], axis=1
            )
        ).sum(axis=1)

    return int(
        np.quantile(
            np.minimum(count_probes(a, b), count_probes(b, a)), recall, method="higher"
        )
    )
