"""Exact nearest-centroid search in the Walsh-Hadamard domain.

The transform uses only addition and subtraction, so it preserves integers, and it scales every squared
distance by the number of coefficients. A partial sum over the leading coefficients is therefore a lower bound on
the distance, and a tight one when adjacent components are similar (Lu, Pan and Sun, "Efficient Codeword Search
Algorithm Based on Hadamard Transform", 2000).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FIRST_BAND, WIDEST_BAND = 8, 16


def walsh_hadamard(matrix: np.ndarray) -> np.ndarray:
    """Transform each row, zero-padded to a power of two, and return the coefficients in sequency order.

    Applying the transform twice returns the original rows, scaled by the number of coefficients.
    """
    n_rows = len(matrix)
    n_stages = max(matrix.shape[1] - 1, 0).bit_length()
    spectra = np.zeros((n_rows, 2**n_stages, 1), matrix.dtype)
    spectra[:, : matrix.shape[1], 0] = matrix
    for stage in range(n_stages):
        # Butterfly step: merge adjacent segments, extending each Walsh function without and with a sign change.
        left = spectra[:, 0::2]
        right = spectra[:, 1::2] * np.resize([1, -1], 2**stage).astype(matrix.dtype)
        spectra = np.stack([left + right, left - right], axis=-1).reshape(
            n_rows, left.shape[1], 2 << stage
        )
    return spectra[:, 0]


def _band_slices(n_coeffs: int) -> list[slice]:
    starts = [
        0,
        FIRST_BAND,
        *range(WIDEST_BAND, n_coeffs, max(WIDEST_BAND, n_coeffs // 8)),
    ]
    return [
        slice(start, end)
        for start, end in zip(starts, [*starts[1:], n_coeffs])
        if start < n_coeffs
    ]


class CentroidAssignments(NamedTuple):
    """Each vector's centroid index and squared distance, plus the total number of coefficient differences computed."""

    clusters: np.ndarray
    distances: np.ndarray
    differences: int


def nearest_centroids(
    vectors: np.ndarray, centroids: Sequence[np.ndarray]
) -> CentroidAssignments:
    """Assign each vector to its nearest centroid, breaking ties by lowest index.

    Both inputs must already be transformed. Squared differences are accumulated in bands, from coarse to fine.
    A centroid is pruned for a vector once the partial distance strictly exceeds the best distance so far.
    Otherwise the full distance is computed.
    """
    n_vectors, n_coeffs = vectors.shape
    best_dist = (
        np.square(vectors - centroids[0])
        .sum(axis=1)
        .astype(np.result_type(vectors, *centroids))
    )
    clusters = np.zeros(n_vectors, np.int32)
    n_diffs = vectors.size
    for cluster_id, centroid in enumerate(centroids[1:], 1):
        active = np.arange(n_vectors)
        partial_dist = np.zeros(n_vectors, np.int64)
        for band in _band_slices(n_coeffs):
            diffs = vectors[active, band] - centroid[band]
            partial_dist = partial_dist + np.einsum("ij,ij->i", diffs, diffs)
            n_diffs += diffs.size
            within_bound = partial_dist <= best_dist[active]
            active = active[within_bound]
            partial_dist = partial_dist[within_bound]
        is_closer = partial_dist < best_dist[active]
        clusters[active[is_closer]], best_dist[active[is_closer]] = (
            cluster_id,
            partial_dist[is_closer],
        )
    return CentroidAssignments(clusters, best_dist // n_coeffs, n_diffs)
