"""K-means in exact integer arithmetic, so results are deterministic regardless of partitioning.

Vectors are transformed once and materialized in compact blocks. Each iteration scans the blocks, finds the nearest
centroids with the progressive search in ``hadamard``, and shuffles only one set of partial sums per task.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2, size

from ordermill.llm.arrays import to_matrix
from ordermill.llm.hadamard import nearest_centroids, walsh_hadamard
from ordermill.llm.integers import (
    LONG,
    split_by_magnitude,
    from_bytes,
    to_bytes,
    to_python_ints,
)
from ordermill.llm.vectors import is_finite
from ordermill.llm.workers import BATCH_BYTES, prepare_workers
from ordermill.sources.scratch import materialize

# Partial sums are shuffled as digits of this bit width, so Spark can sum arbitrary-precision integers using longs.
DIGIT_BITS = 32


@dataclass(frozen=True)
class Clustering:
    """The final centroids and a ``(vec_id, cluster, distance)`` assignment per vector. Distances are squared."""

    centroids: list[list[int]]
    assignments: DataFrame


def cluster_vectors(
    vectors: DataFrame, width: int, k: int = 8, rounds: int = 10, seed: int = 0
) -> Clustering:
    """Run k-means on ``vectors(vec_id, vector)``, whose components are integer values of any magnitude.

    The initial centroids are the first ``k`` vectors (or all, if fewer) ordered by SHA-256 of ``<seed>:<vec_id>``.
    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each
    centroid to the floor of its cluster's mean. Empty clusters keep their centroids. Final assignments are computed
    after the last iteration.

    Rows are dropped if the id or vector is null, the vector's length differs from ``width``, or any component is
    null or non-finite. Duplicate rows are each counted and returned. Other columns are ignored, and empty input
    produces no centroids. A final distance that overflows a long raises an error when the assignments are evaluated.
    """
    if min(width, k) < 1 or rounds < 0:
        raise ValueError("width and k must be at least 1, and rounds at least 0")
    prepare_workers(vectors.sparkSession)
    valid_df = vectors.select(col("vec_id").cast("long"), "vector").filter(
        col("vec_id").isNotNull() & (size("vector") == width) & is_finite("vector")
    )
    seed_rows = (
        valid_df.orderBy(sha2(concat(lit(f"{seed}:"), "vec_id"), 256), "vector")
        .limit(k)
        .collect()
    )
    centroids = to_python_ints(
        np.array([row["vector"] for row in seed_rows], object).reshape(-1, width)
    )
    blocks = materialize(
        _transform_batches(valid_df, width), row_group_bytes=BATCH_BYTES
    )
    for _ in range(rounds):
        previous_centroids = centroids
        centroids = _update_centroids(blocks, centroids)
        if np.array_equal(previous_centroids, centroids):
            break
    return Clustering(centroids.tolist(), _assign_clusters(blocks, centroids))


def _compute_spectra(matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row masks and their Walsh-Hadamard spectra, using 64-bit integers where distances cannot overflow."""
    return (
        (mask, walsh_hadamard(values))
        for mask, values in split_by_magnitude(matrix, 2**29 // matrix.shape[1])
    )


def _centroid_spectra(centroids: np.ndarray) -> list[np.ndarray]:
    return [
        spectrum[0]
        for centroid in centroids
        for _, spectrum in _compute_spectra(centroid[None])
    ]


def _transform_batches(vectors: DataFrame, width: int) -> DataFrame:
    """Apply the Walsh-Hadamard transform and return one serialized ``(ids, spectra)`` row per block of vectors."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            for mask, spectra in _compute_spectra(to_matrix(batch["vector"], width)):
                yield pa.record_batch(
                    {"ids": [to_bytes(ids[mask])], "spectra": [to_bytes(spectra)]}
                )

    return vectors.mapInArrow(transform_partition, "ids binary, spectra binary")


def _deserialize_arrays(column: pa.Array) -> Iterator[np.ndarray]:
    return itertools.chain.from_iterable(from_bytes(value.as_py()) for value in column)


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the centroids after one iteration. The transform is linear, so spectra can be summed directly."""
    centroid_spectra = _centroid_spectra(centroids)
    spectrum_size = walsh_hadamard(centroids[:0]).shape[1]
    shape = (len(centroids), 1 + spectrum_size)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        for spectra in (
            spectra
            for batch in batches
            for spectra in _deserialize_arrays(batch["spectra"])
        ):
            clusters = nearest_centroids(spectra, centroid_spectra).clusters
            for cluster in np.unique(clusters):
                members = spectra[clusters == cluster]
                sums[cluster] += to_python_ints(
                    np.append(len(members), members.sum(axis=0))
                )
        return _split_into_digits(sums.ravel())

    digits = blocks.select("spectra").mapInArrow(
        compute_partial_sums, "cell long, shift long, digit long"
    )
    totals = np.zeros(shape, object)
    for cell, shift, digit in (
        digits.groupBy("cell", "shift").agg(F.sum("digit")).collect()
    ):
        totals.flat[cell] += digit << shift
    counts = totals[:, :1]
    sums = walsh_hadamard(totals[:, 1:])[:, : centroids.shape[1]] // spectrum_size
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def _split_into_digits(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split integers into signed digits, so that summing ``digit << shift`` per ``cell`` reconstructs each value."""
    cells = np.arange(len(values))
    signs = np.where(values < 0, -1, 1)
    magnitudes = np.abs(values)
    for shift in range(0, int(magnitudes.max(initial=0)).bit_length(), DIGIT_BITS):
        digits = signs * ((magnitudes >> shift) % 2**DIGIT_BITS).astype(np.int64)
        yield pa.record_batch(
            {"cell": cells, "shift": np.full(len(cells), shift), "digit": digits}
        )


def _assign_clusters(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroid_spectra = _centroid_spectra(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, spectra in zip(
                _deserialize_arrays(batch["ids"]), _deserialize_arrays(batch["spectra"])
            ):
                clusters, distances, _ = nearest_centroids(spectra, centroid_spectra)
                if distances.max() > LONG.max:
                    raise OverflowError(
                        f"the distance of vector {ids[distances.argmax()]} does not fit a long"
                    )
                yield pa.record_batch(
                    {
                        "vec_id": ids,
                        "cluster": clusters,
                        "distance": distances.astype(np.int64),
                    }
                )

    return blocks.mapInArrow(assign, "vec_id long, cluster int, distance long")
