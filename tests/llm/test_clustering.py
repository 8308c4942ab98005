import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from ordermill.llm.clustering import cluster_vectors
from ordermill.llm.hadamard import nearest_centroids, walsh_hadamard
from ordermill.llm.integers import from_bytes, to_bytes, to_python_ints
from ordermill.llm.queries import vector_clusters
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, read_rows, collect_tuples

VECTOR_SCHEMA = "vec_id long, vector array<double>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_kmeans(
    rows: list[tuple[int, list[int]]], k: int, rounds: int, seed: int
) -> tuple[list, list[tuple]]:
    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    centroids = [
        vector
        for _, vector in sorted(
            (sha256(f"{seed}:{vec_id}"), vector) for vec_id, vector in rows
        )[:k]
    ]
    for _ in range(rounds):
        assignments = [find_nearest_centroid(vector)[0] for _, vector in rows]
        for cluster_id in set(assignments):
            members = [
                vector
                for (_, vector), assigned_id in zip(rows, assignments)
                if assigned_id == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, sorted(
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows
    )


def run_clustering(
    spark, rows: list[tuple], dim: int, **options
) -> tuple[list, list[tuple]]:
    float_rows = [
        (vec_id, vector and [x and float(x) for x in vector]) for vec_id, vector in rows
    ]
    result = cluster_vectors(
        with_conflicting_columns(
            create_df(spark, VECTOR_SCHEMA, float_rows)
        ).repartition(3),
        dim,
        **options,
    )
    return result.centroids, sorted(collect_tuples(result.assignments))


@pytest.mark.parametrize("size", [1, 2, 8, 64])
def test_walsh_hadamard_is_sequency_ordered_and_self_inverse_up_to_scale(size):
    basis = walsh_hadamard(np.eye(size, dtype=np.int64))
    assert (np.diff(basis, axis=0) != 0).sum(axis=0).tolist() == list(range(size))
    assert np.array_equal(basis @ basis.T, size * np.eye(size))
    big_ints = to_python_ints(np.arange(size)[None]) * 10**30
    assert np.array_equal(walsh_hadamard(walsh_hadamard(big_ints)), size * big_ints)


@pytest.mark.parametrize("width, spread", [(3, 1), (64, 1), (64, 1_000), (300, 5)])
def test_nearest_centroids_matches_brute_force_with_ties(width, spread):
    vectors = np.random.default_rng(width).integers(-spread, spread + 1, (500, width))
    centroids = vectors[[5, 1, 5, 2, 3, 1, 4]]
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    actual = nearest_centroids(walsh_hadamard(vectors), walsh_hadamard(centroids))
    assert np.array_equal(actual[:2], [distances.argmin(axis=1), distances.min(axis=1)])


def test_coarse_coefficients_prune_most_centroids():
    coefficients = walsh_hadamard(
        np.random.default_rng(0).integers(-9, 10, (1_000, 64)).cumsum(axis=1)
    )
    assert (
        nearest_centroids(coefficients, coefficients[:50]).differences
        < 0.25 * 1_000 * 50 * 64
    )


@pytest.mark.parametrize("largest", [0, 127, 128, 2**31, 2**63 - 1])
def test_integer_serialisation_round_trips(largest):
    arrays = [
        np.array([[largest], [0]]),
        np.array([~largest]),
        to_python_ints(np.array([largest, -1])) * 10**40,
        np.arange(0),
    ]
    assert [array.tolist() for array in from_bytes(to_bytes(*arrays))] == [
        array.tolist() for array in arrays
    ]


def test_handles_ties_duplicates_empty_clusters_and_invalid_rows(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 3, (40, 3)).tolist()))
    rows += [(vec_id, [-1, -1, 0]) for vec_id in range(100, 160)] + [
        rows[0],
        (1, [9, 9, 9]),
    ]
    invalid_rows = [
        (None, [1, 1, 1]),
        (200, None),
        (201, []),
        (202, [1] * 4),
        (203, [1, None, 1]),
        (204, [math.nan] * 3),
    ]
    for rounds in (0, 4):
        assert run_clustering(
            spark, rows + invalid_rows, 3, k=6, rounds=rounds, seed=2
        ) == brute_force_kmeans(rows, 6, rounds, 2)


def test_clusters_large_magnitude_vectors_and_raises_on_distance_overflow(spark):
    rows = [*enumerate(np.random.default_rng(2).integers(-50, 50, (30, 2)).tolist())]
    rows += [
        (40, [2**120, -7]),
        (41, [2**120, 2]),
        (42, [-(2**40), 1]),
        (43, [-(2**40) - 2**31, 1]),
    ]
    assert run_clustering(spark, rows, 2, k=5, rounds=5) == brute_force_kmeans(
        rows, 5, 5, 0
    )
    with pytest.raises(PythonException, match="does not fit a long"):
        run_clustering(spark, rows, 2, k=1, rounds=1)


def test_fewer_vectors_than_centroids(spark, tmp_path):
    assert run_clustering(spark, [(1, [4]), (2, [-4])], 1) == brute_force_kmeans(
        [(1, [4]), (2, [-4])], 8, 10, 0
    )
    create_df(spark, "vec_id long, embedding array<float>", []).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert collect_tuples(vector_clusters(spark, tmp_path)) == []


def test_vector_clusters_matches_brute_force(spark, typical):
    embeddings = read_rows(typical, "embeddings")
    rows = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    centroids, assignments = brute_force_kmeans(rows, 8, 10, 3)
    inertia = Counter()
    for _, cluster_id, distance in assignments:
        inertia[cluster_id] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    result_df = vector_clusters(spark, typical)
    assert sorted(collect_tuples(result_df)) == [
        (*row, inertia[row[1]], inertia.total(), digests[row[1]]) for row in assignments
    ]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
