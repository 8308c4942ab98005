import math

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import spill_trees
from ordermill.llm.forest import cosine_components
from ordermill.llm.links import Block
from ordermill.llm.queries import similar_vectors
from ordermill.llm.spill_trees import (
    SplitRule,
    compare_leaves,
    build_forest,
    build_tree,
)
from tests.llm.support import expected_components, with_conflicting_columns
from tests.support import create_df, read_rows, collect_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_components(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> dict[int, tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= threshold) & (labels[:, None] == labels), 1
    )
    return expected_components(range(len(vectors)), np.argwhere(adjacency).tolist())


def compute_components(
    spark, vectors: np.ndarray, labels: np.ndarray, **options
) -> dict[int, tuple[int, int]]:
    df = create_df(
        spark,
        EMBEDDING_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    rows = collect_tuples(cosine_components(df, 0.93, **options))
    assert all(
        is_representative == (vec_id == component_id)
        for vec_id, _, component_id, is_representative in rows
    )
    return {
        vec_id: (component_id, num_links) for vec_id, num_links, component_id, _ in rows
    }


def generate_similar_pairs(
    num_pairs: int, dim: int, baseline_cosine: float, pair_cosine: float = 0.931
) -> np.ndarray:
    """Generate unit vectors where rows i and i + ``num_pairs`` have cosine similarity exactly ``pair_cosine``.

    A shared direction gives all other pairs a similarity of about ``baseline_cosine``.
    """
    midpoint_axes, offset_axes = np.linalg.qr(
        np.random.default_rng(0).standard_normal((num_pairs, dim - 1, 2))
    )[0].transpose(2, 0, 1)
    half_distance = math.sqrt((1 - pair_cosine) / 2)
    residuals = [
        math.sqrt(1 - baseline_cosine - half_distance**2) * midpoint_axes
        + offset * offset_axes
        for offset in (half_distance, -half_distance)
    ]
    return np.pad(
        np.concatenate(residuals),
        ((0, 0), (1, 0)),
        constant_values=math.sqrt(baseline_cosine),
    )


def compute_pair_recall(leaves: list[np.ndarray], num_pairs: int) -> float:
    return (
        len(
            {
                row
                for leaf in leaves
                for row in np.intersect1d(leaf, leaf - num_pairs).tolist()
            }
        )
        / num_pairs
    )


def test_deep_trees_find_pairs_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    originals = rng.standard_normal((1_500, 64))
    vectors = np.concatenate(
        [originals, originals + 0.39 * rng.standard_normal(originals.shape)]
    )
    labels = np.arange(3_000) % 2
    expected = brute_force_components(vectors, labels, 0.93)
    actual = compute_components(spark, vectors, labels, leaf_size=16)
    assert all(
        actual[vec_id] in (expected_entry, (vec_id, 0))
        for vec_id, expected_entry in expected.items()
    )
    actual_links, expected_links = (
        sum(num_links for _, num_links in result.values())
        for result in (actual, expected)
    )
    assert expected_links > 1_000 and actual_links >= 0.98 * expected_links


@pytest.mark.parametrize("width, unrelated", [(128, 0), (128, 0.8), (256, 0.87)])
def test_similar_vectors_maintains_recall_when_vectors_share_a_direction(
    spark, tmp_path, width, unrelated
):
    rows = (
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(
            generate_similar_pairs(2_000, width, unrelated).tolist()
        )
    )
    create_df(spark, EMBEDDING_SCHEMA, rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = collect_tuples(
        similar_vectors(spark, tmp_path), "vec_id", "n_links", "component_id"
    )
    assert all(rest in ([0, vec_id], [1, vec_id % 2_000]) for vec_id, *rest in actual)
    assert sum(num_links for _, num_links, _ in actual) >= 0.98 * 4_000


@pytest.mark.parametrize("unrelated", [0, 0.87])
def test_maintains_recall_when_vectors_are_partitioned_across_tasks(spark, unrelated):
    vectors = generate_similar_pairs(1_000, 256, unrelated)
    actual = compute_components(
        spark, vectors, np.zeros(2_000, int), task_components=700 * 256
    )
    assert all(
        entry in ((vec_id, 0), (vec_id % 1_000, 1)) for vec_id, entry in actual.items()
    )
    assert 0.95 * 2_000 <= sum(num_links for _, num_links in actual.values()) < 2_000


@pytest.mark.parametrize("unrelated", [0, 0.8, 0.87])
def test_tree_recall_estimate_matches_measured_recall(unrelated):
    unit_vectors = generate_similar_pairs(4_000, 128, unrelated, 0.93)
    leaves, recall_estimates = zip(
        *build_tree(unit_vectors, SplitRule(0.93, 0.1, 512), np.random.default_rng(0))
    )
    assert len(leaves) >= 16 and sum(map(len, leaves)) < 1.7 * len(unit_vectors)
    assert np.average(recall_estimates, weights=[*map(len, leaves)]) == pytest.approx(
        compute_pair_recall(leaves, 4_000), abs=0.06
    )


def test_measured_links_correct_overestimated_recall(monkeypatch):
    monkeypatch.setattr(SplitRule, "survival", lambda *_: 1.0)
    leaves = build_forest(
        generate_similar_pairs(2_000, 128, 0.8),
        SplitRule(0.93, 0.1, 64),
        0.02,
        np.random.default_rng(0),
    )
    assert compute_pair_recall(leaves, 2_000) > 0.95


def test_links_are_counted_once_across_leaves_and_tiles(monkeypatch):
    monkeypatch.setattr(spill_trees, "TILE", 7)
    unit_vectors = generate_similar_pairs(20, 8, 0.9)
    ids = np.arange(40)
    other_leaf_ids = pa.array([[5]] * 10 + [[]] * 30, pa.list_(pa.int64()))
    link_counts = np.zeros(40, int)
    for batch in compare_leaves(
        Block(ids, np.ones(40, int)),
        unit_vectors,
        [ids[:30], ids[5:], ids],
        other_leaf_ids,
        0.9,
    ):
        np.add.at(link_counts, batch["id"], batch["links"])
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.9)
        & ~np.eye(40, dtype=bool)
        & (np.maximum.outer(ids, ids) >= 10)
    )
    assert link_counts.tolist() == adjacency.sum(axis=1).tolist()


def test_blockwise_link_counts_are_exact_for_dense_cluster_of_duplicates(spark):
    rng = np.random.default_rng(1)
    near_duplicates = rng.standard_normal(32) + 0.05 * rng.standard_normal((120, 32))
    vectors = rng.permutation(
        np.concatenate(
            [near_duplicates, near_duplicates[[0] * 40], rng.standard_normal((240, 32))]
        )
    )
    labels = np.zeros(400, int)
    expected = brute_force_components(vectors, labels, 0.93)
    assert (
        compute_components(
            spark, vectors, labels, leaf_size=32, task_components=80 * 64
        )
        == expected
    )


def test_invalid_or_incomparable_vectors_are_singletons(spark):
    linked_rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1e300, 3e299], 0),
        (3, [1e-300, 6e-301], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    singleton_rows = [
        (10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 1),
        (33, [1.0, 0.0, 0.0], 0),
    ]
    df = with_conflicting_columns(
        create_df(
            spark,
            EMBEDDING_SCHEMA,
            [*linked_rows, *singleton_rows, (None, [1.0, 0.0], 0)],
        )
    )
    expected = [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        *((row[0], 0, row[0], True) for row in singleton_rows),
    ]
    assert sorted(collect_tuples(cosine_components(df, 0.93))) == expected


def test_empty_input_returns_no_rows(spark):
    assert cosine_components(create_df(spark, EMBEDDING_SCHEMA, []), 0.93).count() == 0


def test_similar_vectors_matches_brute_force(spark, typical):
    rows = sorted(read_rows(typical, "embeddings"), key=lambda row: row["vec_id"])
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    actual = collect_tuples(
        similar_vectors(spark, typical, threshold=0.3),
        "vec_id",
        "component_id",
        "n_links",
    )
    assert {vec_id: tuple(rest) for vec_id, *rest in actual} == brute_force_components(
        vectors, labels, 0.3
    )
