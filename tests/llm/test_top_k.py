import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from ordermill.llm import top_k
from ordermill.llm.queries import best_inner_products
from ordermill.llm.sorted_lists import SortedLists
from ordermill.llm.top_k import SearchIndex, top_inner_products
from ordermill.llm.vectors import quantize
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import create_df, collect_tuples, values

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    rows = []
    for query_id, query in sorted(vectors.items()):
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_hits = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_hits, 1)
        ]
    return rows


@pytest.mark.parametrize("width, spread", [(1, 2), (2, 3), (3, 50), (16, 8)])
def test_search_matches_brute_force_with_tied_scores(width, spread):
    rng = np.random.default_rng(width)
    ids = rng.permutation(300)
    vectors = rng.integers(-spread, spread + 1, (300, width))
    index = SortedLists.build(ids, vectors)
    actual = []
    for batch in np.split(np.arange(300), [*range(1, 200), 230]):
        (query_indices, *hits), _ = index.search(vectors[batch], 7, ids[batch])
        actual += zip(
            ids[batch][query_indices], [*range(1, 8)] * len(batch), *hits, strict=True
        )
    assert sorted(actual) == brute_force_top_k(
        dict(zip(ids.tolist(), vectors.tolist())), 7
    )


def test_search_terminates_early_using_score_bound():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 8))
    index = SortedLists.build(np.arange(20_000), vectors)
    query = np.array([[5, -3, 0, 0, 0, 0, 0, 0]])
    (_, ids, scores), num_scored = index.search(query, 10)
    hits_with_floor, num_scored_with_floor = index.search(query, 10, floors=scores[0])
    assert (
        num_scored_with_floor < num_scored < 2_500
        and hits_with_floor.ids.tolist() == ids[scores == scores[0]].tolist()
    )


def test_sharded_multi_pass_search_is_exact_on_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BROADCAST_COMPONENTS", 2 * 50 * 9)
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-3, 4, (90, 4)).tolist())
    )
    vectors |= {vec_id: [1, 1, 1, 1] for vec_id in range(100, 145)} | {
        -1: [],
        -2: [0] * 4,
        -3: [2**30],
        -4: [1] * 9,
    }
    vectors |= {202: [2**32 + 1], 203: [0, -(2**60) - 1]}
    excluded_rows = [
        (None, [9] * 4),
        (200, None),
        (201, [1, None]),
        (100, [1] * 4),
        (101, [0, 5]),
    ]
    df = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, [*vectors.items(), *excluded_rows])
    )
    assert sorted(
        collect_tuples(top_inner_products(df, df, 5, shard_size=9, block_size=50))
    ) == brute_force_top_k(vectors, 5)


def test_search_includes_all_finite_embeddings(spark, tmp_path):
    rows = [
        (0, [1.0, 0.0]),
        (1, [4e7, 0.0]),
        (2, [0.5, 0.0]),
        (3, [1.0, 3e38]),
        (4, [-3e38, 0.0]),
    ]
    create_df(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = sorted(collect_tuples(best_inner_products(spark, tmp_path, k=3)))
    assert actual == [(0, 1, 1, 163_840_000_000), (0, 2, 3, 4_096), (0, 3, 2, 2_048)]


def test_index_is_reusable_and_raises_on_score_overflow(spark):
    index = SearchIndex.build(
        create_df(spark, VECTOR_SCHEMA, [(1, [2**62, -(2**62)]), (2, [1, 0])])
    )
    assert sorted(
        collect_tuples(index.search(create_df(spark, VECTOR_SCHEMA, [(0, [9, 9])]), 2))
    ) == [(0, 1, 2, 9), (0, 2, 1, 0)]
    with pytest.raises(
        SparkRuntimeException, match="query 0 and vector 1 does not fit a long"
    ):
        index.search(create_df(spark, VECTOR_SCHEMA, [(0, [2, 0])]), 1).collect()


def test_search_handles_fewer_than_k_candidates(spark):
    pair_df = create_df(spark, VECTOR_SCHEMA, [(1, [2]), (2, [-3])])
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    assert sorted(collect_tuples(top_inner_products(pair_df, pair_df, 20))) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        top_inner_products(pair_df, empty_df, 20).count()
        == top_inner_products(empty_df, pair_df, 20).count()
        == 0
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_df(spark, "embedding array<float>", [(vector,) for vector in vectors])
    assert values(df.select(quantize("embedding", 64).alias("vector")), "vector") == [
        [32, -1],
        *[None] * 4,
    ]


def test_query_matches_equivalent_sql(spark, typical):
    assert_matches_sql(spark, best_inner_products, typical)
