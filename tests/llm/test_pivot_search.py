import numpy as np
import pytest

from linkrank.llm import queries
from linkrank.llm.pivot_search import PivotSpace, top_k_inner_products
from tests.llm.support import (
    collect_sorted_rows,
    query_duckdb,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbors = []
    for query_id in query_ids:
        candidates = [
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], start=1)
        ]
    return neighbors


def test_top_k_matches_brute_force_on_clustered_vectors_with_ties(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-900, 900, (12, 4))[
        rng.integers(0, 12, 6_000)
    ] + rng.integers(-9, 9, (6_000, 4))
    points[::3], points[100] = points[0], 0
    vectors = dict(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    result_df = top_k_inner_products(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), 10, block_size=25
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(
        vectors, range(0, 6_000, 100), 10
    )


def test_score_bound_prunes_distant_annulus():
    space = PivotSpace(100.0, np.array([[100.0, 0, 0], [0, 100.0, 0]]))
    near_bound, far_bound = space.score_bounds(
        np.array([[3, 0, 0]]), np.arange(2), np.zeros(2), np.full(2, 10.0)
    )[0]
    assert near_bound == pytest.approx(300, rel=1e-4) and 30 <= far_bound < 50


def test_top_k_handles_edge_case_rows(spark):
    valid_vectors = {
        -1: [2**31 + 1, 1],
        0: [2**31 + 3],
        1: [],
        2: [-5, 2, 7],
        3: [0, 0],
    }
    rows = [
        *valid_vectors.items(),
        (2, valid_vectors[2]),
        (4, None),
        (5, [1, None]),
        (None, [1]),
        (6, [2**40]),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted_rows(
        top_k_inner_products(vectors_df, vectors_df, 10)
    ) == brute_force_knn(valid_vectors, valid_vectors, 10)


def test_duplicate_id_resolves_to_same_vector_regardless_of_row_order(spark):
    rows = [(1, [9]), (1, [2]), (2, [3]), (2, [7])]
    vectors_df, queries_df = (
        spark.createDataFrame(ordered_rows, SCHEMA).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    assert collect_sorted_rows(top_k_inner_products(vectors_df, queries_df, 1)) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
    ]


def test_top_k_handles_empty_inputs_and_single_vector_self_match(spark):
    single_df = spark.createDataFrame([(0, [2])], SCHEMA)
    assert top_k_inner_products(single_df.limit(0), single_df, 3).collect() == []
    assert top_k_inner_products(single_df, single_df.limit(0), 3).collect() == []
    assert collect_sorted_rows(
        top_k_inner_products(single_df, single_df, 3, skip_own_id=False)
    ) == [(0, 1, 0, 4)]


def test_null_and_non_finite_embeddings_are_excluded(spark, tmp_path):
    rows = [
        (0, [0.5]),
        (1, [-0.0001]),
        (2, [float("nan")]),
        (100, [float("inf")]),
        (3, [None]),
        (200, None),
    ]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert collect_sorted_rows(queries.nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, -512)
    ]


def test_corpus_nearest_embeddings_match_duckdb(spark, medium_data):
    expected = query_duckdb(medium_data, queries.NEAREST_EMBEDDINGS_SQL)
    assert (
        collect_sorted_rows(queries.nearest_embeddings(spark, medium_data)) == expected
    )
