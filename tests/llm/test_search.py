"""Test exact top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfcast.llm.ball_tree import BallTree
from shelfcast.llm.search import top_inner_products
from shelfcast.session import create_small_dataframe

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(ids, vectors, query, k, min_score=-math.inf, excluded=None):
    ranked = sorted(
        (-score, vec_id)
        for vec_id, score in zip(ids, vectors @ query)
        if vec_id != excluded
    )
    return [(vec_id, -score) for score, vec_id in ranked[:k] if -score >= min_score]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(1, 80),
    st.integers(1, 9),
    st.sampled_from([-math.inf, 0, 3]),
)
def test_ball_tree_matches_brute_force_with_many_ties(seed, size, k, min_score):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(size) - 5
    vectors = rng.integers(-2, 3, (size, 3)).astype(float)
    tree = BallTree(ids, vectors, leaf_size=3)
    query_indices, neighbor_ids, scores = tree.search(
        vectors, k, np.full(size, min_score, float), ids
    )
    for i, query in enumerate(vectors):
        hits = list(zip(neighbor_ids[query_indices == i], scores[query_indices == i]))
        assert hits == brute_force_top_k(ids, vectors, query, k, min_score, ids[i])


def test_bounds_prune_search_and_score_threshold_prunes_further():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 8)).repeat(100, axis=0) + rng.normal(
        0, 0.05, (4000, 8)
    )
    queries, scored_fractions = vectors[::100], []
    for min_scores in (np.full(40, -math.inf), np.sort(queries @ vectors.T)[:, -2]):
        tree = BallTree(np.arange(4000), vectors, leaf_size=16)
        tree.search(queries, 10, min_scores)
        scored_fractions.append(tree.scored / (40 * 4000))
    assert scored_fractions[1] < scored_fractions[0] < 0.3


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(1000, 1000), (15, 20)])
def test_results_are_independent_of_sharding_and_batching(
    spark, shard_rows, block_rows
):
    vectors = np.random.default_rng(1).integers(-9, 10, (300, 6)).astype(float)
    vectors[::3] = vectors[0]
    vectors_df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    size_options = {"shard_rows": shard_rows, "block_rows": block_rows}
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id < 50"), 20, **size_options
    )
    assert sorted(result_df.collect()) == [
        (query_id, rank, *hit)
        for query_id in range(50)
        for rank, hit in enumerate(
            brute_force_top_k(
                range(300), vectors, vectors[query_id], 20, excluded=query_id
            ),
            1,
        )
    ]


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (2, [9]),
        (3, []),
        (4, [1, 1, 5]),
        (None, [9, 9]),
    ]
    rows += [(5, None), (6, [1, None]), (7, [math.nan, 1]), (8, [math.inf, 1])]
    conflicting_columns = dict.fromkeys(
        ["id", "vector", "shard", "score", "rank"], lit("theirs")
    )
    vectors_df = create_small_dataframe(spark, rows, VECTOR_SCHEMA).withColumns(
        conflicting_columns
    )
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id IN (1, 5, 7)"), 9, exclude_self=False
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 1, 5),
        (1, 2, 2, 3),
        (1, 3, 4, 3),
        (1, 4, 3, 0),
    ]


def test_empty_vector_or_query_table_returns_no_rows(spark):
    vectors_df = create_small_dataframe(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = create_small_dataframe(spark, [], VECTOR_SCHEMA)
    assert top_inner_products(empty_df, vectors_df, 3).isEmpty()
    assert top_inner_products(vectors_df, empty_df, 3).isEmpty()
