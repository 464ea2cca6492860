"""Tests for exact top-k vector search."""

import numpy as np
import pytest

from deskpulse.llm.ball_tree import HIGHEST_ID, LOWEST_SCORE, BallTree, TopKSearch
from deskpulse.llm.vector_search import quantize_embeddings, top_k
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def test_top_k_handles_ties_and_skew_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    values = [
        *rng.integers(-3, 4, (2_000, 4)).tolist(),
        *[[3, 3, 2, 3]] * 1_000,
        [0, 0, 0, 0],
        [],
        [9],
        [1] * 9,
    ]
    vectors = dict(zip(rng.permutation(len(values)).tolist(), values))
    queries = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vec_id % 50 == 0 or len(vector) != 4
    }
    result_df = top_k(
        table(spark, queries, VECTOR_SCHEMA),
        table(spark, vectors, VECTOR_SCHEMA),
        shard_rows=300,
        block_rows=25,
    )
    assert_same_rows(result_df.collect(), brute_force.top_k(queries, vectors, 10))


def test_top_k_handles_small_input_with_nulls_and_duplicates(spark):
    vectors = {1: [2**31 + 1, 1], 2: [2**31 - 1, 2], 3: [2**31 - 1, 3], -4: [-5, 0]}
    ignored_rows = [
        (3, vectors[3]),
        (3, [0, 0]),
        (None, [1, 1]),
        (5, None),
        (6, [1, None]),
    ]
    vectors_df = table(spark, [*vectors.items(), *ignored_rows], VECTOR_SCHEMA)
    assert_same_rows(
        top_k(vectors_df, vectors_df, shard_rows=2).collect(),
        brute_force.top_k(vectors, vectors, 10),
    )


def test_handles_empty_input(spark):
    single_row_df = table(spark, {1: [1]}, VECTOR_SCHEMA)
    empty_df = table(spark, {}, VECTOR_SCHEMA)
    assert (
        top_k(single_row_df, empty_df).isEmpty()
        and top_k(empty_df, single_row_df).isEmpty()
    )


def test_only_finite_embeddings_are_quantized(spark):
    embeddings = {
        1: [0.5, -0.0001],
        2: None,
        3: [1.0, None],
        4: [float("nan"), 1.0],
        5: [-float("inf"), 1.0],
    }
    assert quantize_embeddings(
        table(spark, embeddings, "vec_id long, embedding array<float>")
    ).collect() == [(1, [512, -1])]


@pytest.mark.parametrize(
    ("floor", "largest_share_scored"), [(LOWEST_SCORE, 0.25), (10**9, 0)]
)
def test_bounds_and_score_thresholds_prune_candidates(floor, largest_share_scored):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1_000, 1_000, (20, 8)).repeat(200, axis=0) + rng.integers(
        -30, 30, (4_000, 8)
    )
    search = TopKSearch(
        vectors[::100], np.full(40, floor), np.full(40, HIGHEST_ID), k=5
    )
    search.run(BallTree(np.arange(4_000), vectors, leaf_size=32))
    assert search.n_scored <= largest_share_scored * 40 * 4_000
    assert (
        search.scores == np.maximum(-np.sort(-vectors[::100] @ vectors.T)[:, :5], floor)
    ).all()
