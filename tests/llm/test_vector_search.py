import math

import numpy as np
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, run_sql
from wardcast.llm.vector_search import (
    LARGEST_LONG,
    NEAREST_EMBEDDINGS,
    ImpactIndex,
    nearest_embeddings,
    quantise,
    top_k,
)

SCHEMA = "vec_id long, vector array<long>"


def brute_force(vectors: np.ndarray, query_id: int, k: int) -> list[tuple[int, int]]:
    scores = np.clip(
        vectors.astype(object) @ vectors[query_id].astype(object),
        -LARGEST_LONG,
        LARGEST_LONG,
    ).tolist()
    return sorted(
        ((vec_id, score) for vec_id, score in enumerate(scores) if vec_id != query_id),
        key=lambda pair: -pair[1],
    )[:k]


@pytest.mark.parametrize(
    "low, high",
    [
        (-200, 200),
        (0, 2),
        (-1, 2),
        (0, 1),
        (-(10**8), 10**8),
        (-(2**31), 2**31),
        (-LARGEST_LONG, LARGEST_LONG),
    ],
)
def test_index_matches_brute_force_including_ties(low, high):
    vectors = np.random.default_rng(0).integers(low, high, (400, 12))
    index = ImpactIndex(np.arange(400), vectors)
    for query_id in range(0, 400, 10):
        assert list(zip(*index.search(vectors[query_id], 5, query_id))) == brute_force(
            vectors, query_id, 5
        )


def test_search_terminates_before_scanning_all_postings():
    vectors = np.random.default_rng(1).normal(0, 32, (4_000, 64)).astype(np.int64)
    candidates, n_postings = ImpactIndex(np.arange(4_000), vectors).possible_members(
        vectors[0], 5, np.arange(1, 4_000)
    )
    assert len(candidates) <= 500 and n_postings < 0.9 * vectors.size


def test_outlier_vectors_are_found_without_defeating_pruning():
    vectors = np.random.default_rng(1).normal(0, 32, (4_000, 64)).astype(np.int64)
    vectors[1:5] *= 10**12
    index = ImpactIndex(np.arange(4_000), vectors)
    assert len(index.possible_members(vectors[0], 5, np.arange(1, 4_000))[0]) <= 500
    for query_id in range(6):
        assert list(zip(*index.search(vectors[query_id], 5, query_id))) == brute_force(
            vectors, query_id, 5
        )


def test_large_components_are_scored_and_saturate_only_on_int64_overflow(spark):
    embeddings = [
        (0, [1.0, 1.0]),
        (1, [2.0**40, 1.0]),
        (2, [3e38, 1.0]),
        (3, [-3e38, -1.0]),
        (4, [0.0, 2.0]),
    ]
    vectors_df = table(
        spark, embeddings, "vec_id long, embedding array<float>"
    ).withColumn("vector", quantise("embedding", 2))
    result_df = top_k(
        vectors_df, vectors_df.filter("vec_id IN (0, 4)"), 4, exclude_own=True
    ).orderBy("query_id", "rank")
    assert [(row.vec_id, row.score) for row in result_df.collect()] == [
        *[(2, LARGEST_LONG), (1, 2**42 + 4), (4, 8), (3, -LARGEST_LONG)],
        *[(0, 8), (1, 8), (2, 8), (3, -8)],
    ]


def test_top_k_matches_brute_force_across_shards_and_query_blocks(spark):
    vectors = np.random.default_rng(2).integers(-9, 9, (150, 4))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    result_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        7,
        True,
        shard_components=100,
        query_block_components=12,
    )
    expected = [
        (query_id, rank, *pair)
        for query_id in range(0, 150, 20)
        for rank, pair in enumerate(brute_force(vectors, query_id, 7), 1)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_top_k_handles_invalid_ragged_duplicate_and_empty_input(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, -0.3]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
    ]
    embeddings_df = table(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_embeddings, 10)],
        "vec_id long, embedding array<float>",
    )
    vectors_df = with_conflicting_columns(embeddings_df).withColumn(
        "vector", quantise("embedding", 2)
    )
    result_df = top_k(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 5, exclude_own=True
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 4),
        (0, 2, 2, 0),
        (0, 3, 3, -2),
    ]
    empty_df = table(spark, [], SCHEMA)
    assert (
        top_k(empty_df, vectors_df, 5).collect()
        == top_k(vectors_df, empty_df, 5).collect()
        == []
    )


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        nearest_embeddings(spark, small_dir), run_sql(NEAREST_EMBEDDINGS, small_dir)
    )
