"""Tests for collision-counting nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import bag, sample_data_dir, create_df
from touchline.llm.neighbours import (
    CollisionSearchConfig,
    ProjectionIndex,
    nearest_neighbours,
)
from touchline.llm.queries import nearest_embeddings
from touchline.sources.dataset import read_table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(neighbours: list, vectors: np.ndarray, query_ids: range) -> float:
    hits = 0
    for query_id in query_ids:
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        _, ranks, ids, scores = zip(
            *sorted(row for row in neighbours if row[0] == query_id)
        )
        assert list(ranks) == list(range(1, 11)) and query_id not in ids
        assert (
            list(scores)
            == sorted(scores)
            == pytest.approx(distances[list(ids)], rel=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("scale", [1e-6, 1e6])
def test_recall_across_shards_and_vector_scales(spark, scale):
    vectors = scale * np.random.default_rng(8).standard_normal((1500, 24))
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    config = CollisionSearchConfig(shard_vectors=600, block_queries=20)
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 50"), config
    ).collect()
    assert len(neighbours) == 500 and recall(neighbours, vectors, range(50)) >= 0.95


def test_candidate_set_is_small_for_clustered_vectors():
    rng = np.random.default_rng(8)
    vectors = np.repeat(
        rng.standard_normal((100, 32)), 40, axis=0
    ) + 0.1 * rng.standard_normal((4000, 32))
    candidates, _ = ProjectionIndex(vectors, CollisionSearchConfig()).candidates(
        vectors[0], 10
    )
    assert 10 <= len(candidates) <= 40


def test_breaks_ties_by_smallest_id(spark):
    vectors_df = create_df(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(300)], VECTOR_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 1"),
        CollisionSearchConfig(k=3, shard_vectors=100),
    )
    assert bag(neighbours_df) == bag([(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)])


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (2, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    rows += enumerate([*invalid_vectors, [1e200, 1.0], [5e-324, 0.0]], 3)
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {name: F.lit(name) for name in ("shard", "block", "rank")}
    )
    assert bag(nearest_neighbours(vectors_df, vectors_df)) == bag(
        [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
    )
    assert (
        nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
        and nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    )


def test_recall_on_sample_data(spark):
    rows = (
        read_table(spark, sample_data_dir("sf0.1"), "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    neighbours = nearest_embeddings(spark, sample_data_dir("sf0.1")).collect()
    assert (
        recall(
            neighbours,
            np.array([row.embedding for row in rows]),
            range(0, len(rows), 100),
        )
        >= 0.95
    )
