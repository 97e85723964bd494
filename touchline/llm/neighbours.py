"""Approximate nearest neighbour search using query-aware locality-sensitive hashing (QALSH; Huang et al., 2015).

Each random projection of the vectors is stored as a sorted array. A search centres a window on the query's projection
in every array and widens all windows as the search radius grows ("virtual rehashing"). A vector that collides with the
query in enough windows is verified by computing its exact distance. The search stops once ``k`` verified vectors are
within the radius, at which point every closer vector has been verified with at least the configured recall probability.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.documents import hash_bucket
from touchline.llm.tasks import Columns, map_cogroups

# Window half-width as a multiple of the radius; close to optimal for separating a distance from a slightly larger one.
_HALF_WIDTH = 1.5
_MIN_GROWTH_FACTOR = 1.15
# Squaring a double overflows above roughly this magnitude and underflows below its reciprocal.
_MAX_MAGNITUDE = 1e150


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Parameters for QALSH search.

    ``recall`` is the minimum probability of finding each true neighbour. More ``projections`` mean fewer candidates
    to verify. Each task indexes about ``shard_vectors`` vectors and runs about ``block_queries`` queries against them.
    """

    k: int = 10
    recall: float = 0.95
    projections: int = 128
    seed: int = 0
    shard_vectors: int = 20_000
    block_queries: int = 2_000

    @property
    def collisions_needed(self) -> int:
        """The highest collision threshold that a vector exactly at the radius meets with probability ``recall``."""
        n = self.projections
        p = math.erf(_HALF_WIDTH / math.sqrt(2))
        binomial_pmf = (
            math.comb(n, hits) * p**hits * (1 - p) ** (n - hits) for hits in range(n)
        )
        return max(
            1,
            sum(miss_prob <= 1 - self.recall for miss_prob in accumulate(binomial_pmf)),
        )


class ProjectionIndex:
    """An index over a matrix of vectors that stores one sorted array per random projection."""

    def __init__(self, vectors: np.ndarray, search: CollisionSearchConfig):
        self._vectors = vectors
        self._needed = search.collisions_needed
        self._directions = np.random.default_rng(search.seed).standard_normal(
            (search.projections, vectors.shape[1])
        )
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self._members = order.ravel()
        # Complex numbers sort by their real part first, so a single binary search covers all arrays.
        self._arrays = np.arange(search.projections)
        self._keys = (
            self._arrays[:, None] + 1j * np.take_along_axis(projected, order, axis=1)
        ).ravel()
        self._first_radius = (
            max(projected.std(axis=1).mean(), 1e-6 * np.abs(projected).mean()) / 1024
        )

    def candidates(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Search for the ``k`` nearest vectors and return the row indices and distances of all verified candidates."""
        k = min(k, len(self._vectors))
        centres = self._arrays + 1j * (self._directions @ query)
        low = high = self._keys.searchsorted(centres).tolist()
        collisions = np.zeros(len(self._vectors), np.int64)
        distances = np.full(len(self._vectors), np.inf)
        verified = np.zeros(len(self._vectors), bool)
        radius = self._first_radius
        while True:
            half_width = 1j * _HALF_WIDTH * radius
            new_low = self._keys.searchsorted(centres - half_width).tolist()
            new_high = self._keys.searchsorted(
                centres + half_width, side="right"
            ).tolist()
            new_members = [
                self._members[start:end]
                for start, end in zip(new_low + high, low + new_high)
            ]
            collisions += np.bincount(
                np.concatenate(new_members), minlength=len(collisions)
            )
            low, high = new_low, new_high

            pending = np.flatnonzero((collisions >= self._needed) & ~verified)
            distances[pending], verified[pending] = (
                np.sqrt(np.square(self._vectors[pending] - query).sum(axis=1)),
                True,
            )
            kth_distance = np.partition(distances, k - 1)[k - 1]
            if kth_distance <= radius or verified.all():
                return np.flatnonzero(verified), distances[verified]
            # Collision counts grow no faster than the radius, so this barely overshoots the smallest useful radius.
            growth_factor = self._needed / max(np.partition(collisions, -k)[-k], 1)
            radius = min(radius * max(growth_factor, _MIN_GROWTH_FACTOR), kth_distance)


def _search_tile(
    shard: pa.RecordBatch, queries: pa.RecordBatch, search: CollisionSearchConfig
) -> Columns:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    dims = [batch["embedding"].value_lengths().to_numpy() for batch in (shard, queries)]
    for dim in np.intersect1d(*dims):
        batches = [
            batch.filter(lengths == dim)
            for batch, lengths in zip((shard, queries), dims)
        ]
        ids, query_ids = (batch["vec_id"].to_numpy() for batch in batches)
        vectors, query_vectors = (
            batch["embedding"].flatten().to_numpy().astype(float).reshape(-1, dim)
            for batch in batches
        )
        index = ProjectionIndex(vectors, search)
        for query_id, query_vector in zip(query_ids, query_vectors):
            rows, distances = index.candidates(
                query_vector, search.k + (query_id in ids)
            )
            order = np.lexsort((ids[rows], distances))
            top_k = order[ids[rows[order]] != query_id][: search.k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
            )
    return list(map(np.concatenate, zip(*results)))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < _MAX_MAGNITUDE)
    is_nonzero = F.exists("embedding", lambda value: F.abs(value) > 1 / _MAX_MAGNITUDE)
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    search: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Find each query's ``k`` nearest vectors by Euclidean distance, excluding the vector with the query's own id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based; ties go to the smaller
    id), ``vec_id`` and the exact ``distance`` in double precision. Vectors are hash-partitioned into shards by id, so
    duplicate embeddings do not cause skew, and every query block is searched against every shard. Nothing is
    broadcast or collected.

    A row is skipped if its id or vector is null, or if the vector is empty, all zeros, or has a null or non-finite
    component; magnitudes above 1e150 count as infinite and those below 1e-150 as zero. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Only vectors of the same dimension are compared. A query with fewer
    than ``k`` candidates returns all of them. Other columns are ignored, and the result is empty if either input is.
    """
    num_shards = max(1, math.ceil(vectors.count() / search.shard_vectors))
    num_blocks = max(1, math.ceil(queries.count() / search.block_queries))

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))

    index_df = (
        _clean_vectors(vectors)
        .withColumn("shard", hash_bucket(num_shards, "vec_id"))
        .withColumn("block", explode_range(num_blocks))
    )
    query_df = (
        _clean_vectors(queries)
        .withColumn("shard", explode_range(num_shards))
        .withColumn("block", hash_bucket(num_blocks, "vec_id"))
    )
    schema = "query_id bigint, vec_id bigint, distance double"
    candidates = map_cogroups(
        index_df,
        query_df,
        ["shard", "block"],
        partial(_search_tile, search=search),
        schema,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(F.col("rank") <= search.k)
