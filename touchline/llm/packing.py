"""Best-fit bin packing of whole documents into training sequences (Ding et al., 2024).

Only piece metadata such as lengths is shuffled. Token ids stay in the task that computed them, so a packing plan for
a whole corpus costs one pass over the text and a few tens of bytes per piece.
"""

import math
import zlib
from collections import defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import total
from touchline.llm.arrays import lengths_to_offsets, parent_indices
from touchline.llm.documents import hash_bucket, normalise_text
from touchline.llm.tasks import Columns, map_groups, map_texts
from touchline.llm.tokens import (
    TOKEN_CHUNK_BYTES,
    Vocabulary,
    split_into_segments,
    encode_documents,
)
from touchline.sources.workspace import materialize

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

# Duplicate pieces are shuffled together in batches of at most this size.
_PIECE_BATCH_SIZE = 64


class OpenBins:
    """Open bins indexed by free space, using a segment tree that counts the bins in each free-space range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        """Add a bin with the given free space."""
        self._bins[free_space].append(bin_id)
        self._count(free_space, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` in O(log capacity). Return its id and free space, or None if none fits."""
        node = self._leaves + size
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        self._count(free_space, -1)
        return self._bins[free_space].pop(), free_space

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node >>= 1


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset within that bin. Items of equal length are placed in input order."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins, num_bins = OpenBins(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets


def compute_checksums(token_ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Compute the CRC-32 of each list of token ids, encoded as little-endian unsigned 32-bit integers."""
    token_ids = token_ids.astype("<u4", copy=False)
    return [
        zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets.tolist())
    ]


def _compute_piece_metadata(
    docs: pa.RecordBatch, vocabulary: Vocabulary, capacity: int
) -> Columns:
    doc_lengths, token_ids = encode_documents(docs["text"], vocabulary)
    row, piece_idx, start, length = split_into_segments(doc_lengths, capacity)
    return [
        docs["doc_id"].take(row),
        piece_idx,
        start,
        length,
        compute_checksums(token_ids, lengths_to_offsets(length)),
    ]


def _pack_pool(lots: pa.RecordBatch, capacity: int) -> Columns:
    lots = lots.sort_by([(name, "ascending") for name in PIECE_COLUMNS])
    pieces = lots.take(parent_indices(lots["copies"].to_numpy()))
    bin_ids, offsets = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return [
        *pieces.select(PIECE_COLUMNS).columns,
        pieces["pool"].to_numpy() << 32 | bin_ids,
        offsets,
    ]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    pool_pieces: int = 100_000,
) -> DataFrame:
    """Assign each document piece to a sequence of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` (in the document), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (in the sequence, without gaps). Only documents longer than ``capacity`` are split. Pieces are
    hash-partitioned into pools of about ``pool_pieces``, which are packed independently. Each pool follows the corpus
    length distribution, so the result is nearly as efficient as global packing and independent of input partitioning.

    A null or empty text is encoded as just the end-of-document token. Every row is packed, including those with a null
    or duplicate id; pieces of equal length are placed in id order. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id")
    texts = docs.select(F.col("doc_id").cast("bigint"), normalise_text().alias("text"))
    compute_metadata = partial(
        _compute_piece_metadata, vocabulary=vocabulary, capacity=capacity
    )
    pieces = materialize(
        map_texts(texts, compute_metadata, PIECE_SCHEMA, TOKEN_CHUNK_BYTES)
        .groupBy(PIECE_COLUMNS)
        .count()
    )
    num_pools = max(1, math.ceil(pieces.agg(total("count")).first()[0] / pool_pieces))
    piece_batches = pieces.withColumn(
        "dealt",
        F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(_PIECE_BATCH_SIZE))),
    ).select(
        *PIECE_COLUMNS,
        F.least(F.col("count") - F.col("dealt"), F.lit(_PIECE_BATCH_SIZE)).alias(
            "copies"
        ),
        hash_bucket(num_pools, *PIECE_COLUMNS, "dealt").alias("pool"),
    )
    schema = f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    return map_groups(
        piece_batches, "pool", partial(_pack_pool, capacity=capacity), schema
    )
