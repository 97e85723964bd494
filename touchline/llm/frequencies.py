"""Corpus-wide frequencies of hashed n-grams, joined back to the documents without exploding to one row per n-gram.

Counts are shuffled between two bounded groupings. Each *block* of documents sends its packed partial counts to the
*buckets* of the hash range; each bucket sums them and returns one byte per n-gram to each block. An n-gram shared by
all documents adds only one entry per block to its bucket.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm.arrays import run_start_mask
from touchline.llm.documents import estimate_corpus_bytes, hash_bucket
from touchline.llm.tasks import Columns, map_cogroups, map_groups
from touchline.session import shuffle_partitions

HASH_BITS = 56
BLOCK_BYTES = 4 << 20

# Minimum bytes of text represented by one block-to-bucket message.
_MESSAGE_BYTES = 256

# Maps a block's hashes to their frequency classes. Must be called with all of the block's hashes, in any order.
FrequencyLookup = Callable[[np.ndarray], np.ndarray]


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Keep the top ``HASH_BITS`` bits of 64-bit hashes, leaving room for a frequency class prefix."""
    return hashes >> 64 - HASH_BITS & (1 << HASH_BITS) - 1


def frequency_class(counts: np.ndarray | int) -> np.ndarray:
    """Quantise counts on a log scale: 0 for a single occurrence, plus three for every doubling."""
    return np.ceil(3 * np.log2(counts)).clip(max=127).astype(np.uint8)


def _count_in_block(
    block: pa.RecordBatch,
    hashes_of: Callable[[pa.RecordBatch], np.ndarray],
    buckets: int,
) -> Columns:
    """Count a block's hashes and pack them by bucket. Within a bucket, hashes are keyed by their low 32 bits."""
    hashes, counts = np.unique(hashes_of(block), return_counts=True)
    bucket = hashes // -(-(1 << HASH_BITS) // buckets)
    starts = np.flatnonzero(run_start_mask(bucket))
    packed = [
        [part.tobytes() for part in np.split(values.astype("<u4"), starts)[1:]]
        for values in (hashes, counts)
    ]
    return [bucket[starts], np.full(len(starts), block["block"][0].as_py()), *packed]


def _classify_bucket_frequencies(bucket: pa.RecordBatch) -> Columns:
    """Return the frequency class of each hash, preserving the order of each block's hashes."""
    keys, counts = (
        np.frombuffer(b"".join(bucket[column].to_pylist()), "<u4")
        for column in ("names", "counts")
    )
    key_indices = np.unique(keys, return_inverse=True)[1]
    classes = frequency_class(np.bincount(key_indices, counts))[key_indices]
    ends = np.cumsum(pc.binary_length(bucket["names"]).to_numpy() // 4)
    return [
        bucket["block"],
        bucket["bucket"],
        [part.tobytes() for part in np.split(classes, ends[:-1])],
    ]


def _finish_block(
    block: pa.RecordBatch,
    answers: pa.RecordBatch,
    finish: Callable[[pa.RecordBatch, FrequencyLookup], Columns],
) -> Columns:
    classes = np.frombuffer(
        b"".join(answers.sort_by("bucket")["classes"].to_pylist()), np.uint8
    )
    return finish(
        block, lambda hashes: classes[np.unique(hashes, return_inverse=True)[1]]
    )


def map_with_frequencies(
    texts: DataFrame,
    hashes_of: Callable[[pa.RecordBatch], np.ndarray],
    finish: Callable[[pa.RecordBatch, FrequencyLookup], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count hashes across all blocks of ``key`` and ``text`` rows, then apply ``finish`` to each block.

    ``hashes_of`` must return uniformly distributed hashes from ``truncate_hashes``. Hashes whose 32-bit keys collide
    within a bucket are counted together, so a frequency class may be overestimated but never underestimated. Equal
    hashes get the same class in every block.

    Every block writes to every bucket. To keep these messages from shrinking to single hashes on very large corpora,
    blocks grow beyond ``block_bytes`` with the square root of the corpus size: 16 MB at 1 TB and 160 MB at 100 TB.
    A task needs about ten times its block size in memory.
    """
    corpus_bytes = estimate_corpus_bytes(texts)
    num_blocks = max(
        1,
        min(
            math.ceil(corpus_bytes / block_bytes),
            math.isqrt(corpus_bytes // _MESSAGE_BYTES),
        ),
    )
    num_partitions = min(num_blocks, shuffle_partitions(texts.sparkSession))

    def repartition_evenly(df: DataFrame, id_column: str) -> DataFrame:
        """Assign groups to partitions round-robin by id; hash partitioning so few equal-sized groups causes skew."""
        return df.repartitionById(num_partitions, id_column)

    blocks = repartition_evenly(
        texts.withColumn("block", hash_bucket(num_blocks, "key").cast("int")), "block"
    )
    count_fn = partial(_count_in_block, hashes_of=hashes_of, buckets=num_blocks)
    counts = repartition_evenly(
        map_groups(
            blocks,
            "block",
            count_fn,
            "bucket int, block int, names binary, counts binary",
        ),
        "bucket",
    )
    classes = repartition_evenly(
        map_groups(
            counts,
            "bucket",
            _classify_bucket_frequencies,
            "block int, bucket int, classes binary",
        ),
        "block",
    )
    return map_cogroups(
        blocks, classes, ["block"], partial(_finish_block, finish=finish), schema
    )
