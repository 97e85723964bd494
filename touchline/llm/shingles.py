"""Convert documents to sets of word shingles, globally ordered by ascending corpus frequency."""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from touchline.llm.arrays import lengths_to_offsets, concat_ranges, sorted_distinct
from touchline.llm.documents import KEY_TYPE
from touchline.llm.frequencies import (
    HASH_BITS,
    FrequencyLookup,
    map_with_frequencies,
    truncate_hashes,
)
from touchline.llm.tasks import Columns, iter_text_chunks
from touchline.llm.words import RollingHash, split_words

PROFILE_SCHEMA = f"key {KEY_TYPE}, fingerprint binary, size bigint, tokens binary"


def _build_shingle_sets(block: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    sets = []
    for docs in iter_text_chunks([block]):
        words = split_words(pc.ascii_lower(docs["text"]))
        widths = np.clip(words.counts, 1, width)
        counts = words.counts - widths + 1
        hashes = RollingHash(words.hashes()).of(
            concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
        )
        sets += map(
            sorted_distinct, np.split(truncate_hashes(hashes), np.cumsum(counts)[:-1])
        )
    return sets


def _concat_shingles(block: pa.RecordBatch, width: int) -> np.ndarray:
    return np.concatenate(_build_shingle_sets(block, width))


def _profile_block(
    block: pa.RecordBatch, rate: FrequencyLookup, width: int, threshold: Fraction
) -> Columns:
    sets = _build_shingle_sets(block, width)
    sizes = np.fromiter(map(len, sets), np.int64)
    tokens = []
    for shingles, freq_classes in zip(
        sets, np.split(rate(np.concatenate(sets)), lengths_to_offsets(sizes)[1:-1])
    ):
        shared_idx = np.flatnonzero(freq_classes)
        if len(shared_idx) >= max(1, math.ceil(threshold * len(shingles))):
            tokens.append(
                np.sort(
                    freq_classes[shared_idx].astype(np.int64) << HASH_BITS
                    | shingles[shared_idx]
                ).tobytes()
            )
        else:
            tokens.append(None)
    return [
        block["key"],
        [xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets],
        sizes,
        tokens,
    ]


def build_shingle_profiles(
    texts: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Build a shingle set profile for each (``key``, ``text``) row.

    ``fingerprint`` identifies the set and is null for an empty set. ``tokens`` holds the shingles shared with other
    documents as sorted 64-bit integers, with the frequency class in the high bits and the hash in the low bits.
    Unique shingles would sort first and match nothing, so they only count towards ``size``. ``tokens`` is null if
    too few shingles are shared to meet ``threshold``. Hash collisions can overestimate a shingle's frequency, which
    may slow the join but never drops a match.
    """
    profile_func = partial(_profile_block, width=width, threshold=threshold)
    return map_with_frequencies(
        texts,
        partial(_concat_shingles, width=width),
        profile_func,
        PROFILE_SCHEMA,
        block_bytes,
    )
