"""Bloom filter prefiltering that isolates possible duplicates, so other rows need no shuffle or hash table."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import named, null_to_zero, total
from touchline.operators.block_sums import should_use_blocks, sum_per_key
from touchline.operators.sizing import (
    ROWS_PER_TASK,
    in_bounded_tasks,
    key_hash,
    pieces_per_key,
)
from touchline.sources.workspace import materialize, scratch_tables

# Maximum Bloom filter size in 64-bit words. Caps the broadcast size regardless of table size.
FILTER_WORDS = 1 << 20

_BITS_PER_KEY = 3
_KEYS_PER_WORD = 4
_FINGERPRINT_COLUMN = "_key_fingerprint"


def _fingerprint(rows: DataFrame, keys: Sequence[str], row_count: int) -> Column:
    """Hash the key, keeping just enough bits that fewer than 1 in 256 of ``row_count`` rows collide by chance."""
    return F.shiftrightunsigned(key_hash(rows, keys), 56 - row_count.bit_length())


def _count_duplicate_fingerprints(fingerprints: DataFrame, row_count: int) -> DataFrame:
    """Return the fingerprints that occur more than once, with their number of occurrences as ``count``.

    Fingerprints are either shuffled in blocks or repartitioned before grouping: a map-side partial aggregate would
    hold an entire file split without reducing it.
    """
    is_dup = F.col("count") > 1
    if should_use_blocks(fingerprints, row_count):
        return sum_per_key(
            fingerprints.withColumn("count", F.lit(1)), [_FINGERPRINT_COLUMN], row_count
        ).filter(is_dup)
    num_salts = pieces_per_key(fingerprints, [_FINGERPRINT_COLUMN], row_count)
    salted = fingerprints.withColumn("_piece", F.spark_partition_id() % num_salts)
    counts = (
        in_bounded_tasks(salted, salted.columns, row_count)
        .groupBy(*salted.columns)
        .count()
    )
    # Keep all salted fingerprints, since a duplicate may occur only once in each salt bucket.
    return (
        counts.filter(is_dup | (num_salts > 1))
        .groupBy(_FINGERPRINT_COLUMN)
        .agg(F.sum("count").alias("count"))
        .filter(is_dup)
    )


def _bloom_filter_word_count(num_entries: int) -> int:
    return min(FILTER_WORDS, 1 << (num_entries // _KEYS_PER_WORD).bit_length())


def _split_by_bloom_filter(
    rows: DataFrame, members: DataFrame, num_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches, using a Bloom filter of ``members`` fingerprints."""
    fingerprint = F.col(_FINGERPRINT_COLUMN)
    word_index = fingerprint.bitwiseAND(_bloom_filter_word_count(num_entries) - 1)
    bit_positions = (
        F.hash(fingerprint, F.lit(seed)).bitwiseAND(63) for seed in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom = materialize(
        members.groupBy(word_index.alias("_filter_word")).agg(
            F.bit_or(mask).alias("_filter_bits")
        )
    )
    probed = rows.join(F.broadcast(bloom), word_index == F.col("_filter_word"), "left")
    may_match = null_to_zero("_filter_bits").bitwiseAND(mask) == mask
    temp_columns = [_FINGERPRINT_COLUMN, *bloom.columns]
    return probed.filter(~may_match).drop(*temp_columns), probed.filter(may_match).drop(
        *temp_columns
    )


def split_by_membership(
    rows: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is definitely absent from the stored ``members`` and those that may match.

    Only the possible matches need an exact join. Pass an approximate ``row_count`` if ``rows`` is expensive to count.
    """
    if (row_count := rows.count() if row_count is None else row_count) <= ROWS_PER_TASK:
        return rows.filter(F.lit(False)), rows
    same_type_keys = [
        name
        for name in keys
        if rows.schema[name].dataType == members.schema[name].dataType
    ]
    probe, build = (
        df.withColumn(_FINGERPRINT_COLUMN, _fingerprint(df, same_type_keys, row_count))
        for df in (rows, members)
    )
    return _split_by_bloom_filter(probe, build, members.count())


def prefilter_by_keys(
    rows: DataFrame, members: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in the stored ``members``, plus some false positives, to reduce a join's shuffle."""
    return split_by_membership(rows, members, keys)[1]


def split_repeats(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a definitely unique key and duplicate candidates, treating nulls as equal.

    All rows for a key end up in the same output, so grouping only the candidates is exact. Only short fingerprints
    are counted, and the duplicated ones are added to a Bloom filter. Hash collisions or a saturated filter only add
    candidates, and a table that fits in one task is returned entirely as candidates. The input is read several
    times and must be deterministic.
    """
    if rows.isStreaming or (row_count := rows.count()) <= ROWS_PER_TASK:
        return rows.filter(F.lit(False)), rows

    fingerprinted = rows.withColumn(
        _FINGERPRINT_COLUMN, _fingerprint(rows, keys, row_count)
    )
    with scratch_tables(rows.sparkSession) as store:
        duplicates = store(
            _count_duplicate_fingerprints(
                fingerprinted.select(_FINGERPRINT_COLUMN), row_count
            )
        )
        num_dups, num_dup_rows, max_frequency = duplicates.agg(
            F.count("*"), total("count"), F.max("count")
        ).first()
        if not num_dups:
            return rows, rows.filter(F.lit(False))
        unique, candidates = _split_by_bloom_filter(fingerprinted, duplicates, num_dups)
    if max_frequency > ROWS_PER_TASK:
        # Skip repartitioning: the caller's partial aggregate must reduce this hot key before the shuffle.
        return unique, candidates
    false_positives = (
        row_count
        * min(1, num_dups * _BITS_PER_KEY / (64 * _bloom_filter_word_count(num_dups)))
        ** _BITS_PER_KEY
    )
    return unique, candidates.repartition(
        math.ceil((num_dup_rows + false_positives) / ROWS_PER_TASK), *map(named, keys)
    )


def deduplicate_with_counts(rows: DataFrame, name: str) -> DataFrame:
    """Return distinct rows with their occurrence count in column ``name``. Only duplicate candidates are grouped."""
    unique, candidates = split_repeats(rows, rows.columns)
    counts = candidates.groupBy(*map(named, rows.columns)).agg(F.count("*").alias(name))
    return counts.union(unique.withColumn(name, F.lit(1)))
