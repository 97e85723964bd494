"""Substring deduplication: find and remove word sequences that already occurred earlier in the corpus.

Querying every shard's index with every document would be quadratic, so the corpus is partitioned by content.
A window's *anchor* is its minimizer, the minimum hash of the shorter n-grams in it. Consecutive windows with the same
anchor form a *passage*. Identical windows have identical anchors, so a passage is only sent to its anchor's shard, and
is skipped if that anchor occurs once. Each shard builds an FM-index of its passages in corpus order and queries it
with the same passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    interval_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from touchline.llm.documents import KEY_TYPE, select_keyed_texts
from touchline.llm.fm_index import SEPARATOR, FMIndex, QuerySpans
from touchline.llm.frequencies import (
    BLOCK_BYTES,
    FrequencyLookup,
    frequency_class,
    map_with_frequencies,
    truncate_hashes,
)
from touchline.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    iter_text_chunks,
    rebatch_by_key,
)
from touchline.llm.words import RollingHash, Words, mix64, split_words
from touchline.sources.workspace import Materializer, materialize, scratch_tables

_ORIGIN_TYPE = f"struct<key: {KEY_TYPE}, start: int>"
_MATCH_SCHEMA = (
    f"route bigint, digest bigint, first {_ORIGIN_TYPE}, for_copies boolean, offset int, length int, "
    "source_doc_id bigint, source_start int"
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """A duplicate span has at least ``min_words`` words. The other settings affect performance, not what is removed.

    A task computes anchors for ``block_bytes`` of text at a time, and each index holds about ``shard_bytes``. A hot
    anchor, with more than about ``crowd`` passages, is spread over all shards to avoid skew from boilerplate.
    """

    min_words: int = 50
    block_bytes: int = BLOCK_BYTES
    shard_bytes: int = 4 << 20
    crowd: int = 5_000

    def __post_init__(self):
        if self.min_words < 1:
            raise ValueError("A repeat is at least one word long")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: each run's anchor, row index, first word and window count."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def _find_anchor_runs(words: Words, min_words: int) -> _AnchorRuns:
    """Group each document's windows into runs anchored by the same n-gram occurrence.

    Two identical windows therefore never share a run, however much they overlap, and their anchor is counted twice.
    """
    ngram_size = (min_words + 1) // 2
    ngrams_per_window = min_words - ngram_size + 1
    ngram_hashes = RollingHash(words.hashes()).of(
        np.arange(len(words.starts) - ngram_size + 1), ngram_size
    )
    window_starts, window_counts = words.windows(min_words)
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[window_starts]
    row_idx = parent_indices(window_counts)
    anchor_expired = np.roll(ngram_hashes[window_starts] == anchors, 1)
    run_starts = np.flatnonzero(
        run_start_mask(anchors) | run_start_mask(row_idx) | anchor_expired
    )
    # Minima are skewed towards the low end of the hash range, so rehash them.
    anchor_hashes = truncate_hashes(
        mix64(anchors[run_starts].view(np.uint64)).view(np.int64)
    )
    return _AnchorRuns(
        anchor_hashes,
        row_idx[run_starts],
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)),
    )


def _collect_anchors(block: pa.RecordBatch, min_words: int) -> np.ndarray:
    chunks = (split_words(docs["text"]) for docs in iter_text_chunks([block]))
    return np.concatenate(
        [_find_anchor_runs(words, min_words).anchors for words in chunks]
    )


def _extract_passages(
    keys: pa.Array,
    words: Words,
    runs: _AnchorRuns,
    freq_classes: np.ndarray,
    search: SubstringDedupConfig,
) -> Columns:
    """Extract the text of runs whose anchor repeats. For hot anchors, each window is routed by its own hash."""
    is_hot = freq_classes > frequency_class(search.crowd)
    passage_counts = np.where(is_hot, runs.windows, freq_classes > 0)
    run_idx = parent_indices(passage_counts)
    first_word = concat_ranges(runs.starts, passage_counts)
    last_word = (
        first_word + np.where(is_hot, 1, runs.windows)[run_idx] + search.min_words - 2
    )
    routing_keys = runs.anchors[run_idx]
    row_idx = runs.rows[run_idx]
    if is_hot.any():
        routing_keys = np.where(
            is_hot[run_idx],
            RollingHash(words.hashes()).of(first_word, search.min_words),
            routing_keys,
        )
    texts = [
        words.data[start:end]
        for start, end in zip(
            words.starts[first_word].tolist(), words.ends[last_word].tolist()
        )
    ]
    origin = [
        keys.take(row_idx),
        (first_word - words.offsets[row_idx]).astype(np.int32),
    ]
    return [
        pa.array(routing_keys),
        pa.StructArray.from_arrays(origin, ["key", "start"]),
        pa.array(texts, pa.string()),
    ]


def _extract_block_passages(
    block: pa.RecordBatch, rate: FrequencyLookup, search: SubstringDedupConfig
) -> Columns:
    chunks = [
        (docs["key"], split_words(docs["text"])) for docs in iter_text_chunks([block])
    ]
    runs = [_find_anchor_runs(words, search.min_words) for _, words in chunks]
    anchors = [chunk_runs.anchors for chunk_runs in runs]
    freq_classes = np.split(
        rate(np.concatenate(anchors)), np.cumsum(list(map(len, anchors)))[:-1]
    )
    passages = (
        _extract_passages(*chunk, *runs_and_classes, search)
        for chunk, *runs_and_classes in zip(chunks, runs, freq_classes)
    )
    return [pa.chunked_array(column_chunks) for column_chunks in zip(*passages)]


def _find_candidate_passages(
    texts: DataFrame, search: SubstringDedupConfig
) -> DataFrame:
    """Return passages that may be a duplicate or its source: ``route``, ``origin``, ``text`` and its ``digest``."""
    anchor_func = partial(_collect_anchors, min_words=search.min_words)
    passage_func = partial(_extract_block_passages, search=search)
    schema = f"route bigint, origin {_ORIGIN_TYPE}, text string"
    passages = map_with_frequencies(
        texts, anchor_func, passage_func, schema, search.block_bytes
    )
    return passages.withColumn("digest", F.xxhash64("text"))


def _search_shard(shard: pa.RecordBatch, min_words: int) -> Columns:
    """Index distinct passages in corpus order, then query each once as a first occurrence and once for any copies."""
    key, start = shard["first"].flatten()
    origins = pa.record_batch([*key.flatten(), start], ["doc_id", "variant", "start"])
    order = pc.sort_indices(
        origins,
        [(name, "ascending") for name in origins.column_names],
        null_placement="at_start",
    )
    shard, origins = shard.take(order), origins.take(order)

    words = pc.ascii_split_whitespace(shard["text"])
    counts = words.value_lengths().to_numpy()
    symbols = np.insert(
        words.flatten().dictionary_encode().indices.to_numpy() + 1,
        np.cumsum(counts),
        SEPARATOR,
    )
    offsets = lengths_to_offsets(counts + 1)

    query_rows = np.concatenate(
        [
            np.arange(len(counts)),
            np.flatnonzero(shard["copied"].to_numpy(zero_copy_only=False)),
        ]
    )
    for_copies = np.arange(len(query_rows)) >= len(counts)
    query_starts = offsets[query_rows]
    query_ends = offsets[query_rows + 1] - 1
    # A first occurrence must not match itself, but its copies come later in the corpus and may match it.
    exclude_self = 1 - for_copies
    matches = FMIndex(symbols).long_matches(
        symbols,
        QuerySpans(query_starts, query_ends, query_ends - exclude_self, exclude_self),
        min_words,
    )
    query_idx, match_start, match_length, source_pos = np.concatenate(
        list(matches), axis=1
    )

    source_rows = np.searchsorted(offsets, source_pos, side="right") - 1
    source_start = (
        origins["start"].to_numpy()[source_rows] + source_pos - offsets[source_rows]
    )
    matched_passages = shard.select(["route", "digest", "first"]).take(
        query_rows[query_idx]
    )
    offset = match_start - query_starts[query_idx]
    return [
        *matched_passages.columns,
        for_copies[query_idx],
        offset,
        match_length,
        origins["doc_id"].take(source_rows),
        source_start,
    ]


def _search_shards(
    batches: Iterator[pa.RecordBatch], search: SubstringDedupConfig
) -> Iterator[Columns]:
    return (
        _search_shard(shard, search.min_words)
        for shard in rebatch_by_key(batches, "route", search.shard_bytes)
    )


def _find_duplicate_matches(
    texts: DataFrame, search: SubstringDedupConfig, store: Materializer
) -> DataFrame:
    passages = store(_find_candidate_passages(texts, search))
    distinct_passages = passages.groupBy("route", "digest").agg(
        F.min("origin").alias("first"),
        (F.max("origin") != F.min("origin")).alias("copied"),
        F.first("text").alias("text"),
    )
    shards = distinct_passages.repartition("route").sortWithinPartitions("route")
    matches = store(
        map_partitions(shards, partial(_search_shards, search=search), _MATCH_SCHEMA)
    )
    start = F.col("origin.start") + F.col("offset")
    return (
        passages.join(matches, ["route", "digest"])
        .filter(F.col("for_copies") == (F.col("origin") != F.col("first")))
        .withColumns({"start": start, "end": start + F.col("length")})
        .select("origin.key", "start", "end", "source_doc_id", "source_start")
    )


def find_duplicate_spans(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Find spans of at least ``min_words`` words that also start earlier in the document or in one with a smaller id.

    Returns ``doc_id``, ``start`` and ``end`` (word positions, half-open), and the ``source_doc_id`` and
    ``source_start`` of an earlier occurrence. Spans may overlap, and together cover exactly the duplicate windows.
    Words are split on ASCII whitespace and compared without normalization. Texts can be of any length.

    Null, empty and short texts have no duplicate spans. Null ids sort first, texts that share an id are ordered by
    their hash, and duplicate rows count as one document. Other columns are ignored. Empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession) as store:
        duplicates = _find_duplicate_matches(
            select_keyed_texts(docs), search, store
        ).distinct()
        return materialize(duplicates.select("key.doc_id", *duplicates.columns[1:]))


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    """Remove the words covered by ``spans``, along with their trailing whitespace."""
    words = split_words(docs["text"])
    doc_offsets = words.offsets[
        parent_indices(docs["spans"].value_lengths().fill_null(0).to_numpy())
    ]
    starts, ends = (
        doc_offsets + field.to_numpy() for field in docs["spans"].flatten().flatten()
    )
    is_removed = interval_mask(len(words.starts), starts, ends)
    next_starts = np.minimum(
        np.append(words.starts, len(words.data))[1:],
        np.repeat(words.bounds[1:], words.counts),
    )
    removed_lengths = (next_starts - words.starts) * is_removed
    remaining_data = np.delete(
        np.frombuffer(words.data, np.uint8),
        concat_ranges(words.starts[is_removed], removed_lengths[is_removed]),
    )
    text_offsets = words.bounds - lengths_to_offsets(removed_lengths)[words.offsets]
    texts = pa.LargeStringArray.from_buffers(
        len(docs), pa.py_buffer(text_offsets), pa.py_buffer(remaining_data)
    )
    return [
        docs["key"].field("doc_id"),
        texts,
        words.counts,
        segment_sums(is_removed, words.offsets),
    ]


def remove_duplicate_spans(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove the spans reported by ``find_duplicate_spans``, keeping only the first occurrence of each.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` and ``n_removed`` for every input row. Texts without
    duplicate spans are returned unchanged, and null texts become empty strings.
    """
    texts = select_keyed_texts(docs)
    with scratch_tables(docs.sparkSession) as store:
        duplicates = _find_duplicate_matches(texts, search, store)
        spans = materialize(
            duplicates.groupBy("key").agg(
                F.collect_set(F.struct("start", "end")).alias("spans")
            )
        )
    schema = "doc_id bigint, text string, n_words bigint, n_removed bigint"
    return map_texts(texts.join(spans, "key", "left"), _remove_spans, schema)
