"""Benchmark decontamination by greedy string tiling (Wise, 1993), which also detects reordered passages.

A *seed* is a word n-gram of the minimum tile length. Each document is first reduced to its *excerpt*: the words
covered by seeds that pass a fixed-size Bloom filter of the benchmark's seeds. No tile can lie outside the excerpt.
Excerpts and benchmark items are joined on their seeds, and candidate pairs that share enough seeds are tiled. Only the
Bloom filter is broadcast, so the benchmark can be any size.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    interval_mask,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
    to_list_array,
)
from touchline.llm.documents import (
    KEY_TYPE,
    drop_documents,
    select_keyed_texts,
    normalise_text,
)
from touchline.llm.tasks import Columns, map_partitions, map_texts
from touchline.llm.words import ALPHANUMERIC, RollingHash, Words, split_words
from touchline.operators.keys import lookup, union_all
from touchline.sources.workspace import materialize, scratch_tables

# Latin-1 symbols and the general and CJK punctuation blocks, which separate words as ASCII punctuation does.
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
# Seeds shared by more items than this are template phrases, excluded from the join when that cannot lose a match.
_TEMPLATE_ITEM_THRESHOLD = 8
_TILES_TYPE = "array<struct<doc_start: int, item_start: int, length: int>>"


class Tile(NamedTuple):
    """A run of words matched between a document and a benchmark item."""

    doc_start: int
    item_start: int
    length: int


class _TilingSequence:
    """One of the two word sequences being tiled, with a mask of the words already covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.marked = np.zeros(len(words), bool)
        self._rolling = RollingHash(words)

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and Karp-Rabin hash of every unmarked run of the given length."""
        marked_before = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_before[length:] == marked_before[:-length])
        return starts, self._rolling.of(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a run is unmarked. Existing tiles are at least as long, so any overlap covers an endpoint."""
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_string_tiling(
    document: np.ndarray, item: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest matching runs of unmarked words until no match of ``min_match`` words remains.

    Each pass finds the longest match length by binary search over Karp-Rabin hashes, then marks all tiles of that
    length from left to right in the item, each at its leftmost unmarked match in the document. Matches are never
    enumerated pairwise, so repetitive text costs no more than other text.
    """
    doc_seq = _TilingSequence(document)
    item_seq = _TilingSequence(item)
    tiles = []
    max_length = min(len(document), len(item))
    while True:
        length = min_match - 1
        while length < max_length:
            mid = (length + max_length + 1) // 2
            if set(item_seq.free_runs(mid)[1].tolist()).isdisjoint(
                doc_seq.free_runs(mid)[1].tolist()
            ):
                max_length = mid - 1
            else:
                length = mid
        if length < min_match:
            return tiles
        doc_starts_by_hash = defaultdict(list)
        for start, run_hash in zip(
            *(column[::-1].tolist() for column in doc_seq.free_runs(length))
        ):
            doc_starts_by_hash[run_hash].append(start)
        for start, run_hash in zip(
            *(column.tolist() for column in item_seq.free_runs(length))
        ):
            while doc_starts_by_hash[run_hash] and item_seq.is_free(start, length):
                doc_start = doc_starts_by_hash[run_hash].pop()
                item_span = slice(start, start + length)
                doc_span = slice(doc_start, doc_start + length)
                if doc_seq.is_free(doc_start, length) and np.array_equal(
                    item[item_span], document[doc_span]
                ):
                    item_seq.marked[item_span] = doc_seq.marked[doc_span] = True
                    tiles.append(Tile(doc_start, start, length))
        max_length = length - 1


def _split_normalised_words(texts: pa.Array) -> Words:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        ALPHANUMERIC,
    )


def _encode_items(items: pa.RecordBatch, min_match: int) -> Columns:
    words = _split_normalised_words(items["text"])
    hashes, (starts, counts) = words.hashes(), words.windows(min_match)
    seeds = RollingHash(hashes).of(starts, min_match)
    return [
        items["item"],
        to_list_array(words.offsets, hashes.view(np.int64)),
        to_list_array(lengths_to_offsets(counts), seeds),
    ]


def _build_bloom_filter(seeds: DataFrame, num_blocks: int) -> np.ndarray:
    """Build a blocked Bloom filter of ``num_blocks`` 64-bit blocks. Each seed sets two bits in a single block."""
    bit_mask = F.expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    blocks = (
        seeds.groupBy(F.pmod(F.shiftright("seed", 12), F.lit(num_blocks)))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    bitmap = np.zeros(num_blocks, np.int64)
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bitmap


def _extract_excerpts(
    docs: pa.RecordBatch, bitmap: np.ndarray, min_match: int
) -> Columns:
    """Return the covered words, their positions and the matching seeds for each document with Bloom filter hits."""
    words = _split_normalised_words(docs["text"])
    hashes, (starts, _) = words.hashes(), words.windows(min_match)
    seeds = RollingHash(hashes).of(starts, min_match)
    block = bitmap[(seeds >> 12) % len(bitmap)]
    hits = np.flatnonzero(block >> (seeds & 63) & block >> (seeds >> 6 & 63) & 1)
    starts = starts[hits]
    covered_indices = np.flatnonzero(
        interval_mask(len(hashes), starts, starts + min_match)
    )
    offsets = np.searchsorted(covered_indices, words.offsets)
    columns = [
        docs["key"],
        to_list_array(offsets, hashes[covered_indices].view(np.int64)),
        to_list_array(
            offsets, covered_indices - np.repeat(words.offsets[:-1], np.diff(offsets))
        ),
        to_list_array(np.searchsorted(starts, words.offsets), seeds[hits]),
    ]
    return [column.filter(np.diff(offsets) > 0) for column in columns]


def _select_join_seeds(seeds: DataFrame, min_match: int, threshold: float) -> DataFrame:
    """Return each item's seeds with ``weight`` (occurrences in the item) and ``needs`` (minimum shared weight).

    A shared seed covers at most ``min_match`` words, which gives a lower bound on the weight a document must share.
    Seeds totalling less than that bound can be excluded from the join and assumed to match every document without
    causing false negatives. Only template phrases are excluded, most frequent first.
    """
    seed_weights = seeds.groupBy("item", "item_words", "seed").agg(
        F.count("*").alias("weight")
    )
    seed_stats = lookup(
        seed_weights,
        seed_weights.groupBy("seed").agg(F.count("*").alias("items")),
        ["seed"],
    )
    item_window = Window.partitionBy("item")
    min_weight = F.ceil(F.floor(F.col("item_words") * threshold) / min_match)
    is_skippable = (
        F.sum("weight").over(item_window.orderBy(F.desc("items"), "seed")) < min_weight
    )
    return (
        seed_stats.withColumn(
            "skipped", is_skippable & (F.col("items") > _TEMPLATE_ITEM_THRESHOLD)
        )
        .withColumn(
            "needs",
            min_weight
            - F.sum(F.col("weight") * F.col("skipped").cast("int")).over(item_window),
        )
        .filter(~F.col("skipped"))
        .select("seed", "item", "weight", "needs")
    )


class _Excerpt:
    """A document excerpt with a sorted seed index, so an item is tiled only against the words it could match."""

    def __init__(self, words: pa.ListScalar, positions: pa.ListScalar, min_match: int):
        self._words = words.values.to_numpy()
        self._positions = positions.values.to_numpy()
        self._min_match = min_match
        seeds = self._seeds_of(self._words)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def _seeds_of(self, words: np.ndarray) -> np.ndarray:
        return RollingHash(words).of(
            np.arange(len(words) - self._min_match + 1), self._min_match
        )

    def tile(self, item: np.ndarray) -> list[Tile]:
        """Return an item's tiles, with positions relative to the full document."""
        item_seeds = sorted_distinct(self._seeds_of(item))
        low, high = (
            self._seeds.searchsorted(item_seeds, side) for side in ("left", "right")
        )
        starts = self._starts[concat_ranges(low, high - low)]
        indices = sorted_distinct(
            np.add.outer(starts, np.arange(self._min_match)).ravel()
        )
        # Replace each omitted span with a sentinel word that occurs in no item, so tiles cannot cross it.
        gaps = np.flatnonzero(np.diff(self._positions[indices]) > 1) + 1
        words = np.insert(self._words[indices], gaps, 0)
        positions = np.insert(self._positions[indices], gaps, -1)
        tiles = greedy_string_tiling(words, item, self._min_match)
        return sorted(
            tile._replace(doc_start=int(positions[tile.doc_start])) for tile in tiles
        )


def _tile_documents(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[Columns]:
    """Tile each excerpt against its candidate items.

    Each excerpt appears once, directly before its items, so a document that contains a whole benchmark is not
    duplicated per item.
    """
    for batch in batches:
        tilings = []
        for words, positions in zip(batch["words"], batch["positions"]):
            if positions.is_valid:
                excerpt = _Excerpt(words, positions, min_match)
            else:
                tilings.append(excerpt.tile(words.values.to_numpy()))
        items = batch.filter(batch["positions"].is_null())
        yield [items["key"], items["item_id"], items["words"].value_lengths(), tilings]


def _find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    threshold: float,
    bitmap_bytes: int,
) -> DataFrame:
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A tile needs a word, and the threshold must be above 0 and at most 1"
        )
    item_key = F.struct(
        F.col("item_id").cast("bigint").alias("item_id"),
        F.xxhash64("text").alias("variant"),
    )
    item_texts = benchmark.select(
        item_key.alias("item"), normalise_text().alias("text")
    ).distinct()
    with scratch_tables(docs.sparkSession) as store:
        schema = "item struct<item_id: bigint, variant: bigint>, words array<bigint>, seeds array<bigint>"
        items = store(
            map_texts(item_texts, partial(_encode_items, min_match=min_match), schema)
        )
        seeds = items.select(
            "item",
            F.size("words").alias("item_words"),
            F.explode("seeds").alias("seed"),
        )

        extract_fn = partial(
            _extract_excerpts,
            bitmap=_build_bloom_filter(seeds, max(1, bitmap_bytes // 8)),
            min_match=min_match,
        )
        schema = f"key {KEY_TYPE}, words array<bigint>, positions array<int>, seeds array<bigint>"
        excerpts = store(
            map_texts(select_keyed_texts(docs), extract_fn, schema).dropDuplicates(
                ["key"]
            )
        )
        candidates = store(
            excerpts.select("key", F.explode(F.array_distinct("seeds")).alias("seed"))
            .join(store(_select_join_seeds(seeds, min_match, threshold)), "seed")
            .groupBy("key", "item", "needs")
            .agg(F.sum("weight").alias("shared"))
            .filter(F.col("shared") >= F.col("needs"))
        )
        excerpt_rows = excerpts.drop("seeds").join(candidates, "key", "left_semi")
        item_rows = candidates.join(items, "item").select(
            "key", "item.item_id", "words"
        )
        rows = (
            union_all([excerpt_rows, item_rows])
            .repartition("key")
            .sortWithinPartitions("key", F.isnull("positions"))
        )
        schema = f"key {KEY_TYPE}, item_id bigint, item_words int, tiles {_TILES_TYPE}"
        tiled_pairs = map_partitions(
            rows, partial(_tile_documents, min_match=min_match), schema
        )
        coverage = F.aggregate(
            "tiles.length", F.lit(0), lambda acc, length: acc + length
        ) / F.col("item_words")
        return materialize(
            tiled_pairs.withColumn("coverage", coverage).filter(
                F.col("coverage") >= threshold
            )
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.5,
    bitmap_bytes: int = 8 << 20,
) -> DataFrame:
    """Find documents in which tiles of at least ``min_match`` words cover at least ``threshold`` of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text``. Returns one row per matching pair: ``doc_id``, ``item_id``,
    ``coverage`` and ``tiles`` (word positions in both texts, and lengths). Case and punctuation are ignored.
    ``bitmap_bytes`` sizes the Bloom filter and affects only performance; two bytes per benchmark word keep the
    excerpts short.

    Texts are not truncated, and ties between equally long matches go to the leftmost. Null or empty texts and items
    with fewer than ``min_match`` words never match. Null ids are preserved, and duplicate rows in either input are
    reported once. Other columns are ignored; an empty input returns no rows.
    """
    pairs = _find_contaminated_pairs(
        docs, benchmark, min_match, threshold, bitmap_bytes
    )
    return pairs.select("key.doc_id", "item_id", "coverage", "tiles")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.5,
    bitmap_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return drop_documents(
        docs,
        _find_contaminated_pairs(docs, benchmark, min_match, threshold, bitmap_bytes),
    )
