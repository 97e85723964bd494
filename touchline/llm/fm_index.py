"""An FM-index over word ids (Ferragina and Manzini, 2000) with vectorised batch search."""

from collections.abc import Iterator
from itertools import cycle
from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)

SEPARATOR = 0

# The suffix array is stored as one sample per _SAMPLE_STEP text positions and one minimum per _BLOCK_ROWS rows.
_SAMPLE_STEP = 4
_BLOCK_ROWS = 16
_LOCATE_SAMPLE_STEP = 5


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start of every suffix in sorted order. Separators sort by position, before all other symbols.

    Comparisons stop at a separator, so the number of sorting passes is logarithmic in the longest passage.
    """
    is_separator = symbols == SEPARATOR
    ranks = np.where(
        is_separator, np.cumsum(is_separator), symbols + is_separator.sum()
    )
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        keys = np.zeros(len(ranks), np.int64)
        for part in range(63 // rank_bits):
            shifted_ranks = ranks[part * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        is_new_key = run_start_mask(keys[order])
        if is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key)
        prefix_length *= 63 // rank_bits


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_ids = positions >> 6
        return self._ones_before[word_ids + 1] - np.bitwise_count(
            self._words[word_ids] >> (positions & 63).view(np.uint64)
        )


class WaveletTree:
    """A sequence stored as a wavelet matrix: one bit vector per level, about 1.5 log2(alphabet) bits per symbol."""

    def __init__(self, symbols: np.ndarray):
        self._largest = int(symbols.max())
        self._levels = []
        for level in range(self._largest.bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the elements smaller than each symbol, plus the symbol's occurrences before the given position.

        Levels split by the lowest bit first, so the leaves are in symbol order and one traversal yields both terms.
        """
        for level, bits in enumerate(self._levels):
            ones = bits.rank(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> level & 1) * (bits.zeros + ones - zeros)
        return positions * (symbols <= self._largest)

    def sorted_position(self, positions: np.ndarray) -> np.ndarray:
        """Map each position to its element's index after a stable sort."""
        for bits in self._levels:
            ones = bits.rank(positions)
            positions = np.where(
                bits.at(positions), bits.zeros + ones, positions - ones
            )
        return positions


class RangeMinimum:
    """A segment tree for range minimum queries, storing the minima of aligned power-of-two blocks."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def of(self, low: np.ndarray, high: np.ndarray, default: int) -> np.ndarray:
        """Return the minimum of each half-open range, capped at ``default``. Empty ranges return ``default``."""
        minima = np.full(len(low), default)
        pending = np.arange(len(low))
        for values in self._levels:
            active = np.flatnonzero(low < high)
            if not len(active):
                break
            pending = pending[active]
            low = low[active]
            high = high[active]
            minima[pending] = np.minimum(
                minima[pending], np.minimum(values[low], values[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
        return minima


class QuerySpans(NamedTuple):
    """Spans ``stream[floor:end]`` to search for, each within the first ``limit`` indexed symbols only.

    ``own`` is 1 for a span that is itself indexed beyond its limit, so that its self-match is not counted.
    """

    floors: np.ndarray
    ends: np.ndarray
    limits: np.ndarray
    own: np.ndarray


class FMIndex:
    """An index of ``SEPARATOR``-terminated passages of positive word ids, searchable without the text or suffix array.

    The Burrows-Wheeler transform (BWT) is stored in a wavelet tree. Suffix array samples locate individual matches,
    and per-block minima give the first occurrence among many matches without locating each one.
    """

    def __init__(self, symbols: np.ndarray):
        suffixes = suffix_array(symbols).astype(np.int32)
        bwt = symbols[suffixes - 1]
        # LF-mapping cannot cross a separator, so the start of every passage is sampled.
        is_sampled = (suffixes % _SAMPLE_STEP == 0) | (bwt == SEPARATOR)
        self.size = len(symbols)
        self._transform = WaveletTree(bwt)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._block_minima = RangeMinimum(
            np.minimum.reduceat(suffixes, np.arange(0, self.size, _BLOCK_ROWS))
        )

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping back to a sampled position."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_STEP):
            is_sampled = self._sampled.at(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            if is_sampled.all():
                break
            pending = pending[~is_sampled]
            rows = self._transform.sorted_position(rows[~is_sampled])
        return starts

    def first_occurrences(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum text position in each half-open row interval, locating only rows in partial blocks."""
        inner_low = np.minimum(low + -low % _BLOCK_ROWS, high)
        inner_high = np.maximum(high - high % _BLOCK_ROWS, inner_low)
        first_starts = self._block_minima.of(
            inner_low // _BLOCK_ROWS, inner_high // _BLOCK_ROWS, default=self.size
        )
        partial_lengths = np.column_stack([inner_low - low, high - inner_high]).ravel()
        rows = concat_ranges(
            np.column_stack([low, inner_high]).ravel(), partial_lengths
        )
        np.minimum.at(
            first_starts, parent_indices(partial_lengths) // 2, self.locate(rows)
        )
        return first_starts

    def matching_statistics(
        self, stream: np.ndarray, spans: QuerySpans, min_length: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and first occurrence of each span's longest suffix that occurs within its limit.

        Each backward search step prepends one symbol to all pending suffixes, narrowing their suffix array intervals.
        Locating is more expensive, so below ``min_length`` it runs only periodically, and lengths below ``min_length``
        are upper bounds.
        """
        starts, ends, limits, self_matches = spans
        lengths, sources = np.zeros((2, len(ends)), np.int64)
        pending = np.flatnonzero(starts < ends)
        intervals = np.repeat([[0], [self.size]], len(pending), axis=1)
        length = 0
        while len(pending):
            length += 1
            intervals = self._transform.sorted_rank(
                stream[ends[pending] - length], intervals
            )
            found = intervals[1] - intervals[0] > self_matches[pending]
            if length >= min_length or length % _LOCATE_SAMPLE_STEP == 0:
                first_starts = self.first_occurrences(*intervals * found)
                found = first_starts + length <= np.minimum(limits[pending], self.size)
                sources[pending[found]] = first_starts[found]
            lengths[pending[found]] = length
            can_extend = found & (ends[pending] - length > starts[pending])
            pending = pending[can_extend]
            intervals = intervals.compress(can_extend, axis=1)
        return lengths, sources

    def long_matches(
        self, stream: np.ndarray, spans: QuerySpans, threshold: int
    ) -> Iterator[np.ndarray]:
        """Yield matches that together contain every matching window of ``threshold`` symbols in each span.

        Limits shift with the end of the window. Each yielded array has four rows: the span index, and the match's
        start in the stream, length and first occurrence. Spans shrink from alternating ends: a match at the end
        resolves every window inside that match, and a mismatch in the first window rules out every window containing it.
        """
        span_ids = np.arange(len(spans.ends))
        starts = spans.floors
        ends = spans.ends
        for at_end in cycle([True, False]):
            probe_ends = ends if at_end else starts + threshold
            limits = probe_ends + (spans.limits - spans.ends)[span_ids]
            probes = QuerySpans(starts, probe_ends, limits, spans.own[span_ids])
            lengths, sources = self.matching_statistics(stream, probes, threshold)
            yield np.stack([span_ids, probe_ends - lengths, lengths, sources])[
                :, lengths >= threshold
            ]
            if at_end:
                ends = ends - np.maximum(lengths - threshold + 1, 1)
            else:
                starts = starts + np.maximum(threshold - lengths, 1)
            span_ids, starts, ends = np.stack([span_ids, starts, ends])[
                :, ends - starts >= threshold
            ]
            if not len(span_ids):
                return
