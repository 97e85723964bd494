"""Vectorised word splitting and n-gram hashing for batches of texts, without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from touchline.llm.arrays import concat_ranges


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0d]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the per-text byte offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` covers bytes ``bounds[t]:bounds[t + 1]`` and words ``offsets[t]:offsets[t + 1]``.
    """

    data: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of every ``width``-word n-gram within a text, and the n-gram count per text."""
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], ngram_counts), ngram_counts

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of every word, processing all words together in eight-byte blocks."""
        blocks = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.astype(np.uint64) * _BASE
            + (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + block)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split each text into words, defined as maximal runs of bytes in the ``word_bytes`` class."""
    data, text_offsets = to_utf8_buffer(texts)
    in_word = np.frombuffer(data.translate(word_bytes), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


class RollingHash:
    """Karp-Rabin rolling hash over a sequence of word hashes, with constant-time lookup of any span."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes.view(np.uint64) * np.full(len(hashes), _BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(len(hashes), _INVERSE_BASE, np.uint64).cumprod()

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the given spans as signed integers. Spans must be non-empty."""
        return (
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        ).view(np.int64)
