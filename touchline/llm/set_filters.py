"""Task-side candidate filtering and verification for the Jaccard similarity join.

A set is represented by its ``size`` and its ``tokens``: the shingles that also occur in other sets, rarest first.
"""

import math
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np

from touchline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sorted_distinct,
    segment_sums,
)

# Equivalent to a suffix filter of depth 3 (2**3 segments).
_SUFFIX_PARTS = 8


class ShingleSet(NamedTuple):
    """A set of ``size`` shingles. ``tokens`` holds only those that may also occur in other sets."""

    size: int
    tokens: np.ndarray

    @classmethod
    def unpack(cls, size: int, tokens: bytes) -> Self:
        """Deserialize a set from a row of ``build_shingle_profiles``."""
        return cls(size, np.frombuffer(tokens, np.int64))

    def prefix(self, threshold: Fraction) -> np.ndarray:
        """Return the prefix (rarest) tokens. Two sets that meet the threshold must share at least one."""
        return self.tokens[: len(self.tokens) - math.ceil(threshold * self.size) + 1]

    def reaches(self, other: Self, threshold: Fraction) -> bool:
        """Return whether the Jaccard similarity with ``other`` is at least ``threshold``."""
        overlap = len(np.intersect1d(self.tokens, other.tokens, assume_unique=True))
        return overlap >= threshold * (self.size + other.size - overlap)


class PrefixIndex:
    """An inverted index over the prefix tokens of a list of shingle sets."""

    def __init__(self, sets: list[ShingleSet], threshold: Fraction):
        lengths = np.array([len(shingle_set.tokens) for shingle_set in sets])
        tokens = np.concatenate([shingle_set.tokens for shingle_set in sets])
        self._threshold = threshold
        self._sizes = np.array([shingle_set.size for shingle_set in sets])
        self._offsets = lengths_to_offsets(lengths)
        self._owners = parent_indices(lengths)
        self._vocabulary = sorted_distinct(tokens)
        self._ranks = np.searchsorted(self._vocabulary, tokens)
        self._sort_keys = self._owners << 32 | self._ranks
        positions = concat_ranges(
            self._offsets[:-1],
            np.array([len(shingle_set.prefix(threshold)) for shingle_set in sets]),
        )
        self._places = positions[np.argsort(tokens[positions])]
        self._indexed = tokens[self._places]

    def links(self, probe: ShingleSet, num_sets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and Jaccard similarities of the matches for ``probe`` in the first ``num_sets`` sets."""
        numerator, denominator = self._threshold.as_integer_ratio()
        (size, tokens), prefix = probe, probe.prefix(self._threshold)
        posting_starts = np.searchsorted(self._indexed, prefix)
        hit_counts = (
            np.searchsorted(self._indexed, prefix, side="right") - posting_starts
        )
        positions = self._places[concat_ranges(posting_starts, hit_counts)]
        candidates, first_hit = np.unique(self._owners[positions], return_index=True)
        probe_pos = parent_indices(hit_counts)[first_hit]
        candidate_pos = positions[first_hit]
        sizes = self._sizes[candidates]

        min_overlap = -(-numerator * (size + sizes) // (numerator + denominator))
        length_mask = (
            np.minimum(size, sizes) * denominator >= np.maximum(size, sizes) * numerator
        )
        position_mask = (
            np.minimum(
                len(tokens) - probe_pos, self._offsets[candidates + 1] - candidate_pos
            )
            >= min_overlap
        )
        selected = np.flatnonzero((candidates < num_sets) & length_mask & position_mask)
        upper_bound = self._suffix_bound(
            tokens,
            len(prefix) - 1,
            probe_pos[selected],
            candidates[selected],
            candidate_pos[selected],
        )
        selected = selected[upper_bound >= min_overlap[selected]]

        overlap = self._overlaps(tokens, candidates[selected])
        is_match = overlap >= min_overlap[selected]
        return (
            candidates[selected[is_match]],
            (overlap / (size + sizes[selected] - overlap))[is_match],
        )

    def _suffix_bound(
        self,
        tokens: np.ndarray,
        suffix_start: int,
        probe_pos: np.ndarray,
        candidates: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Upper-bound the overlap: split both sets at probe suffix pivots and sum each segment pair's minimum length."""
        pivots = (
            suffix_start
            + (len(tokens) - suffix_start) * np.arange(_SUFFIX_PARTS) // _SUFFIX_PARTS
        )
        pivot_ranks = np.searchsorted(self._vocabulary, tokens[pivots])
        split_points = np.searchsorted(
            self._sort_keys, candidates[:, None] << 32 | pivot_ranks
        )
        candidate_lengths = np.diff(
            np.column_stack(
                [candidate_pos, split_points, self._offsets[candidates + 1]]
            )
        )
        probe_lengths = np.diff(
            np.column_stack(
                [probe_pos, np.tile([*pivots, len(tokens)], (len(probe_pos), 1))]
            )
        )
        return np.minimum(probe_lengths, candidate_lengths).sum(axis=1)

    def _overlaps(self, tokens: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        ranks = np.searchsorted(self._vocabulary, tokens).clip(
            max=len(self._vocabulary) - 1
        )
        in_probe = np.zeros(len(self._vocabulary), bool)
        in_probe[ranks[self._vocabulary[ranks] == tokens]] = True
        lengths = self._offsets[candidates + 1] - self._offsets[candidates]
        return segment_sums(
            in_probe[self._ranks[concat_ranges(self._offsets[candidates], lengths)]],
            lengths_to_offsets(lengths),
        )
