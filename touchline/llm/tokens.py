"""Tokenise documents and split them into segments that fit a training sequence."""

import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from touchline.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from touchline.llm.words import to_utf8_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each distinct word in a chunk is encoded once, so larger chunks need less work per byte.
TOKEN_CHUNK_BYTES = 2 << 20

# Pre-tokenisation pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PLAIN_WORD_PATTERN = r"^ [\x{21}-\x{7f}\x{c0}-\x{52f}][\x{0}-\x{52f}]{0,63}$"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` JSON file and the end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, end_id: int, path: str | None = None) -> Self:
        """Read a tokenizer file, by default the byte-level one in ``$TOKENIZER_DIR``. Executors don't need the file."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file.read_text(encoding="utf-8"), end_id)


def _extract_merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in spec["added_tokens"]
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(value): value for value in printable} | {
        chr(256 + n): value for n, value in enumerate(non_printable)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    token_ids = [model["vocab"][token] for token in merged_tokens]
    if (
        token_ids != sorted(set(token_ids))
        or not char_to_byte.keys() <= model["vocab"].keys()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


class Encoder:
    """Batch encoder that produces the same token ids as ``tokenizers`` with ``add_special_tokens=False``.

    Byte-level BPE never merges across the space before a word. With such a vocabulary, each distinct word in
    a batch is encoded once, and short words in alphabetic scripts use the faster merge loop of ``tiktoken``.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = max(self._tokenizer.get_vocab().values()) + 1
        self._reserved = [token["content"] for token in spec["added_tokens"]]
        self._merger = None
        if ranks := _extract_merge_ranks(spec):
            self._merger = tiktoken.Encoding(
                "own",
                pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(self.size, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))
            self._begins_word = np.ones(256, bool)
            self._begins_word[
                _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in self._reserved]
            ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text token offsets and the concatenated token ids."""
        if self._merger is None:
            return self._encode_each(texts)
        data, text_offsets = to_utf8_buffer(texts)
        byte_values = np.frombuffer(data, np.uint8)
        space_indices = np.flatnonzero(byte_values[:-1] == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_indices] = self._begins_word[byte_values[space_indices + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        starts, lengths, token_ids = self._encode_words(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        return (
            lengths_to_offsets(lengths[indices])[
                np.searchsorted(word_offsets, text_offsets)
            ],
            token_ids[concat_ranges(starts[indices], lengths[indices])],
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return lengths_to_offsets(np.fromiter(map(len, encoded), int)), np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start offset and token count, and the concatenated token ids."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for token in self._reserved:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        data, word_offsets = to_utf8_buffer(words.filter(is_plain))
        plain_ids = self._merger.encode_to_numpy(data.decode(), disallowed_special=())
        plain_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[plain_ids]), word_offsets
        )
        fallback_offsets, fallback_ids = self._encode_each(words.filter(~is_plain))
        starts, lengths = np.empty((2, len(words)), np.int64)
        starts[is_plain], lengths[is_plain] = plain_offsets[:-1], np.diff(plain_offsets)
        starts[~is_plain], lengths[~is_plain] = fallback_offsets[:-1] + len(
            plain_ids
        ), np.diff(fallback_offsets)
        return starts, lengths, np.concatenate([plain_ids, fallback_ids])


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer definition, cached per Python worker."""
    return Encoder(definition)


class Segments(NamedTuple):
    """Token spans as parallel arrays: document row index, segment number within the document, start and length."""

    row: np.ndarray
    number: np.ndarray
    start: np.ndarray
    length: np.ndarray


def encode_documents(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-document token counts and the concatenated token ids, including end-of-document tokens."""
    offsets, token_ids = encoder_for(vocabulary.definition).encode(texts)
    return np.diff(offsets) + 1, np.insert(token_ids, offsets[1:], vocabulary.end_id)


def split_into_segments(lengths: np.ndarray, capacity: int) -> Segments:
    """Split documents into segments of ``capacity`` tokens; only a document's first segment may be shorter."""
    segment_counts = -(-lengths // capacity)
    doc_index = parent_indices(segment_counts)
    segment_index = concat_ranges(0, segment_counts)
    end = (
        lengths[doc_index] - (segment_counts[doc_index] - 1 - segment_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return Segments(doc_index, segment_index, start, end - start)
