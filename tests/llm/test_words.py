"""Tests that word splitting, hashing and rebatching match plain Python results."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import split_on_whitespace
from touchline.llm.tasks import iter_text_chunks, rebatch_by_key
from touchline.llm.words import RollingHash, split_words

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "b", "é", "\0", " ", "\n", "a" * 31])).map("".join),
    min_size=2,
)


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts)[1:])
    expected = [word for text in texts[1:] for word in split_on_whitespace(text)]
    assert words.counts.tolist() == [
        len(split_on_whitespace(text)) for text in texts[1:]
    ]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_rolling_hash_depends_on_content_and_order_but_not_position():
    hashes = (
        RollingHash(split_words(pa.array(["a b c a b b a"])).hashes())
        .of(np.arange(6), 2)
        .tolist()
    )
    assert hashes[0] == hashes[3] and len(set(hashes)) == 5


def test_chunking_never_splits_a_text():
    batch = pa.record_batch({"text": ["aaaa", "bb", "c" * 30, "", "d"]})
    chunks = [chunk["text"].to_pylist() for chunk in iter_text_chunks([batch], limit=5)]
    assert chunks == [["aaaa", "bb"], ["c" * 30], ["", "d"]]


def test_rebatching_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1, 2], [2, 2, 2], [2, 3, 4], [4])
    ]
    groups = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", limit=1)
    ]
    assert groups == [[1, 1], [2, 2, 2, 2, 2, 3], [4, 4]]
