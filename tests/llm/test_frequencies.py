"""Tests for distributed corpus-wide frequency lookups, checked against in-memory counts."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    split_on_whitespace,
)
from tests.support import bag, physical_plan
from touchline.llm.documents import select_keyed_texts
from touchline.llm.frequencies import (
    frequency_class,
    map_with_frequencies,
    truncate_hashes,
)
from touchline.llm.words import split_words


def test_lowest_frequency_class_is_reserved_for_singletons():
    assert [frequency_class(count) for count in (1, 2, 3, 4, 1_024, 10**18)] == [
        0,
        3,
        5,
        6,
        30,
        127,
    ]


@pytest.mark.parametrize("block_bytes", [1, 1 << 20], ids=["many blocks", "one block"])
def test_assigns_corpus_wide_frequency_class_to_each_word(spark, block_bytes):
    def hash_words(block):
        return truncate_hashes(split_words(block["text"]).hashes())

    def annotate_words(block, lookup_classes):
        words = split_words(block["text"])
        return [
            [words.data[start:end] for start, end in zip(words.starts, words.ends)],
            lookup_classes(hash_words(block)),
        ]

    rng = random.Random(6)
    texts = [
        " ".join(["everywhere", *random_words(rng, 20)]) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    counts = Counter(word for text in texts for word in split_on_whitespace(text))
    docs = select_keyed_texts(documents(spark, list(enumerate(texts))))
    annotated_df = map_with_frequencies(
        docs, hash_words, annotate_words, "word string, class int", block_bytes
    )
    assert bag(annotated_df) == {
        (word, frequency_class(count)): count for word, count in counts.items()
    }
    plan = physical_plan(annotated_df).partition("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and "hashpartitioning" not in plan
