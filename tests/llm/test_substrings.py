"""Tests that the FM-index and substring deduplication match brute-force reference implementations."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    split_on_whitespace,
)
from tests.support import bag, sample_data_dir
from touchline.llm.fm_index import (
    FMIndex,
    RangeMinimum,
    QuerySpans,
    WaveletTree,
    suffix_array,
)
from touchline.llm.queries import repeated_passages
from touchline.llm.substrings import (
    SubstringDedupConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from touchline.sources.dataset import read_table

SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=90)


def expected_remaining_words(
    rows: list[tuple[int, str | None]], width: int
) -> dict[int, list[str]]:
    seen, remaining = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_on_whitespace(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        remaining[doc_id] = [word for i, word in enumerate(words) if i not in removed]
    return remaining


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    passage = random_words(rng, 60)
    original = random_words(rng, 200)
    word_lists = [
        random_words(rng, rng.randrange(30))
        + passage[rng.randrange(45) :]
        + random_words(rng, 9)
        for _ in range(40)
    ]
    word_lists += [
        apply_random_edits(rng, original, num_edits)
        for num_edits in (0, 0, 0, 2, 5, 9, 30)
    ]
    word_lists += [random_words(rng, 300, vocabulary=2) for _ in range(5)] + [
        random_words(rng, 7) * 9,
        random_words(rng, 20_000) + passage,
    ]
    for period in (1, 1, 1, 2, 3, 5) * 4:
        word_lists.append(
            random_words(rng, 15)
            + (random_words(rng, period) * 30)[: rng.randrange(20, 30)]
            + random_words(rng, 15)
        )
    texts = [
        "".join(word + rng.choice([" "] * 20 + ["\n", " \t"]) for word in words)
        for words in word_lists
    ]
    all_texts = texts + texts[:3] + EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-50, 1 << 40), len(all_texts)), all_texts))


@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=200),
    st.integers(0, 40),
    st.data(),
)
def test_wavelet_rank_and_range_minimum_match_brute_force(values, symbol, data):
    low, high = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    ranks = (
        WaveletTree(np.array(values))
        .sorted_rank(np.array([symbol]), np.array([[low], [high]]))
        .ravel()
    )
    assert ranks[1] - ranks[0] == values[low:high].count(symbol)
    if symbol in values:
        assert ranks[0] == sum(value < symbol for value in values) + values[:low].count(
            symbol
        )
    assert RangeMinimum(np.array(values)).of(
        np.array([low]), np.array([high]), 99
    ) == min(values[low:high], default=99)


@settings(deadline=None)
@given(
    st.lists(SYMBOLS, min_size=1, max_size=4),
    st.lists(st.integers(1, 5), min_size=1, max_size=30),
    st.floats(0, 1),
)
def test_matching_statistics_match_brute_force(passages, query, prefix_fraction):
    indexed_text = bytes(symbol for passage in passages for symbol in [*passage, 0])
    limit = int(prefix_fraction * len(indexed_text))
    ends = np.arange(len(query) + 1)
    index = FMIndex(np.array(list(indexed_text)))
    assert (
        index.locate(np.arange(len(indexed_text))).tolist()
        == suffix_array(np.array(list(indexed_text))).tolist()
    )
    spans = QuerySpans(0 * ends, ends, np.full(len(ends), limit), 0 * ends)
    lengths, source_offsets = index.matching_statistics(np.array(query), spans)
    for end in ends:
        longest = max(
            length
            for length in range(end + 1)
            if bytes(query[end - length : end]) in indexed_text[:limit]
        )
        assert (lengths[end], source_offsets[end]) == (
            longest,
            indexed_text.find(bytes(query[end - longest : end])),
        )


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupConfig(20),
        SubstringDedupConfig(20, block_bytes=20_000, shard_bytes=1, crowd=3),
        SubstringDedupConfig(9),
        SubstringDedupConfig(1),
    ],
    ids=["standard", "many blocks and shards", "odd width", "single words"],
)
def test_remove_duplicate_spans_matches_brute_force(spark, corpus, search):
    result = remove_duplicate_spans(documents(spark, corpus), search).collect()
    assert len(result) == len(corpus)
    assert {
        row.doc_id: split_on_whitespace(row.text) for row in result
    } == expected_remaining_words(corpus, search.min_words)
    for row in result:
        original = dict(corpus)[row.doc_id] or ""
        assert (
            row.n_words
            == len(split_on_whitespace(original))
            == len(split_on_whitespace(row.text)) + row.n_removed
        )
        assert row.n_removed or row.text == original


def test_duplicate_spans_reference_an_earlier_occurrence(spark, corpus):
    words = {doc_id: split_on_whitespace(text) for doc_id, text in corpus}
    duplicate_spans = find_duplicate_spans(
        documents(spark, corpus), SubstringDedupConfig(20)
    ).collect()
    assert duplicate_spans
    for doc_id, start, end, source_id, source_start in duplicate_spans:
        assert end - start >= 20 and (source_id, source_start) < (doc_id, start)
        assert (
            words[doc_id][start:end] == words[source_id][source_start:][: end - start]
        )


def test_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "x y z"),
        (2, "p q r s"),
        (3, "x y z"),
    ]
    expected = [
        (None, "a b c", 3, 0),
        (1, "d", 4, 3),
        (1, "d", 4, 3),
        (2, "x y z", 3, 0),
        (2, "p q r s", 4, 0),
    ]
    assert bag(
        remove_duplicate_spans(documents(spark, rows), SubstringDedupConfig(3))
    ) == bag([*expected, (3, "", 3, 3)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words(spark, rows):
    assert bag(remove_duplicate_spans(documents(spark, rows))) == bag(
        (doc_id, "", 0, 0) for doc_id, _ in rows
    )


def test_repeated_passages_on_sample_dataset(spark):
    rows = [
        tuple(row)
        for row in read_table(spark, sample_data_dir("sf0.01"), "documents")[
            "doc_id", "text"
        ].collect()
    ]
    remaining = expected_remaining_words(rows, 20)
    word_counts = {doc_id: len(split_on_whitespace(text)) for doc_id, text in rows}
    assert bag(repeated_passages(spark, sample_data_dir("sf0.01"))) == bag(
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(words),
            hashlib.sha256(" ".join(words).encode()).hexdigest(),
        )
        for doc_id, words in remaining.items()
    )
