"""Tests for greedy string tiling and contamination detection, checked against a brute-force reference."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
)
from tests.support import bag, sample_data_dir, create_df, spark_settings
from touchline.llm.decontamination import (
    decontaminate,
    find_contamination,
    greedy_string_tiling,
)
from touchline.llm.queries import contaminated_documents
from touchline.llm.words import split_words
from touchline.sources.dataset import read_tables

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORDS = st.lists(st.sampled_from("abc"), max_size=30)


def naive_tiling(
    document: list[str], item: list[str], min_match: int
) -> list[tuple[int, int, int]]:
    document = [*document, "end of document"]
    item = [*item, "end of item"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for item_start in range(len(item)):
            for doc_start in range(len(document)):
                length = 0
                while item[item_start + length] == document[doc_start + length]:
                    length += 1
                longest_match = (
                    (doc_start, item_start, length)
                    if length > longest_match[2]
                    else longest_match
                )
        doc_start, item_start, length = longest_match
        if length < min_match:
            return tiles
        (
            document[doc_start : doc_start + length],
            item[item_start : item_start + length],
        ) = [0] * length, [1] * length
        tiles.append(longest_match)


@settings(deadline=None)
@given(WORDS, WORDS, st.integers(1, 4))
def test_tiling_matches_naive_implementation(document, item, min_match):
    word_hashes = (
        split_words(pa.array([" ".join(words)])).hashes() for words in (document, item)
    )
    assert greedy_string_tiling(*word_hashes, min_match) == naive_tiling(
        document, item, min_match
    )


@pytest.mark.parametrize(
    "bitmap_bytes", [8, 1 << 16], ids=["saturated bitmap", "sparse bitmap"]
)
def test_find_contamination_matches_brute_force(spark, bitmap_bytes):
    rng = random.Random(1)
    template = random_words(rng, 7)
    items = [template + random_words(rng, rng.randrange(3, 40)) for _ in range(12)] + [
        ["la"] * 12,
        random_words(rng, 3),
    ]
    texts = [template, ["la"] * 5, ["la"] * 4 + ["x"] + ["la"] * 4]
    for item in items * 3:
        chunks = [
            item[start : start + 6] + random_words(rng, rng.randrange(3))
            for start in range(0, len(item), 6)
        ]
        texts.append(
            apply_random_edits(
                rng,
                sum(rng.sample(chunks, rng.randint(1, len(chunks))), []),
                rng.randrange(2),
            )
        )
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    benchmark = create_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = naive_tiling(text, item, 4)
            if (coverage := sum(length for *_, length in tiles) / len(item)) >= 0.5:
                expected[doc_id, item_id] = coverage, sorted(tiles)
    matches = find_contamination(docs, benchmark, bitmap_bytes=bitmap_bytes).collect()
    assert len(matches) == len(expected) > 20
    assert {
        row[:2]: (row.coverage, list(map(tuple, row.tiles))) for row in matches
    } == expected


def test_detects_reordered_and_recased_passages_among_edge_cases(spark):
    item = "Où est le chat noir? It sleeps on the warm stove."
    reordered_text = (
        "padding " * 30_000 + "IT SLEEPS ON THE WARM STOVE — «OÙ EST LE CHAT NOIR»"
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (3, "it sleeps on the mat"),
        (None, "clean"),
    ]
    docs = documents(
        spark, [(1, reordered_text), (2, item), (2, item), (None, item), *clean_rows]
    )
    benchmark = create_df(
        spark,
        [(7, item), (7, item), (None, item), (8, None), (9, ""), (10, "one")],
        BENCHMARK_SCHEMA,
    )
    matches_df = find_contamination(docs, benchmark).drop("tiles")
    assert bag(matches_df) == bag(
        (doc_id, item_id, 1.0) for doc_id in (1, 2, None) for item_id in (7, None)
    )
    clean_df = decontaminate(docs, benchmark)
    assert clean_df.columns == docs.columns and bag(clean_df["doc_id", "text"]) == bag(
        clean_rows
    )


def test_detects_document_containing_entire_benchmark(spark):
    rng = random.Random(2)
    items = [" ".join(random_words(rng, 20)) for _ in range(3_000)]
    docs = documents(spark, [(1, " ".join(items)), (2, items[7])])
    benchmark = create_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        tiles_df = find_contamination(docs, benchmark).selectExpr(
            "doc_id", "item_id", "inline(tiles)"
        )
    assert bag(tiles_df) == bag(
        [
            (2, 7, 0, 0, 20),
            *((1, item_id, 20 * item_id, 0, 20) for item_id in range(3_000)),
        ]
    )


def test_handles_empty_input(spark):
    assert (
        decontaminate(
            documents(spark, [(1, "a b c d")]), create_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert find_contamination(
        documents(spark, []), create_df(spark, [(1, "a b c d")], BENCHMARK_SCHEMA)
    ).isEmpty()


def test_report_includes_all_verbatim_leaks_with_few_extra_matches(spark):
    docs, items = (
        {
            row[0]: " ".join(re.findall(r"[^\W_]+", row.text.lower()))
            for row in df.collect()
        }
        for df in read_tables(
            spark, sample_data_dir("sf0.01"), "documents", "benchmark"
        )
    )
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    reported_pairs = {
        row[:2]
        for row in contaminated_documents(spark, sample_data_dir("sf0.01")).collect()
    }
    assert (
        verbatim_pairs
        and verbatim_pairs <= reported_pairs
        and len(reported_pairs) <= 1.2 * len(verbatim_pairs)
    )
