"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lower_ascii,
    random_words,
    split_on_whitespace,
)
from tests.support import bag, sample_data_dir
from touchline.llm.jaccard import drop_near_duplicates, jaccard_groups, jaccard_pairs
from touchline.llm.queries import similar_documents
from touchline.llm.set_join import SimilarityConfig
from touchline.sources.dataset import read_table


def shingles(text: str | None, width: int) -> frozenset:
    words = split_on_whitespace(lower_ascii(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: dict[int, frozenset], ratio: Fraction
) -> dict[tuple[int, int], float]:
    pairs = (
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {pair: float(score) for pair, score in scores.items() if score >= ratio}


def expected_groups(rows: list, similarity: SimilarityConfig) -> list[tuple]:
    sets = {doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows}
    edges, component_ids = brute_force_similar_pairs(sets, similarity.ratio), {
        doc_id: doc_id for doc_id in sets
    }
    for pair in edges:
        min_label, max_label = sorted(map(component_ids.get, pair))
        component_ids = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in component_ids.items()
        }
    min_id_by_set = {
        sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True) if sets[doc_id]
    }
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            sum(doc_id in pair for pair in edges),
            min_id_by_set.get(shingle_set, doc_id),
        )
        for doc_id, shingle_set in sets.items()
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(7)
    template = random_words(rng, 150)
    footer = random_words(rng, 40)
    edit_chain = [random_words(rng, 120)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = edit_chain + [
        apply_random_edits(rng, template, rng.randrange(5)) for _ in range(60)
    ]
    texts += [random_words(rng, rng.randrange(12)) + footer for _ in range(30)]
    texts += [random_words(rng, rng.randrange(1, 40), vocabulary=2) for _ in range(40)]
    for original in (random_words(rng, size) for size in (30, 60, 90, 20_000)):
        texts += [original, apply_random_edits(rng, original, 1), original[:-2]]
    all_texts = (
        [" ".join(words) for words in texts]
        + ["\n".join(template).upper(), "été", "ÉTÉ"]
        + EDGE_CASE_TEXTS * 2
    )
    return list(zip(rng.sample(range(-50, 1 << 40), len(all_texts)), all_texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(3, 0.9, block_bytes=40_000, crowd=2, cell_shingles=2_000),
        SimilarityConfig(2, 0.5, crowd=1_000),
        SimilarityConfig(3, 1.0),
        SimilarityConfig(3, 0.85, family=3, cell_shingles=2_000),
    ],
    ids=["standard", "many blocks and cells", "no cells", "equal sets", "families"],
)
def test_groups_match_brute_force(spark, corpus, similarity):
    groups_df = jaccard_groups(documents(spark, corpus), similarity).drop("key")
    assert bag(groups_df) == bag(expected_groups(corpus, similarity))


def test_groups_are_unchanged_when_link_counting_is_disabled(spark, corpus):
    similarity = SimilarityConfig(3, 0.9, family=3, cell_shingles=2_000)
    groups_df = jaccard_groups(
        documents(spark, corpus), similarity, count_links=False
    ).drop("key")
    assert bag(groups_df) == bag(
        (*row[:3], row[4]) for row in expected_groups(corpus, similarity)
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    body = " ".join(random_words(random.Random(3), 80))
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{body} visitor ', id) AS text"
    )
    assert bag(jaccard_groups(docs).groupBy("component_id", "n_links").count()) == bag(
        [(0, 29_999, 30_000)]
    )


def test_each_pair_of_distinct_sets_is_reported_once(spark, corpus):
    similarity = SimilarityConfig(3, 0.8, cell_shingles=3_000)
    min_id_by_set = {
        shingles(text, 3): doc_id for doc_id, text in sorted(corpus, reverse=True)
    }
    scores = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()},
        similarity.ratio,
    )
    assert bag(jaccard_pairs(documents(spark, corpus), similarity)) == bag(
        (*pair, scores[pair]) for pair in scores
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
    ]
    assert bag(jaccard_pairs(documents(spark, rows), SimilarityConfig(1, 0.9))) == bag(
        [(1, 2, 0.9)]
    )


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (None, "a b"),
        (None, "alone"),
        (3, None),
        (4, None),
        (5, "other"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert bag(deduped_df["doc_id", "text"]) == bag(
        [(1, "A  b"), (None, "alone"), (3, None), (4, None), (5, "other")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_corpus(spark, rows):
    assert bag(jaccard_groups(documents(spark, rows)).drop("key")) == bag(
        (doc_id, 0, doc_id, 0, doc_id) for doc_id, _ in rows
    )


def test_report_matches_brute_force_on_sample_data(spark):
    rows = read_table(spark, sample_data_dir("sf0.001"), "documents")[
        "doc_id", "text"
    ].collect()
    assert bag(similar_documents(spark, sample_data_dir("sf0.001"))) == bag(
        expected_groups(rows, SimilarityConfig(3, 0.9))
    )
