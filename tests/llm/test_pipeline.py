"""End-to-end tests that the packed output reflects every corpus pipeline stage. The password is a dummy test value."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, apply_random_edits, random_words
from tests.llm.test_packing import expected_pieces
from tests.support import bag, get_file_mtimes, create_df, write_dataset
from touchline.sources.dataset import read_table


def dataset(spark, output_dir, doc_rows: list, benchmark_rows: list) -> str:
    docs = create_df(
        spark,
        doc_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    docs = docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    return write_dataset(
        output_dir,
        documents=docs,
        benchmark=create_df(spark, benchmark_rows, "item_id bigint, text string"),
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, layer):
    rng = random.Random(11)
    original = random_words(rng, 300)
    item = random_words(rng, 30)
    texts = {
        1: " ".join(original),
        2: " ".join(apply_random_edits(rng, original, 2)),
        3: " ".join(random_words(rng, 50) + item[15:] + item[:15]),
        4: " ".join(random_words(rng, 40)) + " password: made-up-value",
        5: "404 - 500",
        6: None,
        7: " ".join(random_words(rng, 20_000)),
    }
    rows = [(doc_id, text, "en", "site", None) for doc_id, text in texts.items()]
    sf_dir = dataset(
        spark,
        tmp_path,
        [*rows, rows[0], (None, "w1 w2 w3", None, None, None)],
        [(1, " ".join(item))],
    )

    packed_df = corpus_pipeline.run(spark, sf_dir, layer.path)
    doc_ids_by_stage = []
    for docs in layer.read(name for name, _ in corpus_pipeline.STAGES[:-1]).values():
        assert docs.dtypes == read_table(spark, sf_dir, "documents").dtypes
        doc_ids_by_stage.append(
            [row.doc_id for row in docs.orderBy("doc_id").collect()]
        )
    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 3, 4, 7],
        [None, 1, 3, 4, 7],
        [None, 1, 4, 7],
        [None, 1, 4, 7],
    ]
    assert all(row.n_chars == len(row.text) for row in docs.collect())

    expected_rows = [
        (None, "w1 w2 w3"),
        (1, texts[1]),
        (4, texts[4].replace("made-up-value", "<SECRET>")),
        (7, texts[7]),
    ]
    assert bag(row[:5] for row in packed_df.collect()) == bag(
        expected_pieces(expected_rows, 1024)
    )

    initial_mtimes = get_file_mtimes(layer.path)
    assert (
        bag(corpus_pipeline.run(spark, sf_dir, layer.path)) == bag(packed_df)
        and get_file_mtimes(layer.path) == initial_mtimes
    )


@pytest.mark.parametrize("count", [0, 2], ids=["empty", "only nulls"])
def test_stages_handle_empty_or_all_null_input(spark, tmp_path, count):
    sf_dir = dataset(spark, tmp_path, [(None,) * 5] * count, [(None, None)] * count)
    docs = read_table(spark, sf_dir, "documents")
    row_counts = [
        len(stage(spark, docs, sf_dir).collect()) for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [0, min(count, 1), count, count, count]
