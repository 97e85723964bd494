"""Tests for tokenization, best-fit packing and binary output, checked against the reference tokenizer and naive best fit."""

import os
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words
from tests.support import bag, sample_data_dir
from touchline.llm.packing import best_fit_decreasing, pack_documents
from touchline.llm.queries import (
    END_OF_TEXT_ID,
    packed_sequences,
    packed_token_matrices,
)
from touchline.llm.token_matrices import (
    list_segments,
    load_matrix,
    write_token_matrices,
)
from touchline.llm.tokens import Encoder, Vocabulary, encoder_for
from touchline.sources.dataset import read_table

VOCABULARY = Vocabulary.load(end_id=2)
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    " ",
    "　",
    "'s",
    "'",
    "<|endoftext|>",
    "<",
]
TEXT = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, " the", " été", " привет", "12", "."])
    | st.text(max_size=4)
).map("".join)


def expected_token_ids(text: str | None, end_id: int = 2) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, end_id]


def expected_pieces(rows: list, capacity: int, end_id: int = 2) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = expected_token_ids(text, end_id)
        for piece_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        ):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            pieces.append((doc_id, piece_index, start, end - start, checksum))
    return pieces


def count_valid_sequences(plan: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in plan:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int | None, str | None]]:
    rng = random.Random(9)
    texts = [
        " ".join(random_words(rng, int(rng.expovariate(1 / 15)))) for _ in range(300)
    ]
    texts += EDGE_CASE_TEXTS + [" a" * size for size in (62, 63, 64, 127, 30_000)]
    return [*enumerate(texts), (0, texts[0]), (None, "no id"), *[(None, None)] * 150]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT, min_size=1, max_size=5))
def test_encoder_matches_reference_tokenizer(texts):
    offsets, ids = encoder_for(VOCABULARY.definition).encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        expected_token_ids(text)[:-1] for text in texts
    ]


def test_encoder_falls_back_for_other_tokenizer_types():
    definition = Vocabulary.load(
        0, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ).definition
    expected = (
        Tokenizer.from_str(definition)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert (
        Encoder(definition).encode(pa.array(["Two  Words", ""]))[1].tolist() == expected
    )


@given(
    st.integers(1, 70).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), min_size=1)
        )
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, lengths = case
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)


def test_packing_plan_is_complete_and_independent_of_partitioning(spark, corpus):
    plan = pack_documents(
        documents(spark, corpus), VOCABULARY, 64, pool_pieces=400
    ).collect()
    assert bag(row[:5] for row in plan) == bag(expected_pieces(corpus, 64))
    assert (
        count_valid_sequences(plan, 64) <= 1.02 * sum(row.length for row in plan) / 64
    )
    assert bag(
        pack_documents(documents(spark, corpus, 1), VOCABULARY, 64, pool_pieces=400)
    ) == bag(plan)


def test_token_matrices_round_trip_all_documents(spark, corpus, tmp_path):
    path = str(tmp_path / "matrices")
    matrices_df = write_token_matrices(
        documents(spark, corpus),
        path,
        VOCABULARY,
        64,
        matrix_sequences=5,
        pool_ids=2_000,
    )
    matrices = pq.read_table(path).to_pylist()
    actual_tokens = []
    for matrix in matrices:
        ids, positions = load_matrix(matrix["input_ids"]), load_matrix(
            matrix["position_ids"]
        )
        assert (
            ids.dtype == np.uint16
            and ids.shape == positions.shape
            and ids.shape[0] <= 5
            and ids.shape[1] == 64
        )
        assert set(range(0, ids.size + 1, 64)) <= set(matrix["cu_seqlens"])
        for segment, (start, end) in zip(
            matrix["segments"], pairwise(matrix["cu_seqlens"]), strict=True
        ):
            assert positions.ravel()[start:end].tolist() == list(range(end - start))
            if segment:
                actual_tokens += [
                    (segment["doc_id"], *entry)
                    for entry in enumerate(ids.ravel()[start:end], segment["start"])
                ]
            else:
                assert end % 64 == 0 and set(ids.ravel()[start:end]) == {2}
    assert bag(actual_tokens) == bag(
        (doc_id, *entry)
        for doc_id, text in corpus
        for entry in enumerate(expected_token_ids(text))
    )
    assert len({matrix["matrix_id"] for matrix in matrices}) == len(matrices)
    assert bag(row[:5] for row in list_segments(matrices_df).collect()) == bag(
        expected_pieces(corpus, 64)
    )


def test_matrix_dtype_widens_when_token_ids_exceed_uint16(spark, tmp_path):
    matrices_df = write_token_matrices(
        documents(spark, [(1, "")]), str(tmp_path / "wide"), Vocabulary.load(70_000), 2
    )
    assert load_matrix(matrices_df.first().input_ids).tolist() == [[70_000, 70_000]]


def test_handles_empty_input(spark, tmp_path):
    assert pack_documents(documents(spark, []), VOCABULARY).isEmpty()
    assert list_segments(
        write_token_matrices(documents(spark, []), str(tmp_path / "none"), VOCABULARY)
    ).isEmpty()


def test_packing_reports_on_sample_data(spark):
    sf_dir = sample_data_dir("sf0.001")
    rows = read_table(spark, sf_dir, "documents")["doc_id", "text"].collect()
    plan = packed_sequences(spark, sf_dir).collect()
    assert bag(row[:5] for row in plan) == bag(expected_pieces(rows, 1024))
    assert (
        count_valid_sequences(plan, 1024)
        <= 1.05 * sum(row.length for row in plan) / 1024
    )
    segments = packed_token_matrices(spark, sf_dir).collect()
    assert bag(row[:5] for row in segments) == bag(
        expected_pieces(rows, 2048, END_OF_TEXT_ID)
    )
