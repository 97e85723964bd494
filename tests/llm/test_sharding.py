"""Tests that transfer plans match exhaustive search and that documents survive a resharding round trip."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words
from tests.support import bag, sample_data_dir, get_file_mtimes
from touchline.llm.queries import resharded_documents
from touchline.llm.sharding import read_manifest, read_shards, reshard, write_shards
from touchline.llm.transfers import solve_min_cost_transfers
from touchline.sources.dataset import read_table

SHARDS = st.lists(st.integers(0, 2), max_size=6)


def shard_sizes(rows: list) -> Counter:
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@settings(deadline=None, max_examples=200)
@given(SHARDS, SHARDS, st.lists(st.integers(0, 9), min_size=9, max_size=9))
def test_min_cost_flow_matches_brute_force(shards_a, shards_b, flat_costs):
    (sources, targets), costs = sorted([shards_a, shards_b], key=len), np.reshape(
        flat_costs, (3, 3)
    )
    sizes, capacities = (
        [shard_ids.count(shard) for shard in range(3)]
        for shard_ids in (sources, targets)
    )
    flow = solve_min_cost_transfers(sizes, capacities, costs)
    assert (
        (flow >= 0).all()
        and flow.sum(axis=1).tolist() == sizes
        and (flow.sum(axis=0) <= capacities).all()
    )
    total_costs = (
        sum(costs[edge] for edge in zip(sources, assignment))
        for assignment in set(permutations(targets))
    )
    assert (flow * costs).sum() == min(total_costs)


def test_large_transfer_plan_moves_only_excess_bytes():
    sizes = np.random.default_rng(10).integers(500, 1_500, 2_000)
    flow = solve_min_cost_transfers(
        sizes, np.full(3_000, 700), 1 - np.eye(2_000, 3_000)
    )
    assert (flow.sum(axis=1) == sizes).all() and (
        flow.diagonal() == np.minimum(sizes, 700)
    ).all()


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError, match="hold 4 bytes"):
        solve_min_cost_transfers([5], [2, 2], np.ones((1, 2)))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rng = random.Random(10)
    texts = [" ".join(random_words(rng, rng.randrange(60))) for _ in range(2000)] + [
        "a hot text " * 12
    ] * 1000
    docs = documents(
        spark,
        [*enumerate(texts + texts[:50] + EDGE_CASE_TEXTS), (0, texts[0]), (None, None)],
    )
    layout_dir = str(tmp_path_factory.mktemp("shards") / "a b+c%20")
    write_shards(docs, layout_dir, shards=4)
    return docs, layout_dir


@pytest.mark.parametrize("shards", [5, 3])
def test_reshard_balances_shards_with_near_minimal_data_movement(
    spark, stored, tmp_path, shards
):
    docs, layout_dir = stored
    before = read_shards(spark, layout_dir).collect()
    mtimes = get_file_mtimes(layout_dir)
    reshard(spark, layout_dir, str(tmp_path), shards)
    after = read_shards(spark, str(tmp_path)).collect()
    assert (
        bag(row.document for row in after) == bag(docs)
        and get_file_mtimes(layout_dir) == mtimes
    )

    sizes = shard_sizes(after)
    target_size = sizes.total() / shards
    assert sorted(sizes) == list(range(shards)) and all(
        abs(size - target_size) < 0.03 * target_size for size in sizes.values()
    )
    original_shards = {row.document: row.shard for row in before}
    min_bytes_moved = sum(
        max(size - target_size * (shard < shards), 0)
        for shard, size in shard_sizes(before).items()
    )
    assert (
        sum(row.size for row in after if row.shard != original_shards[row.document])
        <= 1.02 * min_bytes_moved
    )
    assert sum(row.size for row in after if row.rewritten) < 0.5 * sizes.total()
    unskewed_rows = [row for row in after if "hot" not in (row.document.text or "")]
    assert len({(row.document.text, row.shard) for row in unskewed_rows}) == len(
        {row.document.text for row in unskewed_rows}
    )


def test_layout_within_capacity_is_not_rewritten_and_can_be_resharded_again(
    spark, stored, tmp_path
):
    docs, layout_dir = stored
    output_dirs = [str(tmp_path / name) for name in "abc"]
    reshard(spark, layout_dir, output_dirs[0], [10**9] * 4)
    assert read_manifest(spark, output_dirs[0]).filter("rewritten").isEmpty()
    reshard(
        spark,
        output_dirs[0],
        output_dirs[1],
        [0, 10**9, 10**9],
        costs=np.array([[0, 5, 1], [1, 0, 1], [1, 1, 0], [1, 5, 1]]),
    )
    sizes, old_sizes = (
        shard_sizes(read_shards(spark, path).collect())
        for path in (output_dirs[1], layout_dir)
    )
    assert sizes == {1: old_sizes[1], 2: old_sizes.total() - old_sizes[1]}
    reshard(spark, output_dirs[1], output_dirs[2], 4)
    assert bag(read_shards(spark, output_dirs[2]).select("document.*")) == bag(docs)


def test_large_documents_are_spread_across_shards(spark, tmp_path):
    texts = [letter * 3_000 for letter in "abc"] + [f"{i:09d}" for i in range(100)]
    write_shards(
        documents(spark, list(enumerate(texts))), str(tmp_path / "old"), shards=1
    )
    reshard(spark, str(tmp_path / "old"), str(tmp_path / "new"), 3)
    sizes = shard_sizes(read_shards(spark, str(tmp_path / "new")).collect()).values()
    assert len(sizes) == 3 and max(sizes) - min(sizes) < 100


def test_empty_corpus(spark, tmp_path):
    write_shards(documents(spark, []), str(tmp_path), shards=2)
    assert resharded_documents(spark, str(tmp_path)).isEmpty()


def test_resharded_documents_on_sample_dataset(spark, tmp_path):
    docs = read_table(spark, sample_data_dir("sf0.01"), "documents")
    write_shards(docs, str(tmp_path), shards=12)
    report = resharded_documents(spark, str(tmp_path)).collect()
    texts = {row.doc_id: row.text.encode() for row in docs.collect()}
    assert bag(row[:3] for row in report) == bag(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = shard_sizes(report)
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.03 * min(
        sizes.values()
    )
