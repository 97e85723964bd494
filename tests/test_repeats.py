"""Test that duplicate prefiltering preserves results while most rows skip the shuffle and hash aggregation."""

import pytest
from pyspark.sql import functions as F

from tests.small_league import spy_on_comparisons, write_small_league
from tests.support import assert_matches_sql, bag, connect_duckdb, create_df
from touchline.equivalent_sql import equivalent_sql
from touchline.models.styles import style_profiles
from touchline.operators import history, repeats
from touchline.operators.cleaning import deduplicate
from touchline.plans import quarantine
from touchline.sources.dataset import FIRST_LOAD, read_table

SCREENING_JOBS = [
    "fact_appearances",
    "score_reconciliation",
    "season_partition_reload",
    "gold_layer",
    "silver_layer",
    "appearance_values",
    "player_performance_merge",
    "publish_layers",
    "purge_players",
    "appearances_with_version",
    "quarantine_release",
]


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    return write_small_league(spark, tmp_path_factory.mktemp("league"))


@pytest.mark.parametrize(
    ("key", "words"),
    [
        ("id", 64),
        ("id % 990", 64),
        ("id % 500", 64),
        ("id % 900", 1),
        ("IF(id % 2 = 0, NULL, id)", 64),
    ],
    ids=["no repeats", "few repeats", "all twice", "crowded filter", "hot null"],
)
def test_deduplicate_matches_group_by(spark, monkeypatch, key, words):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(repeats, "FILTER_WORDS", words)
    df = spark.range(1_000).selectExpr(
        f"{key} AS `a.key`", f"CAST({key} AS STRING) AS count", "id AS origin"
    )
    assert bag(deduplicate(df, ["origin"])) == bag(
        df.groupBy("`a.key`", "count").agg(F.min("origin"))
    )


def test_deduplicate_handles_equal_values_with_different_representations(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 3)
    nan = float("nan")
    rows = [
        (0.0, 1.0, "a"),
        (-0.0, 1.0, "A"),
        (nan, 2.0, "b"),
        (-nan, 2.0, "b"),
        (None, 3.0, "c"),
        (3.0, None, "c"),
    ]
    df = create_df(spark, rows, "x double, y double, name string").withColumn(
        "name", F.collate("name", "UTF8_LCASE")
    )
    assert deduplicate(df).count() == 4


def test_fully_duplicated_input_has_bounded_partition_sizes(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 200)
    _, candidates_df = repeats.split_repeats(
        spark.range(4_000, numPartitions=1).selectExpr("id % 2000 AS key"), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in candidates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 300


def test_initial_load_keeps_max_row_per_key(spark, monkeypatch):
    compared_fractions = spy_on_comparisons(monkeypatch, history)
    batch_df = spark.range(300).selectExpr("NULLIF(id % 295, 0) AS key", "id AS value")
    history_df = history.merge(
        None,
        batch_df,
        history.HistoryPolicy(("key",), ("value",), ("value",)),
        FIRST_LOAD,
    )
    assert bag(history_df.select("key", "value")) == bag(
        batch_df.groupBy("key").max("value")
    )
    assert compared_fractions and max(compared_fractions) < 0.15


def test_quarantine_compares_only_candidate_duplicate_ids(spark, monkeypatch, league):
    compared_fractions = spy_on_comparisons(monkeypatch, quarantine)
    quarantined_df = quarantine.quarantine_appearances(spark, league)
    assert_matches_sql(
        quarantined_df, connect_duckdb(league), equivalent_sql("quarantine_appearances")
    )
    assert compared_fractions and max(compared_fractions) < 0.15


def test_style_profiles_deduplicates_with_few_comparisons(spark, monkeypatch, league):
    compared_fractions = spy_on_comparisons(monkeypatch)
    profiles_df = style_profiles(
        read_table(spark, league, "appearances").withColumn("minutes_played", F.lit(90))
    )
    expected_rates = {player: float(player % 2) for player in range(12)} | {5: 27 / 21}
    assert dict(
        profiles_df.select("player_id", "goals_per90").collect()
    ) == pytest.approx(expected_rates)
    assert compared_fractions and max(compared_fractions) < 0.15
