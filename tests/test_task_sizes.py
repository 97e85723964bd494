"""Test that partition and shuffle sizes stay bounded as tables grow, without changing results."""

import io
import re
from contextlib import redirect_stdout

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import bag, create_df, create_source_df, spark_settings
from touchline.models.features import aggregate_playing_stats
from touchline.operators import repeats, sizing
from touchline.operators.cleaning import deduplicate
from touchline.operators.temporal import as_of_join
from touchline.plans.gold import build_valuation_trend
from touchline.plans.quarantine import validate_appearances
from touchline.plans.silver import SILVER_TABLES, describe_silver
from touchline.sources.schemas import SOURCE_TABLES


def rows_per_shuffle(df):
    """Return the row count of each shuffle stage. The DataFrame must already have been collected."""
    with redirect_stdout(io.StringIO()) as plan_output:
        df.explain("formatted")
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan_output.getvalue()
        )
    ]


@pytest.fixture
def small_tasks(monkeypatch):
    for module in (repeats, sizing):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 200)


def rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize(
    "key",
    ["id % 2990", "IF(id % 3 = 0, NULL, id % 2990)"],
    ids=["few repeats", "hot null"],
)
def test_fingerprint_counting_has_bounded_partition_sizes(
    spark, monkeypatch, small_tasks, key
):
    partition_sizes = []

    def repartition_spy(*args):
        repartitioned_df = sizing.in_bounded_tasks(*args)
        partition_sizes.extend(rows_per_partition(repartitioned_df))
        return repartitioned_df

    monkeypatch.setattr(repeats, "in_bounded_tasks", repartition_spy)
    df = spark.range(3_000, numPartitions=20).selectExpr(f"{key} AS key")
    assert bag(deduplicate(df)) == bag(df.distinct())
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 500


def test_deduplicate_finds_duplicates_across_salt_buckets(
    spark, monkeypatch, small_tasks
):
    monkeypatch.setattr(repeats, "pieces_per_key", lambda *_: F.lit(2))
    df = spark.range(1_000, numPartitions=2).selectExpr("id % 990 AS key")
    assert bag(deduplicate(df)) == bag(spark.range(990))


def test_describe_silver_counts_distinct_keys_without_full_shuffle(
    spark, small_tasks, layer
):
    layer.replace(dict.fromkeys(SOURCE_TABLES, spark.range(1)))
    tables = {
        name: spark.range(1).toDF(key) for name, (_, key) in SILVER_TABLES.items()
    }
    facts_df = spark.range(2_000).selectExpr(
        "CAST(NULLIF(id % 1990, 0) AS STRING) AS appearance_id"
    )
    layer.replace(tables | {"fact_appearances": facts_df})
    summary_df = describe_silver(layer, layer)
    other_table_stats = [
        (name, 1, 1, 1, 0) for name in SILVER_TABLES if name != "fact_appearances"
    ]
    assert bag(summary_df) == bag(
        [("fact_appearances", 1, 2_000, 1_989, 0), *other_table_stats]
    )
    assert max(rows_per_shuffle(summary_df)) < 200


def test_stored_ids_are_delta_encoded_and_round_trip(spark, layer, tmp_path):
    df = spark.range(5_000, numPartitions=1).selectExpr(
        "CONCAT(id DIV 20, '_', NULLIF(id, 7)) AS key", "id"
    )
    layer.table("t").replace(df)
    (part_file,) = tmp_path.rglob("part-*.parquet")
    row_group = pq.read_metadata(part_file).row_group(0)
    assert (
        "DELTA_BYTE_ARRAY" in row_group.column(0).encodings
        and "DELTA_BINARY_PACKED" in row_group.column(1).encodings
    )
    assert bag(layer.table("t").read()) == bag(df)


def test_valuation_trend_has_bounded_partition_sizes(spark, small_tasks):
    valuations_df = spark.range(3_000).selectExpr(
        "id DIV 3 AS player_id", "id AS date", "id % 3 AS market_value_in_eur"
    )
    trend_df = build_valuation_trend(valuations_df)
    assert bag(trend_df) == bag(
        (day // 3, day, day % 3, day % 3 / 2) for day in range(3_000)
    )
    assert max(rows_per_partition(trend_df.filter("rolling_average >= 0"))) < 300


@pytest.mark.parametrize("hot_key", [7, None])
def test_as_of_join_has_bounded_partition_sizes_with_skewed_key(
    spark, small_tasks, hot_key
):
    events = [(n, n % 100 if n % 3 else hot_key, n % 11 or None) for n in range(3_000)]
    states = [
        (key, since, f"{key}/{since}")
        for key in [None, *range(90)]
        for since in (None, 3, 8)
    ]

    def get_expected_state(key, day):
        since = (
            None
            if key is None or key >= 90 or day is None or day < 3
            else 3 if day < 8 else 8
        )
        return since, since and f"{key}/{since}"

    events_df = create_df(spark, events, "n int, key int, day int")
    states_df = create_df(spark, states, "key long, since int, s string")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = as_of_join(events_df, states_df, ["key"], "day", "since")
        assert joined_df.dtypes == [*events_df.dtypes, *states_df.dtypes[1:]]
        assert bag(joined_df) == bag(
            (*event, *get_expected_state(*event[1:])) for event in events
        )
        assert max(rows_per_partition(joined_df.filter("s IS DISTINCT FROM ''"))) < 500


def test_validation_shuffles_few_rows_when_players_cannot_be_broadcast(
    spark, small_tasks
):
    rows = [{"appearance_id": str(n), "player_id": n % 500} for n in range(2_000)]
    edge_cases = [
        rows[1],
        rows[499],
        rows[2] | {"player_id": 499},
        {"appearance_id": "x"},
    ]
    appearances_df = create_source_df(
        spark, "appearances", [*rows, *edge_cases], game_id=1
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        validated_df = validate_appearances(
            appearances_df, spark.range(499).toDF("player_id")
        )
        actual = bag((row.appearance_id, row.reasons) for row in validated_df.collect())
    expected_reasons = {2: "duplicate_id"} | dict.fromkeys(
        range(499, 2_000, 500), "orphan_player"
    )
    extra_failures = [("2", "orphan_player,duplicate_id"), ("x", "null_player_id")]
    assert actual == bag(
        [*((str(n), expected_reasons.get(n)) for n in range(2_000)), *extra_failures]
    )
    assert max(rows_per_shuffle(validated_df)) < 200


def test_playing_stats_aggregation_shuffles_one_row_per_player(
    spark, small_tasks, tmp_path
):
    rows = [
        {"appearance_id": str(n), "player_id": n % 50, "game_id": n // 50}
        for n in range(1_000)
    ]
    appearances_df = create_source_df(
        spark, "appearances", rows, goals=1, minutes_played=90
    )
    appearances_df.repartition(4, "game_id").write.parquet(str(tmp_path / "played"))
    stats_df = aggregate_playing_stats(spark.read.parquet(str(tmp_path / "played")))
    assert bag(stats_df) == bag(
        (player, 20, 20, 0, 1_800, 0, 0) for player in range(50)
    )
    assert rows_per_shuffle(stats_df)[0] == 50
