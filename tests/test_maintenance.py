"""Tests for keyed changes, quarantine and incremental updates of stored tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    bag,
    sample_data_dir,
    create_df,
    create_source_df,
    write_dataset,
)
from touchline.plans import history, maintenance
from touchline.plans.incremental import (
    compute_daily_trend,
    merge_appearances,
    player_performance_merge,
    read_player_performance,
    valuation_trend_update,
)
from touchline.plans.quarantine import (
    quarantine_appearances,
    quarantine_release,
    validate_appearances,
)
from touchline.sources.dataset import read_table
from touchline.sources.records import daily_values
from touchline.sources.tables import KeyedTable, Table


def create_id_value_df(spark, *rows):
    return create_df(spark, list(rows), "id bigint, value string")


def valuations(spark, *monthly_values):
    rows = [
        {"date": f"2025-{month:02d}-01", "market_value_in_eur": value}
        for month, value in monthly_values
    ]
    return create_source_df(spark, "player_valuations", rows, player_id=1)


@pytest.mark.parametrize(
    "stored_job",
    [
        maintenance.append_rows,
        maintenance.update_by_key,
        maintenance.soft_delete,
        maintenance.upsert_games,
        history.scd2_deletes,
        history.scd2_valuations,
        player_performance_merge,
    ],
)
def test_job_is_idempotent(spark, layer, stored_job):
    first_run, second_run = (
        bag(stored_job(spark, sample_data_dir("sf0.001"), layer.path)) for _ in range(2)
    )
    assert first_run == second_run


def test_season_partition_reload_is_idempotent(spark, layer):
    first_run, second_run = (
        maintenance.season_partition_reload(
            spark, sample_data_dir("sf0.001"), layer.path
        )
        for _ in range(2)
    )
    assert bag(first_run.drop("rows_before")) == bag(second_run.drop("rows_before"))
    assert second_run.filter("rows_before <> rows_after").isEmpty()


def test_inferred_players_inserts_one_placeholder_per_orphan_key(
    spark, tmp_path, layer
):
    names = ["Zed", " Zed", "Al", "", " ", None]
    data_dir = write_dataset(
        tmp_path,
        players=create_source_df(spark, "players", [{"player_id": 1}, {}]),
        appearances=create_source_df(
            spark, "appearances", [{"player_name": name} for name in names], player_id=2
        ),
        player_valuations=create_source_df(
            spark, "player_valuations", [{"player_id": 3}] * 2 + [{}], date="2025-01-01"
        ),
    )
    for _ in range(2):
        placeholders = maintenance.inferred_players(spark, data_dir, layer.path)
    expected = [
        ("2", "Zed", "Unknown", None, 6, 0),
        ("3", None, "Unknown", date(2025, 1, 1), 0, 1),
    ]
    assert bag(placeholders) == bag(expected)
    stored = layer.table("dim_players").read().select("player_id", "is_inferred")
    assert bag(stored) == bag([("1", False), (None, False), ("2", True), ("3", True)])


def test_quarantined_row_lists_all_failed_rules(spark):
    valid_row = {"appearance_id": "good", "player_id": 1, "game_id": 1}
    rows = [
        valid_row,
        valid_row,
        {"minutes_played": -1, "goals": -1},
        {"player_id": 9, "game_id": 1},
    ]
    players = create_source_df(spark, "players", [valid_row, valid_row, {}])
    validated = validate_appearances(
        create_source_df(spark, "appearances", rows), players
    )
    expected_reasons = (
        "null_player_id,null_game_id,negative_minutes,negative_goals,duplicate_id"
    )
    assert bag(validated.select("reasons")) == bag(
        [(None,), (expected_reasons,), ("orphan_player,duplicate_id",)]
    )


def test_union_of_accepted_and_quarantined_rows_equals_distinct_input(spark, layer):
    quarantine_appearances(spark, sample_data_dir("sf0.001"), layer.path)
    accepted, quarantined = layer.read(["accepted", "quarantine"]).values()
    appearances = read_table(spark, sample_data_dir("sf0.001"), "appearances")
    assert bag(accepted) + bag(quarantined.drop("reasons")) == bag(
        appearances.distinct()
    )


def test_quarantine_release_accepts_rows_exactly_once_after_partial_failure(
    spark, tmp_path, layer, monkeypatch
):
    rows = [
        {"player_id": player_id, "game_id": game_id}
        for player_id, game_id in ((1, 1), (2, 2), (3, 1), (1, 2), (None, None))
    ]
    data_dir = write_dataset(
        tmp_path,
        appearances=create_source_df(spark, "appearances", rows),
        players=create_source_df(spark, "players", [{"player_id": 1}]),
        players_day2=create_source_df(spark, "players", [{"player_id": 2}] * 2),
        games=create_source_df(spark, "games", [{"game_id": 1}]),
        new_games=create_source_df(spark, "games", [{"game_id": 2}]),
    )
    original_append = Table.append

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_then_fail)
        quarantine_release(spark, data_dir, layer.path)
    expected = [
        (2, 2, "both", None, True),
        (1, 3, "player", "player", False),
        (2, 1, "game", "player", False),
    ]
    for _ in range(2):
        assert bag(
            quarantine_release(spark, data_dir, layer.path).drop("appearance_id")
        ) == bag(expected)
    accepted, quarantined = (
        df.select("player_id", "game_id")
        for df in layer.read(["accepted", "quarantine"]).values()
    )
    assert (bag(accepted), bag(quarantined)) == (
        bag([(1, 1), (None, None), (2, 2)]),
        bag([(3, 1), (1, 2)]),
    )


def test_corrections_update_only_affected_totals_after_partial_failure(
    spark, layer, monkeypatch
):
    def create_batch_df(*rows):
        records = [
            dict(zip(("appearance_id", "player_id", "goals"), row)) for row in rows
        ]
        return create_source_df(spark, "appearances", records, date="2025-03-01")

    merge_appearances(
        layer,
        create_batch_df(
            ("a", 1, 1), ("a ", 1, 2), ("b", 2, 4), ("c", 3, 8), (None, 4, 16)
        ),
        "first",
    )
    corrections = create_batch_df(
        (" a", 5, 32), ("b", None, 4), ("c", 3, 8), (None, 4, 16), (None, 4, 64)
    )
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        merge_appearances(layer, corrections, "second")
    with pytest.raises(ValueError, match="second is only half applied"):
        merge_appearances(layer, corrections, "third")
    for batch_id in ("second", "second-sent-again"):
        merge_appearances(layer, corrections, batch_id)
        totals = read_player_performance(layer).select(
            "player_id", "total_goals", "matches_played"
        )
        assert bag(totals) == bag([("3", 8, 1), ("4", 80, 0), ("5", 32, 1)])

    _, correction_version, replay_version = layer.table(
        "player_performance"
    ).versions.live()
    assert bag(spark.read.parquet(correction_version.path).select("player_id")) == bag(
        ["1", "2", "4", "5"]
    )
    assert spark.read.parquet(replay_version.path).isEmpty()


def test_late_arriving_valuation_updates_next_two_rolling_averages(
    spark, tmp_path, layer
):
    existing = valuations(spark, (1, 10), (3, 30), (4, 50), (5, 70), (6, 90))
    data_dir = write_dataset(
        tmp_path,
        player_valuations=existing,
        new_valuations=valuations(spark, (2, 50), (6, 60)),
    )
    changes = valuation_trend_update(spark, data_dir, layer.path)
    assert bag(changes.select(F.month("date"), "action", "previous_average")) == bag(
        [
            (2, "inserted", None),
            (3, "updated", 20),
            (4, "updated", 30),
            (6, "updated", 70),
        ]
    )
    recomputed = compute_daily_trend(
        daily_values(
            valuations(spark, (1, 10), (2, 50), (3, 30), (4, 50), (5, 70), (6, 60))
        )
    )
    assert bag(
        layer.keyed_table("daily_valuation_trend", ["player_id", "date"]).read()
    ) == bag(recomputed)
    assert valuation_trend_update(spark, data_dir, layer.path).isEmpty()
