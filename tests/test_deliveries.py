"""Tests that successive deliveries to one work directory apply exactly once, at a cost proportional to their size."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import bag, create_df, create_source_df, write_dataset
from touchline.cli import main
from touchline.jobs import all_jobs
from touchline.plans.incremental import merge_appearances, read_player_performance
from touchline.sources.deliveries import DeliveryConflict, delivery_tag

# Job name -> (aggregate expression over its result, expected value after each of the three deliveries).
EXPECTED_TOTALS = {
    "append_rows": ("count(*)", [2, 3, 4]),
    "player_performance_merge": ("sum(total_goals)", [4, 5, 6]),
    "approx_distinct_players": ("max(row_count)", [4, 5, 6]),
    "scd2_valuations": ("count(*)", [2, 3, 4]),
    "scd2_policy": ("min(closed_rows)", [1, 2, 3]),
    "quarantine_release": ("max(if(released, game_id, 0))", [1, 2, 3]),
}


@pytest.fixture(scope="module")
def datasets(spark, tmp_path_factory):
    """Build three datasets with the same initial snapshot, each with a different delivery."""

    def build_dataset(delivery_num):
        def make_df(table, *rows):
            return create_source_df(
                spark,
                table,
                rows,
                player_id=1,
                date="2025-01-01",
                goals=1,
                competition_id="L1",
            )

        return write_dataset(
            tmp_path_factory.mktemp("dataset"),
            players=make_df("players", {}),
            players_day2=make_df("players", {"current_club_id": delivery_num}),
            games=make_df("games", {"game_id": 0}),
            new_games=make_df("games", {"game_id": delivery_num}),
            appearances=make_df(
                "appearances", *({"game_id": game_id} for game_id in (1, 2, 3))
            ),
            new_appearances=make_df(
                "appearances", {"appearance_id": str(delivery_num)}
            ),
            player_valuations=make_df(
                "player_valuations", {"market_value_in_eur": 100}
            ),
            new_valuations=make_df(
                "player_valuations", {"market_value_in_eur": 100 - delivery_num}
            ),
        )

    return [build_dataset(delivery_num) for delivery_num in (1, 2, 3)]


@pytest.mark.parametrize("name", EXPECTED_TOTALS)
def test_new_deliveries_are_applied_and_replays_are_skipped_and_logged(
    spark, datasets, layer, caplog, name
):
    agg_expr, expected = EXPECTED_TOTALS[name]

    def apply_delivery(data_dir):
        return (
            all_jobs()[name](spark, data_dir, layer.path)
            .selectExpr(agg_expr)
            .first()[0]
        )

    assert (
        list(map(apply_delivery, datasets)) == expected
        and "already applied" not in caplog.text
    )
    assert (
        apply_delivery(datasets[1]) == expected[-1] and "already applied" in caplog.text
    )


def test_cli_sets_delivery_name_and_as_of_date(spark, datasets, layer):
    def apply_delivery(data_dir, name, day):
        options = [
            "--work-dir",
            layer.path,
            "--delivery",
            name,
            "--as-of",
            f"2026-06-0{day}",
        ]
        main(["run", "scd2_valuations", "--data", data_dir, *options])

    for day, data_dir in enumerate(datasets, start=1):
        apply_delivery(data_dir, f"june-{day}", day)
    with pytest.raises(DeliveryConflict, match="june-1"):
        apply_delivery(datasets[1], "june-1", 1)
    history_df = (
        layer.table("valuation_history")
        .read()
        .select("market_value_in_eur", "end_date")
    )
    assert bag(history_df) == bag(
        [
            (100, date(2026, 6, 1)),
            (99, date(2026, 6, 2)),
            (98, date(2026, 6, 3)),
            (97, None),
        ]
    )


def test_delivery_tag_ignores_row_order_but_not_duplicates_or_null_position(
    spark, layer
):
    batches = [
        [(1, None), (2, 3)],
        [(2, 3), (1, None)],
        [(None, 1), (2, 3)],
        [(1, None), (2, 3), (2, 3)],
        [],
    ]
    tags = [
        delivery_tag(layer.table("t"), None, create_df(spark, rows, "a int, b int"))
        for rows in batches
    ]
    assert tags[0] == tags[1] and len(set(tags)) == 4


def test_small_delivery_skips_unrelated_files(spark, layer):
    def make_appearances(num_rows, goals):
        columns = {
            "date": F.lit("2025-03-01"),
            **dict.fromkeys(["goals", "assists", "minutes_played"], F.lit(goals)),
        }
        return (
            spark.range(num_rows)
            .selectExpr("string(id) AS appearance_id", "id AS player_id")
            .withColumns(columns)
        )

    merge_appearances(layer, make_appearances(60_000, 1), "first")
    data_files = list(Path(layer.path).rglob("*.parquet"))
    updated_ids = set(map(str, range(10)))
    ids_by_file = {
        path: pq.ParquetFile(path).read(["player_id"])[0].to_pylist()
        for path in data_files
    }
    # Spark infers the schema from the Parquet footer of the first bucket.
    required_files = [
        path
        for path in data_files
        if path.parent.name.endswith("=0")
        or not updated_ids.isdisjoint(ids_by_file[path])
    ]
    unrelated_files = {
        path: path.read_bytes() for path in data_files if path not in required_files
    }
    for path in unrelated_files:
        # Temporarily corrupt the file so that the next delivery fails if it reads it.
        path.write_text("not Parquet")
    merge_appearances(layer, make_appearances(10, 3), "second")
    for path, content in unrelated_files.items():
        path.write_bytes(content)
    assert len(unrelated_files) > 0.8 * len(data_files)
    assert bag(read_player_performance(layer).groupBy("total_goals").count()) == bag(
        [(3, 10), (1, 59_990)]
    )
