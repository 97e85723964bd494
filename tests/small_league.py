"""A small dataset with a few duplicate rows, and a spy that measures how many rows deduplication compares."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, create_source_df, write_dataset
from touchline.operators import cleaning, repeats

HISTORY_SCHEMA = (
    "player_id bigint, name string, current_club_id bigint, position string, market_value_in_eur bigint, "
    "effective_date date, end_date date, is_current boolean"
)


def write_small_league(spark: SparkSession, output_dir: Path) -> str:
    """Write initial and incremental loads for a synthetic league: 20 games and 12 players, one without a profile."""
    game_dates = {
        game_id: str(date(2025, 1, 1) + timedelta(7 * game_id)) for game_id in range(20)
    }
    games = [
        {"game_id": game_id, "date": day, "home_club_goals": game_id % 3}
        for game_id, day in game_dates.items()
    ]
    players = [
        {"player_id": player_id, "position": "Attack", "current_club_id": 1}
        for player_id in range(11)
    ]
    appearances = [
        {
            "appearance_id": f"{game_id}_{player_id}",
            "game_id": game_id,
            "player_id": player_id,
            "date": day,
            "goals": player_id % 2,
        }
        for game_id, day in game_dates.items()
        for player_id in range(12)
    ]
    valuations = [
        row | {"market_value_in_eur": 1_000 * i} for i, row in enumerate(appearances)
    ]
    history = [
        (player_id, None, 1, "Attack", 5, date(2025, 2, 1), None, True)
        for player_id in range(11)
    ]
    return write_dataset(
        output_dir,
        competitions=create_source_df(
            spark, "competitions", [{"competition_id": "L1"}]
        ),
        clubs=create_source_df(spark, "clubs", [{"club_id": 1}, {"club_id": 2}]),
        players=create_source_df(spark, "players", players),
        players_day2=create_source_df(spark, "players", players).withColumn(
            "is_deleted", F.col("player_id") == 3
        ),
        player_history=create_df(spark, history, HISTORY_SCHEMA),
        games=create_source_df(
            spark, "games", games[:-1], home_club_id=1, away_club_id=2
        ),
        new_games=create_source_df(
            spark, "games", games[-1:], home_club_id=1, away_club_id=2
        ),
        appearances=create_source_df(
            spark,
            "appearances",
            [*appearances, *appearances[:4], appearances[5] | {"goals": 7}, {}, {}],
        ),
        new_appearances=create_source_df(
            spark, "appearances", [appearances[6], appearances[7] | {"goals": 3}]
        ),
        player_valuations=create_source_df(
            spark, "player_valuations", [*valuations, *valuations[:4]]
        ),
        new_valuations=create_source_df(
            spark, "player_valuations", [valuations[8] | {"market_value_in_eur": 1}]
        ),
    )


def spy_on_comparisons(monkeypatch: pytest.MonkeyPatch, module=cleaning) -> list[float]:
    """Set ``ROWS_PER_TASK`` to 100 and spy on ``split_repeats``.

    The returned list records the fraction of rows compared in full for each input above that size.
    """
    compared_fractions = []

    def split_repeats_spy(df, keys):
        unique_df, candidates_df = repeats.split_repeats(df, keys)
        if (row_count := df.count()) > repeats.ROWS_PER_TASK:
            compared_fractions.append(candidates_df.count() / row_count)
        return unique_df, candidates_df

    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(module, "split_repeats", split_repeats_spy)
    return compared_fractions
