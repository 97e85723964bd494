"""Test the end-to-end refresh, its configuration and the CLI using synthetic snapshots."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.support import bag, sample_data_dir
from touchline.cli import main
from touchline.config import load_config
from touchline.jobs import all_jobs
from touchline.sources.tables import Table

DAY_1, DAY_2 = date(2026, 5, 8), date(2026, 5, 23)
EXAMPLE_CONFIG = str(Path(__file__).parent.parent / "examples" / "refresh.toml")

PLAYERS_HEADER = "player_id,name,position,current_club_id,country_of_birth,date_of_birth,market_value_in_eur,height_in_cm,foot"
FIRST_LOAD_FILES = {
    "players": f'{PLAYERS_HEADER}\n1,"Doe, J",Attack,9,France,1999-01-02,100,180,left\n2,Roe,Midfield,10,NA,tbd,,,\n',
    "games": (
        "game_id,competition_id,season,date,home_club_id,away_club_id,home_club_goals,away_club_goals\n"
        "1,L1,2025,2026-05-01,9,10,2,1\n1,L1,2025,2026-05-01,9,10,2,1\n"
    ),
    "appearances": (
        "appearance_id,game_id,player_id,player_club_id,competition_id,date,"
        "goals,assists,minutes_played,yellow_cards,red_cards\n"
        "1_1,1,1,9,L1,2026-05-01,2,0,90,0,0\n1_7,1,7,10,L1,2026-05-01,1,,90,0,0\n"
    ),
    "clubs": "club_id,name,domestic_competition_id,squad_size,stadium_name,coach_name\n9,Town,L1,20,Park,\n",
    "competitions": "competition_id,name,country_name,type,confederation\nL1,League,France,domestic_league,europa\n",
    "player_valuations": "player_id,date,market_value_in_eur,current_club_id\n1,2026-01-01,100,9\n",
}
SECOND_LOAD_FILES = FIRST_LOAD_FILES | {
    "players": f"{PLAYERS_HEADER},is_deleted\n1,Doe,Attack,9,,,100,,,false\n1,Doe,Attack,10,,,100,,,\n3,Poe,,9,,,5,,,true\n",
    "games": FIRST_LOAD_FILES["games"] + "2,L1,2025,2026-05-20,10,9,0,0\n",
    "player_valuations": FIRST_LOAD_FILES["player_valuations"]
    + "1,2026-01-01,150,9\n1,2026-05-20,200,10\n",
}


def snapshot(snapshot_dir, tables):
    snapshot_dir.mkdir()
    for name, csv_text in tables.items():
        (snapshot_dir / f"{name}.csv").write_text(csv_text)
    return str(snapshot_dir)


@pytest.mark.parametrize(
    "text",
    [
        "retrys = 1",
        "[[rules]]\ncheck = 'nulls'",
        "[histories.dim_clubs]\nkeys = ['id']",
    ],
)
def test_load_config_rejects_invalid_config(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError):
        load_config(str(tmp_path / "settings.toml"))


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )

    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "scd2_first_load",
            "--data",
            sample_data_dir("sf0.001"),
            "--as-of",
            "2020-02-02",
            "--output",
            output_path,
        ]
    )
    assert bag(
        spark.read.parquet(output_path).select("effective_date").distinct()
    ) == bag([(date(2020, 2, 2),)])
    with pytest.raises(SystemExit, match="--work-dir"):
        main(
            [
                "run",
                "dim_date",
                "--data",
                sample_data_dir("sf0.001"),
                "--work-dir",
                output_path,
            ]
        )
