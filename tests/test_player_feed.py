"""Tests for applying partial player updates from feed files. The files are synthetic."""

from datetime import datetime

import pytest

from tests.support import bag, create_df, create_source_df
from touchline.plans.player_feed import (
    LEDGER_TABLE,
    PATCHED_COLUMNS,
    REJECTED_TABLE,
    apply_files,
    fed_players,
    seed_players,
)
from touchline.sources.deliveries import DeliveryConflict
from touchline.sources.tables import KeyedTable

MONDAY = datetime(2026, 5, 25)
TUESDAY = datetime(2026, 5, 26)
FILES = {
    "z.csv": (
        MONDAY,
        "player_id,position,current_club_id\n1,Midfield,20\n2, Defender,30\n,Attack,40\n",
    ),
    "a.csv": (TUESDAY, "current_club_id,player_id\n22,1\n21.0,1\nx,1\n5,2,surplus\n"),
    "b.csv": (TUESDAY, "player_id,position,market_value_in_eur\n1,NA,2.7\n2,,7\n"),
}
EXPECTED_PATCHED_ROWS = bag(
    [
        (1, 21, "Midfield", 100, 5, TUESDAY),
        (2, 30, " Defender", 7, 2, TUESDAY),
        (3, 10, "Attack", None, 0, None),
    ]
)


def files(spark, *file_names, **extra_files):
    rows = [(name, "players", *FILES[name]) for name in file_names]
    rows += [
        (f"{name}.csv", "players", MONDAY, content)
        for name, content in extra_files.items()
    ]
    return create_df(
        spark,
        rows,
        "file_path string, table_name string, arrived_at timestamp_ntz, content string",
    )


def stored(layer):
    return bag(
        fed_players(layer)
        .read()
        .select("player_id", *PATCHED_COLUMNS, "records", "last_arrival")
    )


@pytest.fixture
def seeded(spark, layer):
    rows = [{"player_id": 1, "market_value_in_eur": value} for value in (50, 100)] + [
        {"player_id": 3},
        {},
    ]
    seed_players(
        layer,
        create_source_df(spark, "players", rows, current_club_id=10, position="Attack"),
    )
    return layer


def test_out_of_order_files_keep_latest_value_per_column(spark, seeded, caplog):
    assert apply_files(seeded, files(spark, "b.csv", "a.csv")) == (2, 0)
    assert apply_files(seeded, files(spark, *FILES)) == (1, 2)
    assert (
        stored(seeded) == EXPECTED_PATCHED_ROWS
        and "2 files were already applied" in caplog.text
    )
    with pytest.raises(DeliveryConflict, match="a.csv"):
        apply_files(seeded, files(spark, a="player_id\n9\n", new="player_id\n8\n"))
    assert stored(seeded) == EXPECTED_PATCHED_ROWS


def test_retry_applies_files_from_failed_run_exactly_once(spark, seeded, monkeypatch):
    def fail_upsert(*_args):
        raise InterruptedError

    rows_before = stored(seeded)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        apply_files(seeded, files(spark, "a.csv"))
    assert stored(seeded) == rows_before
    assert (
        apply_files(seeded, files(spark, *FILES)) == (2, 1)
        and stored(seeded) == EXPECTED_PATCHED_ROWS
    )
    assert seeded.table(LEDGER_TABLE).read().count() == 3
    rejected = seeded.table(REJECTED_TABLE).read().select("file_path", "record")
    assert bag(rejected) == bag([("z.csv", ",Attack,40"), ("a.csv", "5,2,surplus")])
