"""Test that streaming results are independent of arrival order, batch size and restarts."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    bag,
    sample_data_dir,
    connect_duckdb,
    create_df,
    create_source_df,
    spark_settings,
    write_dataset,
)
from touchline.equivalent_sql import equivalent_sql
from touchline.jobs import all_jobs
from touchline.operators.history import HistoryPolicy
from touchline.sources.versions import VersionedFolder
from touchline.streaming.aggregates import (
    maintain_player_values,
    recent_value_table,
    stream_club_performance,
)
from touchline.streaming.facts import stream_fact_appearances
from touchline.streaming.ingest import stream_file_ingest
from touchline.streaming.monitors import stream_delivery_sessions
from touchline.streaming.results import stream_appearance_results
from touchline.streaming.runtime import (
    STATE_STORE_CONFIG,
    run_available_now,
    read_stream,
)
from touchline.streaming.snapshots import (
    publish_snapshot,
    merge_snapshots,
    read_snapshot_stream,
)

STREAMED_TABLES = {
    "stream_appearance_results": ["appearances", "games"],
    "stream_club_performance": ["games", "new_games"],
    "stream_delivery_sessions": ["landing_files"],
    "stream_dq_monitor": ["appearances"],
    "stream_fact_appearances": ["appearances", "new_appearances"],
    "stream_file_ingest": ["landing_files"],
    "stream_valuation_trend": ["player_valuations", "new_valuations"],
}
NUM_BATCHES = 3
FILES_SCHEMA = (
    "file_path string, table_name string, arrived_at timestamp_ntz, content string"
)
POLICY = HistoryPolicy(keys=("id",), tracked=("club",), order_by=("club",))


@pytest.fixture
def crash_after_a_write(monkeypatch):
    """Return a runner that injects a failure after an action's first table write, before Spark commits the batch."""
    original_write = VersionedFolder.write

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    def run_with_failure(action):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(VersionedFolder, "write", write_then_fail)
            action()

    return run_with_failure


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, tmp_path, layer, crash_after_a_write, name
):
    source_dir = Path(sample_data_dir("sf0.01"))
    pq.write_table(
        pq.read_table(source_dir / "players.parquet"), tmp_path / "players.parquet"
    )

    def run_job():
        return all_jobs()[name](spark, str(tmp_path), layer.path)

    for batch_id in range(NUM_BATCHES):
        for table in STREAMED_TABLES[name]:
            rows = pq.read_table(source_dir / f"{table}.parquet")
            indices = random.Random(9).sample(range(len(rows)), len(rows))
            (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                rows.take(indices[batch_id::NUM_BATCHES]),
                tmp_path / f"{table}.parquet" / f"{batch_id}.parquet",
            )
        if batch_id == 1:
            crash_after_a_write(run_job)
        result_df = run_job()
    assert_matches_sql(result_df, connect_duckdb(str(source_dir)), equivalent_sql(name))


def test_processes_backlog_in_micro_batches_and_restores_session_config(
    spark, tmp_path, layer
):
    for month, value in ((4, 40), (1, 10), (3, 30), (2, 20), (3, 36)):
        row = {
            "player_id": 1,
            "date": f"2025-0{month}-01",
            "market_value_in_eur": value,
        }
        data_dir = write_dataset(
            tmp_path,
            player_valuations=create_source_df(spark, "player_valuations", [row]),
        )
    run_available_now(
        spark,
        maintain_player_values(
            read_stream(spark, data_dir, "player_valuations", bytes_per_batch=1), layer
        ),
    )
    table = recent_value_table(layer)
    assert len(set(table.versions.tags())) == 5
    assert bag(table.read().drop("recent")) == bag(
        [(1, date(2025, 4, 1), 40, 36, 32.0)]
    )
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_CONFIG)


def test_correction_supersedes_existing_and_late_arriving_originals(
    spark, tmp_path, layer
):
    def make_game_df(*rows):
        return create_source_df(
            spark,
            "games",
            rows,
            game_id=1,
            date="2025-01-01",
            home_club_id=10,
            away_club_id=20,
        )

    data_dir = write_dataset(
        tmp_path, games=make_game_df({"home_club_goals": 5}), new_games=make_game_df()
    )
    assert stream_club_performance(spark, data_dir, layer.path).count() == 2
    correction_df = make_game_df({"home_club_id": 30, "away_club_goals": 1})
    late_df = make_game_df({"home_club_goals": 9})
    for batch in ({"new_games": correction_df}, {"games": late_df}):
        performance_df = stream_club_performance(
            spark, write_dataset(tmp_path, **batch), layer.path
        )
        assert bag(performance_df) == bag(
            [("30", 2025, 1, 0, 0, 1, 0), ("20", 2025, 1, 1, 1, 0, 0)]
        )


def test_buffered_appearance_joins_each_distinct_result_once(spark, tmp_path, layer):
    appearance = {
        "game_id": 1,
        "date": "2025-01-01",
        "player_id": 7,
        "player_club_id": 20,
    }
    game = {
        "game_id": 1,
        "date": " 2025-01-01",
        "home_club_id": 10,
        "away_club_id": 20,
        "away_club_goals": 1,
    }

    def process_batch(*home_goals):
        appearances_df = create_source_df(
            spark,
            "appearances",
            [appearance, appearance, appearance | {"date": "2025-01-02"}],
        )
        games_df = create_source_df(
            spark, "games", [game | {"home_club_goals": goals} for goals in home_goals]
        )
        data_dir = write_dataset(tmp_path, appearances=appearances_df, games=games_df)
        return bag(
            stream_appearance_results(spark, data_dir, layer.path).select(
                "goals_against", "result"
            )
        )

    assert process_batch(None) == bag([])
    assert process_batch(0, 0) == bag([(0, "win")])
    assert process_batch(0, 2) == bag([(0, "win"), (2, "loss")])


def test_appearances_with_missing_id_are_quarantined_unchanged(spark, tmp_path, layer):
    raw_df = create_source_df(
        spark,
        "appearances",
        [{"appearance_id": key} for key in ("a", " a", "\t", None)],
        date="tbd",
    )
    facts_df = stream_fact_appearances(
        spark,
        write_dataset(tmp_path, appearances=raw_df, new_appearances=raw_df),
        layer.path,
    )
    assert bag(facts_df.select("appearance_id", "delivery", "times_seen")) == bag(
        [("a", 2, 4)]
    )
    quarantined_df = layer.table("unidentified_appearances").read()
    assert bag(quarantined_df.select("appearance_id", "date")) == bag(
        [("\t", "tbd"), (None, "tbd")] * 2
    )


def test_redelivered_content_is_loaded_once_per_table(spark, tmp_path, layer):
    # Synthetic CSV with a duplicate column name and one record with too many fields.
    content = "id,name,id\n1,A,9\n2\n3,B,9,extra\n"
    arrived_at = datetime(2026, 5, 23, 12)
    for batch in (
        [("first", "clubs"), ("twin", "clubs")],
        [("again", "clubs"), ("other", "referees")],
    ):
        files_df = create_df(
            spark,
            [(*file_info, arrived_at, content) for file_info in batch],
            FILES_SCHEMA,
        )
        summary_df = stream_file_ingest(
            spark, write_dataset(tmp_path, landing_files=files_df), layer.path
        )
    assert bag(summary_df) == bag(
        [("clubs", 3, 1, 2, 1, arrived_at), ("referees", 1, 1, 2, 1, arrived_at)]
    )
    records_df = (
        layer.table("delivered_records")
        .read()
        .filter("table_name = 'clubs' AND _ingested_at IS NOT NULL")
    )
    loaded_df = records_df.select("_source_file", "fields.id", "fields.name")
    assert bag(loaded_df) == bag([("first", "1", "A"), ("first", "2", None)])
    rejected_df = layer.table("rejected_records").read().select("file_path", "record")
    assert bag(rejected_df) == bag([("first", "3,B,9,extra"), ("other", "3,B,9,extra")])


def test_one_hour_session_gap_is_inclusive_and_late_file_merges_sessions(
    spark, tmp_path, layer
):
    start = datetime(2026, 3, 29, 1, 30)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)

    def process_batch(*arrival_times):
        files_df = create_df(
            spark,
            [(str(time), "games", time, "é") for time in arrival_times],
            FILES_SCHEMA,
        )
        return bag(
            stream_delivery_sessions(
                spark, write_dataset(tmp_path, landing_files=files_df), layer.path
            )
        )

    # DST starts in this time zone that night, which must not affect timestamp_ntz values.
    with spark_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        end = start + 2 * hour + microsecond
        separate_sessions = [
            ("games", start, start + hour, 2, 2, None),
            ("games", end, end, 1, 1, 3600),
        ]
        assert process_batch(end, start, start + hour) == bag(separate_sessions)
        assert process_batch(start + hour + microsecond) == bag(
            [("games", start, end, 4, 4, None)]
        )


def test_snapshots_merge_exactly_once_in_date_order_after_crash(
    spark, tmp_path, layer, crash_after_a_write
):
    inbox = str(tmp_path / "inbox")
    dates = [date(2026, 5, day) for day in (1, 2, 3, 4)]
    snapshots = [
        create_df(spark, [(1, club), (1, None)], "id int, club int")
        for club in (4, 5, 6, 5)
    ]

    def run_merge():
        run_available_now(
            spark,
            merge_snapshots(
                read_snapshot_stream(spark, inbox, snapshots[0].schema),
                layer,
                "history",
                POLICY,
            ),
        )

    for i in (2, 1):
        publish_snapshot(snapshots[i], inbox, dates[i])
    crash_after_a_write(run_merge)
    publish_snapshot(snapshots[3], inbox, dates[3])
    run_merge()
    expected = bag(
        [
            (1, 5, dates[1], dates[2], False),
            (1, 6, dates[2], dates[3], False),
            (1, 5, dates[3], None, True),
        ]
    )
    assert bag(layer.table("history").read()) == expected

    with pytest.raises(FileExistsError):
        publish_snapshot(snapshots[0], inbox, dates[3])
    publish_snapshot(snapshots[0], inbox, dates[0])
    with pytest.raises(StreamingQueryException, match="arrived after"):
        run_merge()
    assert bag(layer.table("history").read()) == expected
