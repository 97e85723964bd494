"""Tests for cleaning, the Silver star schema and the Gold tables, using small inline datasets."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import bag, create_df, physical_plan, create_source_df
from touchline.operators.cleaning import clean
from touchline.plans.cleaning import write_cleaned_table
from touchline.plans.gold import (
    CLUB_PERFORMANCE,
    PLAYER_PERFORMANCE,
    build_valuation_trend,
    refresh_gold,
)
from touchline.plans.silver import (
    build_dim_clubs,
    build_dim_date,
    build_dim_players,
    build_fact_appearances,
    build_fact_games,
    build_valuations,
    refresh_silver,
)
from touchline.sources.tables import Layer


def people(spark, *rows):
    return create_df(spark, list(rows), "player_id bigint, name string")


def bronze(spark, table_name, rows, **defaults):
    """Create a source DataFrame with lineage columns and a unique `_source_file` per row."""
    lineage = {
        "_ingested_at": F.lit(datetime(2026, 5, 8)),
        "_source_file": F.monotonically_increasing_id(),
    }
    return create_source_df(spark, table_name, rows, **defaults).withColumns(lineage)


def games(spark, rows):
    return bronze(
        spark,
        "games",
        rows,
        game_id=1,
        season=2025,
        date="2026-05-18",
        home_club_id=10,
        away_club_id=20,
    )


def score(home_goals, away_goals, **overrides):
    return {"home_club_goals": home_goals, "away_club_goals": away_goals, **overrides}


def test_cleaning_drops_duplicate_and_all_null_rows_and_reports_counts(spark, layer):
    raw_df = people(spark, (1, "A"), (1, "A"), (None, None), (2, None), (2, None))
    assert write_cleaned_table(layer.table("people"), raw_df) == (3, 2)
    assert bag(layer.table("people").read()) == bag([(1, "A"), (2, None)])


def test_cleaning_deduplicates_before_trimming(spark):
    raw_df = people(spark, (1, "A"), (1, "\tA\xa0"), (None, "  "))
    assert bag(clean(raw_df)) == bag([(1, "A"), (1, "A"), (None, "")])


def test_dim_players_deduplicates_across_files_and_keeps_all_null_rows(spark):
    row = {
        "player_id": 7,
        "position": " Attack ",
        "country_of_birth": "England",
        "date_of_birth": "1987-06-24 00:00",
    }
    players = build_dim_players(bronze(spark, "players", [row, row, {}]))
    expected = [
        ("7", "Forward", "GB-ENG", date(1987, 6, 24)),
        (None, "Unknown", None, None),
    ]
    assert bag(players.select(*row)) == bag(expected)


def test_silver_error_names_missing_required_column(spark):
    with pytest.raises(ValueError, match="coach_name"):
        build_dim_clubs(bronze(spark, "clubs", []).drop("coach_name"))


def test_match_outcome_is_derived_from_score_and_defaults_to_draw(spark):
    facts = build_fact_games(
        games(spark, [score(2, 1), score(0, 2), score(1, 1), score(None, None)])
    )
    expected = [(2, 1, "home_win"), (0, 2, "away_win"), (1, 1, "draw"), (0, 0, "draw")]
    assert bag(
        facts.select("home_club_goals", "away_club_goals", "match_outcome")
    ) == bag(expected)


def test_season_year_is_calendar_year(spark):
    assert bag(
        build_fact_games(games(spark, [{}])).select("season", "season_year")
    ) == bag([(2025, 2026)])


def test_dim_date_contains_sorted_distinct_match_dates(spark):
    raw_dates = [
        "2024-03-04",
        "1999-01-02 15:00:00",
        "tbd",
        " 1999-01-02",
        None,
        "2010-12-31",
    ]
    date_rows = build_dim_date(
        games(spark, [{"date": raw_date} for raw_date in raw_dates])
    ).collect()
    assert [row.date for row in date_rows] == [
        date(1999, 1, 2),
        date(2010, 12, 31),
        date(2024, 3, 4),
    ]
    assert date_rows[0][1:] == (1999, 1, 2, "Saturday", "January", 1, True, "1999/00")


def test_club_performance_excludes_null_club_ids_and_dates(spark):
    rows = [
        score(3, 1),
        score(0, 2, home_club_id=None),
        score(5, 0, date="tbd"),
        score(1, 1, game_id=None),
    ]
    performance = CLUB_PERFORMANCE.build(build_fact_games(games(spark, rows)))
    assert bag(performance) == bag(
        [("10", 2026, 1, 4, 1, 0, 1), ("20", 2026, 2, 4, 1, 1, 1)]
    )


def test_club_performance_uses_one_column_pruned_scan_and_one_shuffle(spark, layer):
    layer.replace({"fact_games": build_fact_games(games(spark, [{}]))})
    plan = physical_plan(CLUB_PERFORMANCE.build(layer.table("fact_games").read()))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "competition_id" not in plan


def test_player_totals_count_appearance_ids_not_games(spark):
    rows = [
        {"appearance_id": "a", "goals": 2},
        {"appearance_id": "b", "goals": -1},
        {"assists": 1},
        {"date": ""},
    ]
    facts = build_fact_appearances(
        bronze(spark, "appearances", rows, player_id=7, game_id=1, date="2025-01-01")
    )
    assert bag(PLAYER_PERFORMANCE.build(facts)) == bag([("7", 2025, 1, 1, 0, 2)])


def test_valuation_trend_window_includes_null_values_and_sorts_null_dates_last(spark):
    series = [
        ("2020-01-01", 10),
        ("2020-02-01", None),
        ("2020-03-01", 30),
        ("2020-04-01", 50),
        ("tbd", 70),
    ]
    rows = [
        {"player_id": 1, "date": raw_date, "market_value_in_eur": value}
        for raw_date, value in reversed(series)
    ]
    valuations = build_valuations(
        bronze(spark, "player_valuations", [*rows, {"market_value_in_eur": 5}])
    )
    trend = build_valuation_trend(valuations).select(
        "market_value_in_eur", "rolling_average"
    )
    assert bag(trend) == bag(
        [(10, 10), (None, 10), (30, 20), (50, 40), (70, 50), (5, None)]
    )


def test_same_day_valuations_sort_by_value_unless_tie_breaker_is_given(spark):
    rows = [("1", date(2020, 1, 1), 30.0, 1), ("1", date(2020, 1, 1), 10.0, 2)]
    valuations = create_df(
        spark, rows, "player_id string, date date, market_value_in_eur double, line int"
    )
    by_value = build_valuation_trend(valuations)
    by_line = build_valuation_trend(valuations, tie_breaker="line")
    assert bag(by_value.drop("player_id", "date")) == bag([(10, 10), (30, 20)])
    assert bag(by_line.drop("player_id", "date")) == bag([(30, 30), (10, 20)])


@pytest.mark.parametrize("refresh_layer", [refresh_silver, refresh_gold])
def test_refresh_fails_without_writing_when_upstream_table_is_missing(
    spark, layer, tmp_path, refresh_layer
):
    with pytest.raises(FileNotFoundError):
        refresh_layer(layer, Layer(spark, str(tmp_path / "next")))
    assert not (tmp_path / "next").exists()
