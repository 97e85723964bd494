"""Test each report on a small synthetic dataset against hand-calculated results."""

import math
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    bag,
    create_df,
    create_source_df,
    write_dataset,
)
from touchline.analytics import clubs, market, players
from touchline.models.valuations import rank_anomalies
from touchline.plans.gold import club_side_performance
from touchline.plans.maintenance import delivery_breakdown
from touchline.plans.quality import audit_labels, dq_consistency, reconcile_scores
from touchline.sources.schemas import SOURCE_TABLES


def table(spark, name, columns, *rows, **defaults):
    return create_source_df(
        spark,
        name,
        [dict(zip(columns.split(), row, strict=True)) for row in rows],
        **defaults,
    )


def march(day):
    return date(2025, 3, day)


@pytest.fixture(scope="module")
def games(spark):
    """Four completed games and one with a null score. The first is duplicated and falls on a Saturday."""
    results = [
        *[(1, 1, 2, 2, 0)] * 2,
        (3, 3, 1, 0, 1),
        (4, 1, 2, 1, 1),
        (5, 3, 1, 3, 0),
        (6, 2, 3, None, None),
    ]
    columns = "date game_id home_club_id away_club_id home_club_goals away_club_goals"
    defaults = {
        "competition_id": "L1",
        "season": 2024,
        "competition_type": "domestic_league",
    }
    return table(
        spark,
        "games",
        columns,
        *((str(march(row[0])), *row) for row in results),
        **defaults,
    )


@pytest.fixture(scope="module")
def appearances(spark):
    """Player 7 plays three games for club 1 and, a year later, one for club 2; player 8 plays once."""
    rows = [
        ("a", 7, 1, 1, "2025-03-01", 2, 0, 90),
        ("a", 7, 1, 1, "2025-03-01", 2, 0, 90),
        ("b", 7, 3, 1, "2025-03-03", None, 0, 45),
        ("c", 7, 9, 1, "2025-03-29", 1, 0, 45),
        ("d", 7, 10, 2, "2026-03-29", 1, 0, 60),
        ("e", 8, 5, 3, "2025-03-05", 3, 1, 90),
    ]
    columns = "appearance_id player_id game_id player_club_id date goals assists minutes_played"
    return table(spark, "appearances", columns, *rows, competition_id="L1")


@pytest.fixture(scope="module")
def valuations(spark):
    """Player 7 transfers from club 1 to club 2 in March; player 8 has one valid valuation."""
    rows = [
        (7, "2025-01-10", 100, 1),
        (7, "2025-03-31", 300, 2),
        (8, "2025-02-01", 50, 1),
        (8, "tbd", 999, 3),
    ]
    return table(
        spark,
        "player_valuations",
        "player_id date market_value_in_eur current_club_id",
        *rows,
    )


def test_league_table(games):
    expected = [
        (1, 4, 2, 1, 1, 4, 4, 7, 1),
        (3, 2, 1, 0, 1, 3, 1, 3, 2),
        (2, 2, 0, 1, 1, 1, 3, 1, 3),
    ]
    assert bag(clubs.build_league_table(games)) == bag(
        ("L1", 2024, *row) for row in expected
    )


def test_streaks(games):
    expected = [(1, 4, 2, 3, 1, "WWDL"), (2, 2, 0, 1, 1, "LD"), (3, 2, 1, 1, 1, "LW")]
    assert bag(clubs.build_streaks(games)) == bag(expected)


def test_competition_rollup(spark, games):
    unmatched_df = table(
        spark, "games", "competition_id date home_club_goals", ("X", "2025-03-02", 4)
    )
    competitions_df = table(
        spark,
        "competitions",
        "competition_id confederation type",
        (" L1", "europa", "league"),
    )
    league_metrics = (5, 8, 0.4, 0.2)
    unknown_metrics = (1, 4, 1.0, 1.0)
    expected = [
        (3, "europa", "league", 2025, *league_metrics),
        (2, "europa", "league", None, *league_metrics),
        (1, "europa", None, None, *league_metrics),
        (3, "Unknown", "Unknown", 2025, *unknown_metrics),
        (2, "Unknown", "Unknown", None, *unknown_metrics),
        (1, "Unknown", None, None, *unknown_metrics),
        (0, None, None, None, 6, 12, 0.5, 1 / 3),
    ]
    assert_same_rows(
        clubs.build_competition_rollup(
            games.union(unmatched_df), competitions_df
        ).collect(),
        expected,
    )


def test_home_and_away_records(spark, tmp_path, games):
    performance_df = club_side_performance(
        spark, write_dataset(tmp_path, games=games)
    ).filter("club_id = '1'")
    assert bag(performance_df) == bag(
        [("1", 2025, "home", 2, 3, 1, 0, 1), ("1", 2025, "away", 2, 1, 1, 1, 0)]
    )


def test_wide_appearances(spark, appearances, games):
    wide_df = players.build_appearances_wide(
        appearances.filter("appearance_id IN ('a', 'b', 'd')"),
        table(
            spark,
            "players",
            "player_id name date_of_birth",
            (7, "Doe", "1999-01-02 00:00:00"),
            (7, "Roe", None),
        ),
        table(spark, "clubs", "club_id name", (1, " Town ")),
        table(
            spark, "competitions", "competition_id name type", ("L1", "First", "league")
        ),
        games,
    )
    player = ("Doe", date(1999, 1, 2))
    league = ("First", "league")
    assert bag(wide_df) == bag(
        [
            ("a", 1, 7, march(1), 2, *player, "Town", *league, "home", "win"),
            ("b", 3, 7, march(3), 0, *player, "Town", *league, "away", "win"),
            ("d", 10, 7, date(2026, 3, 29), 1, *player, None, *league, None, None),
        ]
    )


def test_top_scorers_breaks_ties_by_assists(spark, appearances):
    top_scorers_df = players.build_top_scorers(
        appearances, table(spark, "players", "player_id name", (7, "Doe ")), places=1
    )
    assert bag(top_scorers_df) == bag(
        [("L1", 2025, 1, 8, None, 3, 1, 90), ("L1", 2026, 1, 7, "Doe", 1, 0, 60)]
    )


def test_player_form_sums_minutes_over_28_day_window(appearances):
    assert bag(
        players.build_player_form(appearances).filter("player_id = 7").drop("player_id")
    ) == bag(
        [
            (march(1), 2, 90, 2, 90, None, 2),
            (march(3), 0, 45, 2, 135, 2, 2),
            (march(29), 1, 45, 3, 90, 26, 3),
            (date(2026, 3, 29), 1, 60, 4, 60, 365, 4),
        ]
    )


def test_careers(appearances):
    expected = [
        (7, march(1), date(2026, 3, 29), 4, 2, 4, 240, 1.5, 2025, 1),
        (8, march(5), march(5), 1, 1, 3, 90, 3.0, 2025, 3),
    ]
    assert bag(players.build_player_careers(appearances)) == bag(expected)


def test_returning_to_club_starts_new_spell(spark):
    versions = [
        (7, club, march(day), march(day + 1) if day < 4 else None)
        for day, club in enumerate([1, 1, 2, 1], 1)
    ]
    schema = (
        "player_id bigint, current_club_id bigint, effective_date date, end_date date"
    )
    spells_df = players.build_club_spells(
        create_df(spark, [*versions, (7, 9, march(2), march(2))], schema)
    )
    assert bag(spells_df) == bag(
        [
            (7, 1, 1, None, march(1), march(3), 2),
            (7, 2, 2, 1, march(3), march(4), 1),
            (7, 3, 1, 2, march(4), None, 1),
        ]
    )


def test_squad_values_reflect_transfers_and_valuation_expiry(valuations):
    january_row = (1, date(2025, 1, 31), 1, 100, 100)
    february_end = date(2025, 2, 28)
    new_club_row = (2, march(31), 1, 300, 300)
    expected = [
        january_row,
        (1, february_end, 2, 150, 100),
        (1, march(31), 1, 50, 50),
        new_club_row,
    ]
    assert bag(market.build_squad_values(valuations)) == bag(expected)
    short_ttl_df = market.build_squad_values(valuations, lifetime_days=30)
    assert bag(short_ttl_df) == bag(
        [january_row, (1, february_end, 1, 50, 50), new_club_row]
    )


def test_transfer_flows(valuations):
    flows_df = market.build_transfer_flows(valuations)
    assert bag(flows_df) == bag(
        [(1, 2025, 0, 1, 0, 300, -300), (2, 2025, 1, 0, 300, 0, 300)]
    )


def test_value_drift_compares_only_consecutive_years(spark):
    rows = [("2022-01-01", 99_999), ("2023-01-01", 100_000), ("2025-01-01", 1)]
    defaults = {"player_club_domestic_competition_id": "L1"}
    valuations_df = table(
        spark, "player_valuations", "date market_value_in_eur", *rows, **defaults
    )
    # Two of the five bins swap proportions (2/6 and 1/6).
    assert_same_rows(
        market.build_value_drift(valuations_df).collect(),
        [("L1", 2023, 1, 1, 2 * math.log(2) / 6)],
    )


def test_reconciles_scores_with_appearance_goals(spark, games, appearances):
    excess_goals_df = table(
        spark, "appearances", "game_id player_club_id goals", (4, 2, 2)
    )
    assert bag(reconcile_scores(games, appearances.union(excess_goals_df))).keys() >= {
        (1, 1, 2, 2, 1, "matched"),
        (1, 2, 0, 0, 0, "no_lineup"),
        (3, 1, 1, 0, 1, "under"),
        (4, 2, 1, 2, 1, "over"),
        (6, 2, None, 0, 0, "no_score"),
        (9, 1, None, 1, 1, "no_game"),
    }


def test_label_audit_flags_unmapped_values(spark):
    rows = [
        (1, "Attack", "England"),
        (1, "Attack", "England"),
        (2, " Attack", "england"),
        (3, "attack", "england"),
    ]
    assert bag(
        audit_labels(
            table(spark, "players", "player_id position country_of_birth", *rows)
        )
    ) == bag(
        [
            ("position", "Attack", "Forward", True, 2),
            ("position", "attack", "Unknown", False, 1),
            ("country_of_birth", "England", "GB-ENG", True, 1),
            ("country_of_birth", "england", "england", False, 2),
            ("country_of_citizenship", None, None, False, 3),
        ]
    )


def test_consistency_check_detects_stale_denormalized_league(spark, tmp_path):
    columns = "current_club_id current_club_name current_club_domestic_competition_id"
    player_rows = [
        (1, "Town ", "L1"),
        (1, "Town", "L2"),
        (1, None, "L2"),
        (9, "City", "L3"),
    ]
    tables = {name: create_source_df(spark, name, []) for name in SOURCE_TABLES} | {
        "clubs": table(
            spark, "clubs", "club_id name domestic_competition_id", (1, "Town", "L1")
        ),
        "players": table(spark, "players", columns, *player_rows),
    }
    report_df = (
        dq_consistency(spark, write_dataset(tmp_path, **tables))
        .filter("compared_rows > 0")
        .drop("table_name")
    )
    assert bag(report_df) == bag(
        [("current_club_name", 2, 0), ("current_club_domestic_competition_id", 3, 2)]
    )


def test_delivery_breakdown_classifies_rows_by_merge_key(
    spark, tmp_path, games, appearances, valuations
):
    raw_dates = ["2025-01-10 00:00:00", "2025-01-11", "2026-05-09", "soon"]
    data_dir = write_dataset(
        tmp_path,
        games=games,
        new_games=games.filter("game_id = 3"),
        appearances=appearances,
        new_appearances=table(
            spark, "appearances", "appearance_id date", (" a\t", "2025-03-01")
        ),
        player_valuations=valuations,
        new_valuations=table(
            spark, "player_valuations", "date", *zip(raw_dates), player_id=7
        ),
    )
    assert bag(
        delivery_breakdown(spark, data_dir).drop("row_count", "last_date")
    ) == bag(
        [
            ("games", "resent", march(3)),
            ("appearances", "corrected", march(1)),
            ("player_valuations", "corrected", date(2025, 1, 10)),
            ("player_valuations", "late", date(2025, 1, 11)),
            ("player_valuations", "new", date(2026, 5, 9)),
            ("player_valuations", "unkeyed", None),
        ]
    )


def test_anomaly_score_changes_smoothly_with_valuation_count(spark):
    """Player n has n noisy valuations, including one outlier; 1,000 stable players set the overall spread."""
    rows = [(player, 0.1) for player in range(1_000, 2_000)]
    rows += [
        (player, error)
        for player in range(27, 33)
        for error in [9.0, *[1.0] * (player - 1)]
    ]
    errors_df = create_df(spark, rows, "player_id bigint, expected double")
    predictions_df = errors_df.selectExpr(
        "*",
        "DATE '2025-01-01' AS date",
        "1 AS market_value_in_eur",
        "true AS has_trend",
    )
    scores = [
        row.score
        for row in rank_anomalies(predictions_df).orderBy("player_id").collect()
    ]
    assert len(scores) == 6 and all(
        0.97 < current / previous < 1 for previous, current in zip(scores, scores[1:])
    )
