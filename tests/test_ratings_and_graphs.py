"""Test iterative jobs against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, groupby

import pytest

from tests.support import (
    assert_same_rows,
    bag,
    sample_data_dir,
    connect_duckdb,
    edit_distance,
    create_df,
    create_source_df,
)
from touchline.analytics.identities import duplicate_profiles, find_duplicate_profiles
from touchline.analytics.market import build_transfer_pagerank
from touchline.analytics.ratings import build_elo, build_strength
from touchline.equivalent_sql import expand_macros
from touchline.operators.graphs import connected_components, pagerank
from touchline.sources.records import SCORELINE_COLUMNS, played_matches


@pytest.fixture(scope="module")
def results():
    """Random (date, home, away, home goals, away goals) tuples, with one club in about half and none in April."""
    rng = random.Random(7)
    return [
        (
            date(
                rng.choice([2024, 2025]),
                rng.choice([1, 2, 3, 5, 6, 7, 8, 12]),
                rng.randint(1, 28),
            ),
            *rng.sample(rng.choice([range(30), [0, rng.randint(1, 29)]]), 2),
            rng.choice([-1, *range(5), *range(5)]),
            rng.randrange(4),
        )
        for _ in range(240)
    ]


@pytest.fixture(scope="module")
def matches(spark, results):
    """Played matches built from raw games containing the results plus duplicate and invalid rows."""
    rows = [
        {"game_id": n, "date": f" {day}", **dict(zip(SCORELINE_COLUMNS, rest))}
        for n, (day, *rest) in enumerate(results)
    ]
    invalid_values = [
        {"home_club_goals": None},
        {"date": "tbd"},
        {"game_id": None},
        {"home_club_id": 5, "away_club_id": 5},
    ]
    games = [
        *rows,
        *rows[:20],
        *(rows[0] | override for override in invalid_values),
        {},
    ]
    return played_matches(create_source_df(spark, "games", games))


def iter_club_results(results):
    for _, home, away, home_goals, away_goals in results:
        yield home, away, home_goals, away_goals
        yield away, home, away_goals, home_goals


def test_elo_matches_reference(matches, results):
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, month_results in groupby(
        sorted(results), key=lambda result: result[0].replace(day=1)
    ):
        residuals_by_club = defaultdict(list)
        for club, opponent, scored, conceded in iter_club_results(month_results):
            score = 0.5 if scored == conceded else float(scored > conceded)
            residuals_by_club[club].append(
                score - 1 / (1 + 10 ** ((ratings[opponent] - ratings[club]) / 400))
            )
        for club, residuals in residuals_by_club.items():
            ratings[club] += 20 * sum(residuals)
            expected.append((club, month, len(residuals), ratings[club]))
    assert_same_rows(build_elo(matches).collect(), expected)


def test_strength_matches_reference(matches, results):
    games_by_club = defaultdict(list)
    for club, *game in iter_club_results(
        result for result in results if min(result[3:]) >= 0
    ):
        games_by_club[club].append(game)
    mean = sum(game[1] for games in games_by_club.values() for game in games) / sum(
        map(len, games_by_club.values())
    )

    def update_ratings(goals_index, opponent_ratings):
        return {
            club: (1 + sum(game[goals_index] for game in games))
            / (1 + mean * sum(opponent_ratings[game[0]] for game in games))
            for club, games in games_by_club.items()
        }

    defence = dict.fromkeys(games_by_club, 1.0)
    for _ in range(20):
        attack = update_ratings(1, defence)
        defence = update_ratings(2, attack)
    expected = [
        (club, len(games), attack[club], defence[club])
        for club, games in games_by_club.items()
    ]
    assert_same_rows(build_strength(matches).collect(), expected)


@pytest.mark.parametrize("sources", [20, 30], ids=["with dead ends", "without"])
def test_pagerank_matches_reference(spark, sources):
    rng = random.Random(8)
    edges = [(i % sources, rng.choice([0, rng.randrange(30)])) for i in range(150)]
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    nodes = out_degree.keys() | in_degree.keys()
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - out_degree.keys()) / len(nodes)
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    actual = pagerank(create_df(spark, edges, "source bigint, target bigint")).collect()
    assert_same_rows(
        actual,
        [(node, in_degree[node], out_degree[node], scores[node]) for node in nodes],
    )


def test_transfer_pagerank_ranks_destination_club_higher(spark):
    club_history = [
        ("2020-01-01", 1),
        ("2021-01-01", None),
        ("2022-01-01", 1),
        ("2022-01-01", 2),
        ("tbd", 3),
    ]
    rows = [{"date": day, "current_club_id": club} for day, club in club_history]
    source, target = sorted(
        build_transfer_pagerank(
            create_source_df(spark, "player_valuations", rows, player_id=9)
        ).collect()
    )
    assert (source[:3], target[:3]) == ((1, 0, 1), (2, 1, 0))
    assert source.score < target.score and source.score + target.score == pytest.approx(
        1
    )


def test_connected_components_handles_long_chains_and_isolates_scopes(spark):
    chain = [("x", node, node + 1) for node in range(100, 400)]
    star = [("y", 2**62, node) for node in range(100, 200)]
    edges_df = create_df(
        spark,
        [*chain, *star, *star, ("y", 7, 7), ("y", 300, 301)],
        "scope string, a long, b long",
    )
    expected = [
        *(("x", node, 100, 301) for node in range(100, 401)),
        *(("y", node, 100, 101) for node in [*range(100, 200), 2**62]),
        *(("y", 7, 7, 1), ("y", 300, 300, 2), ("y", 301, 300, 2)),
    ]
    assert bag(connected_components(edges_df, ["scope"])) == bag(expected)


def test_duplicate_profiles_groups_fuzzy_matches_transitively(spark):
    # Synthetic player names.
    names = {
        1: "Jan Novak",
        2: " JAN NOWACK",
        3: "Jon Nowacki",
        4: "Jan Newman",
        5: " ",
        6: "",
        None: "Jan Novak",
    }
    rows = [{"player_id": player_id, "name": name} for player_id, name in names.items()]
    rows.append({"player_id": 4, "name": "Jan Newmann"})
    rows.append({"player_id": 7, "name": "Jan Novak", "date_of_birth": "2001-01-01"})
    players_df = create_source_df(
        spark, "players", rows, date_of_birth="2000-01-01 00:00:00"
    )
    assert bag(find_duplicate_profiles(players_df)) == bag(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    )


def test_duplicate_profiles_matches_pairwise_comparison_by_birth_date(spark):
    data_dir = sample_data_dir("sf0.1")
    query = """SELECT list((player_id, strip(name))) FROM players
                   WHERE player_id IS NOT NULL AND strip(name) <> '' AND parse_day(date_of_birth) IS NOT NULL
                   GROUP BY parse_day(date_of_birth)"""
    groups = {}
    for (candidates,) in connect_duckdb(data_dir).sql(expand_macros(query)).fetchall():
        for (left_id, left_name), (right_id, right_name) in combinations(candidates, 2):
            if (
                left_id != right_id
                and edit_distance(left_name.lower(), right_name.lower()) <= 2
            ):
                merged = groups.get(left_id, {left_id}) | groups.get(
                    right_id, {right_id}
                )
                groups |= dict.fromkeys(merged, merged)
    expected = [(player, min(group), len(group)) for player, group in groups.items()]
    assert expected and bag(duplicate_profiles(spark, data_dir)) == bag(expected)
