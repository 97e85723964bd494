"""Tests for sketch error bounds and for model performance against baselines on held-out data."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    bag,
    sample_data_dir,
    connect_duckdb,
)
from touchline.analytics.market import approx_value_quantiles
from touchline.analytics.participation import approx_distinct_players
from touchline.equivalent_sql import equivalent_sql, expand_macros
from touchline.functions.parsing import parse_day
from touchline.models.outcomes import OUTCOMES, match_outcome_model, predict_outcomes
from touchline.models.profiles import (
    estimate_values,
    impute_positions,
    market_value_model,
    position_imputation,
)
from touchline.models.styles import (
    STYLE_FEATURES,
    cluster_styles,
    player_clusters,
    similar_players,
    style_profiles,
)
from touchline.models.valuations import (
    estimate_expected_values,
    forecast_values,
    rank_anomalies,
    valuation_forecast,
)
from touchline.plans.quality import JOIN_KEYS, approx_hot_keys
from touchline.sources.dataset import read_table, read_tables
from touchline.sources.records import VALUE_COLUMN

CUTOFF = date(2025, 7, 1)

# The rows that each model must make a prediction for.
HOLDOUT_MATCHES_SQL = f"""
    SELECT game_id, date, home_club_id, away_club_id,
           ['away_win', 'draw', 'home_win'][sign(home_club_goals - away_club_goals) + 2] AS match_outcome
    FROM @played_matches
    QUALIFY date >= DATE '{CUTOFF}' AND row_number() OVER (
        PARTITION BY game_id ORDER BY (date, home_club_goals, away_club_goals, home_club_id, away_club_id) DESC) = 1
"""
KNOWN_VALUES_SQL = """
    SELECT player_id, player_id % 5 AS fold, max(market_value_in_eur) FILTER (market_value_in_eur > 0) AS actual_value
    FROM players WHERE player_id IS NOT NULL GROUP BY ALL
"""
KNOWN_POSITIONS_SQL = """
    SELECT player_id, player_id % 5 AS fold, min(standard_position(position)) AS known_position
    FROM players WHERE player_id IS NOT NULL GROUP BY ALL
"""
VALUES_AROUND_CUTOFF_SQL = f"""
    SELECT player_id, min(date) FILTER (later) AS target_date, arg_max(value, date) FILTER (NOT later) AS last_value,
           arg_min(value, date) FILTER (later) AS actual_value
    FROM (SELECT player_id, date, date >= DATE '{CUTOFF}' AS later, max(market_value_in_eur) AS value
          FROM @dated_valuations WHERE market_value_in_eur > 0 GROUP BY ALL)
    GROUP BY ALL HAVING count(DISTINCT later) = 2
"""


@pytest.fixture(scope="module")
def large():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="module")
def small():
    return sample_data_dir("sf0.01")


def run_sql(data_dir, query):
    return connect_duckdb(data_dir).sql(expand_macros(query)).fetchall()


def assert_predictions_match_sql(predictions, data_dir, query):
    conn = connect_duckdb(data_dir)
    assert_matches_sql(
        predictions.select(*conn.sql(expand_macros(query)).columns),
        conn,
        expand_macros(query),
    )


def test_approx_hot_keys_includes_all_hot_keys_and_excludes_rare_keys(spark, large):
    exact_counts = {
        (column, value): count
        for column in JOIN_KEYS
        for value, count in run_sql(
            large,
            f"SELECT {column}::VARCHAR, count({column}) FROM appearances GROUP BY ALL",
        )
    }
    ((total_rows,),) = run_sql(large, "SELECT count(*) FROM appearances")
    hot_keys = {row[:2]: row for row in approx_hot_keys(spark, large).collect()}
    assert ("player_id", "999") in hot_keys
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= hot_keys.keys()
    for key, row in hot_keys.items():
        assert (
            row.total_rows == total_rows
            and abs(row.approx_rows - exact_counts[key])
            <= 0.0025 * total_rows
            <= exact_counts[key] / 2
        )


def test_approx_distinct_players_is_within_tolerance_and_idempotent(
    spark, large, layer
):
    exact_counts = run_sql(
        large,
        """SELECT competition, season, count(*), count(DISTINCT player_id)
           FROM (SELECT strip(competition_id) AS competition, year(parse_day(date)) AS season, player_id
                 FROM (FROM appearances UNION ALL FROM new_appearances))
           WHERE COLUMNS(*) IS NOT NULL GROUP BY CUBE (competition, season)""",
    )
    approx_distinct_players(spark, large, layer.path)
    estimates = {
        row[:3]: row.approx_players
        for row in approx_distinct_players(spark, large, layer.path).collect()
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3], rel=0.03, abs=1) for row in exact_counts
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, large):
    grouped_values = run_sql(
        large,
        """SELECT strip(player_club_domestic_competition_id), year(parse_day(date)) AS season,
                  list_sort(list(market_value_in_eur))
           FROM player_valuations WHERE season IS NOT NULL AND market_value_in_eur IS NOT NULL GROUP BY ALL""",
    )
    estimates = {row[:2]: row for row in approx_value_quantiles(spark, large).collect()}
    assert len(estimates) == len(grouped_values)
    for league, season, values in grouped_values:
        row = estimates[league, season]
        assert row.valuations == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.001) * len(values))
            max_rank = math.ceil((quantile + 0.001) * len(values))
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_outcome_model_has_lower_log_loss_than_class_priors(spark, large):
    historical_counts = dict(
        run_sql(
            large,
            f"""SELECT sign(home_club_goals - away_club_goals), count(*) FROM @played_matches
                WHERE date < DATE '{CUTOFF}' GROUP BY ALL""",
        )
    )
    priors = np.array(
        [historical_counts[1], historical_counts[0], historical_counts[-1]]
    ) / sum(historical_counts.values())
    predictions = match_outcome_model(spark, large)
    assert_predictions_match_sql(predictions, large, HOLDOUT_MATCHES_SQL)
    result = predictions.toPandas()
    probabilities = result[list(OUTCOMES)].to_numpy()
    labels = result.match_outcome.map(list(OUTCOMES.values()).index).to_numpy()
    assert (probabilities > 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert (
        -np.log(probabilities[result.index, labels]).mean()
        < 0.98 * -np.log(priors[labels]).mean()
    )


def test_outcome_model_has_no_leakage_from_same_day_or_future_scores(spark, small):
    games = read_table(spark, small, "games")
    baseline = predict_outcomes(games).select("game_id", "date", *OUTCOMES)
    match_date = sorted(row.date for row in baseline.collect())[40]
    goals = F.col("home_club_goals")
    perturbed = games.withColumn(
        "home_club_goals",
        F.when(parse_day("date") >= match_date, goals + 9).otherwise(goals),
    )
    date_filter = F.col("date") <= match_date
    assert bag(
        predict_outcomes(perturbed).select(*baseline.columns).where(date_filter)
    ) == bag(baseline.where(date_filter))


def test_market_value_model_has_lower_log_rmse_than_mean_baseline(spark, large):
    predictions = market_value_model(spark, large)
    assert_predictions_match_sql(predictions, large, KNOWN_VALUES_SQL)
    result = predictions.toPandas()
    assert np.isfinite(np.log(result.predicted_value)).all()
    labeled = result.dropna()
    log_rmse = np.sqrt(
        (np.log(labeled.predicted_value / labeled.actual_value) ** 2).mean()
    )
    assert log_rmse < 0.85 * np.log(labeled.actual_value).std()


def test_position_imputation_beats_majority_class_baseline(spark, large):
    predictions = position_imputation(spark, large)
    assert_predictions_match_sql(predictions, large, KNOWN_POSITIONS_SQL)
    result = predictions.toPandas()
    assert set(result.predicted_position) == {
        "Forward",
        "Midfielder",
        "Defender",
        "Goalkeeper",
    }
    labeled = result[result.known_position != "Unknown"]
    accuracy = (labeled.known_position == labeled.predicted_position).mean()
    assert accuracy > labeled.known_position.value_counts(normalize=True).max() + 0.2


def test_out_of_fold_predictions_have_no_label_leakage(spark, small):
    players, appearances, games = read_tables(
        spark, small, "players", "appearances", "games"
    )

    def overwrite_fold_labels(column, value):
        return players.withColumn(
            column, F.when(F.col("player_id") % 5 == 2, value).otherwise(F.col(column))
        )

    def predict_values(players_df):
        return (
            estimate_values(players_df, appearances, games)
            .where("fold = 2")
            .select("player_id", "predicted_value")
        )

    def predict_positions(players_df):
        return (
            impute_positions(players_df, appearances)
            .where("fold = 2")
            .select("player_id", "predicted_position")
        )

    assert bag(predict_values(overwrite_fold_labels(VALUE_COLUMN, 1))) == bag(
        predict_values(players)
    )
    assert bag(
        predict_positions(overwrite_fold_labels("position", "Goalkeeper"))
    ) == bag(predict_positions(players))


def test_forecast_beats_last_value_baseline(spark, large):
    predictions = valuation_forecast(spark, large)
    assert_predictions_match_sql(predictions, large, VALUES_AROUND_CUTOFF_SQL)
    result = predictions.toPandas()
    forecasts = (result.predicted_value, result.last_value)
    model_error, baseline_error = (
        np.abs(np.log(forecast / result.actual_value)).mean() for forecast in forecasts
    )
    assert model_error < 0.95 * baseline_error


def test_forecast_has_no_leakage_from_valuations_on_or_after_cutoff(spark, small):
    valuations, players = read_tables(spark, small, "player_valuations", "players")
    perturbed = valuations.withColumn(
        VALUE_COLUMN,
        F.col(VALUE_COLUMN) * F.when(parse_day("date") >= CUTOFF, 7).otherwise(1),
    )
    forecasts = [
        forecast_values(df, players).drop("actual_value").collect()
        for df in (valuations, perturbed)
    ]
    assert_same_rows(*forecasts)


def test_rank_anomalies_detects_injected_outliers(spark, small):
    valuations, players, appearances = read_tables(
        spark, small, "player_valuations", "players", "appearances"
    )
    # Inject synthetic outliers: multiply about 1% of valuations by 30, then add 1 so the last digit identifies them.
    is_outlier = (F.pmod(F.xxhash64("player_id", "date"), F.lit(100)) == 0) & (
        F.col(VALUE_COLUMN) > 0
    )
    perturbed = valuations.withColumn(
        VALUE_COLUMN,
        F.when(is_outlier, F.col(VALUE_COLUMN) * 30 + 1).otherwise(F.col(VALUE_COLUMN)),
    )
    estimates = estimate_expected_values(perturbed, players, appearances)
    anomalies = rank_anomalies(estimates).toPandas().sort_values("suspicion_rank")
    assert (anomalies[VALUE_COLUMN] % 10 == 1).sum() > 0.9 * estimates.where(
        F.col(VALUE_COLUMN) % 10 == 1
    ).count()
    assert len(anomalies) < 0.04 * estimates.count()
    assert (
        list(anomalies.suspicion_rank) == list(range(1, len(anomalies) + 1))
        and anomalies.score.is_monotonic_decreasing
    )


def test_style_profiles_match_equivalent_sql(spark, small):
    profiles = style_profiles(read_table(spark, small, "appearances"))
    assert_matches_sql(
        profiles, connect_duckdb(small), equivalent_sql("style_profiles")
    )


def test_clusters_are_compact_and_non_empty(spark, large):
    result = player_clusters(spark, large).toPandas()
    points = result[list(STYLE_FEATURES)] / result[list(STYLE_FEATURES)].std()
    centroids = points.groupby(result.cluster).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert set(result.cluster) == set(range(6))
    assert (squared_distances.argmin(axis=1) == result.cluster).mean() > 0.95
    assert (
        squared_distances[result.index, result.cluster].sum()
        < 0.5 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_clusters_are_independent_of_input_partitioning(spark, small):
    profiles = style_profiles(read_table(spark, small, "appearances"))
    assert bag(cluster_styles(profiles.repartition(7))) == bag(
        cluster_styles(profiles.coalesce(1))
    )


def test_similar_players_match_brute_force_nearest_neighbors(spark, small):
    profiles = run_sql(small, "SELECT * FROM @style_profiles")
    points = np.array([profile[1:] for profile in profiles])
    expected = [
        (profile[0], rank, float(distance))
        for profile, point in zip(profiles, points)
        for rank, distance in enumerate(
            np.sort(np.linalg.norm(points - point, axis=1))[1:6], start=1
        )
    ]
    assert_same_rows(
        similar_players(spark, small).drop("similar_id").collect(), expected
    )
