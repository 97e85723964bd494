"""Forecasting and anomaly detection for each player's market value time series.

Both models work on log values and reduce to one row per player and day before applying any window function.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import clamp, null_to_zero
from touchline.functions.dates import season_year, years_between
from touchline.jobs import job
from touchline.models.features import (
    LATEST_SEASON_START,
    age_features,
    aggregate_playing_stats,
    position_features,
    playing_stats_features,
)
from touchline.models.fitting import fit_regression
from touchline.operators.keys import lookup
from touchline.operators.series import running_sums
from touchline.sources.dataset import read_tables
from touchline.sources.records import (
    VALUE_COLUMN,
    daily_values,
    dated_valuations,
    get_player_attributes,
)
from touchline.sources.workspace import materialize

# A value that differs from its neighbours by more than e ** 3 (about 20x) is a data entry error, not a market move.
ENTRY_ERROR_THRESHOLD = 3.0
MAX_FORECAST_YEARS = 3.0
ANOMALY_THRESHOLD = 5.0
# Number of other valuations at which a player's residual spread has the same weight as the overall spread.
POOLED_VALUATIONS = 30

PLAYER_DAY_KEY = ["player_id", "date"]
# Row offsets of the neighbouring valuations that each value is compared with.
NEIGHBOUR_OFFSETS = {"two_before": -2, "one_before": -1, "one_after": 1, "two_after": 2}


def _lower_median(values: Column) -> Column:
    """Return the lower median of a short array. Entry errors mostly add zeros, so the lower value is safer."""
    return F.get(F.sort_array(values), F.floor((F.size(values) - 1) / 2).cast("int"))


def _deviation_from_level(log_value: Column) -> Column:
    """Return the log value minus the player's baseline ``level``, or null if it is missing or an entry error."""
    deviation = log_value - F.col("level")
    return F.when(F.abs(deviation) <= ENTRY_ERROR_THRESHOLD, deviation)


def _add_lag_features(valuations: DataFrame) -> DataFrame:
    """Add lag features to daily values. ``level`` is the last log value, or the recent median after an entry error."""
    player_window = Window.partitionBy("player_id").orderBy("date")
    lag_cols = {
        "last_date": F.lag("date").over(player_window),
        "last_value": F.lag(VALUE_COLUMN).over(player_window),
        "earlier": F.collect_list(F.log(VALUE_COLUMN)).over(
            player_window.rowsBetween(-3, -1)
        ),
    }
    last_log = F.log("last_value")
    median_log = _lower_median(F.col("earlier"))
    level = F.when(
        F.abs(last_log - median_log) > ENTRY_ERROR_THRESHOLD, median_log
    ).otherwise(last_log)
    return (
        daily_values(valuations.filter(F.col(VALUE_COLUMN) > 0))
        .withColumns(lag_cols)
        .withColumn("level", level)
    )


def forecast_values(
    valuations: DataFrame, players: DataFrame, cutoff: date = LATEST_SEASON_START
) -> DataFrame:
    """Predict each player's first valuation on or after ``cutoff``, using only earlier valuations.

    The model is trained on all pairs of consecutive valuations before the cutoff. It regresses log growth on age,
    elapsed time, and the deviation of the last value from the preceding ones.
    """
    years = F.least(years_between("last_date", "date"), F.lit(MAX_FORECAST_YEARS))
    features = {
        "years": years,
        **{
            f"{name}_effect": term * years
            for name, term in age_features("date").items()
        },
        **{
            f"gap_{lag}": null_to_zero(
                _deviation_from_level(F.try_element_at("earlier", F.lit(-lag)))
            )
            for lag in (2, 3)
        },
    }
    features_df = materialize(
        lookup(
            _add_lag_features(valuations).filter(F.col("last_date") < cutoff),
            get_player_attributes(players),
            ["player_id"],
        )
        .withColumns(features)
        .select(*PLAYER_DAY_KEY, "last_value", VALUE_COLUMN, "level", *features)
    )
    is_training = F.col("date") < cutoff
    growth = fit_regression(
        features_df.filter(is_training),
        list(features),
        _deviation_from_level(F.log(VALUE_COLUMN)),
    )
    return features_df.filter(~is_training).select(
        "player_id",
        F.col("date").alias("target_date"),
        "last_value",
        F.col(VALUE_COLUMN).alias("actual_value"),
        F.exp(
            F.col("level")
            + clamp(growth, -ENTRY_ERROR_THRESHOLD, ENTRY_ERROR_THRESHOLD)
        ).alias("predicted_value"),
    )


def _compute_neighbour_values(values_df: DataFrame) -> DataFrame:
    """Return the neighbouring log values per player and day, with their lower median as ``level``."""
    player_window = Window.partitionBy("player_id").orderBy("date")
    return (
        values_df.filter(F.col(VALUE_COLUMN) > 0)
        .groupBy(*PLAYER_DAY_KEY)
        .agg(F.log(F.min(VALUE_COLUMN)).alias("lowest"))
        .withColumns(
            {
                name: F.lead("lowest", offset).over(player_window)
                for name, offset in NEIGHBOUR_OFFSETS.items()
            }
        )
        .withColumn(
            "level", _lower_median(F.array_compact(F.array(*NEIGHBOUR_OFFSETS)))
        )
    )


def estimate_expected_values(
    valuations: DataFrame, players: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Estimate the ``expected`` log value of each distinct dated valuation without using its own value as a feature.

    The player's neighbouring valuations give a baseline, which is adjusted for age and that season's playing stats.
    Players with no other valuation are estimated from age, position and stats alone, and have ``has_trend`` false.
    """
    values_df = (
        dated_valuations(valuations).select(*PLAYER_DAY_KEY, VALUE_COLUMN).dropna()
    )
    profile = {
        **age_features("date"),
        **position_features(),
        **playing_stats_features(),
    }
    deltas = {
        name: null_to_zero(_deviation_from_level(F.col(name)))
        for name in NEIGHBOUR_OFFSETS
    }

    df = lookup(
        values_df.distinct().select("*", season_year()),
        _compute_neighbour_values(values_df),
        PLAYER_DAY_KEY,
    )
    df = lookup(df, get_player_attributes(players), ["player_id"])
    df = lookup(
        df,
        aggregate_playing_stats(appearances, ["player_id", season_year()]),
        ["player_id", "season_year"],
    )
    df = materialize(
        df.withColumns(profile | deltas).select(
            *PLAYER_DAY_KEY, VALUE_COLUMN, "level", *profile, *deltas
        )
    )

    profile_estimate = fit_regression(df, list(profile), F.log(VALUE_COLUMN))
    trend_estimate = F.col("level") + fit_regression(
        df, [*profile, *deltas], _deviation_from_level(F.log(VALUE_COLUMN))
    )
    expected = F.coalesce(trend_estimate, profile_estimate).alias("expected")
    return df.select(
        *PLAYER_DAY_KEY, VALUE_COLUMN, F.isnotnull("level").alias("has_trend"), expected
    )


def rank_anomalies(
    estimates_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Rank the valuations whose absolute robust z-score is at least ``threshold``, highest first.

    Residuals are scaled by the median absolute error, which is robust to outliers. If a player's own spread is larger,
    it is blended in with a weight that grows with their valuation count, so the long, noisy series of a catch-all id
    does not dominate the results. Non-positive values are scored as one euro and are always included.
    """
    residual = F.log(F.greatest(F.col(VALUE_COLUMN), F.lit(1))) - F.col("expected")
    # The median absolute error times 1.4826 is the standard deviation of normally distributed errors.
    spread = F.greatest(
        F.round(1.4826 * F.percentile_approx(F.abs(residual), 0.5), 2), F.lit(0.05)
    )
    overall_df = estimates_df.groupBy("has_trend").agg(spread.alias("overall_spread"))
    player_df = estimates_df.groupBy("player_id").agg(
        spread.alias("own_spread"), (F.count("*") - 1).alias("others")
    )
    df = lookup(
        lookup(estimates_df, materialize(overall_df), ["has_trend"]),
        materialize(player_df),
        ["player_id"],
    )
    player_weight = F.col("others") / (F.col("others") + POOLED_VALUATIONS)
    scale = (1 - player_weight) * F.col("overall_spread") + player_weight * F.greatest(
        "overall_spread", "own_spread"
    )
    reason = (
        F.when(F.col(VALUE_COLUMN) <= 0, "not_positive")
        .when(residual > 0, "too_high")
        .otherwise("too_low")
    )
    anomalies_df = df.select(
        "player_id",
        "date",
        VALUE_COLUMN,
        F.exp("expected").alias("expected_value"),
        (F.abs(residual) / scale).alias("score"),
        reason.alias("reason"),
    ).filter((F.col("score") >= threshold) | (F.col(VALUE_COLUMN) <= 0))
    order_by = [F.desc("score"), "player_id", "date", VALUE_COLUMN]
    return running_sums(
        materialize(anomalies_df), [], order_by, {"suspicion_rank": F.lit(1)}
    )


@job
def valuation_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LATEST_SEASON_START
) -> DataFrame:
    """Forecast each player's first valuation of the latest season and return it with the actual value."""
    return forecast_values(
        *read_tables(spark, data_dir, "player_valuations", "players"), cutoff
    )


@job
def valuation_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Rank the valuations that are anomalous given the player's trend, age and playing stats."""
    tables = read_tables(spark, data_dir, "player_valuations", "players", "appearances")
    return rank_anomalies(estimate_expected_values(*tables), threshold)
