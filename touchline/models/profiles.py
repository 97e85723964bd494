"""Impute missing positions and market values in player profiles.

Every player gets an out-of-fold prediction, so predictions can be compared with known values to evaluate
the model without data leakage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import clamp, null_to_zero
from touchline.functions.football import (
    VALID_HEIGHT_RANGE_CM,
    MAX_ATTENDANCE,
    STANDARD_LABELS,
    Labels,
    explode_home_away,
)
from touchline.functions.parsing import parse_day
from touchline.functions.text import strip
from touchline.jobs import job
from touchline.models.features import (
    FIELD_POSITIONS,
    age_features,
    goal_margin,
    smoothed_mean_margin,
    aggregate_playing_stats,
    position_features,
    playing_stats_features,
)
from touchline.models.fitting import (
    cross_fit,
    fit_classifier,
    fit_regression,
    assign_fold,
)
from touchline.operators.keys import lookup
from touchline.sources.dataset import FIRST_LOAD, read_tables
from touchline.sources.records import VALUE_COLUMN, played_matches
from touchline.sources.workspace import materialize

TYPICAL_HEIGHT = 182
# Lower and upper bounds on a predicted value, on the natural log scale.
LOG_VALUE_RANGE = (0.0, 40.0)


def build_player_profiles(
    players: DataFrame, appearances: DataFrame, labels: Labels = STANDARD_LABELS
) -> DataFrame:
    """Return one row per player id with its fold, cleaned attributes and aggregated playing stats."""
    height = F.col("height_in_cm")
    profiles = (
        players.dropna(subset=["player_id"])
        .groupBy("player_id")
        .agg(
            F.min(labels.position(strip("position"))).alias("position"),
            F.min(parse_day("date_of_birth")).alias("born"),
            F.max(F.when(height.between(*VALID_HEIGHT_RANGE_CM), height)).alias(
                "height"
            ),
            F.max(F.lower(strip("foot"))).alias("foot"),
            F.max("current_club_id").alias("club_id"),
            F.max(F.when(F.col(VALUE_COLUMN) > 0, F.col(VALUE_COLUMN))).alias(
                "actual_value"
            ),
        )
    )
    return profiles.join(
        aggregate_playing_stats(appearances), "player_id", "left"
    ).select("*", assign_fold("player_id"))


def impute_positions(players: DataFrame, appearances: DataFrame) -> DataFrame:
    """Predict each player's position from height, foot and playing stats, and return it with the known position."""
    features = {
        **playing_stats_features(),
        "tallness": null_to_zero(F.col("height") - TYPICAL_HEIGHT) / 10,
        **{
            f"{foot}_footed": F.col("foot").eqNullSafe(foot).cast("int")
            for foot in ("left", "both")
        },
    }
    features_df = materialize(
        build_player_profiles(players, appearances)
        .withColumns(features)
        .select("player_id", "fold", "position", *features)
    )

    def fit_position_model(train_df: DataFrame) -> Column:
        logits = fit_classifier(
            train_df, list(features), F.col("position"), FIELD_POSITIONS
        )
        class_scores = (
            F.struct(logit, F.lit(name).alias("name"))
            for logit, name in zip(logits, FIELD_POSITIONS)
        )
        return F.greatest(*class_scores)["name"]

    known = F.col("position").alias("known_position")
    predicted = cross_fit(features_df, fit_position_model).alias("predicted_position")
    return features_df.select("player_id", "fold", known, predicted)


def compute_club_features(games: DataFrame) -> DataFrame:
    """Compute each club's smoothed mean goal ``margin`` and the log of its mean home attendance (``crowd``)."""
    margins = (
        played_matches(games)
        .select(explode_home_away())
        .groupBy("club_id")
        .agg(smoothed_mean_margin(F.sum(goal_margin()), F.count("*")).alias("margin"))
    )
    attendance = (
        games.filter(F.col("attendance") > 0)
        .groupBy(F.col("home_club_id").alias("club_id"))
        .agg(F.log(F.avg(F.least("attendance", F.lit(MAX_ATTENDANCE)))).alias("crowd"))
    )
    return margins.join(attendance, "club_id", "left")


def estimate_values(
    players: DataFrame, appearances: DataFrame, games: DataFrame
) -> DataFrame:
    """Predict each player's value from age, position, playing stats and club, and return it with the actual value."""
    features = {
        **age_features(F.lit(FIRST_LOAD)),
        **position_features(),
        **playing_stats_features(),
        "club_margin": null_to_zero("margin"),
        "club_crowd": null_to_zero("crowd"),
        "no_crowd": F.isnull("crowd").cast("int"),
    }
    output_cols = ["player_id", "fold", "actual_value"]
    profiles = lookup(
        build_player_profiles(players, appearances),
        compute_club_features(games),
        ["club_id"],
    )
    features_df = materialize(
        profiles.withColumns(features).select(*output_cols, *features)
    )
    log_value = cross_fit(
        features_df,
        lambda train_df: fit_regression(
            train_df, list(features), F.log("actual_value")
        ),
    )
    return features_df.withColumn("log_value", log_value).select(
        *output_cols,
        F.exp(clamp(F.col("log_value"), *LOG_VALUE_RANGE)).alias("predicted_value"),
    )


@job
def position_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a position for every player, for use where the recorded position is Unknown."""
    return impute_positions(*read_tables(spark, data_dir, "players", "appearances"))


@job
def market_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a market value for every player, for use where the recorded value is missing."""
    return estimate_values(
        *read_tables(spark, data_dir, "players", "appearances", "games")
    )
