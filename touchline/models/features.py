"""Features shared by several models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import clamp, null_to_zero
from touchline.functions.dates import years_between
from touchline.functions.football import MAX_MATCH_MINUTES
from touchline.sources.records import COUNT_COLUMNS, distinct_appearances

# Default forecast cutoff: models train on data before this date and predict from this date onward.
LATEST_SEASON_START = date(2025, 7, 1)
FULL_MATCH = 90
PRIME_AGE = 26
FIELD_POSITIONS = ("Defender", "Forward", "Goalkeeper", "Midfielder")

# Rates and margins are smoothed toward a prior with the weight of this many matches.
_PRIOR_MATCHES = 5
_PRIOR_RATE = 0.1
_MAX_GOAL_MARGIN = 4
_PLAYING_AGE_RANGE = (14, 42)


def goal_margin() -> Column:
    """Return a team's goal difference in a match, clamped to limit the influence of outliers."""
    return clamp(
        F.col("goals_for") - F.col("goals_against"), -_MAX_GOAL_MARGIN, _MAX_GOAL_MARGIN
    )


def smoothed_mean_margin(margin_sum: Column, match_count: Column) -> Column:
    """Return the mean goal margin, smoothed with a prior of a few draws so that small samples shrink toward zero."""
    return null_to_zero(margin_sum) / (null_to_zero(match_count) + _PRIOR_MATCHES)


def aggregate_playing_stats(
    appearances: DataFrame, group_cols: Sequence[Column | str] = ("player_id",)
) -> DataFrame:
    """Count ``games`` and sum the count columns over deduplicated appearances with valid minutes.

    Each file split contains nearly all players, so rows are first rebalanced by player and each task aggregates only
    a subset of them. Rebalancing on a hash instead of the grouping key itself lets Spark split skewed partitions.
    """
    return (
        distinct_appearances(
            appearances.filter(F.col("minutes_played").between(1, MAX_MATCH_MINUTES))
        )
        .dropna(subset=["player_id"])
        .withColumn("_share", F.hash("player_id"))
        .hint("rebalance", "_share")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("games"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        )
    )


def playing_stats_features() -> dict[str, Column]:
    """Build playing-time and rate features from ``aggregate_playing_stats`` columns, treating null stats as zero."""
    games = null_to_zero("games")
    full_matches = null_to_zero("minutes_played") / FULL_MATCH
    features = {
        "log_games": F.log1p(games),
        "minutes_share": full_matches / F.greatest(games, F.lit(1)),
    }
    for name in ("goals", "assists", "yellow_cards"):
        smoothed_count = (
            F.greatest(F.col(name), F.lit(0)) + _PRIOR_MATCHES * _PRIOR_RATE
        )
        features[f"{name}_rate"] = F.log(
            smoothed_count / (full_matches + _PRIOR_MATCHES) / _PRIOR_RATE
        )
    return features


def age_features(as_of_date: Column | str) -> dict[str, Column]:
    """Build cubic polynomial features of age at ``as_of_date`` from ``born``; missing ages default to ``PRIME_AGE``."""
    scaled_age = null_to_zero(
        (clamp(years_between("born", as_of_date), *_PLAYING_AGE_RANGE) - PRIME_AGE) / 10
    )
    return {
        "age": scaled_age,
        "age_squared": scaled_age**2,
        "age_cubed": scaled_age**3,
        "no_age": F.isnull("born").cast("int"),
    }


def position_features() -> dict[str, Column]:
    """One-hot encode ``position`` over the standard positions."""
    return {
        f"is_{name.lower()}": F.col("position").eqNullSafe(name).cast("int")
        for name in FIELD_POSITIONS
    }
