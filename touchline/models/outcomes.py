"""Predict home win, draw and away win probabilities from both clubs' previous results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.football import explode_home_away, match_outcome
from touchline.jobs import job
from touchline.models.features import (
    LATEST_SEASON_START,
    goal_margin,
    smoothed_mean_margin,
)
from touchline.models.fitting import fit_classifier, softmax
from touchline.operators.keys import greatest_per_key, lookup
from touchline.sources.dataset import read_table
from touchline.sources.records import GAME_PRIORITY, played_matches
from touchline.sources.workspace import materialize

OUTCOMES = {"p_home": "home_win", "p_draw": "draw", "p_away": "away_win"}
# Lookback window of each form feature, in days.
FORM_WINDOW_DAYS = {"recent": 120, "year": 365, "long_run": 1_100}


def compute_club_form(matches: DataFrame) -> DataFrame:
    """Compute the smoothed mean goal margin per club and match date over each window, ending the previous day."""
    daily_totals = (
        matches.select("date", explode_home_away())
        .groupBy("club_id", "date", F.unix_date("date").alias("day_number"))
        .agg(F.sum(goal_margin()).alias("margin"), F.count("*").alias("matches"))
    )
    form_cols = []
    for name, days in FORM_WINDOW_DAYS.items():
        window = (
            Window.partitionBy("club_id").orderBy("day_number").rangeBetween(-days, -1)
        )
        form_cols.append(
            smoothed_mean_margin(
                F.sum("margin").over(window), F.sum("matches").over(window)
            ).alias(name)
        )
    return daily_totals.select("club_id", "date", F.struct(*form_cols).alias("form"))


def predict_outcomes(games: DataFrame, cutoff: date = LATEST_SEASON_START) -> DataFrame:
    """Train on home-minus-away form differences before ``cutoff``, and predict all matches on or after it."""
    matches = greatest_per_key(played_matches(games), ["game_id"], GAME_PRIORITY)
    # Force a sort-merge join: club form has up to two rows per match, but Spark's size estimate would broadcast it.
    club_form = compute_club_form(matches).hint("merge")
    for side in ("home", "away"):
        matches = lookup(
            matches,
            club_form.toDF(f"{side}_club_id", "date", side),
            [f"{side}_club_id", "date"],
        )
    output_cols = ["game_id", "date", "home_club_id", "away_club_id", "match_outcome"]
    form_diffs = (
        (F.col("home")[name] - F.col("away")[name]).alias(name)
        for name in FORM_WINDOW_DAYS
    )
    features_df = materialize(
        matches.withColumn("match_outcome", match_outcome()).select(
            *output_cols, *form_diffs
        )
    )

    is_train = F.col("date") < cutoff
    logits = fit_classifier(
        features_df.filter(is_train),
        list(FORM_WINDOW_DAYS),
        F.col("match_outcome"),
        list(OUTCOMES.values()),
    )
    scored_df = features_df.filter(~is_train).withColumns(dict(zip(OUTCOMES, logits)))
    probabilities = softmax([F.col(name) for name in OUTCOMES])
    return scored_df.select(
        *output_cols, *(prob.alias(name) for name, prob in zip(OUTCOMES, probabilities))
    )


@job
def match_outcome_model(
    spark: SparkSession, data_dir: str, cutoff: date = LATEST_SEASON_START
) -> DataFrame:
    """Predict home, draw and away probabilities for the latest season's matches, training on earlier seasons."""
    return predict_outcomes(read_table(spark, data_dir, "games"), cutoff)
