"""Transformations of the raw tables shared by several jobs. Unlike Silver, they keep ids numeric."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.conversions import as_count, as_day, as_is
from touchline.functions.football import STANDARD_LABELS, Labels
from touchline.functions.parsing import parse_day
from touchline.functions.text import strip
from touchline.operators.cleaning import (
    convert_columns,
    deduplicate,
    project,
    strip_text,
)
from touchline.operators.keys import greatest_per_key
from touchline.operators.temporal import as_of_join

MATCH_KEY = ("game_id", "date")
SCORELINE_COLUMNS = (
    "home_club_id",
    "away_club_id",
    "home_club_goals",
    "away_club_goals",
)
COUNT_COLUMNS = ("goals", "assists", "minutes_played", "yellow_cards", "red_cards")
VALUE_COLUMN = "market_value_in_eur"
# When a game has conflicting rows, keep the one that sorts highest by these columns.
GAME_PRIORITY = (
    "date",
    "home_club_goals",
    "away_club_goals",
    "home_club_id",
    "away_club_id",
)


def distinct_appearances(appearances: DataFrame) -> DataFrame:
    """Deduplicate appearances, trim strings, parse dates and fill null counts with 0."""
    return convert_columns(
        strip_text(deduplicate(appearances)),
        date=as_day,
        **dict.fromkeys(COUNT_COLUMNS, as_count)
    )


def appearances_with_state(
    appearances: DataFrame, states: DataFrame, since: str
) -> DataFrame:
    """Join the ids and parsed date of each distinct appearance to the player's latest state as of that date."""

    def select_event_columns(df: DataFrame) -> DataFrame:
        return project(
            df, appearance_id=as_is, game_id=as_is, player_id=as_is, date=as_day
        )

    distinct_events = select_event_columns(deduplicate(appearances))
    return as_of_join(
        distinct_events,
        states,
        ["player_id"],
        "date",
        since,
        days=select_event_columns(appearances),
    )


def filter_complete_results(
    games: DataFrame, identified_by: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Keep rows with a complete result between two different clubs, excluding unplayed games."""
    complete_results = (
        convert_columns(strip_text(games), date=as_day)
        .select(*identified_by, *SCORELINE_COLUMNS)
        .dropna()
    )
    return complete_results.filter(F.col("home_club_id") != F.col("away_club_id"))


def played_matches(
    games: DataFrame, identified_by: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Return the distinct complete match results."""
    return filter_complete_results(games, identified_by).distinct()


def dated_valuations(valuations: DataFrame) -> DataFrame:
    """Return the player, date, market value and club of each valuation with a player id and a valid date."""
    parsed = project(
        valuations,
        player_id=as_is,
        date=as_day,
        market_value_in_eur=as_is,
        current_club_id=as_is,
    )
    return parsed.dropna(subset=["player_id", "date"])


def daily_values(valuations: DataFrame) -> DataFrame:
    """Return each player's maximum market value per day, skipping rows without a player, date or value."""
    with_value = dated_valuations(valuations).dropna(subset=[VALUE_COLUMN])
    return with_value.groupBy("player_id", "date").agg(
        F.max(VALUE_COLUMN).alias(VALUE_COLUMN)
    )


def infer_transfers(valuations: DataFrame) -> DataFrame:
    """Infer transfers (date, value, ``from_club``, ``to_club``) from club changes between consecutive valuations."""
    with_club = dated_valuations(valuations).dropna(subset=["current_club_id"])
    daily_valuations = greatest_per_key(
        with_club, ["player_id", "date"], ["current_club_id"]
    )
    previous_club = F.lag("current_club_id").over(
        Window.partitionBy("player_id").orderBy("date")
    )
    transitions = daily_valuations.select(
        "date",
        VALUE_COLUMN,
        previous_club.alias("from_club"),
        F.col("current_club_id").alias("to_club"),
    )
    return transitions.filter(F.col("from_club") != F.col("to_club"))


def get_player_attributes(
    players: DataFrame, labels: Labels = STANDARD_LABELS
) -> DataFrame:
    """Return each player's ``born`` date and normalised ``position``, taking the minimum of conflicting values."""
    return players.groupBy("player_id").agg(
        F.min(parse_day("date_of_birth")).alias("born"),
        labels.position(F.min(strip("position"))).alias("position"),
    )
