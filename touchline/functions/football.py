"""Football constants and expressions for positions, countries, match outcomes and home/away sides."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.text import map_labels

UNKNOWN = "Unknown"

# Plausibility bounds for minutes played, attendance and player height.
MAX_MATCH_MINUTES = 120
MAX_ATTENDANCE = 150_000
VALID_HEIGHT_RANGE_CM = (140, 220)

# Source position labels and their standard names.
POSITIONS = {
    "Attack": "Forward",
    "Midfield": "Midfielder",
    "Defender": "Defender",
    "Goalkeeper": "Goalkeeper",
    "Missing": UNKNOWN,
}

# Source country names and their ISO 3166 codes.
COUNTRIES = {
    "Argentina": "AR",
    "Belgium": "BE",
    "Brazil": "BR",
    "Colombia": "CO",
    "Denmark": "DK",
    "England": "GB-ENG",
    "France": "FR",
    "Germany": "DE",
    "Greece": "GR",
    "Italy": "IT",
    "Japan": "JP",
    "Netherlands": "NL",
    "Portugal": "PT",
    "Russia": "RU",
    "Scotland": "GB-SCT",
    "Spain": "ES",
    "Turkey": "TR",
    "UdSSR": "SU",
    "Ukraine": "UA",
    "United States": "US",
}


@dataclass(frozen=True)
class Labels:
    """Mappings used to standardise source position and country labels."""

    positions: Mapping[str, str] = field(default_factory=POSITIONS.copy)
    countries: Mapping[str, str] = field(default_factory=COUNTRIES.copy)

    def position(self, label: Column) -> Column:
        """Map a label to its standard position, or Unknown. Not idempotent: ``Forward`` is not a source label."""
        return map_labels(label, self.positions, default=UNKNOWN)

    def country(self, label: Column) -> Column:
        """Map a country name to its code, falling back to the name if it is unmapped."""
        return map_labels(label, self.countries)


STANDARD_LABELS = Labels()


def match_outcome() -> Column:
    """Classify a game as ``home_win``, ``away_win`` or ``draw`` from its score columns."""
    home = F.col("home_club_goals")
    away = F.col("away_club_goals")
    return (
        F.when(home > away, "home_win")
        .when(home < away, "away_win")
        .when(home == away, "draw")
    )


def side_result(goals_for: Column, goals_against: Column) -> Column:
    """Return ``win``, ``loss`` or ``draw`` for one side, or null if either score is null."""
    return (
        F.when(goals_for > goals_against, "win")
        .when(goals_for < goals_against, "loss")
        .when(goals_for == goals_against, "draw")
    )


def explode_home_away() -> Column:
    """Explode each game into a home row and an away row, covering both clubs in a single scan.

    Produces ``side``, ``club_id``, ``opponent_id``, ``goals_for``, ``goals_against`` and ``result``.
    """

    def build_side_struct(side: str, opponent_side: str) -> Column:
        goals_for = F.col(f"{side}_club_goals")
        goals_against = F.col(f"{opponent_side}_club_goals")
        return F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_club_id").alias("club_id"),
            F.col(f"{opponent_side}_club_id").alias("opponent_id"),
            goals_for.alias("goals_for"),
            goals_against.alias("goals_against"),
            side_result(goals_for, goals_against).alias("result"),
        )

    return F.inline(
        F.array(build_side_struct("home", "away"), build_side_struct("away", "home"))
    )
