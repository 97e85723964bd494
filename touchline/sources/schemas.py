"""Schemas of the six source tables: column types and the columns required in every delivery."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
LINEAGE_COLUMNS = (INGESTED_AT, SOURCE_FILE)
# A column with a blank header is named with this prefix followed by its position.
UNNAMED_PREFIX = "unnamed_"


@dataclass(frozen=True)
class SourceTable:
    """The expected schema of a source table.

    ``types`` maps the standard columns to Spark type names; ``optional`` does the same for columns present in only
    some loads. Extra columns are kept, with their types inferred from the data.
    """

    types: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    optional: Mapping[str, str] = field(default_factory=dict)

    def missing_from(self, columns: Iterable[str]) -> list[str]:
        """Return a sorted list of the required columns missing from ``columns``."""
        return sorted(set(self.required) - set(columns))


# Columns are listed in the same order as in the football feed.
SOURCE_TABLES = {
    "players": SourceTable(
        types={
            "player_id": "bigint",
            "name": "string",
            "position": "string",
            "current_club_id": "bigint",
            "country_of_birth": "string",
            "country_of_citizenship": "string",
            "date_of_birth": "string",
            "market_value_in_eur": "bigint",
            "height_in_cm": "bigint",
            "foot": "string",
            "current_club_name": "string",
            "current_club_domestic_competition_id": "string",
        },
        required=("player_id", "name", "position", "current_club_id"),
        optional={"is_deleted": "boolean"},
    ),
    "games": SourceTable(
        types={
            "game_id": "bigint",
            "competition_id": "string",
            "season": "bigint",
            "round": "string",
            "date": "string",
            "home_club_id": "bigint",
            "away_club_id": "bigint",
            "home_club_goals": "bigint",
            "away_club_goals": "bigint",
            "home_club_name": "string",
            "away_club_name": "string",
            "attendance": "bigint",
            "competition_type": "string",
            "stadium": "string",
            "referee": "string",
        },
        required=(
            "game_id",
            "competition_id",
            "season",
            "date",
            "home_club_id",
            "away_club_id",
            "home_club_goals",
            "away_club_goals",
        ),
    ),
    "appearances": SourceTable(
        types={
            "appearance_id": "string",
            "game_id": "bigint",
            "player_id": "bigint",
            "player_club_id": "bigint",
            "player_current_club_id": "bigint",
            "date": "string",
            "player_name": "string",
            "competition_id": "string",
            "yellow_cards": "bigint",
            "red_cards": "bigint",
            "goals": "bigint",
            "assists": "bigint",
            "minutes_played": "bigint",
        },
        required=(
            "appearance_id",
            "game_id",
            "player_id",
            "minutes_played",
            "goals",
            "assists",
        ),
    ),
    "clubs": SourceTable(
        types={
            "club_id": "bigint",
            "name": "string",
            "domestic_competition_id": "string",
            "squad_size": "bigint",
            "stadium_name": "string",
            "coach_name": "string",
        },
        required=("club_id", "name"),
    ),
    "competitions": SourceTable(
        types={
            "competition_id": "string",
            "name": "string",
            "country_name": "string",
            "type": "string",
            "confederation": "string",
        },
        required=("competition_id", "name"),
    ),
    "player_valuations": SourceTable(
        types={
            "player_id": "bigint",
            "date": "string",
            "market_value_in_eur": "bigint",
            "current_club_name": "string",
            "current_club_id": "bigint",
            "player_club_domestic_competition_id": "string",
        },
        required=("player_id", "date", "market_value_in_eur"),
    ),
}
