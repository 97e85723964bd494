"""Data quality jobs: standard rules for the football tables and detailed reports on their violations."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import total
from touchline.functions.football import (
    VALID_HEIGHT_RANGE_CM,
    MAX_ATTENDANCE,
    MAX_MATCH_MINUTES,
    STANDARD_LABELS,
    Labels,
    explode_home_away,
)
from touchline.functions.text import strip
from touchline.jobs import job
from touchline.operators.cleaning import deduplicate
from touchline.operators.keys import union_all
from touchline.operators.profiling import frequent_values, profile_columns, value_counts
from touchline.operators.quality import (
    ForeignKey,
    InRange,
    NotNull,
    Rule,
    Unique,
    duplicate_details,
    orphan_keys,
    range_details,
    run_checks,
    stale_copies,
    summarise_checks,
    tables_named_by,
)
from touchline.sources.dataset import (
    first_snapshot,
    read_available_tables,
    read_table,
    read_tables,
)
from touchline.sources.reports import build_report, read_report, write_report
from touchline.sources.schemas import SOURCE_TABLES
from touchline.sources.workspace import resolve_work_dir

# Checks that run on every refresh.
STANDARD_RULES = (
    NotNull("appearances", "player_id"),
    NotNull("appearances", "game_id"),
    NotNull("games", "game_id"),
    InRange("appearances", "minutes_played", minimum=0),
    InRange("appearances", "goals", minimum=0),
    ForeignKey("appearances", "player_id", "players", "player_id"),
    Unique("appearances", ("appearance_id",)),
    Unique("games", ("game_id",)),
)

REQUIRED_VALUES = tuple(
    NotNull(name, column)
    for name, table in SOURCE_TABLES.items()
    for column in table.required
)

# Not every feed includes shots; if the column is missing, its rule is skipped with a warning.
PLAUSIBLE_RANGES = (
    InRange("appearances", "minutes_played", 0, MAX_MATCH_MINUTES),
    InRange("appearances", "goals", minimum=0),
    InRange("appearances", "yellow_cards", 0, 2),
    InRange("appearances", "red_cards", maximum=1),
    InRange("appearances", "shots", minimum=0),
    InRange("games", "home_club_goals", minimum=0),
    InRange("games", "away_club_goals", minimum=0),
    InRange("games", "attendance", 0, MAX_ATTENDANCE),
    InRange("players", "height_in_cm", *VALID_HEIGHT_RANGE_CM),
    InRange("player_valuations", "market_value_in_eur", minimum=0),
)

FOREIGN_KEYS = (
    ForeignKey("appearances", "player_id", "players", "player_id"),
    ForeignKey("player_valuations", "player_id", "players", "player_id"),
    ForeignKey("appearances", "game_id", "games", "game_id"),
    ForeignKey("appearances", "player_club_id", "clubs", "club_id"),
    ForeignKey("games", "home_club_id", "clubs", "club_id"),
    ForeignKey("games", "away_club_id", "clubs", "club_id"),
    ForeignKey("players", "current_club_id", "clubs", "club_id"),
    ForeignKey("appearances", "competition_id", "competitions", "competition_id"),
    ForeignKey("games", "competition_id", "competitions", "competition_id"),
    ForeignKey("clubs", "domestic_competition_id", "competitions", "competition_id"),
)

BUSINESS_KEYS = (
    Unique("appearances", ("game_id", "player_id")),
    Unique("games", ("date", "home_club_id", "away_club_id")),
    Unique("players", ("player_id",)),
    Unique("player_valuations", ("player_id", "date")),
)

# (table name, join key, column name)
ColumnWithKey = tuple[str, str, str]

# Maps each denormalised column to its source-of-truth column.
DENORMALISED_COLUMNS = {
    ("players", "current_club_id", "current_club_name"): ("clubs", "club_id", "name"),
    ("players", "current_club_id", "current_club_domestic_competition_id"): (
        "clubs",
        "club_id",
        "domestic_competition_id",
    ),
    ("player_valuations", "current_club_id", "current_club_name"): (
        "clubs",
        "club_id",
        "name",
    ),
    ("games", "home_club_id", "home_club_name"): ("clubs", "club_id", "name"),
    ("games", "away_club_id", "away_club_name"): ("clubs", "club_id", "name"),
    ("games", "competition_id", "competition_type"): (
        "competitions",
        "competition_id",
        "type",
    ),
    ("appearances", "player_id", "player_name"): ("players", "player_id", "name"),
    ("appearances", "player_id", "player_current_club_id"): (
        "players",
        "player_id",
        "current_club_id",
    ),
    ("appearances", "game_id", "competition_id"): (
        "games",
        "game_id",
        "competition_id",
    ),
}

JOIN_KEYS = ("player_id", "game_id", "player_club_id", "competition_id")


def _read_tables_for_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule]
) -> dict[str, DataFrame]:
    return read_available_tables(spark, data_dir, tables_named_by(rules))


def audit_labels(players: DataFrame, labels: Labels = STANDARD_LABELS) -> DataFrame:
    """Return each player position and country label with its normalised value, mapping status and row count."""
    columns = ["position", "country_of_birth", "country_of_citizenship"]
    counts = (
        players.distinct()
        .unpivot([], columns, "column_name", "label")
        .groupBy("column_name", strip("label").alias("label"))
        .agg(F.count("*").alias("row_count"))
    )
    label = F.col("label")

    def choose_by_label_type(position_expr: Column, country_expr: Column) -> Column:
        return F.when(F.col("column_name") == "position", position_expr).otherwise(
            country_expr
        )

    return counts.select(
        "column_name",
        "label",
        choose_by_label_type(labels.position(label), labels.country(label)).alias(
            "normalized"
        ),
        choose_by_label_type(
            label.isin(*labels.positions), label.isin(*labels.countries)
        )
        .eqNullSafe(True)
        .alias("is_mapped"),
        "row_count",
    )


def reconcile_scores(games: DataFrame, appearances: DataFrame) -> DataFrame:
    """Compare the final score with the sum of player goals for each game and club.

    ``status`` is no_game, no_score or no_lineup if that data is missing, otherwise matched, under or over. Own
    goals are not credited to any player, so some ``under`` results are expected.
    """
    club_scores = games.select("game_id", explode_home_away()).select(
        "game_id", "club_id", "side", "goals_for"
    )
    lineups = deduplicate(appearances).select(
        "game_id", F.col("player_club_id").alias("club_id"), "goals"
    )
    score = F.max("goals_for")
    player_goals = total("goals")
    lineup_rows = F.count_if(F.isnull("side"))
    status = (
        F.when(F.count("side") == 0, "no_game")
        .when(score.isNull(), "no_score")
        .when(lineup_rows == 0, "no_lineup")
        .when(player_goals == score, "matched")
        .when(player_goals < score, "under")
        .otherwise("over")
    )
    return (
        union_all([club_scores, lineups])
        .dropna(subset=["game_id", "club_id"])
        .groupBy("game_id", "club_id")
        .agg(
            score.alias("score"),
            player_goals.alias("player_goals"),
            lineup_rows.alias("lineup_rows"),
            status.alias("status"),
        )
    )


@job
def dq_suite(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Run the standard null, range, foreign-key and duplicate checks on the raw tables; return one row per check."""
    return run_checks(_read_tables_for_rules(spark, data_dir, rules), rules)


@job
def dq_summary(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Summarise the standard checks as a single row of pass and fail counts for alerting."""
    return summarise_checks(dq_suite(spark, data_dir, rules))


@job
def dq_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Write this run's standard check results to a JSON report and return the saved contents."""
    report = build_report(dq_suite(spark, data_dir, rules).collect(), datetime.now(UTC))
    return read_report(
        spark, write_report(spark, report, resolve_work_dir(spark, work_dir))
    )


@job
def dq_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column of the six source tables."""
    return dq_suite(spark, data_dir, REQUIRED_VALUES)


@job
def dq_ranges(
    spark: SparkSession, data_dir: str, rules: Sequence[InRange] = PLAUSIBLE_RANGES
) -> DataFrame:
    """Count out-of-range values for minutes, goals, cards, attendance, height and market value."""
    return range_details(_read_tables_for_rules(spark, data_dir, rules), rules)


@job
def dq_referential(
    spark: SparkSession, data_dir: str, rules: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """List orphaned player, game, club and competition foreign keys with their row counts."""
    return orphan_keys(_read_tables_for_rules(spark, data_dir, rules), rules)


@job
def dq_duplicates(
    spark: SparkSession, data_dir: str, rules: Sequence[Unique] = BUSINESS_KEYS
) -> DataFrame:
    """Count duplicate business keys per table, distinguishing exact duplicates from conflicting records."""
    return duplicate_details(_read_tables_for_rules(spark, data_dir, rules), rules)


@job
def dq_consistency(
    spark: SparkSession,
    data_dir: str,
    copies: Mapping[ColumnWithKey, ColumnWithKey] = DENORMALISED_COLUMNS,
) -> DataFrame:
    """Count denormalised names and codes that do not match their source table."""
    tables = first_snapshot(
        spark, data_dir, {table for pair in copies.items() for table, _, _ in pair}
    )

    def count_mismatches(column_ref: ColumnWithKey) -> DataFrame:
        counts = stale_copies(
            *(
                tables[name].select(*columns)
                for name, *columns in (column_ref, copies[column_ref])
            )
        )
        table, _, column = column_ref
        return counts.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )

    return union_all(map(count_mismatches, copies))


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six source tables: null, distinct, blank and padded counts, min and max."""
    return profile_columns(value_counts(first_snapshot(spark, data_dir)))


@job
def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find skewed join keys, such as placeholder ids, that account for at least 1% of appearances by default."""
    return frequent_values(read_table(spark, data_dir, "appearances"), JOIN_KEYS, share)


@job
def label_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the normalised value of each position and country label, and flag unmapped labels."""
    return audit_labels(read_table(spark, data_dir, "players"))


@job
def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each club's final score with its players' goals, and flag missing line-ups."""
    return reconcile_scores(*read_tables(spark, data_dir, "games", "appearances"))
