"""Silver layer: clean Bronze into a star schema of four dimensions, two fact tables and the valuations.

Each table keeps one row per distinct Bronze row. Ids are cast to strings, dates are parsed and null counts become 0.
Implausible values are not filtered out; the data quality checks report them.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import any_of, null_to_zero
from touchline.functions.conversions import as_count, as_day, as_id, as_is, as_number
from touchline.functions.dates import is_weekend, season_label, season_year
from touchline.functions.football import STANDARD_LABELS, Labels, match_outcome
from touchline.jobs import job
from touchline.operators.cleaning import clean, convert_columns, project
from touchline.operators.keys import union_all
from touchline.operators.repeats import deduplicate_with_counts
from touchline.session import run_concurrently
from touchline.sources.dataset import FIRST_LOAD_TIME, read_table, read_with_lineage
from touchline.sources.schemas import LINEAGE_COLUMNS, SOURCE_TABLES
from touchline.sources.tables import Layer
from touchline.sources.warehouse import Warehouse

# Maps each Silver table to its (Bronze source table, key column).
SILVER_TABLES = {
    "dim_players": ("players", "player_id"),
    "dim_clubs": ("clubs", "club_id"),
    "dim_competitions": ("competitions", "competition_id"),
    "dim_date": ("games", "date"),
    "fact_appearances": ("appearances", "appearance_id"),
    "fact_games": ("games", "game_id"),
    "player_valuations": ("player_valuations", "player_id"),
}


def build_dim_players(
    players: DataFrame, labels: Labels = STANDARD_LABELS
) -> DataFrame:
    """Build the player dimension with normalised positions, country codes and parsed birth dates."""
    return project(
        clean(players, ignore=LINEAGE_COLUMNS),
        player_id=as_id,
        name=as_is,
        position=as_is,
        country_of_birth=as_is,
        date_of_birth=as_day,
        current_club_id=as_id,
        market_value_in_eur=as_is,
        height_in_cm=as_is,
        foot=as_is,
        _ingested_at=as_is,
    ).withColumns(
        {
            "position": labels.position(F.col("position")),
            "country_of_birth": labels.country(F.col("country_of_birth")),
        }
    )


def build_dim_clubs(clubs: DataFrame) -> DataFrame:
    """Build the club dimension with league, squad size, stadium and coach."""
    return project(
        clean(clubs, ignore=LINEAGE_COLUMNS),
        club_id=as_id,
        name=as_is,
        domestic_competition_id=as_id,
        squad_size=as_is,
        stadium_name=as_is,
        coach_name=as_is,
        _ingested_at=as_is,
    )


def build_dim_competitions(competitions: DataFrame) -> DataFrame:
    """Build the competition dimension with country, type and confederation."""
    return project(
        clean(competitions, ignore=LINEAGE_COLUMNS),
        competition_id=as_id,
        name=as_is,
        country_name=as_is,
        type=as_is,
        confederation=as_is,
        _ingested_at=as_is,
    )


def build_dim_date(games: DataFrame) -> DataFrame:
    """Build the date dimension: distinct match dates in ascending order, with calendar attributes."""
    match_dates = (
        project(games.select("date").distinct(), date=as_day).dropna().distinct()
    )
    return match_dates.orderBy("date").select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "EEEE").alias("day_of_week"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").alias("quarter"),
        is_weekend("date").alias("is_weekend"),
        season_label("date").alias("season"),
    )


def build_fact_appearances(appearances: DataFrame) -> DataFrame:
    """Build the appearance fact table with each player's statistics per game."""
    return project(
        clean(appearances, ignore=LINEAGE_COLUMNS),
        appearance_id=as_is,
        game_id=as_id,
        player_id=as_id,
        player_club_id=as_id,
        competition_id=as_id,
        date=as_day,
        goals=as_count,
        assists=as_count,
        minutes_played=as_count,
        yellow_cards=as_count,
        red_cards=as_count,
        _ingested_at=as_is,
    )


def build_fact_games(games: DataFrame) -> DataFrame:
    """Build the game fact table with outcome and season year. Null scores become 0, so unplayed games are draws."""
    return project(
        clean(games, ignore=LINEAGE_COLUMNS),
        game_id=as_id,
        competition_id=as_id,
        season=as_is,
        date=as_day,
        home_club_id=as_id,
        away_club_id=as_id,
        home_club_goals=as_count,
        away_club_goals=as_count,
        _ingested_at=as_is,
    ).select("*", match_outcome().alias("match_outcome"), season_year())


def build_valuations(valuations: DataFrame) -> DataFrame:
    """Clean and cast market valuations, keeping all source and lineage columns."""
    return convert_columns(
        clean(valuations, ignore=LINEAGE_COLUMNS),
        player_id=as_id,
        date=as_day,
        market_value_in_eur=as_number,
    )


def build_silver_table(
    name: str, source: DataFrame, labels: Labels = STANDARD_LABELS
) -> DataFrame:
    """Build the named Silver table from its Bronze source."""
    builders = {
        "dim_players": partial(build_dim_players, labels=labels),
        "dim_clubs": build_dim_clubs,
        "dim_competitions": build_dim_competitions,
        "dim_date": build_dim_date,
        "fact_appearances": build_fact_appearances,
        "fact_games": build_fact_games,
        "player_valuations": build_valuations,
    }
    return builders[name](source)


def build_silver(
    spark: SparkSession,
    bronze_tables: Mapping[str, DataFrame],
    labels: Labels = STANDARD_LABELS,
) -> dict[str, DataFrame]:
    """Build every Silver table whose source is in ``bronze_tables``."""
    inputs = {
        name: bronze_tables[source_name]
        for name, (source_name, _) in SILVER_TABLES.items()
        if source_name in bronze_tables
    }
    return run_concurrently(
        spark, lambda name: build_silver_table(name, inputs[name], labels), inputs
    )


def refresh_silver(
    bronze: Layer,
    silver: Layer,
    labels: Labels = STANDARD_LABELS,
    columns: Mapping[str, Iterable[str]] | None = None,
) -> dict[str, int]:
    """Rebuild and overwrite the Silver tables from Bronze, and return their row counts.

    If ``columns`` lists the columns to keep per Bronze table, other non-lineage columns are dropped before
    deduplication. A missing table or column raises an error before anything is written.
    """
    bronze_tables = bronze.read(SOURCE_TABLES)
    if columns is not None:
        bronze_tables = {
            name: df.drop(*{*df.columns} - {*columns[name], *LINEAGE_COLUMNS})
            for name, df in bronze_tables.items()
        }
    return silver.replace(build_silver(silver.spark, bronze_tables, labels))


def describe_silver(bronze: Layer, silver: Layer) -> DataFrame:
    """Count input rows, output rows, distinct keys and rows with a null date for each Silver table."""
    bronze_tables = bronze.read(SOURCE_TABLES)
    silver_tables = silver.read(SILVER_TABLES)

    def describe_table(name: str) -> DataFrame:
        source_name, key = SILVER_TABLES[name]
        date_columns = [
            column
            for column, data_type in silver_tables[name].dtypes
            if data_type == "date"
        ]
        input_stats = bronze_tables[source_name].agg(F.count("*").alias("rows_in"))
        distinct_key_count = deduplicate_with_counts(
            silver_tables[name].select(key), "copies"
        ).agg(F.count(key))
        output_stats = silver_tables[name].agg(
            F.count("*").alias("rows_out"),
            F.count_if(any_of(map(F.isnull, date_columns))).alias("null_dates"),
        )
        return output_stats.select(
            F.lit(name).alias("table_name"),
            input_stats.scalar().alias("rows_in"),
            "rows_out",
            null_to_zero(distinct_key_count.scalar()).alias("distinct_keys"),
            "null_dates",
        )

    return union_all(
        run_concurrently(silver.spark, describe_table, SILVER_TABLES).values()
    )


@job
def dim_players(
    spark: SparkSession, data_dir: str, loaded_at: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Build the player dimension with trimmed strings, normalised positions, country codes and parsed birth dates."""
    return build_dim_players(read_with_lineage(spark, data_dir, "players", loaded_at))


@job
def dim_clubs(
    spark: SparkSession, data_dir: str, loaded_at: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Build the club dimension with one cleaned row per distinct club record."""
    return build_dim_clubs(read_with_lineage(spark, data_dir, "clubs", loaded_at))


@job
def dim_competitions(
    spark: SparkSession, data_dir: str, loaded_at: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Build the competition dimension with one cleaned row per distinct competition record."""
    return build_dim_competitions(
        read_with_lineage(spark, data_dir, "competitions", loaded_at)
    )


@job
def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with the weekday, month, quarter and season of every match date."""
    return build_dim_date(read_table(spark, data_dir, "games"))


@job
def fact_appearances(
    spark: SparkSession, data_dir: str, loaded_at: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Build the appearance fact table with string ids, parsed dates and non-null counts."""
    return build_fact_appearances(
        read_with_lineage(spark, data_dir, "appearances", loaded_at)
    )


@job
def fact_games(
    spark: SparkSession, data_dir: str, loaded_at: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Build the game fact table with each game's outcome and season year."""
    return build_fact_games(read_with_lineage(spark, data_dir, "games", loaded_at))


@job
def silver_valuations(
    spark: SparkSession, data_dir: str, loaded_at: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Build the cleaned, typed market valuations table with all source and lineage columns."""
    return build_valuations(
        read_with_lineage(spark, data_dir, "player_valuations", loaded_at)
    )


@job
def silver_layer(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    loaded_at: datetime = FIRST_LOAD_TIME,
) -> DataFrame:
    """Load the dataset into Bronze, build Silver from it, and return cleaning statistics for each table."""
    warehouse = Warehouse.under(spark, work_dir)

    def write_bronze_table(name: str) -> None:
        warehouse.bronze.table(name).replace(
            read_with_lineage(spark, data_dir, name, loaded_at)
        )

    run_concurrently(spark, write_bronze_table, SOURCE_TABLES)
    refresh_silver(warehouse.bronze, warehouse.silver)
    return describe_silver(warehouse.bronze, warehouse.silver)
