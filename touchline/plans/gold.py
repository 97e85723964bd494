"""Gold layer: player, club and valuation reporting tables, aggregated from Silver.

Facts are never joined to dimensions here, so a player without a profile still gets totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import total
from touchline.functions.conversions import as_id
from touchline.functions.dates import season_year
from touchline.functions.football import explode_home_away
from touchline.jobs import job
from touchline.operators.cleaning import project
from touchline.operators.keys import union_all
from touchline.operators.series import rolling
from touchline.operators.totals import Totals
from touchline.plans.silver import fact_appearances, fact_games, silver_valuations
from touchline.session import run_concurrently
from touchline.sources.dataset import read_table
from touchline.sources.tables import Layer
from touchline.sources.warehouse import Warehouse

TREND_WINDOW_SIZE = 3


def _player_contributions(appearances: DataFrame) -> DataFrame:
    return appearances.select(
        "player_id",
        season_year(),
        F.col("goals").alias("total_goals"),
        F.col("assists").alias("total_assists"),
        F.col("minutes_played").alias("total_minutes"),
        F.isnotnull("appearance_id").cast("int").alias("matches_played"),
    )


def _side_contributions(games: DataFrame) -> DataFrame:
    result = F.col("result")
    return games.select("game_id", season_year(), explode_home_away()).select(
        F.col("club_id").cast("string"),
        "season_year",
        "side",
        F.isnotnull("game_id").cast("int").alias("matches_played"),
        F.col("goals_for").alias("goals_scored"),
        (result == "win").cast("int").alias("wins"),
        (result == "loss").cast("int").alias("losses"),
        (result == "draw").cast("int").alias("draws"),
    )


# The full-refresh, incremental and streaming jobs share these definitions to keep their results consistent.
PLAYER_PERFORMANCE = Totals(("player_id", "season_year"), _player_contributions)
CLUB_SIDE_PERFORMANCE = Totals(("club_id", "season_year", "side"), _side_contributions)
CLUB_PERFORMANCE = Totals(
    ("club_id", "season_year"), lambda games: _side_contributions(games).drop("side")
)


def build_valuation_trend(
    valuations: DataFrame,
    length: int = TREND_WINDOW_SIZE,
    tie_breaker: str = "market_value_in_eur",
    player_ids: DataFrame | None = None,
) -> DataFrame:
    """Compute each player's rolling average over the current and previous ``length - 1`` valuations.

    Null dates sort last, and same-day valuations are ordered by ``tie_breaker``. Null values count toward the window
    size but are excluded from the average. Rows with a null player ID get a null average. If ``valuations`` is
    expensive to compute, pass the raw ``player_ids`` to use for hot key detection.
    """
    order_by = [F.asc_nulls_last("date"), F.asc_nulls_last(tie_breaker)]
    mean = F.avg(F.when(F.isnotnull("player_id"), F.col("market_value_in_eur")))
    trend = rolling(
        valuations,
        ["player_id"],
        order_by,
        length,
        {"rolling_average": mean},
        key_rows=player_ids,
    )
    return trend.select("player_id", "date", "market_value_in_eur", "rolling_average")


# Maps each Gold table to its Silver source table and build function.
GOLD_TABLES = {
    "player_performance": ("fact_appearances", PLAYER_PERFORMANCE.build),
    "club_performance": ("fact_games", CLUB_PERFORMANCE.build),
    "player_valuation_trend": ("player_valuations", build_valuation_trend),
}


def refresh_gold(
    silver: Layer, gold: Layer, names: Sequence[str] = tuple(GOLD_TABLES)
) -> dict[str, int]:
    """Rebuild Gold tables from stored Silver and return row counts. Fails before any write if a source is missing."""
    sources = silver.read(GOLD_TABLES[name][0] for name in names)

    def rebuild(name: str) -> int:
        source, build = GOLD_TABLES[name]
        return gold.table(name).replace_counted(build(sources[source]))

    return run_concurrently(gold.spark, rebuild, names)


def describe_gold(gold: Layer) -> DataFrame:
    """Return the row count and the sum of the main measure for each stored Gold table and season."""
    tables = gold.read(GOLD_TABLES)
    season_and_measure = {
        "player_performance": ("season_year", "total_goals"),
        "club_performance": ("season_year", "goals_scored"),
        "player_valuation_trend": (season_year(), "rolling_average"),
    }
    rows = union_all(
        tables[name].select(
            F.lit(name).alias("table_name"),
            season,
            F.col(measure).cast("double").alias("value"),
        )
        for name, (season, measure) in season_and_measure.items()
    )
    return rows.groupBy("table_name", "season_year").agg(
        F.count("*").alias("row_count"), total("value").alias("total")
    )


@job
def player_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals, assists, minutes and matches by player and season."""
    row_count = read_table(spark, data_dir, "appearances").count()
    return PLAYER_PERFORMANCE.build(fact_appearances(spark, data_dir), row_count)


@job
def club_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by club and season, combining home and away games."""
    return CLUB_PERFORMANCE.build(
        fact_games(spark, data_dir), read_table(spark, data_dir, "games").count()
    )


@job
def club_side_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by club and season, with separate rows for home and away games."""
    return CLUB_SIDE_PERFORMANCE.build(
        fact_games(spark, data_dir), read_table(spark, data_dir, "games").count()
    )


@job
def valuation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market valuation with the player's rolling average over the last three valuations."""
    player_ids = project(
        read_table(spark, data_dir, "player_valuations"), player_id=as_id
    )
    return build_valuation_trend(
        silver_valuations(spark, data_dir), player_ids=player_ids
    )


@job
def gold_layer(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the Silver fact tables, build the three Gold tables from them, and return Gold totals by season."""
    warehouse = Warehouse.under(spark, work_dir)
    facts = {
        "fact_appearances": fact_appearances,
        "fact_games": fact_games,
        "player_valuations": silver_valuations,
    }
    run_concurrently(
        spark,
        lambda name: warehouse.silver.table(name).replace(facts[name](spark, data_dir)),
        facts,
    )
    refresh_gold(warehouse.silver, warehouse.gold)
    return describe_gold(warehouse.gold)
