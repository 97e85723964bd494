"""Reports on market values and transfers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import sum_columns, total
from touchline.functions.conversions import as_day
from touchline.functions.dates import completed_years, season_year
from touchline.functions.parsing import parse_day
from touchline.functions.text import strip
from touchline.jobs import job
from touchline.operators.cleaning import convert_columns
from touchline.operators.graphs import pagerank
from touchline.operators.keys import greatest_per_key, lookup
from touchline.operators.series import exact_quantiles
from touchline.sources.dataset import read_table, read_tables
from touchline.sources.records import (
    VALUE_COLUMN,
    appearances_with_state,
    daily_values,
    dated_valuations,
    get_player_attributes,
    infer_transfers,
)

VALUATION_LIFETIME_DAYS = 365
VALUE_BAND_BOUNDARIES = (100_000, 1_000_000, 10_000_000, 100_000_000)
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
UPPER_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _select_league_values(valuations: DataFrame) -> DataFrame:
    league = strip("player_club_domestic_competition_id").alias("competition_id")
    return valuations.select(
        league, season_year(parse_day("date")), VALUE_COLUMN
    ).dropna(subset=["season_year", VALUE_COLUMN])


def build_appearance_values(appearances: DataFrame, valuations: DataFrame) -> DataFrame:
    """As-of join each distinct appearance to the player's latest valuation and add the valuation's age in days."""
    daily_valuations = daily_values(valuations).withColumnRenamed(
        "date", "valuation_date"
    )
    joined = appearances_with_state(
        appearances, daily_valuations, since="valuation_date"
    )
    return joined.withColumn("age_days", F.datediff("date", "valuation_date"))


def build_squad_values(
    valuations: DataFrame, lifetime_days: int = VALUATION_LIFETIME_DAYS
) -> DataFrame:
    """Compute the player count and the total and maximum market value per club at each month end.

    A valuation is valid until the player's next one, for at most ``lifetime_days``. Each is exploded into the few
    month ends it covers, which avoids a cross join between players and the full calendar.
    """
    valid_valuations = dated_valuations(valuations).dropna(subset=[VALUE_COLUMN])
    last_month_end = valid_valuations.agg(F.last_day(F.max("date"))).scalar()
    next_valuation_date = F.lead("date").over(
        Window.partitionBy("player_id").orderBy("date")
    )
    months = F.sequence(
        F.trunc("date", "month"), "stands_until", F.expr("INTERVAL 1 MONTH")
    )
    return (
        greatest_per_key(valid_valuations, ["player_id", "date"], [VALUE_COLUMN])
        .withColumn("replaced_on", next_valuation_date)
        .withColumn(
            "stands_until",
            F.least(
                F.col("replaced_on") - 1, F.col("date") + lifetime_days, last_month_end
            ),
        )
        .dropna(subset=["current_club_id"])
        .withColumn("month", F.explode(months))
        .filter(F.last_day("month") <= F.col("stands_until"))
        .groupBy(
            F.col("current_club_id").alias("club_id"),
            F.last_day("month").alias("month_end"),
        )
        .agg(
            F.count("*").alias("player_count"),
            F.sum(VALUE_COLUMN).alias("total_value"),
            F.max(VALUE_COLUMN).alias("top_value"),
        )
    )


def build_value_by_age(valuations: DataFrame, players: DataFrame) -> DataFrame:
    """Compute exact quartiles of positive market values per position and age in completed years."""
    positive_valuations = convert_columns(
        valuations.filter(F.col(VALUE_COLUMN) > 0).distinct(), date=as_day
    )
    with_age = (
        lookup(
            positive_valuations, get_player_attributes(players), ["player_id"], "inner"
        )
        .filter(F.col("date") >= F.col("born"))
        .select("position", completed_years("born", "date").alias("age"), VALUE_COLUMN)
    )
    return exact_quantiles(
        with_age, ["position", "age"], VALUE_COLUMN, QUARTILES
    ).withColumnRenamed("row_count", "valuations")


def build_value_quantiles(valuations: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the median and upper percentiles per league and year, with relative rank error ``1 / accuracy``."""
    estimates = F.percentile_approx(
        VALUE_COLUMN, list(UPPER_QUANTILES.values()), accuracy
    )
    return (
        _select_league_values(valuations)
        .groupBy("competition_id", "season_year")
        .agg(
            F.count("*").alias("valuations"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(UPPER_QUANTILES)
            ),
        )
    )


def build_value_drift(valuations: DataFrame) -> DataFrame:
    """Compute the year-over-year population stability index (PSI) of market value bands per league.

    Band counts use add-one smoothing so that an empty band does not make the index infinite.
    """
    bands = range(len(VALUE_BAND_BOUNDARIES) + 1)
    band_index = sum_columns(
        (F.col(VALUE_COLUMN) >= boundary).cast("int")
        for boundary in VALUE_BAND_BOUNDARIES
    )
    band_counts = F.array(*(F.count_if(band_index == index) for index in bands))
    current, previous = F.col("now"), F.col("before")

    def psi_term(index: int) -> Column:
        share, prev_share = (
            (year["bands"][index] + 1) / (year["rows"] + len(bands))
            for year in (current, previous)
        )
        return (share - prev_share) * F.log(share / prev_share)

    return (
        _select_league_values(valuations.distinct())
        .dropna(subset=["competition_id"])
        .groupBy("competition_id", "season_year")
        .agg(
            F.struct(
                "season_year", F.count("*").alias("rows"), band_counts.alias("bands")
            ).alias("now")
        )
        .withColumn(
            "before",
            F.lag(current).over(
                Window.partitionBy("competition_id").orderBy("season_year")
            ),
        )
        .filter(previous["season_year"] == F.col("season_year") - 1)
        .select(
            "competition_id",
            "season_year",
            current["rows"].alias("row_count"),
            previous["rows"].alias("previous_rows"),
            sum_columns(map(psi_term, bands)).alias("drift"),
        )
    )


def build_transfer_flows(valuations: DataFrame) -> DataFrame:
    """Aggregate arrivals, departures and their market values at transfer time per club and year."""
    is_arrival = F.col("direction") == 1
    value_in, value_out = (
        total(F.when(condition, F.col(VALUE_COLUMN)))
        for condition in (is_arrival, ~is_arrival)
    )
    return (
        infer_transfers(valuations)
        .select(
            season_year(),
            VALUE_COLUMN,
            F.posexplode(F.array("from_club", "to_club")).alias("direction", "club_id"),
        )
        .groupBy("club_id", "season_year")
        .agg(
            F.count_if(is_arrival).alias("arrivals"),
            F.count_if(~is_arrival).alias("departures"),
            value_in.alias("value_in"),
            value_out.alias("value_out"),
            (value_in - value_out).alias("net_value"),
        )
    )


def build_transfer_pagerank(valuations: DataFrame) -> DataFrame:
    """Compute each club's PageRank, treating every transfer as an edge from the old club to the new one."""
    edges = infer_transfers(valuations).select(
        F.col("from_club").alias("source"), F.col("to_club").alias("target")
    )
    return pagerank(edges).toDF("club_id", "moves_in", "moves_out", "score")


@job
def appearance_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each appearance to the player's latest market value as of the game date."""
    return build_appearance_values(
        *read_tables(spark, data_dir, "appearances", "player_valuations")
    )


@job
def squad_value_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's month-end squad value by forward-filling irregular valuations."""
    return build_squad_values(read_table(spark, data_dir, "player_valuations"))


@job
def value_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact market value quartiles per position and age."""
    return build_value_by_age(
        *read_tables(spark, data_dir, "player_valuations", "players")
    )


@job
def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of market values per league and year."""
    return build_value_quantiles(read_table(spark, data_dir, "player_valuations"))


@job
def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each league's market value distribution."""
    return build_value_drift(read_table(spark, data_dir, "player_valuations"))


@job
def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's yearly transfer balance by player count and market value."""
    return build_transfer_flows(read_table(spark, data_dir, "player_valuations"))


@job
def transfer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how strongly each club attracts players, using PageRank on the transfer graph."""
    return build_transfer_pagerank(read_table(spark, data_dir, "player_valuations"))
