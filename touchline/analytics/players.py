"""Reports on players: scoring, form, careers, club spells and teammate pairs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import null_to_zero
from touchline.functions.dates import season_year
from touchline.functions.football import side_result
from touchline.functions.parsing import parse_day
from touchline.functions.text import strip
from touchline.jobs import job
from touchline.operators.cleaning import strip_text
from touchline.operators.cooccurrence import find_shared_groups
from touchline.operators.keys import greatest_per_key, lookup
from touchline.operators.temporal import end_day_number, has_positive_duration
from touchline.sources.dataset import read_table, read_tables
from touchline.sources.records import SCORELINE_COLUMNS, distinct_appearances

TOP_SCORERS_LIMIT = 10
FORM_MATCH_DAYS = 5
WORKLOAD_WINDOW_DAYS = 28
MIN_SHARED_GAMES = 10


def build_appearances_wide(
    appearances: DataFrame,
    players: DataFrame,
    clubs: DataFrame,
    competitions: DataFrame,
    games: DataFrame,
) -> DataFrame:
    """Enrich each distinct appearance with its player, club, competition, side and result.

    Lookup tables are deduplicated by taking the minimum of each attribute per join key, which prevents fan-out.
    """

    def enrich(
        df: DataFrame, lookup_df: DataFrame, join_key: str, **attributes: Column | str
    ) -> DataFrame:
        min_exprs = (F.min(source).alias(name) for name, source in attributes.items())
        return lookup(
            df, strip_text(lookup_df).groupBy(join_key).agg(*min_exprs), [join_key]
        )

    wide = distinct_appearances(appearances).drop("player_name")
    wide = enrich(wide, games, "game_id", **{name: name for name in SCORELINE_COLUMNS})
    wide = enrich(
        wide,
        players,
        "player_id",
        player_name="name",
        date_of_birth=parse_day("date_of_birth"),
    )
    wide = enrich(
        wide,
        clubs.withColumnRenamed("club_id", "player_club_id"),
        "player_club_id",
        club_name="name",
    )
    wide = enrich(
        wide,
        competitions,
        "competition_id",
        competition_name="name",
        competition_type="type",
    )

    is_home, is_away = (
        F.col("player_club_id") == F.col(club)
        for club in ("home_club_id", "away_club_id")
    )
    home_goals = F.col("home_club_goals")
    away_goals = F.col("away_club_goals")
    result = F.when(is_home, side_result(home_goals, away_goals)).when(
        is_away, side_result(away_goals, home_goals)
    )
    return wide.select(
        "appearance_id",
        "game_id",
        "player_id",
        "date",
        "goals",
        "player_name",
        "date_of_birth",
        "club_name",
        "competition_name",
        "competition_type",
        F.when(is_home, "home").when(is_away, "away").alias("side"),
        result.alias("result"),
    )


def build_top_scorers(
    appearances: DataFrame, players: DataFrame, places: int = TOP_SCORERS_LIMIT
) -> DataFrame:
    """Rank the top scorers per competition and season, breaking ties by most assists, fewest minutes, then lowest id.

    Spark applies the rank limit within each task before the shuffle, so a skewed competition is not a bottleneck.
    """
    partition_keys = ["competition_id", "season_year"]
    window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("goals"), F.desc("assists"), "minutes", "player_id"
    )
    ranked_scorers = (
        distinct_appearances(appearances)
        .groupBy("competition_id", season_year(), "player_id")
        .agg(
            F.sum("goals").alias("goals"),
            F.sum("assists").alias("assists"),
            F.sum("minutes_played").alias("minutes"),
        )
        .dropna(subset=[*partition_keys, "player_id"])
        .filter(F.col("goals") > 0)
        .withColumn("scorer_rank", F.row_number().over(window))
        .filter(F.col("scorer_rank") <= places)
    )
    player_names = players.groupBy("player_id").agg(F.min(strip("name")).alias("name"))
    return lookup(ranked_scorers, player_names, ["player_id"]).select(
        *partition_keys,
        "scorer_rank",
        "player_id",
        "name",
        "goals",
        "assists",
        "minutes"
    )


def build_player_form(appearances: DataFrame) -> DataFrame:
    """Compute rolling goals, trailing 28-day minutes, rest days and cumulative goals per player and match day.

    Appearances are pre-aggregated by day, so even a skewed placeholder id has at most one window row per day.
    """
    player_window = Window.partitionBy("player_id").orderBy("day_number")
    return (
        distinct_appearances(appearances)
        .groupBy("player_id", "date")
        .agg(F.sum("goals").alias("goals"), F.sum("minutes_played").alias("minutes"))
        .dropna(subset=["player_id", "date"])
        .withColumn("day_number", F.unix_date("date"))
        .withColumns(
            {
                "goals_last5": F.sum("goals").over(
                    player_window.rowsBetween(1 - FORM_MATCH_DAYS, 0)
                ),
                "minutes_28d": F.sum("minutes").over(
                    player_window.rangeBetween(1 - WORKLOAD_WINDOW_DAYS, 0)
                ),
                "rest_days": F.datediff("date", F.lag("date").over(player_window)),
                "career_goals": F.sum("goals").over(
                    player_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
        .drop("day_number")
    )


def build_player_careers(appearances: DataFrame) -> DataFrame:
    """Summarise each player's date range, games, clubs, scoring rate, best season and club with the most minutes.

    Grouping sets compute each player's subtotals by game, season and club in one pass, which avoids self-joins.
    """
    dimensions = ["game_id", "season_year", "player_club_id"]
    subtotals = (
        distinct_appearances(appearances)
        .dropna(subset=["player_id", "date"])
        .select("*", season_year())
        .groupingSets(
            [["player_id", dimension] for dimension in dimensions],
            "player_id",
            *dimensions
        )
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("goals").alias("goals"),
            F.sum("minutes_played").alias("minutes"),
        )
    )
    goals, minutes = (
        F.sum(F.when(F.isnotnull("season_year"), F.col(name)))
        for name in ("goals", "minutes")
    )

    def argmax(dimension: str, measure: str) -> Column:
        return F.min(
            F.when(F.isnotnull(dimension), F.struct(-F.col(measure), dimension))
        )[dimension]

    return subtotals.groupBy("player_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("game_id").alias("game_count"),
        F.count("player_club_id").alias("club_count"),
        goals.alias("goals"),
        minutes.alias("minutes"),
        F.when(minutes > 0, 90.0 * goals / minutes).alias("goals_per90"),
        argmax("season_year", "goals").alias("best_year"),
        argmax("player_club_id", "minutes").alias("main_club_id"),
    )


def build_club_spells(history: DataFrame) -> DataFrame:
    """Collapse consecutive history versions at the same club into one spell; returning to a club starts a new one."""
    valid_history = history.filter(has_positive_duration()).dropna(subset=["player_id"])
    versions = greatest_per_key(
        valid_history.select(
            "player_id",
            "effective_date",
            "end_date",
            F.col("current_club_id").alias("club_id"),
        ),
        ["player_id", "effective_date"],
        [end_day_number()],
    )
    version_window = Window.partitionBy("player_id").orderBy("effective_date")
    club = F.struct("club_id")
    spell_window = Window.partitionBy("player_id").orderBy("spell")
    return (
        versions.withColumn("moved", ~club.eqNullSafe(F.lag(club).over(version_window)))
        .withColumn("spell", F.count_if("moved").over(version_window).cast("int"))
        .groupBy("player_id", "spell", "club_id")
        .agg(
            F.min("effective_date").alias("from_date"),
            F.max_by("end_date", "effective_date").alias("to_date"),
            F.count("*").alias("versions"),
        )
        .withColumn("previous_club_id", F.lag("club_id").over(spell_window))
        .select(
            "player_id",
            "spell",
            "club_id",
            "previous_club_id",
            "from_date",
            "to_date",
            "versions",
        )
    )


def build_teammate_pairs(
    appearances: DataFrame, min_games: int = MIN_SHARED_GAMES
) -> DataFrame:
    """Find player pairs who shared at least ``min_games`` line-ups, with their combined goals in those games."""
    lineup_keys = ["game_id", "player_club_id"]
    memberships = (
        appearances.dropna(subset=[*lineup_keys, "player_id"])
        .groupBy(*lineup_keys, F.col("player_id").alias("member"))
        .agg(null_to_zero(F.max("goals")).alias("value"))
    )
    return (
        find_shared_groups(memberships, lineup_keys, min_games)
        .groupBy("a", "b", "player_club_id")
        .agg(F.count("*").alias("games"), F.sum("value").alias("goals"))
        .groupBy(F.col("a").alias("player_a"), F.col("b").alias("player_b"))
        .agg(
            F.sum("games").alias("games_together"),
            F.count("*").alias("clubs_together"),
            F.sum("goals").alias("combined_goals"),
        )
        .filter(F.col("games_together") >= min_games)
    )


@job
def appearances_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the star schema into a wide reporting table of appearances with names, side and result."""
    tables = read_tables(
        spark, data_dir, "appearances", "players", "clubs", "competitions", "games"
    )
    return build_appearances_wide(*tables)


@job
def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten scorers per competition and season."""
    return build_top_scorers(*read_tables(spark, data_dir, "appearances", "players"))


@job
def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's scoring form, workload and rest days as of each match day."""
    return build_player_form(read_table(spark, data_dir, "appearances"))


@job
def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate career statistics into one row per player."""
    return build_player_careers(read_table(spark, data_dir, "appearances"))


@job
def club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's club spells, with start and end dates, from the SCD Type 2 history."""
    return build_club_spells(read_table(spark, data_dir, "player_history"))


@job
def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teammate pairs with at least ten shared games, with their combined goals in those games."""
    return build_teammate_pairs(read_table(spark, data_dir, "appearances"))
