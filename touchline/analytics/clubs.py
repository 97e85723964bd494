"""Match result reports: league tables, head-to-head records, streaks and competition rollups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import sum_columns, null_to_zero
from touchline.functions.conversions import as_count, as_day
from touchline.functions.dates import is_weekend, season_year
from touchline.functions.football import UNKNOWN, explode_home_away
from touchline.functions.text import map_labels, strip
from touchline.jobs import job
from touchline.operators.cleaning import convert_columns, strip_text
from touchline.operators.graphs import connected_components
from touchline.operators.keys import lookup
from touchline.operators.series import LONG_SERIES, rank_descending, running_sums
from touchline.sources.dataset import read_table, read_tables
from touchline.sources.records import played_matches
from touchline.sources.workspace import materialize

POINTS_PER_WIN = 3
FORM_LENGTH = 5
RESULT_LETTERS = {"win": "W", "draw": "D", "loss": "L"}
# Maps each streak type to the results that extend it.
STREAKS = {
    "longest_winning": ["W"],
    "longest_unbeaten": ["W", "D"],
    "longest_losing": ["L"],
}


def _count(result: str) -> Column:
    return F.count_if(F.col("result") == result)


def build_league_table(games_df: DataFrame) -> DataFrame:
    """Compute each club's record and rank per domestic league and source season. Tied clubs share a rank."""
    league_keys = ["competition_id", "season"]
    league_games_df = games_df.filter(strip("competition_type") == "domestic_league")
    club_stats_df = (
        played_matches(league_games_df, identified_by=["game_id", *league_keys])
        .select(*league_keys, explode_home_away())
        .groupBy(*league_keys, "club_id")
        .agg(
            F.count("*").alias("played"),
            _count("win").alias("wins"),
            _count("draw").alias("draws"),
            _count("loss").alias("losses"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
            (POINTS_PER_WIN * _count("win") + _count("draw")).alias("points"),
        )
        .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    )
    ranked_df = rank_descending(
        materialize(club_stats_df),
        league_keys,
        ["points", "goal_difference", "goals_for"],
        "table_rank",
    )
    return ranked_df.withColumn("table_rank", F.col("table_rank").cast("int")).drop(
        "goal_difference"
    )


def build_head_to_head(games_df: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of opponents, from the perspective of the club with the lower ID."""
    return (
        played_matches(games_df)
        .select("date", explode_home_away())
        .filter(F.col("club_id") < F.col("opponent_id"))
        .groupBy(F.col("club_id").alias("club_a"), F.col("opponent_id").alias("club_b"))
        .agg(
            F.count("*").alias("meetings"),
            _count("win").alias("a_wins"),
            _count("loss").alias("b_wins"),
            _count("draw").alias("draws"),
            F.sum("goals_for").alias("a_goals"),
            F.sum("goals_against").alias("b_goals"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def build_streaks(games_df: DataFrame, long_series: int = LONG_SERIES) -> DataFrame:
    """Compute each club's longest streaks across all competitions and its last five results, oldest first.

    Uses gaps-and-islands grouping over results in descending date order. Results in the same streak share a
    running count of streak-breaking results, which serves as the streak ID.
    """
    result_letter = F.col("letter")
    results_df = materialize(
        played_matches(games_df)
        .select("date", "game_id", explode_home_away())
        .select(
            "club_id",
            "date",
            "game_id",
            map_labels(F.col("result"), RESULT_LETTERS).alias("letter"),
        )
    )
    streak_types = {"matches": list(RESULT_LETTERS.values()), **STREAKS}
    break_flags = {
        name: (~result_letter.isin(letters)).cast("int")
        for name, letters in streak_types.items()
    }
    latest_first = [F.desc("date"), F.desc("game_id"), F.desc("letter")]
    running_counts_df = running_sums(
        results_df,
        ["club_id"],
        latest_first,
        {"age": F.lit(1), **break_flags},
        long_series,
    )

    streak_keys = F.array(
        *(
            F.when(
                result_letter.isin(letters),
                F.struct(F.lit(name).alias("kind"), F.col(name).alias("run")),
            )
            for name, letters in streak_types.items()
        )
    )
    form_cols = {
        f"result_{age}": F.when(F.col("age") == age, F.ascii(result_letter))
        for age in range(FORM_LENGTH, 0, -1)
    }
    streak_lengths_df = (
        running_counts_df.select("club_id", "age", result_letter, F.inline(streak_keys))
        .dropna(subset=["kind"])
        .groupBy("club_id", "kind", "run")
        .agg(
            F.count("*").alias("length"),
            *(F.max(code).alias(name) for name, code in form_cols.items()),
        )
    )
    return streak_lengths_df.groupBy("club_id").agg(
        *(
            null_to_zero(F.max(F.when(F.col("kind") == name, F.col("length")))).alias(
                name
            )
            for name in streak_types
        ),
        F.concat_ws("", *(F.char(F.max(name)) for name in form_cols)).alias(
            "recent_form"
        ),
    )


def build_competition_rollup(
    games_df: DataFrame, competitions_df: DataFrame
) -> DataFrame:
    """Roll up games, goals, home win share and weekend share by confederation, competition type and season.

    ``depth`` is the number of these dimensions a row is grouped by. Games are pre-aggregated by competition and
    season to keep the join and rollup inputs small.
    """
    home_goals = F.col("home_club_goals")
    away_goals = F.col("away_club_goals")
    competition_stats_df = (
        convert_columns(
            games_df.distinct(),
            date=as_day,
            home_club_goals=as_count,
            away_club_goals=as_count,
        )
        .groupBy(strip("competition_id").alias("competition_id"), season_year())
        .agg(
            F.count("*").alias("games"),
            F.sum(home_goals + away_goals).alias("goals"),
            F.count_if(home_goals > away_goals).alias("home_wins"),
            F.count_if(is_weekend("date")).alias("weekend_games"),
        )
        .dropna(subset=["season_year"])
    )
    competition_lookup_df = (
        strip_text(competitions_df)
        .groupBy("competition_id")
        .agg(
            F.min("confederation").alias("confederation"),
            F.min("type").alias("competition_type"),
        )
    )
    rollup_cols = ["confederation", "competition_type", "season_year"]
    rollup_df = (
        lookup(competition_stats_df, competition_lookup_df, ["competition_id"])
        .fillna(UNKNOWN, ["confederation", "competition_type"])
        .rollup(*rollup_cols)
        .agg(
            sum_columns(1 - F.grouping(column) for column in rollup_cols).alias(
                "depth"
            ),
            F.sum("games").alias("game_count"),
            F.sum("goals").alias("goals"),
            (F.sum("home_wins") / F.sum("games")).alias("home_win_share"),
            (F.sum("weekend_games") / F.sum("games")).alias("weekend_share"),
        )
    )
    return rollup_df.select(
        "depth", *rollup_cols, "game_count", "goals", "home_win_share", "weekend_share"
    )


def build_club_components(games_df: DataFrame) -> DataFrame:
    """Find the connected components of each season's match graph, each identified by its lowest club ID."""
    edges_df = (
        games_df.select("season", "home_club_id", "away_club_id")
        .toDF("season", "a", "b")
        .dropna()
    )
    return connected_components(edges_df, ["season"]).toDF(
        "season", "club_id", "component_id", "component_size"
    )


@job
def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clubs in each domestic league and season by points, goal difference and goals scored."""
    return build_league_table(read_table(spark, data_dir, "games"))


@job
def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wins, draws, goals and first and last match dates for each pair of clubs."""
    return build_head_to_head(read_table(spark, data_dir, "games"))


@job
def club_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's longest winning, unbeaten and losing streaks, and its current form."""
    return build_streaks(read_table(spark, data_dir, "games"))


@job
def competition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up games, goals, home win share and weekend share from season level to the grand total."""
    return build_competition_rollup(
        *read_tables(spark, data_dir, "games", "competitions")
    )


@job
def club_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clubs into connected components per season; records are comparable only within a component."""
    return build_club_components(read_table(spark, data_dir, "games"))
