"""Entity resolution for players with multiple player ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import parse_day
from touchline.functions.text import strip
from touchline.jobs import job
from touchline.operators.fuzzy import find_fuzzy_links
from touchline.operators.graphs import connected_components
from touchline.sources.dataset import read_table

MAX_EDIT_DISTANCE = 2


def find_duplicate_profiles(
    players: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Find player ids linked, directly or transitively, by an equal birth date and a fuzzy name match.

    The smallest id in each group becomes its ``master_id``. Names are trimmed and lowercased before comparison.
    """
    records = players.select(
        F.col("player_id").alias("id"),
        parse_day("date_of_birth").alias("born"),
        F.lower(strip("name")).alias("text"),
    )
    links = find_fuzzy_links(
        records.dropna().filter(F.col("text") != ""), ["born"], max_edits
    )
    return connected_components(links).toDF("player_id", "master_id", "group_size")


@job
def duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate player profiles by fuzzy name matching and assign each group a master id."""
    return find_duplicate_profiles(read_table(spark, data_dir, "players"))
