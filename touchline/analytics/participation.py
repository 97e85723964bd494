"""Approximate distinct player counts from mergeable HyperLogLog sketches, without rescanning appearances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import season_year
from touchline.functions.parsing import parse_day
from touchline.functions.text import strip
from touchline.jobs import job
from touchline.sources.dataset import read_tables
from touchline.sources.deliveries import INITIAL_LOAD_TAG, delivery_tag
from touchline.sources.tables import Layer, Table

# HyperLogLog with 2 ** 14 registers: at most 16 KB per sketch and a standard error below 1%.
SKETCH_PRECISION = 14


def append_delivery_summary(
    summary_table: Table, appearances: DataFrame, delivery: str
) -> None:
    """Append a row count and an HLL sketch of player ids per competition and year. Idempotent per ``delivery``."""
    competition = strip("competition_id").alias("competition_id")
    summary = (
        appearances.select(competition, season_year(parse_day("date")), "player_id")
        .dropna()
        .groupBy("competition_id", "season_year")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("player_id", SKETCH_PRECISION).alias("players"),
        )
    )
    summary_table.append(summary.withColumn("delivery", F.lit(delivery)), tag=delivery)


def estimate_distinct_players(summaries: DataFrame) -> DataFrame:
    """Cube row counts and distinct player estimates by competition and year; a null key marks a rolled-up total."""
    return summaries.cube("competition_id", "season_year").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("approx_players"),
    )


@job
def approx_distinct_players(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Estimate distinct players at every grouping level from sketches of the initial and incremental loads."""
    summary_table = Layer(spark, work_dir).table("player_summaries")
    initial_appearances, new_appearances = read_tables(
        spark, data_dir, "appearances", "new_appearances"
    )
    append_delivery_summary(summary_table, initial_appearances, INITIAL_LOAD_TAG)
    append_delivery_summary(
        summary_table,
        new_appearances,
        delivery_tag(summary_table, delivery, new_appearances),
    )
    return estimate_distinct_players(summary_table.read())
