"""Join streaming line-ups with streaming results, regardless of arrival order or lateness.

Without a watermark, Spark's stream-stream join would keep every row in executor state indefinitely, and could
neither deduplicate before the shuffle nor split a skewed placeholder game id. Both sides are buffered in stored
tables instead, and each micro-batch joins only its new rows against them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.conversions import as_day, as_is
from touchline.functions.football import explode_home_away
from touchline.jobs import job
from touchline.operators.cleaning import project
from touchline.operators.keys import union_all, anti_join
from touchline.session import run_concurrently
from touchline.sources.records import filter_complete_results
from touchline.sources.tables import Layer, Table
from touchline.streaming.runtime import run_available_now, for_each_batch, read_stream

APPEARANCE_RESULTS_TABLE = "appearance_results"
APPEARANCE_RESULT_COLUMNS = (
    "game_id",
    "date",
    "player_id",
    "club_id",
    "opponent_id",
    "goals_for",
    "goals_against",
    "result",
)


def join_with_results(lineups: DataFrame, matches: DataFrame) -> DataFrame:
    """Join each line-up entry to every result for its club in that game."""
    club_results = matches.select("game_id", "date", explode_home_away())
    return lineups.join(club_results, ["game_id", "date", "club_id"]).select(
        *APPEARANCE_RESULT_COLUMNS
    )


def _build_batch_date_filter(batch_df: DataFrame) -> Column:
    """Build a predicate on the batch's match dates that can be pushed down to Parquet to skip other dates."""
    days = batch_df.select(F.unix_date("date").alias("day")).distinct().collect()
    return F.expr(
        f"date IN ({', '.join(f'date_from_unix_date({row.day})' for row in days) or 'NULL'})"
    )


def _store_new_rows_and_read(
    table: Table, df: DataFrame, date_filter: Column, tag: str
) -> DataFrame:
    """Append distinct new rows with ``first_seen_in`` set to ``tag``; return stored rows matching ``date_filter``."""
    new_df = df.distinct()
    if table.exists():
        new_df = anti_join(new_df, table.read().filter(date_filter), df.columns)
    table.append(
        new_df.withColumn("first_seen_in", F.lit(tag)).sortWithinPartitions("date"), tag
    )
    return table.read().filter(date_filter)


def maintain_appearance_results(
    appearances: DataFrame, games: DataFrame, layer: Layer
) -> DataStreamWriter:
    """Append each distinct (line-up entry, result) pair exactly once, in the batch where the later side arrives."""
    entries = project(
        appearances, game_id=as_is, date=as_day, player_id=as_is, player_club_id=as_is
    )
    inputs = {
        "lineup_entries": entries.withColumnRenamed(
            "player_club_id", "club_id"
        ).dropna(),
        "match_results": filter_complete_results(games),
    }

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        date_filter = _build_batch_date_filter(batch_df)
        is_new = F.col("first_seen_in") == tag

        def update_join_state(name: str) -> DataFrame:
            input_df = batch_df.filter(F.col("input") == name).select(
                *inputs[name].columns
            )
            return _store_new_rows_and_read(
                layer.table(name), input_df, date_filter, tag
            )

        lineups, matches = run_concurrently(
            layer.spark, update_join_state, inputs
        ).values()
        new_entry_results = join_with_results(lineups.filter(is_new), matches)
        buffered_entry_results = join_with_results(
            lineups.filter(~is_new), matches.filter(is_new)
        )
        layer.table(APPEARANCE_RESULTS_TABLE).append(
            new_entry_results.union(buffered_entry_results), tag
        )

    combined_stream = union_all(
        stream.withColumn("input", F.lit(name)) for name, stream in inputs.items()
    )
    return for_each_batch(
        combined_stream, layer, APPEARANCE_RESULTS_TABLE, process_batch
    )


@job
def stream_appearance_results(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join the line-up and result streams, regardless of arrival order, and store each player's match outcome."""
    layer = Layer(spark, work_dir)
    streams = (read_stream(spark, data_dir, name) for name in ("appearances", "games"))
    run_available_now(spark, maintain_appearance_results(*streams, layer))
    return layer.table(APPEARANCE_RESULTS_TABLE).read()
