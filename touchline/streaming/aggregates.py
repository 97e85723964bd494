"""Streaming Gold aggregates: club performance with support for corrected results, and current player values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.conversions import as_count, as_day
from touchline.jobs import job
from touchline.operators.cleaning import convert_columns
from touchline.operators.keys import greatest_per_key
from touchline.operators.totals import CONTRIBUTORS
from touchline.plans.gold import CLUB_PERFORMANCE, TREND_WINDOW_SIZE
from touchline.sources.records import (
    GAME_PRIORITY,
    SCORELINE_COLUMNS,
    VALUE_COLUMN,
    daily_values,
    dated_valuations,
)
from touchline.sources.tables import KeyedTable, Layer
from touchline.sources.workspace import cached
from touchline.streaming.runtime import (
    run_available_now,
    for_each_batch,
    read_union_stream,
    union_with_stored_rows,
)


def club_table(layer: Layer) -> KeyedTable:
    """Return the table of club performance per season."""
    return layer.keyed_table("live_club_performance", CLUB_PERFORMANCE.keys)


def maintain_club_performance(deliveries: DataFrame, layer: Layer) -> DataStreamWriter:
    """Incrementally update club performance from games. A higher ``delivery`` number supersedes a lower one.

    The latest row per game is stored so that a correction can retract its contribution to the aggregates.
    """
    latest_games_table = layer.keyed_table("standing_games", ["game_id"])
    games = convert_columns(
        deliveries.select("game_id", "delivery", "date", *SCORELINE_COLUMNS).dropna(
            subset=["game_id"]
        ),
        date=as_day,
        home_club_goals=as_count,
        away_club_goals=as_count,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        candidates_df = union_with_stored_rows(batch_df, latest_games_table)
        with cached(
            greatest_per_key(candidates_df, ["game_id"], ["delivery", *GAME_PRIORITY])
        ) as latest_df:
            CLUB_PERFORMANCE.apply_delivery(
                latest_games_table, club_table(layer), latest_df, tag
            )

    return for_each_batch(games, layer, "live_club_performance", process_batch)


def recent_value_table(layer: Layer) -> KeyedTable:
    """Return the table of current player values and the recent valuations they were computed from."""
    return layer.keyed_table("live_player_values", ["player_id"])


def compute_current_values(values_df: DataFrame) -> DataFrame:
    """Aggregate daily values into each player's latest and previous value, rolling average and ``recent`` history."""
    recency_rank = F.col("place")
    return (
        values_df.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("player_id").orderBy(F.desc("date"))
            ),
        )
        .filter(recency_rank <= TREND_WINDOW_SIZE)
        .groupBy("player_id")
        .agg(
            F.max("date").alias("latest_date"),
            F.max_by(VALUE_COLUMN, "date").alias("latest_value"),
            F.max(F.when(recency_rank == 2, F.col(VALUE_COLUMN))).alias(
                "previous_value"
            ),
            F.avg(VALUE_COLUMN).alias("rolling_average"),
            F.collect_list(F.struct("date", VALUE_COLUMN)).alias("recent"),
        )
    )


def maintain_player_values(valuations: DataFrame, layer: Layer) -> DataStreamWriter:
    """Update each player's current value and rolling average from valuations that may arrive out of order.

    Only a player's latest three dates are kept as state, since older dates can never re-enter the window.
    """
    table = recent_value_table(layer)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        values_df = daily_values(batch_df)
        if table.exists():
            existing_df = table.rows_of(batch_df).select(
                "player_id", F.inline("recent")
            )
            values_df = greatest_per_key(
                values_df.unionByName(existing_df), ["player_id", "date"]
            )
        table.upsert(compute_current_values(values_df), tag)

    return for_each_batch(
        dated_valuations(valuations), layer, "live_player_values", process_batch
    )


@job
def stream_club_performance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream results into club season aggregates. A corrected result fully replaces the original."""
    layer = Layer(spark, work_dir)
    run_available_now(
        spark,
        maintain_club_performance(
            read_union_stream(spark, data_dir, "games", "new_games"), layer
        ),
    )
    return club_table(layer).read().drop(CONTRIBUTORS)


@job
def stream_valuation_trend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream valuations, in any order, into each player's latest value and three-valuation rolling average."""
    layer = Layer(spark, work_dir)
    valuations = read_union_stream(
        spark, data_dir, "player_valuations", "new_valuations"
    )
    run_available_now(spark, maintain_player_values(valuations, layer))
    return recent_value_table(layer).read().drop("recent")
