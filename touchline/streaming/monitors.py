"""Streaming monitors for data quality and file arrival cadence."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.columns import any_of, total
from touchline.functions.dates import week_start
from touchline.functions.parsing import parse_day
from touchline.jobs import job
from touchline.operators.keys import flag_matching_rows
from touchline.sources.dataset import read_table
from touchline.sources.tables import KeyedTable, Layer
from touchline.streaming.runtime import (
    run_available_now,
    for_each_batch,
    read_stream,
    upsert_batch,
    union_with_stored_rows,
)

ALERT_THRESHOLD_PERCENT = 3


def count_weekly_violations(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """Count rows per match week with a null key, a negative value, an unknown player, or any of these.

    Rows are pre-aggregated by week and player before the join with players, to avoid skew from placeholder ids.
    """
    counts_df = appearances.groupBy(
        week_start(parse_day("date")).alias("week_start"),
        "player_id",
        F.isnull("game_id").alias("no_game"),
        (F.least("goals", "minutes_played") < 0).alias("negative"),
    ).count()
    violations = {
        "null_keys": F.isnull("player_id") | F.col("no_game"),
        "negative_values": F.col("negative"),
        "orphan_rows": F.isnotnull("player_id") & ~F.col("known_player"),
    }
    metrics = {
        "total_rows": F.lit(True),
        **violations,
        "bad_rows": any_of(violations.values()),
    }
    return (
        flag_matching_rows(counts_df, players, ["player_id"], "known_player")
        .groupBy("week_start")
        .agg(
            *(
                total(F.when(condition, F.col("count"))).alias(name)
                for name, condition in metrics.items()
            )
        )
    )


def weekly_quality_table(layer: Layer) -> KeyedTable:
    """Return the table of data quality metrics per match week."""
    return layer.keyed_table("weekly_quality", ["week_start"])


def monitor_quality(
    appearances: DataFrame,
    players: DataFrame,
    layer: Layer,
    alert_percent: int = ALERT_THRESHOLD_PERCENT,
) -> DataStreamWriter:
    """Add each batch's violations to the weekly totals and set ``alert`` where bad rows exceed ``alert_percent``."""
    table = weekly_quality_table(layer)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        violations_df = count_weekly_violations(batch_df, players)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in violations_df.columns
            if name != "week_start"
        )
        weekly_df = (
            union_with_stored_rows(violations_df, table)
            .groupBy("week_start")
            .agg(*sum_exprs)
        )
        alert = 100 * F.col("bad_rows") > alert_percent * F.col("total_rows")
        table.upsert(weekly_df.withColumn("alert", alert), tag)

    projected_df = appearances.select(
        "date", "player_id", "game_id", "goals", "minutes_played"
    )
    return for_each_batch(projected_df, layer, "weekly_quality", process_batch)


def get_hourly_arrivals_table(layer: Layer) -> KeyedTable:
    """Return the table of file arrival metrics per source table and clock hour."""
    return layer.keyed_table("hourly_arrivals", ["table_name", "day", "hour"])


def monitor_arrivals(deliveries: DataFrame, layer: Layer) -> DataStreamWriter:
    """Track first and last arrival time, file count and total size per table and clock hour.

    A session window would need a watermark, which drops late files, and would send all of a table's files to one
    task. Files in the same clock hour always share a session, so hourly aggregates are enough to derive sessions.
    """
    hourly_df = deliveries.groupBy(
        "table_name",
        F.to_date("arrived_at").alias("day"),
        F.hour("arrived_at").alias("hour"),
    ).agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count("*").alias("files"),
        F.sum(F.length("content")).alias("total_chars"),
    )
    return for_each_batch(
        hourly_df,
        layer,
        "hourly_arrivals",
        partial(upsert_batch, get_hourly_arrivals_table(layer)),
    )


def sessionize_arrivals(hourly_df: DataFrame) -> DataFrame:
    """Group hourly arrivals into sessions separated by gaps of more than one hour."""
    arrival_window = Window.partitionBy("table_name").orderBy("first_arrival")
    gap = F.col("silence")
    return (
        hourly_df.withColumn(
            "silence",
            F.col("first_arrival") - F.lag("last_arrival").over(arrival_window),
        )
        .withColumn(
            "session", F.count_if(gap > F.expr("INTERVAL 1 HOUR")).over(arrival_window)
        )
        .groupBy("table_name", "session")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("files").alias("files"),
            F.sum("total_chars").alias("total_chars"),
            F.min_by(gap, "first_arrival").cast("bigint").alias("silence_seconds"),
        )
        .drop("session")
    )


@job
def stream_dq_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count invalid appearances per match week as they stream in, flagging weeks above 3%."""
    layer = Layer(spark, work_dir)
    players = read_table(spark, data_dir, "players")
    run_available_now(
        spark,
        monitor_quality(read_stream(spark, data_dir, "appearances"), players, layer),
    )
    return weekly_quality_table(layer).read()


@job
def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each feed's delivery sessions and the gaps between them."""
    layer = Layer(spark, work_dir)
    run_available_now(
        spark, monitor_arrivals(read_stream(spark, data_dir, "landing_files"), layer)
    )
    return sessionize_arrivals(get_hourly_arrivals_table(layer).read())
