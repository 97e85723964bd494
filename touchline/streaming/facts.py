"""Maintain the appearance fact table from a stream with duplicates, corrections and arbitrarily late rows.

Lateness is unbounded, so a watermark cannot limit streaming state. The stored table serves as the state instead:
each micro-batch looks up the existing rows for its ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.conversions import as_count, as_day
from touchline.functions.text import strip
from touchline.jobs import job
from touchline.operators.cleaning import convert_columns
from touchline.sources.tables import KeyedTable, Layer
from touchline.streaming.runtime import (
    run_available_now,
    for_each_batch,
    read_union_stream,
    union_with_stored_rows,
)

# Deduplication keeps the row that sorts highest by these columns for each appearance id.
APPEARANCE_PRIORITY = (
    "delivery",
    "minutes_played",
    "goals",
    "assists",
    "date",
    "game_id",
    "player_id",
)
APPEARANCE_COLUMNS = (
    "game_id",
    "player_id",
    "date",
    "goals",
    "assists",
    "minutes_played",
    "delivery",
)


def appearance_table(layer: Layer) -> KeyedTable:
    """Return the fact table, which has one row per appearance id."""
    return layer.keyed_table("live_appearances", ["appearance_id"])


def _resolve_latest_appearances(df: DataFrame) -> DataFrame:
    """Keep the highest-priority row and sum ``times_seen`` per appearance id, independent of arrival order."""
    return (
        df.groupBy("appearance_id")
        .agg(
            F.max(F.struct(*APPEARANCE_PRIORITY)).alias("best"),
            F.sum("times_seen").alias("times_seen"),
        )
        .select(
            "appearance_id",
            *(f"best.{name}" for name in APPEARANCE_COLUMNS),
            "times_seen",
        )
    )


def maintain_appearances(deliveries: DataFrame, layer: Layer) -> DataStreamWriter:
    """Upsert the highest-priority row per appearance id. Rows without an id are quarantined unmodified."""
    table = appearance_table(layer)
    quarantine = layer.table("unidentified_appearances")
    appearance_id = F.nullif(strip("appearance_id"), F.lit(""))

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        quarantine.append(batch_df.filter(appearance_id.isNull()), tag)
        valid_df = (
            convert_columns(
                batch_df,
                date=as_day,
                goals=as_count,
                assists=as_count,
                minutes_played=as_count,
            )
            .select(
                appearance_id.alias("appearance_id"),
                *APPEARANCE_COLUMNS,
                F.lit(1).alias("times_seen"),
            )
            .dropna(subset=["appearance_id"])
        )
        table.upsert(
            _resolve_latest_appearances(union_with_stored_rows(valid_df, table)), tag
        )

    return for_each_batch(deliveries, layer, "live_appearances", process_batch)


@job
def stream_fact_appearances(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream both appearance deliveries into a table deduplicated by id, with corrections taking precedence."""
    layer = Layer(spark, work_dir)
    run_available_now(
        spark,
        maintain_appearances(
            read_union_stream(spark, data_dir, "appearances", "new_appearances"), layer
        ),
    )
    return appearance_table(layer).read()
