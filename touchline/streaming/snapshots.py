"""Merge full snapshots into an SCD Type 2 history table as they arrive in an inbox directory."""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructField, StructType

from touchline.operators.history import HistoryPolicy
from touchline.plans.history import PLAYER_POLICY, merge_into_history
from touchline.sources import files
from touchline.sources.tables import Layer
from touchline.streaming.runtime import MAX_FILE_AGE, for_each_batch

PLAYER_SNAPSHOT_POLICY = replace(
    PLAYER_POLICY,
    order_by=("market_value_in_eur", "current_club_id", "position", "name"),
)


def publish_snapshot(snapshot_df: DataFrame, inbox_dir: str, as_of: date) -> None:
    """Write a snapshot to a staging directory, then rename it into place so no batch reads a partial snapshot."""
    staging_dir = f"{inbox_dir}/unfinished/{uuid.uuid4().hex}"
    snapshot_df.withColumn("as_of", F.lit(as_of)).write.parquet(staging_dir)
    files.rename(snapshot_df.sparkSession, staging_dir, f"{inbox_dir}/snapshot-{as_of}")


def read_snapshot_stream(
    spark: SparkSession, inbox_dir: str, schema: StructType
) -> DataFrame:
    """Read incoming snapshots as a stream, with each row's snapshot date in ``as_of``."""
    stream_schema = StructType([*schema, StructField("as_of", DateType())])
    return (
        spark.readStream.schema(stream_schema)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(f"{inbox_dir}/snapshot-*")
    )


def merge_snapshots(
    snapshots_df: DataFrame, layer: Layer, table_name: str, policy: HistoryPolicy
) -> DataStreamWriter:
    """Build a writer that merges each snapshot into the history table ``table_name`` exactly once, oldest first.

    An out-of-order snapshot fails the query, because it would give versions an end date before their start date.
    """
    history = layer.table(table_name)

    def merge_batch(batch_df: DataFrame, _batch_tag: str) -> None:
        for as_of in sorted(
            row.as_of for row in batch_df.select("as_of").distinct().collect()
        ):
            tag = f"snapshot-{as_of}"
            if history.versions.has(tag):
                continue
            if tag < (latest_tag := next(history.versions.tags("snapshot-"), "")):
                raise ValueError(
                    f"{tag} arrived after {latest_tag} was merged into {history.path}"
                )
            merge_into_history(
                history,
                batch_df.filter(F.col("as_of") == as_of).drop("as_of"),
                policy,
                as_of,
                tag,
            )

    return for_each_batch(snapshots_df, layer, table_name, merge_batch)
