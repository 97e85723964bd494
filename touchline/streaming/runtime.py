"""Helpers for reading dataset tables as streams and running queries with exactly-once semantics.

After a restart, Spark replays an uncommitted micro-batch with the same batch ID. Every write is tagged with that
ID for idempotency, so a replay retries only the incomplete writes.
"""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.operators.keys import union_all
from touchline.sources.dataset import table_path
from touchline.sources.tables import KeyedTable, Layer

# By default a file source ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"
# Split a large backlog into micro-batches of this size so that a restart reprocesses at most one of them.
MAX_BYTES_PER_BATCH = 2**40
# State grows with key cardinality, so keep it off the executor heap. Tracking row counts would add a read per write.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_starting = threading.Lock()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a dataset table as a stream, including files added to its directory later."""
    reader = spark.readStream.schema(
        spark.read.parquet(table_path(data_dir, name)).schema
    )
    # The streaming file source rejects a single file path but accepts a glob that matches one file.
    path_glob = table_path(data_dir, f"{{{name}}}")
    return reader.options(
        maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=bytes_per_batch
    ).parquet(path_glob)


def read_union_stream(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    """Union several tables into one stream, with ``delivery`` set to the source table's 1-based index."""
    return union_all(
        read_stream(spark, data_dir, name).withColumn("delivery", F.lit(index))
        for index, name in enumerate(table_names, start=1)
    )


def for_each_batch(
    stream_df: DataFrame,
    layer: Layer,
    checkpoint_name: str,
    batch_handler: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``batch_handler`` with each micro-batch and its tag.

    The checkpoint is stored under the layer's path.
    """
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{layer.path}/progress/{checkpoint_name}")
        .foreachBatch(
            lambda batch_df, batch_id: batch_handler(batch_df, f"batch-{batch_id}")
        )
    )


def upsert_batch(table: KeyedTable, batch: DataFrame, tag: str) -> None:
    """Upsert the output of a streaming aggregation.

    A replayed batch must be evaluated even if it was already written, or Spark will not commit the aggregation state.
    """
    if not table.upsert(batch, tag):
        batch.write.format("noop").mode("append").save()


def union_with_stored_rows(df: DataFrame, table: KeyedTable) -> DataFrame:
    """Union ``df`` with the table's existing rows for the same keys so they can be merged and upserted."""
    return union_all([df, table.rows_of(df)]) if table.exists() else df


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, using ``STATE_STORE_CONFIG`` as defaults for keys the session has not set.

    The query copies the session config at startup, so the original config is restored afterwards.
    """
    with _starting:
        unset_keys = [
            key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_CONFIG[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Process all available data, then stop. To run indefinitely, ``start`` a writer with a different trigger."""
    queries = []
    try:
        for writer in writers:
            queries.append(start(spark, writer.trigger(availableNow=True)))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
