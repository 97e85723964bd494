"""Streaming ingestion of delivered CSV files into Bronze, deduplicated by file content."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.columns import total
from touchline.jobs import job
from touchline.operators.keys import flag_matching_rows, semi_join, union_all
from touchline.session import run_concurrently
from touchline.sources.landing import fields_by_name, read_records, rejected_records
from touchline.sources.schemas import INGESTED_AT, SOURCE_FILE
from touchline.sources.tables import Layer
from touchline.sources.workspace import cached
from touchline.streaming.runtime import run_available_now, for_each_batch, read_stream

RECORDS_TABLE = "delivered_records"
REJECTED_TABLE = "rejected_records"
LEDGER_TABLE = "delivery_ledger"
CONTENT_KEY = ["table_name", "digest"]


def build_ledger_entries(deliveries: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Return one row per table and content hash with its earliest file, flagged ``is_new`` if not in the ledger.

    Files are compared by SHA-256 so that deduplication does not shuffle their contents.
    """
    digests_df = deliveries.groupBy(
        "table_name", F.sha2("content", 256).alias("digest")
    ).agg(
        F.min(F.struct("arrived_at", "file_path"))["file_path"].alias("file_path"),
        F.count("*").alias("files"),
        F.max("arrived_at").alias("last_arrival"),
    )
    if ledger is None:
        return digests_df.withColumn("is_new", F.lit(True))
    existing_df = semi_join(ledger, digests_df, CONTENT_KEY)
    return flag_matching_rows(
        digests_df, existing_df, CONTENT_KEY, "is_new"
    ).withColumn("is_new", ~F.col("is_new"))


def ingest_files(deliveries: DataFrame, bronze: Layer) -> DataStreamWriter:
    """Append records from files with new content, and quarantine overlong records.

    Records are stored as maps from header name to text, so schema drift and unknown tables cause no data loss.
    The ledger is written last, so a batch replayed after a partial failure still treats the same files as new.
    """
    ledger = bronze.table(LEDGER_TABLE)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(
            build_ledger_entries(batch_df, ledger.read() if ledger.exists() else None)
        ) as entries:
            records = read_records(
                semi_join(batch_df, entries.filter("is_new"), ["file_path"])
            )
            accepted_df = records.filter(~F.col("is_rejected")).select(
                "table_name",
                fields_by_name().alias("fields"),
                F.lit(datetime.now(UTC)).alias(INGESTED_AT),
                F.col("file_path").alias(SOURCE_FILE),
            )
            outputs = {
                RECORDS_TABLE: accepted_df,
                REJECTED_TABLE: rejected_records(records),
            }
            run_concurrently(
                bronze.spark,
                lambda name: bronze.table(name).append(outputs[name], tag),
                outputs,
            )
            ledger.append(entries, tag)

    return for_each_batch(deliveries, bronze, RECORDS_TABLE, process_batch)


def describe_ingestion(bronze: Layer) -> DataFrame:
    """Report stored totals per table: files seen and loaded, records loaded and rejected, and last arrival time."""
    tables = bronze.read([LEDGER_TABLE, RECORDS_TABLE, REJECTED_TABLE])
    combined_df = union_all(
        [
            tables[LEDGER_TABLE].select(
                "table_name", "files", "is_new", "last_arrival"
            ),
            tables[RECORDS_TABLE].select("table_name", F.lit(True).alias("loaded")),
            tables[REJECTED_TABLE].select("table_name", F.lit(False).alias("loaded")),
        ]
    )
    return combined_df.groupBy("table_name").agg(
        total("files").alias("files_seen"),
        F.count_if("is_new").alias("files_loaded"),
        F.count_if("loaded").alias("records_loaded"),
        F.count_if(~F.col("loaded")).alias("records_rejected"),
        F.max("last_arrival").alias("last_arrival"),
    )


@job
def stream_file_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream delivered files into Bronze, skipping duplicate content, and return ingestion metrics."""
    bronze = Layer(spark, work_dir)
    run_available_now(
        spark, ingest_files(read_stream(spark, data_dir, "landing_files"), bronze)
    )
    return describe_ingestion(bronze)
