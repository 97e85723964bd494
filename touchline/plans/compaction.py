"""Idempotent appends and load statistics for tables that receive many small loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import named, total
from touchline.sources.tables import Table

LOAD_ID = "load_id"


def append_load(table: Table, rows: DataFrame, load_id: str) -> bool:
    """Append rows tagged with ``load_id``, skipping loads already in the table, even if they have been compacted."""
    return table.append(rows.withColumn(LOAD_ID, F.lit(load_id)), load_id)


def describe_loads(table: Table, **totals: str) -> DataFrame:
    """Return each load's row count, distinct row count and column ``totals``, plus the table's file count and size."""
    rows = table.read()
    file_sizes = table.file_sizes()
    row_counts = rows.groupBy(*map(named, rows.columns)).agg(
        F.count("*").alias("_copies")
    )
    return row_counts.groupBy(LOAD_ID).agg(
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        *(
            total(named(column) * F.col("_copies")).alias(name)
            for name, column in totals.items()
        ),
        F.lit(len(file_sizes)).cast("bigint").alias("table_files"),
        F.lit(sum(file_sizes.values())).cast("bigint").alias("table_bytes"),
    )
