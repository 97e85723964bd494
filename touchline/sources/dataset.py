"""Read raw football tables from a dataset directory, where each is a ``<table>.parquet`` file or directory.

Besides the six tables of the initial snapshot, a dataset may contain data for the next load (``players_day2``,
``new_games``, ``new_appearances``, ``new_valuations``), a stored ``player_history`` and the feed's
``landing_files``. Every job reads only the tables it needs.

Batch jobs that need only the six source tables can also use a warehouse's Bronze layer as their dataset.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.keys import union_all
from touchline.session import run_concurrently
from touchline.sources import files
from touchline.sources.schemas import (
    INGESTED_AT,
    LINEAGE_COLUMNS,
    SOURCE_FILE,
    SOURCE_TABLES,
)
from touchline.sources.tables import Layer

# Default load dates, used when a job is not given any.
FIRST_LOAD = date(2026, 5, 8)
NEXT_LOAD = date(2026, 5, 23)
FIRST_LOAD_TIME = datetime.combine(FIRST_LOAD, time(), UTC)

# Inputs unioned to form each table as of the next load; unlisted tables are unchanged.
NEXT_LOAD_PARTS = {
    "players": ["players_day2"],
    "games": ["games", "new_games"],
    "appearances": ["appearances", "new_appearances"],
    "player_valuations": ["player_valuations", "new_valuations"],
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the dataset."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the dataset."""
    return (
        files.exists(spark, table_path(data_dir, name))
        or Layer(spark, data_dir).table(name).exists()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's source columns as stored. Raise ``FileNotFoundError`` if the table is missing."""
    if files.exists(spark, path := table_path(data_dir, name)):
        return spark.read.parquet(path)
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    return Layer(spark, data_dir).table(name).read().drop(*LINEAGE_COLUMNS)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return list(first_snapshot(spark, data_dir, names).values())


def with_lineage(df: DataFrame, name: str, loaded_at: datetime) -> DataFrame:
    """Add the Bronze lineage columns: ingestion timestamp and source file."""
    return df.withColumns(
        {INGESTED_AT: F.lit(loaded_at), SOURCE_FILE: F.lit(f"{name}.parquet")}
    )


def read_with_lineage(
    spark: SparkSession, data_dir: str, name: str, loaded_at: datetime
) -> DataFrame:
    """Read a table and add the lineage columns."""
    return with_lineage(read_table(spark, data_dir, name), name, loaded_at)


def first_snapshot(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(SOURCE_TABLES)
) -> dict[str, DataFrame]:
    """Read the tables of the initial load, keyed by name."""
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def read_available_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named tables, skipping any that are missing from the dataset."""
    available_names = [name for name in names if has_table(spark, data_dir, name)]
    return first_snapshot(spark, data_dir, available_names)


def next_snapshot(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(SOURCE_TABLES)
) -> dict[str, DataFrame]:
    """Read a full snapshot of each table as of the next load, keyed by name."""

    def union_parts(name: str) -> DataFrame:
        return union_all(
            read_table(spark, data_dir, part)
            for part in NEXT_LOAD_PARTS.get(name, [name])
        )

    return run_concurrently(spark, union_parts, names)
