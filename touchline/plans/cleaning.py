"""Standalone jobs that clean tables while preserving their source schema."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.football import STANDARD_LABELS, Labels
from touchline.functions.text import strip
from touchline.jobs import job
from touchline.operators.cleaning import clean, drop_empty_rows, deduplicate, strip_text
from touchline.sources.dataset import read_table
from touchline.sources.tables import Layer, Table

log = logging.getLogger(__name__)


class CleaningCounts(NamedTuple):
    """Counts of rows removed and remaining after cleaning."""

    removed: int
    left: int


def write_cleaned_table(table: Table, raw_rows: DataFrame) -> CleaningCounts:
    """Overwrite a table with the cleaned rows, counting them during the write."""
    rows_written = table.replace_counted(clean(raw_rows))
    counts = CleaningCounts(raw_rows.count() - rows_written, rows_written)
    log.info("Cleaned %s: %d rows removed, %d left", table.path, *counts)
    return counts


@job
def clean_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table: str = "games",
) -> DataFrame:
    """Write a table without duplicates, padding or empty rows, and log the removed and remaining row counts."""
    target_table = Layer(spark, work_dir).table(table)
    write_cleaned_table(target_table, read_table(spark, data_dir, table))
    return target_table.read()


@job
def clean_dedup(
    spark: SparkSession, data_dir: str, table: str = "player_valuations"
) -> DataFrame:
    """Remove exact duplicate rows from a table, leaving it otherwise unchanged."""
    return deduplicate(read_table(spark, data_dir, table))


@job
def clean_trim(spark: SparkSession, data_dir: str, table: str = "players") -> DataFrame:
    """Trim leading and trailing whitespace of any kind from all string columns."""
    return strip_text(read_table(spark, data_dir, table))


@job
def clean_drop_empty(
    spark: SparkSession, data_dir: str, table: str = "games"
) -> DataFrame:
    """Drop rows in which every column is null."""
    return drop_empty_rows(read_table(spark, data_dir, table))


@job
def normalize_position(
    spark: SparkSession, data_dir: str, labels: Labels = STANDARD_LABELS
) -> DataFrame:
    """Return the source and normalized position for each player record."""
    return read_table(spark, data_dir, "players").select(
        "player_id",
        F.col("position").alias("source_position"),
        labels.position(strip("position")).alias("position"),
    )


@job
def normalize_country(
    spark: SparkSession, data_dir: str, labels: Labels = STANDARD_LABELS
) -> DataFrame:
    """Map each player record's countries of birth and citizenship to country codes, where known."""
    country_columns = ("country_of_birth", "country_of_citizenship")
    players = read_table(spark, data_dir, "players")
    return players.select(
        "player_id",
        *(labels.country(strip(name)).alias(name) for name in country_columns)
    )
