"""Generic DataFrame cleaning operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from touchline.functions.columns import named, quoted
from touchline.functions.conversions import Conversion
from touchline.functions.text import strip
from touchline.operators.repeats import split_repeats


def deduplicate(rows: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Remove duplicate rows, treating nulls as equal.

    Columns in ``ignore`` are not compared and keep their minimum value. List lineage columns there, or duplicates
    from different files will be kept. Only potential duplicates are shuffled and compared. Finding them scans the
    input eagerly and more than once, so materialize it first if it is expensive or non-deterministic.
    """
    columns = rows.columns
    ignored_cols = [name for name in columns if name in ignore]
    keys = [name for name in columns if name not in ignore]
    unique_df, candidates_df = split_repeats(rows, keys)
    if not ignored_cols:
        return unique_df.union(candidates_df.distinct())
    deduped_df = candidates_df.groupBy(*map(quoted, keys)).agg(
        *(F.min(quoted(name)).alias(name) for name in ignored_cols)
    )
    return unique_df.union(deduped_df.select(*map(quoted, columns)))


def strip_text(rows: DataFrame) -> DataFrame:
    """Trim every string column. Blank values become empty strings, not nulls."""
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    return rows.withColumns({name: strip(quoted(name)) for name in string_cols})


def drop_empty_rows(rows: DataFrame) -> DataFrame:
    """Drop rows in which every column is null."""
    return rows.dropna("all", subset=[quoted(name) for name in rows.columns])


def clean(rows: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop duplicate and all-null rows, then trim strings. Rows that differ only in padding are therefore all kept."""
    return strip_text(drop_empty_rows(deduplicate(rows, ignore)))


def convert_columns(rows: DataFrame, /, **conversions: Conversion) -> DataFrame:
    """Convert the named columns, preserving column order. Raise ``ValueError`` if any are missing."""
    schema = rows.schema
    if missing_cols := [name for name in conversions if name not in schema.names]:
        raise ValueError(f"Missing columns: {', '.join(missing_cols)}")
    return rows.withColumns(
        {
            name: conversion(named(name), schema[name].dataType)
            for name, conversion in conversions.items()
        }
    )


def project(rows: DataFrame, /, **conversions: Conversion) -> DataFrame:
    """Convert and select only the named columns, in the order given."""
    return convert_columns(rows, **conversions).select(*conversions)
