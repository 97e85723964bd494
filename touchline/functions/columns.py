"""Helpers for building expressions over columns chosen at run time."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks, such as those from file headers, literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping special characters."""
    return F.col(quoted(name))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; an empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more expressions."""
    return reduce(operator.add, columns)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if the input is empty or all null."""
    return null_to_zero(F.sum(value))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
