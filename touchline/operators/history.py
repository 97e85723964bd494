"""Slowly changing dimension (SCD) Type 2 operators: a change closes a row's current version and opens a new one.

A version is valid from its start date (inclusive) to its end date (exclusive); an open version has a null end date.
Values and keys are compared as stored, using null-safe equality. No operator reads the system clock.
"""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import any_of, named
from touchline.operators.keys import (
    flag_matching_rows,
    greatest_per_key,
    lookup,
    semi_join,
    union_all,
)
from touchline.operators.repeats import split_repeats


class VersionColumns(NamedTuple):
    """Names of the three SCD Type 2 metadata columns."""

    start: str = "effective_date"
    end: str = "end_date"
    current: str = "is_current"


VERSION_COLUMNS = VersionColumns()


@dataclass(frozen=True)
class HistoryPolicy:
    """SCD Type 2 configuration for one table.

    A change in a ``tracked`` column creates a new version; changes in other columns alone are ignored. If
    ``order_by`` lists SQL expressions, a batch is deduplicated to the highest-ranked row per key; otherwise every
    row for a key becomes a version. ``null_is_change`` treats even two nulls as different, so a key with a null
    tracked value gets a new version on every merge. ``sparse`` indicates that batches are incremental updates to a
    few keys rather than full snapshots; it affects the cost of a persisted merge, not its result.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    order_by: tuple[str, ...] = ()
    null_is_change: bool = False
    columns: VersionColumns = VERSION_COLUMNS
    sparse: bool = False

    def candidates(self, batch: DataFrame) -> DataFrame:
        """Return the batch rows that are eligible to become versions."""
        if not self.order_by:
            return batch
        return greatest_per_key(
            batch, self.keys, [F.expr(expr) for expr in self.order_by]
        )


def open_versions(
    rows: DataFrame, as_of: date, columns: VersionColumns = VERSION_COLUMNS
) -> DataFrame:
    """Mark every row as a current version effective from ``as_of``."""
    return rows.withColumns(
        {
            columns.start: F.lit(as_of),
            columns.end: F.lit(None).cast("date"),
            columns.current: F.lit(True),
        }
    )


def close_versions(
    history: DataFrame,
    condition: Column,
    as_of: date,
    columns: VersionColumns = VERSION_COLUMNS,
) -> DataFrame:
    """Close the versions that match ``condition``, with ``as_of`` as their end date."""
    return history.withColumns(
        {
            columns.end: F.when(condition, as_of).otherwise(F.col(columns.end)),
            columns.current: F.when(condition, False).otherwise(F.col(columns.current)),
        }
    )


def current_versions(
    history: DataFrame, columns: VersionColumns = VERSION_COLUMNS
) -> DataFrame:
    """Return the rows flagged as current."""
    return history.filter(F.col(columns.current))


def is_past(columns: VersionColumns = VERSION_COLUMNS) -> Column:
    """Return a predicate for rows not flagged as current, which merges never modify."""
    return ~F.col(columns.current).eqNullSafe(True)


def past_versions(
    history: DataFrame, columns: VersionColumns = VERSION_COLUMNS
) -> DataFrame:
    """Return the rows not flagged as current."""
    return history.filter(is_past(columns))


def as_history(
    table: DataFrame, as_of: date, columns: VersionColumns = VERSION_COLUMNS
) -> DataFrame:
    """Add version columns effective from ``as_of``, unless the table is already versioned."""
    return (
        table
        if columns.start in table.columns
        else open_versions(table, as_of, columns)
    )


def classify_keys(
    history: DataFrame, batch: DataFrame, policy: HistoryPolicy
) -> DataFrame:
    """Return one row per batch key with its ``change_type``: new, changed or unchanged.

    Also returns ``<column>_changed`` per tracked column, ``batch_rows`` and ``current_rows``. Some batch row
    differs from some current row if and only if their union has more than one distinct value. Checking this needs
    only a min, max and count per key, whereas a pairwise join would explode on duplicate keys.
    """
    sides = (
        (current_versions(history, policy.columns), False),
        (policy.candidates(batch), True),
    )
    union_df = union_all(
        df.select(*policy.keys, *policy.tracked, F.lit(flag).alias("_incoming"))
        for df, flag in sides
    )
    batch_count = F.count_if("_incoming")
    current_count = F.count_if(~F.col("_incoming"))

    def has_changed(name: str) -> Column:
        has_multiple_values = ~F.min(name).eqNullSafe(F.max(name))
        null_differs = F.lit(policy.null_is_change) | (F.count(name) > 0)
        return (current_count > 0) & (
            has_multiple_values | (F.bool_or(F.isnull(name)) & null_differs)
        )

    change_flags = {f"{name}_changed": has_changed(name) for name in policy.tracked}
    comparison_df = union_df.groupBy(*policy.keys).agg(
        *(flag.alias(name) for name, flag in change_flags.items()),
        batch_count.alias("batch_rows"),
        current_count.alias("current_rows"),
    )
    change_type = (
        F.when(F.col("current_rows") == 0, "new")
        .when(any_of(map(F.col, change_flags)), "changed")
        .otherwise("unchanged")
    )
    return comparison_df.filter(F.col("batch_rows") > 0).select(
        *policy.keys,
        change_type.alias("change_type"),
        *change_flags,
        "batch_rows",
        "current_rows",
    )


def find_new_or_changed_keys(
    history: DataFrame, batch: DataFrame, policy: HistoryPolicy
) -> DataFrame:
    """Return the new and changed keys in a batch, each with its ``change_type``."""
    classified_df = classify_keys(history, batch, policy)
    return classified_df.filter(F.col("change_type") != "unchanged").select(
        *policy.keys, "change_type"
    )


def apply_key_changes(
    history: DataFrame,
    batch: DataFrame,
    keys: DataFrame,
    policy: HistoryPolicy,
    as_of: date,
) -> DataFrame:
    """Close the current versions of ``keys`` and insert their batch rows. Past versions are never shuffled."""
    columns = policy.columns
    current_df = flag_matching_rows(
        current_versions(history, columns), keys, policy.keys, "_ends", nulls_match=True
    )
    updated_df = close_versions(current_df, F.col("_ends"), as_of, columns).drop(
        "_ends"
    )
    inserted_df = open_versions(
        policy.candidates(semi_join(batch, keys, policy.keys)), as_of, columns
    )
    return union_all([past_versions(history, columns), updated_df, inserted_df])


def _select_initial_versions(batch: DataFrame, policy: HistoryPolicy) -> DataFrame:
    """Select the rows for an initial load, deduplicating only the keys that may have duplicates."""
    if not policy.order_by:
        return batch
    unique_df, possible_duplicates_df = split_repeats(batch, policy.keys)
    return unique_df.unionByName(policy.candidates(possible_duplicates_df))


def merge(
    history: DataFrame | None, batch: DataFrame, policy: HistoryPolicy, as_of: date
) -> DataFrame:
    """Merge a batch and return the full updated history. Keys missing from the batch are left unchanged.

    If ``history`` is None, this is an initial load. A table without version columns has them added first.
    """
    if history is None:
        return open_versions(
            _select_initial_versions(batch, policy), as_of, policy.columns
        )
    history = as_history(history, as_of, policy.columns)
    return apply_key_changes(
        history, batch, find_new_or_changed_keys(history, batch, policy), policy, as_of
    )


def close_removed(
    history: DataFrame,
    snapshot: DataFrame,
    policy: HistoryPolicy,
    as_of: date,
    flag_col: str = "is_deleted",
) -> DataFrame:
    """Close the current versions of keys that are soft-deleted in, or missing from, a full snapshot.

    ``close_reason`` is set to ``deleted`` or ``absent`` on the closed rows; reasons from earlier calls are preserved.
    """
    columns = policy.columns
    snapshot_keys = snapshot.groupBy(*policy.keys).agg(
        F.bool_or(F.col(flag_col).eqNullSafe(True)).alias("_deleted")
    )
    reason = F.when(F.isnull("_deleted"), "absent").when(F.col("_deleted"), "deleted")
    flagged_df = (
        lookup(
            current_versions(history, columns),
            snapshot_keys,
            policy.keys,
            nulls_match=True,
        )
        .withColumn("close_reason", reason)
        .drop("_deleted")
    )
    updated_df = close_versions(flagged_df, F.isnotnull("close_reason"), as_of, columns)
    return union_all([updated_df, past_versions(history, columns)])


def roll_back(
    history: DataFrame, day: date, columns: VersionColumns = VERSION_COLUMNS
) -> DataFrame:
    """Return the history as of the end of ``day``. ``reopened`` flags versions that were closed after that date."""
    ended_later = F.coalesce(F.col(columns.end) > day, F.lit(False))
    return history.filter(F.col(columns.start) <= day).withColumns(
        {
            columns.end: F.when(~ended_later, F.col(columns.end)),
            columns.current: ended_later | F.col(columns.current),
            "reopened": ended_later,
        }
    )


def backfill(observations: DataFrame, day: str, policy: HistoryPolicy) -> DataFrame:
    """Build the full history from dated observations in one pass, as if they had been merged day by day.

    Only the highest-ranked row per key and day is kept, so no window partition has more rows than there are days.
    ``version`` numbers each key's versions starting from 1.
    """
    columns = policy.columns
    order_by = [F.expr(expr) for expr in policy.order_by] or policy.tracked
    daily_df = greatest_per_key(observations, [*policy.keys, day], order_by)
    key_window = Window.partitionBy(*policy.keys).orderBy(day)
    values = F.struct(*map(named, policy.tracked))
    changes_df = daily_df.withColumn(
        "_opens", ~values.eqNullSafe(F.lag(values).over(key_window))
    ).filter("_opens")
    end_date = F.lead(day).over(key_window)
    return changes_df.select(
        *policy.keys,
        F.row_number().over(key_window).alias("version"),
        *policy.tracked,
        F.col(day).alias(columns.start),
        end_date.alias(columns.end),
        end_date.isNull().alias(columns.current),
    )
