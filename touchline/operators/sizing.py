"""Shuffle partition sizing by row count, so that larger tables get more tasks rather than larger ones."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import named

ROWS_PER_TASK = 500_000

_SLOTS_PER_TASK = 64
_PIECES_PER_TASK = 4


def key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """A 64-bit hash of the key. Maps and collated text are left out: equal values of theirs need not hash alike."""
    dtypes = dict(rows.dtypes)
    hashable_columns = [
        named(name)
        for name in keys
        if "map<" not in dtypes[name] and "collate" not in dtypes[name]
    ]
    return F.xxhash64(F.lit(0), *hashable_columns)


def task_count(rows: DataFrame, row_count: int) -> int:
    """Return the number of tasks for ``row_count`` rows: enough to bound task size and keep the cluster busy."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_TASK),
    )


def in_bounded_tasks(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition about ``row_count`` rows by key, so the next window or aggregation needs no further shuffle."""
    if row_count <= ROWS_PER_TASK:
        return rows
    return rows.repartition(task_count(rows, row_count), *keys)


def pieces_per_key(rows: DataFrame, keys: Sequence[str], row_count: int) -> Column:
    """Return the number of salt buckets per key so that no bucket fills a task: 1 for all but hot keys.

    Rows are counted per hash slot, with a fixed number of slots per task, so the few keys that share a slot with a
    hot key are salted too.
    """
    if row_count <= ROWS_PER_TASK:
        return F.lit(1)
    slot = F.pmod(
        key_hash(rows, keys),
        F.lit(_SLOTS_PER_TASK * math.ceil(row_count / ROWS_PER_TASK)),
    )
    num_salts = F.ceil(F.count("*") * _PIECES_PER_TASK / ROWS_PER_TASK).alias("pieces")
    hot_slots = dict(
        rows.groupBy(slot.alias("slot"))
        .agg(num_salts)
        .filter(F.col("pieces") > 1)
        .collect()
    )
    return F.when(
        slot.isin(list(hot_slots)), max(hot_slots.values(), default=1)
    ).otherwise(1)
