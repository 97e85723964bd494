"""Helpers for running Arrow functions in Spark tasks: shipping code to executors and batching input by size."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.arrays import slice_by_weight, run_start_mask
from touchline.sources import files
from touchline.sources.workspace import resolve_work_dir

# The return type of a task function: one array per output column, in schema order.
Columns = Sequence[np.ndarray | pa.Array | pa.ChunkedArray | list]

# Intermediate arrays take tens of bytes per byte of text; this chunk size keeps them roughly within the CPU cache.
CHUNK_BYTES = 1 << 20

_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, even where it is not installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("touchline"), "touchline"
            ):
                archive.writestr(name, source)
        path = f"{resolve_work_dir(spark)}/touchline-{uuid.uuid4().hex}.zip"
        files.create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)


def _make_table_builder(df: DataFrame, schema: str) -> Callable[[Columns], pa.Table]:
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.Table.from_arrays(list(columns), schema=arrow_schema)


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of non-empty record batches."""
    build_table = _make_table_builder(df, schema)

    def process_partition(batches):
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from build_table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``limit`` bytes of ``text`` each. A single text is never split."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to all rows, in chunks of about ``limit`` bytes of ``text``."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches, limit)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    build_table = _make_table_builder(df, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: build_table(func(_to_record_batch(group))), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``keys``. Either side of a group may be empty."""
    build_table = _make_table_builder(left, schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: build_table(
            func(_to_record_batch(left_group), _to_record_batch(right_group))
        ),
        schema,
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` into batches of about ``limit`` bytes, keeping each key's rows together."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered_bytes += batch.nbytes
        if buffered_bytes >= limit and (
            split_idx := np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        ):
            yield pa.concat_batches([*buffered, batch[:split_idx]])
            batch = batch[split_idx:]
            buffered, buffered_bytes = [], batch.nbytes
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)
