"""Grouped sums for high-cardinality tables, where most keys occur only once per file split.

Spark's partial aggregation becomes less effective as such a table grows: it buffers a whole split, may spill, and
still shuffles one row per key. Here each map task pre-aggregates a bounded chunk of rows at a time and sends each
reducer one sorted, compressed block per chunk, which takes a few bytes per key.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import named
from touchline.operators import sizing

# Each block has a few hundred bytes of overhead, so blocks with fewer rows than this save no space.
MIN_BLOCK_ROWS = 128

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_TASK_COLUMN = "task"


def should_use_blocks(df: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` rows need multiple tasks, but few enough that blocks reach ``MIN_BLOCK_ROWS``."""
    chunk_size = sizing.ROWS_PER_TASK
    return row_count > chunk_size and chunk_size >= MIN_BLOCK_ROWS * sizing.task_count(
        df, row_count
    )


def sum_per_key(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Return the exact sum of each non-key column per key, grouping nulls together. ``row_count`` may be an estimate.

    Uses block aggregation for integer measures with integer or plain string keys when the blocks are large enough,
    and falls back to a regular ``groupBy`` otherwise.
    """
    types = dict(df.dtypes)
    measures = [name for name in types if name not in keys]
    keys_supported = keys and all(
        types[name] in {*_INTEGER_TYPES, "string"} for name in keys
    )
    if not (
        keys_supported
        and all(types[name] in _INTEGER_TYPES for name in measures)
        and should_use_blocks(df, row_count)
    ):
        return df.groupBy(*map(named, keys)).agg(
            *(F.sum(named(name)).alias(name) for name in measures)
        )
    projected_df = df.select(
        *map(named, keys), *(named(name).cast("bigint") for name in measures)
    )
    renamed_df = projected_df.toDF(*(f"c{i}" for i in range(len(types))))
    sums_df = _sum_in_blocks(
        renamed_df, renamed_df.columns[: len(keys)], sizing.task_count(df, row_count)
    )
    return sums_df.toDF(*keys, *measures)


def _sum_in_blocks(df: DataFrame, keys: list[str], num_tasks: int) -> DataFrame:
    """Sum per key by shuffling pre-aggregated Parquet blocks.

    The task functions are nested so that they are pickled by value and executors do not need this library installed.
    """
    measures = df.columns[len(keys) :]
    chunk_size = sizing.ROWS_PER_TASK
    encodings = {
        name: "DELTA_BYTE_ARRAY" if dtype == "string" else "DELTA_BINARY_PACKED"
        for name, dtype in df.dtypes
    }
    write_options = {
        "column_encoding": {name: encodings[name] for name in keys},
        "use_dictionary": measures,
    }

    def sum_measures(table: pa.Table, group_cols: list[str]) -> pa.Table:
        # Arrow's integer sums overflow silently. Decimal sums do not, and the cast back to int64 raises on overflow.
        upcast = pa.table(
            {n: table[n] for n in group_cols}
            | {n: table[n].cast(pa.decimal128(38)) for n in measures}
        )
        sums = upcast.group_by(group_cols, use_threads=False).aggregate(
            [(name, "sum") for name in measures]
        )
        return pa.table(
            {n: sums[n] for n in group_cols}
            | {n: sums[f"{n}_sum"].cast(pa.int64()) for n in measures}
        )

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            if (buffered_rows := buffered_rows + len(batch)) >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield pa.Table.from_batches(buffer)

    def encode_block(table: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        pq.write_table(
            table,
            sink,
            compression="zstd",
            write_statistics=False,
            store_schema=False,
            **write_options,
        )
        return sink.getvalue().to_pybytes()

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_cols = [_TASK_COLUMN, *keys]
        for chunk in iter_chunks(batches):
            sums = (
                sum_measures(chunk, group_cols)
                .combine_chunks()
                .sort_by([(col, "ascending") for col in group_cols])
            )
            task_ids, offsets, sizes = np.unique(
                sums[_TASK_COLUMN].to_numpy(), return_index=True, return_counts=True
            )
            blocks = map(
                encode_block, map(sums.drop_columns(_TASK_COLUMN).slice, offsets, sizes)
            )
            yield pa.record_batch(
                {_TASK_COLUMN: task_ids, "block": pa.array(blocks, pa.binary())}
            )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            pq.ParquetFile(block.as_buffer())
            for batch in batches
            for block in batch["block"]
        )
        if partial_sums := [block.read(use_threads=False) for block in blocks]:
            yield from sum_measures(
                pa.concat_tables(partial_sums).combine_chunks(), keys
            ).to_batches()

    hashed_df = df.withColumn(
        _TASK_COLUMN, F.pmod(sizing.key_hash(df, keys), F.lit(num_tasks)).cast("int")
    )
    blocks_df = hashed_df.mapInArrow(
        build_blocks, f"{_TASK_COLUMN} int, block binary"
    ).repartitionById(num_tasks, _TASK_COLUMN)
    return blocks_df.mapInArrow(merge_blocks, ", ".join(map(" ".join, df.dtypes)))
