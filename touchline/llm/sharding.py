"""Size-balanced sharding, and resharding that minimizes the bytes moved and the files rewritten.

A *layout* is a directory with a ``manifest`` table that maps Parquet files to shards. Each file has the columns
``document`` (the input row, nested to avoid column name collisions), ``size`` and ``block``. A block is a hash bucket
of the text and the unit of data movement, so identical texts stay together. Resharding writes a new layout whose
manifest lists both the unchanged files and the rewritten ones. The old layout stays readable.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.columns import null_to_zero, total
from touchline.llm.documents import hash_bucket
from touchline.llm.tasks import Columns, map_cogroups
from touchline.llm.transfers import solve_min_cost_transfers
from touchline.operators.keys import lookup
from touchline.sources.workspace import scratch_tables

_MIN_FILES_PER_SHARD = 4
_BLOCKS_PER_FILE = 256
# Treat a transfer as complete once its shortfall is below this fraction of the shard, to avoid rewriting another file.
_TOLERANCE = 0.001
# Rewriting all files of a shard is only worthwhile if a transfer deviates by more than this fraction of the shard.
_MAX_TRANSFER_DEVIATION = 0.01


def _read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files, adding each record's ``file`` path and ``row`` index within that file."""
    df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return df.select("*", path.alias("file"), F.col("_metadata.row_index").alias("row"))


def _read_manifest_files(manifest: DataFrame, layout_dir: str) -> DataFrame:
    """Read the files in the given manifest entries. Paths are collected to the driver, as for any Spark scan."""
    spark = manifest.sparkSession
    paths = manifest.select("file").toArrow()["file"].to_pylist()
    return _read_files(
        spark,
        [f"{layout_dir}/schema", *paths],
        spark.read.parquet(f"{layout_dir}/schema").schema,
    )


def _write_layout(
    df: DataFrame, layout_dir: str, unchanged_files: DataFrame | None = None
) -> None:
    """Write one file per ``shard`` and ``part``. The manifest is written last, so a partial layout is unreadable."""
    spark = df.sparkSession
    data_df = df.drop("shard", "part")
    data_df.limit(0).write.parquet(f"{layout_dir}/schema")
    df.repartition("shard", "part").write.partitionBy("shard", "part").parquet(
        f"{layout_dir}/data", compression="zstd"
    )
    shard = F.regexp_extract("file", r"/shard=(\d+)/[^/]+/[^/]+$", 1).cast("int")
    manifest = (
        _read_files(spark, [f"{layout_dir}/data"], data_df.schema)
        .groupBy("file")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
        .withColumns({"shard": shard, "rewritten": F.lit(True)})
    )
    if unchanged_files is not None:
        manifest = manifest.unionByName(
            unchanged_files.withColumn("rewritten", F.lit(False))
        )
    manifest.write.parquet(f"{layout_dir}/manifest")


def read_manifest(spark: SparkSession, layout_dir: str) -> DataFrame:
    """Read the manifest: ``file``, ``rows``, ``bytes``, ``shard`` and ``rewritten`` (written for this layout)."""
    return spark.read.parquet(f"{layout_dir}/manifest")


def write_shards(
    docs: DataFrame, layout_dir: str, shards: int, target_file_bytes: int = 256 << 20
) -> None:
    """Write an initial layout to a new directory, hash-partitioning the documents by text into ``shards`` shards.

    A document's size is the UTF-8 byte length of its text (zero if null) plus one. Identical texts share a block,
    unless their total size is too large for one file; those are salted by id to avoid shard skew.
    All rows and columns are preserved, including duplicate rows and null ids, regardless of column names.
    Empty input produces a layout with no data files.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    size = null_to_zero(F.octet_length("text")).cast("bigint") + 1
    df = docs.select(
        F.struct("*").alias("document"),
        size.alias("size"),
        F.xxhash64("text").alias("group"),
    )
    with scratch_tables(docs.sparkSession) as store:
        group_sizes = store(df.groupBy("group").agg(F.sum("size").alias("bytes")))
        corpus_bytes = group_sizes.agg(total("bytes")).first()[0]
        num_files = shards * max(
            _MIN_FILES_PER_SHARD, math.ceil(corpus_bytes / shards / target_file_bytes)
        )
        skewed_groups = store(
            group_sizes.filter(
                F.col("bytes") > min(target_file_bytes, corpus_bytes / shards / 2)
            )
        )
        salt = F.when(F.col("bytes").isNotNull(), F.col("document.doc_id"))
        bucketed_df = lookup(df, skewed_groups, ["group"]).withColumn(
            "block", hash_bucket(num_files * _BLOCKS_PER_FILE, "group", salt)
        )
        partition_columns = {
            "shard": F.col("block") % shards,
            "part": F.col("block") % num_files,
        }
        _write_layout(
            bucketed_df.select("document", "size", "block").withColumns(
                partition_columns
            ),
            layout_dir,
        )


def _fill_transfers(
    sizes: np.ndarray,
    order: np.ndarray,
    source_shard: int,
    bytes_by_target: dict[int, int],
) -> tuple[np.ndarray, int]:
    """Assign blocks greedily in ``order``. Return each block's target shard and the largest deviation from the plan."""
    quotas = {
        target: num_bytes
        for target, num_bytes in sorted(bytes_by_target.items())
        if target != source_shard
    }
    targets = np.full(len(sizes), source_shard)
    tolerance_bytes = _TOLERANCE * sizes.sum()
    for block_idx, size in zip(order.tolist(), sizes[order].tolist()):
        target = next(
            (
                target
                for target, quota in quotas.items()
                if quota >= max(size, tolerance_bytes)
            ),
            None,
        )
        if target is None and source_shard not in bytes_by_target:
            target = max(quotas, key=quotas.get)
        if target is not None:
            targets[block_idx] = target
            quotas[target] -= size
    return targets, max(map(abs, quotas.values()), default=0)


def _choose_blocks(blocks: pa.RecordBatch, transfers: pa.RecordBatch) -> Columns:
    """Select the blocks to move out of one source shard, going file by file to minimize rewrites.

    If the remaining blocks are too large to complete a transfer, fall back to largest-first over the whole shard.
    """
    blocks = blocks.sort_by(
        [("file", "ascending"), ("bytes", "descending"), ("block", "ascending")]
    )
    source_shard = blocks["shard"][0].as_py()
    sizes = blocks["bytes"].to_numpy()
    bytes_by_target = dict(
        zip(transfers["target"].to_pylist(), transfers["bytes"].to_pylist())
    )
    orders = np.arange(len(sizes)), np.argsort(-sizes, kind="stable")
    assignments = (
        _fill_transfers(sizes, order, source_shard, bytes_by_target) for order in orders
    )
    targets, _ = min(
        assignments,
        key=lambda assignment: max(
            assignment[1], _MAX_TRANSFER_DEVIATION * sizes.sum()
        ),
    )
    return [
        column.filter(targets != source_shard)
        for column in (blocks["file"], blocks["block"], pa.array(targets))
    ]


def plan_transfers(
    manifest: DataFrame,
    capacities: int | Sequence[int],
    costs: np.ndarray | None = None,
) -> DataFrame:
    """Return a minimum-cost plan of the ``bytes`` each source ``shard`` sends to each ``target``, including itself.

    ``capacities`` is either the byte capacity of each new shard or a number of equal-sized shards. ``costs[old, new]``
    is the cost of moving one byte, by default 1 between different shards. Only one total per shard is collected to the
    driver. The flow is solved on a matrix of old by new shards, which scales to a few thousand shards.
    """
    bytes_by_shard = dict(manifest.groupBy("shard").agg(F.sum("bytes")).collect())
    sizes = np.array(
        [
            bytes_by_shard.get(shard, 0)
            for shard in range(max(bytes_by_shard, default=0) + 1)
        ]
    )
    if isinstance(capacities, int):
        capacities = [
            (sizes.sum() + shard) // capacities for shard in range(capacities)
        ]
    costs = (
        1 - np.eye(len(sizes), len(capacities))
        if costs is None
        else np.asarray(costs)[: len(sizes)]
    )
    flow = solve_min_cost_transfers(sizes, capacities, costs)
    sources, targets = np.nonzero(flow)
    plan = pa.table(
        {
            "shard": sources.astype(np.int32),
            "target": targets.astype(np.int32),
            "bytes": flow[sources, targets],
        }
    )
    return manifest.sparkSession.createDataFrame(plan)


def reshard(
    spark: SparkSession,
    layout_dir: str,
    new_layout_dir: str,
    capacities: int | Sequence[int],
    costs: np.ndarray | None = None,
) -> None:
    """Apply the ``plan_transfers`` plan by moving whole blocks, and write the result to ``new_layout_dir``.

    The output directory must be new. Planning reads no text. Only files that lose a block are read and rewritten; the
    new manifest references the others in place. Blocks are never split, so a shard may deviate from its capacity by
    about one block per transfer, and a document larger than a shard stays intact. Ties in block size are broken by
    block number. An empty layout produces an empty layout.
    """
    manifest = read_manifest(spark, layout_dir)
    blocks = (
        _read_manifest_files(manifest, layout_dir)
        .groupBy("file", "block")
        .agg(F.sum("size").alias("bytes"))
    )
    file_shards = manifest.select("file", "shard")
    transfers = plan_transfers(manifest, capacities, costs)
    with scratch_tables(spark) as store:
        schema = "file string, block bigint, target int"
        moves = store(
            map_cogroups(
                blocks.join(file_shards, "file"),
                transfers,
                ["shard"],
                _choose_blocks,
                schema,
            )
        )
        affected_files = store(file_shards.join(moves, "file", "left_semi"))
        df = (
            _read_manifest_files(affected_files, layout_dir)
            .join(affected_files, "file")
            .join(store(moves.drop("file")), "block", "left")
        )
        part = F.regexp_extract("file", r"/part=(\d+)/[^/]+$", 1).alias("part")
        resharded_df = df.select(
            "document",
            "size",
            "block",
            F.coalesce("target", "shard").alias("shard"),
            part,
        )
        _write_layout(
            resharded_df,
            new_layout_dir,
            manifest.join(affected_files, "file", "left_anti"),
        )


def read_shards(spark: SparkSession, layout_dir: str) -> DataFrame:
    """Read every ``document`` in a layout with its ``size``, ``shard``, ``slot`` and ``rewritten`` flag.

    ``slot`` is a contiguous, zero-based index within the shard. It is derived from the row counts in the manifest,
    which avoids sorting the shard.
    """
    manifest = read_manifest(spark, layout_dir)
    preceding_files = (
        Window.partitionBy("shard")
        .orderBy("file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_offsets = manifest.withColumn(
        "first_slot", null_to_zero(F.sum("rows").over(preceding_files))
    )
    slot = (F.col("first_slot") + F.col("row")).alias("slot")
    return (
        _read_manifest_files(manifest, layout_dir)
        .join(file_offsets, "file")
        .select("document", "size", "shard", slot, "rewritten")
    )
