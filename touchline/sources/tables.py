"""Parquet-backed tables. Writes are atomic, and tagged writes are idempotent."""

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.operators.keys import lookup, semi_join, union_all
from touchline.session import run_concurrently
from touchline.sources import files
from touchline.sources.versions import DELTA, FULL, Version, VersionedFolder
from touchline.sources.workspace import cached, resolve_work_dir

TOMBSTONE_COLUMN = "_removed"
TARGET_FILE_BYTES = 128 << 20
COMPACT_AFTER = 20

_SETTLED = "_settled"
_BUCKET_COLUMN_PREFIX = "_bucket_of_"
# Upserts are compacted into a new snapshot only once they exceed this fraction of the current snapshot's size.
_UPSERT_FRACTION = 0.05
# Parquet v2 falls back to delta rather than plain encoding for high-cardinality columns such as ids.
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}


def write_uncommitted(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> None:
    """Write Parquet without the ``_SUCCESS`` commit marker, optionally partitioned by ``partition_by``."""
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    rows.write.options(**no_marker_options, **options).parquet(
        path, partitionBy=partition_by, compression="zstd"
    )
    if partition_by and not files.list_names(rows.sparkSession, path):
        # An empty partitioned write produces no files, so write an empty file to preserve the schema.
        rows.limit(0).write.options(**no_marker_options).parquet(path, mode="append")


class StoredTable(ABC):
    """Base class for tables that can be read and overwritten. Subclasses add incremental writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.live())

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""

    def replace(
        self,
        rows: DataFrame,
        tag: str | None = None,
        audit: Callable[[], None] = lambda: None,
    ) -> bool:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        ``audit`` runs after the files are written but before the commit; if it raises, the table is unchanged.
        """

        def write_and_audit(version: Version) -> None:
            self._save(rows, version.path)
            audit()

        return self.versions.write(FULL, tag, write_and_audit)

    def replace_counted(self, rows: DataFrame) -> int:
        """Overwrite the table and return the row count observed during the write."""
        observation = Observation()
        self.replace(rows.observe(observation, F.count("*").alias("rows")))
        return observation.get["rows"]

    def initialise(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist yet."""
        if not self.exists():
            self.replace(rows)

    def _save(self, rows: DataFrame, path: str) -> None:
        write_uncommitted(rows, path, **_DELTA_ENCODING_OPTIONS)

    def _paths(self) -> list[str]:
        if not (paths := self.versions.paths()):
            raise FileNotFoundError(f"No finished table at {self.path}")
        return paths


class Table(StoredTable):
    """A table that supports appends and file-level rewrites.

    Every write includes all columns, so the latest version defines the schema. Once the table spans more than
    ``compact_after`` directories, small files are compacted so that read cost does not grow with the number of writes.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_after: int = COMPACT_AFTER
    ):
        super().__init__(spark, path)
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        return self.read_files(self._paths())

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files or directories with the table's current schema."""
        latest_path = self._paths()[-1]
        # An empty revision leaves its partition column in the schema-only file.
        latest_df = self.spark.read.parquet(latest_path, recursiveFileLookup=True).drop(
            _SETTLED
        )
        if list(paths) in ([], [latest_path]):
            return latest_df if paths else latest_df.limit(0)
        return self.spark.read.schema(latest_df.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def file_sizes(self) -> dict[str, int]:
        """Return each data file's size in bytes. Reject keyed and partitioned tables, whose files must not be mixed."""
        sizes = self._sizes(self._paths())
        is_partitioned = any(
            re.search(rf"/(?!{_SETTLED}=)[^/]*=", path.removeprefix(self.path))
            for path in sizes
        )
        if is_partitioned or TOMBSTONE_COLUMN in self.read_files([]).columns:
            raise ValueError(f"{self.path} is a keyed or partitioned table")
        return sizes

    def append(self, rows: DataFrame, tag: str | None = None) -> bool:
        """Append rows to the table. Columns are matched by name; missing columns read as null."""
        rows, types_unchanged = self._aligned(rows)
        if not types_unchanged:
            return self.rewrite(rows, self._paths(), tag)
        committed = self.versions.write(
            DELTA, tag, lambda version: write_uncommitted(rows, version.path)
        )
        self._limit_folders()
        return committed

    def rewrite(
        self,
        rows: DataFrame,
        keep_paths: Sequence[str],
        tag: str | None = None,
        settled: Column | None = None,
    ) -> bool:
        """Replace the table's contents with ``rows`` plus the files or directories in ``keep_paths``.

        Retained files are rewritten only if ``rows`` requires widening a column type.
        """
        rows, types_unchanged = self._aligned(rows)
        if not types_unchanged:
            rows = union_all([self.read_files(keep_paths), rows])
            keep_paths = []
        df, partition_by = (
            (rows, None)
            if settled is None
            else (rows.withColumn(_SETTLED, settled), _SETTLED)
        )
        return self.versions.write(
            FULL,
            tag,
            lambda version: write_uncommitted(df, version.path, partition_by),
            keep_paths,
        )

    def read_unsettled(self) -> DataFrame:
        """Read all rows that ``revise`` has not marked as settled (final)."""
        return self.read_files(self._parts(settled=False))

    def unsettled_files_of(self, keys_df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Return the unsettled files that contain a key from ``keys_df``. Only the key columns are scanned."""
        unsettled_paths = self._parts(settled=False)
        matched_df = semi_join(
            self.read_files(unsettled_paths).select(*keys, "_metadata.file_name"),
            keys_df,
            keys,
        )
        file_names = {
            row.file_name for row in matched_df.select("file_name").distinct().collect()
        }
        return [
            path
            for path in self._sizes(unsettled_paths)
            if path.rpartition("/")[2] in file_names
        ]

    def revise(
        self,
        rows: DataFrame,
        settled: Column,
        tag: str | None = None,
        replace_paths: Iterable[str] | None = None,
    ) -> bool:
        """Replace all unsettled data, or only the files in ``replace_paths``, with ``rows``.

        Rows matching ``settled`` are final: later revisions neither read nor rewrite them.
        """
        retained_sizes = (
            {} if replace_paths is None else self._sizes(self._parts(settled=False))
        )
        for path in replace_paths or ():
            del retained_sizes[path]
        committed = self.rewrite(
            rows, [*self._parts(settled=True), *retained_sizes], tag, settled
        )
        self._limit_folders(
            path
            for path, size in retained_sizes.items()
            if size < TARGET_FILE_BYTES / 2
        )
        return committed

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Coalesce files under half of ``target_bytes`` into files of about the target size, without a shuffle."""
        sizes = self.file_sizes()
        small_files = {
            path: size for path, size in sizes.items() if size < target_bytes / 2
        }
        if len(small_files) > 1 or self._folders() > self.compact_after:
            df = self.read_files(list(small_files)).coalesce(
                max(1, math.ceil(sum(small_files.values()) / target_bytes))
            )
            self.rewrite(df, [path for path in sizes if path not in small_files])

    def _sizes(self, paths: Sequence[str]) -> dict[str, int]:
        sizes = files.parquet_sizes(self.spark, paths)
        return {
            path: size
            for path, size in sizes.items()
            if "/_temporary/" not in path.removeprefix(self.path)
        }

    def _aligned(self, rows: DataFrame) -> tuple[DataFrame, bool]:
        """Return ``rows`` aligned to the table schema, and whether all existing column types are unchanged."""
        if not self.exists():
            return rows, True
        schema_df = self.read_files([])
        aligned_df = union_all([schema_df, rows])
        return aligned_df, set(schema_df.dtypes) <= set(aligned_df.dtypes)

    def _parts(self, settled: bool) -> list[str]:
        parts = []
        for path in self.versions.paths():
            partitions = [
                f"{path}/{name}"
                for name in files.list_names(self.spark, path)
                if name.startswith(_SETTLED)
            ]
            parts += partitions or [path]
        return [
            part
            for part in parts
            if (f"/{_SETTLED}=true" in part.removeprefix(self.path)) == settled
        ]

    def _folders(self) -> int:
        return sum(
            "/part-" not in path.removeprefix(self.path) for path in self._paths()
        )

    def _limit_folders(self, small_files: Iterable[str] = ()) -> None:
        if (
            self._folders() + len({path.rpartition("/")[0] for path in small_files})
            > self.compact_after
        ):
            self.compact()


class KeyedTable(StoredTable):
    """A table with key lookups and upserts whose cost scales with the size of the change, not the table.

    Snapshots are partitioned by a hash of the first key column, so Spark prunes lookups to the matching buckets.
    Upserts are written as deltas, merged on read, and compacted after every ``compact_after`` writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = COMPACT_AFTER,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        return self._read_buckets(None)

    def rows_of(
        self, keys_df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the stored rows whose key appears in ``keys_df``. ``keys`` may be a prefix of the key columns."""
        return semi_join(self._read_buckets(keys_df), keys_df, keys or self.keys)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> bool:
        """Replace all stored rows for the keys in ``rows``. A tombstone (``_removed`` is true) deletes its key."""
        if TOMBSTONE_COLUMN not in rows.columns:
            rows = rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        version_count = len(self.versions.live())
        if not version_count:
            return self.replace(
                rows.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN), tag
            )
        if version_count > self.compact_after:
            self._fold_upserts()

        def write_delta(version: Version) -> None:
            write_uncommitted(
                rows.withColumn("_write", F.lit(version.number)), version.path
            )

        return self.versions.write(DELTA, tag, write_delta)

    def _save(self, rows: DataFrame, path: str) -> None:
        """Write hash buckets whose count and size scale with sqrt(row count). The column name encodes the count."""
        with cached(rows):
            buckets = 1 + math.isqrt(rows.count()) // 4
            bucketed_df = rows.withColumn(
                name := f"{_BUCKET_COLUMN_PREFIX}{buckets}",
                _bucket(F.col(self.keys[0]), buckets),
            )
            write_uncommitted(bucketed_df.hint("rebalance", name), path, name)

    def _read_buckets(self, keys_df: DataFrame | None) -> DataFrame:
        base_path, *delta_paths = self._paths()
        base_df = self.spark.read.parquet(base_path)
        for name in [
            name for name in base_df.columns if name.startswith(_BUCKET_COLUMN_PREFIX)
        ]:
            if keys_df is not None:
                key = F.col(self.keys[0]).try_cast(
                    base_df.schema[self.keys[0]].dataType
                )
                bucket_rows = (
                    keys_df.select(
                        _bucket(key, int(name.removeprefix(_BUCKET_COLUMN_PREFIX)))
                    )
                    .distinct()
                    .collect()
                )
                base_df = base_df.filter(
                    f"{name} IN ({', '.join(str(row[0]) for row in bucket_rows) or 'NULL'})"
                )
            base_df = base_df.drop(name)
        if not delta_paths:
            return base_df
        latest_df = self._latest(
            delta_paths, base_df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        )
        return latest_df.filter(~F.col(TOMBSTONE_COLUMN)).drop(
            "_write", TOMBSTONE_COLUMN
        )

    def _latest(self, delta_paths: Sequence[str], *base_dfs: DataFrame) -> DataFrame:
        """Return each key's rows from its latest upsert, or from ``base_dfs`` if it has no upserts."""
        delta_df = self.spark.read.parquet(*delta_paths, mergeSchema=True)
        last_writes_df = delta_df.groupBy(*self.keys).agg(
            F.max("_write").alias("_last_write")
        )
        rows = lookup(
            union_all([*base_dfs, delta_df]),
            last_writes_df,
            self.keys,
            nulls_match=True,
        )
        return rows.filter(F.col("_write").eqNullSafe(F.col("_last_write"))).drop(
            "_last_write"
        )

    def _fold_upserts(self) -> None:
        base_path, *delta_paths = self._paths()
        base_bytes, delta_bytes = (
            sum(files.parquet_sizes(self.spark, paths).values())
            for paths in ([base_path], delta_paths)
        )
        if delta_bytes > _UPSERT_FRACTION * base_bytes:
            self.replace(self.read())
        else:
            compacted_df = self._latest(delta_paths).hint("rebalance")
            self.versions.write(
                FULL,
                None,
                lambda version: write_uncommitted(compacted_df, version.path),
                [base_path],
            )


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


class PartitionedTable(StoredTable):
    """A table partitioned by an integer column, with support for overwriting individual partitions."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self.column = column

    def read(self) -> DataFrame:
        """Read the current table state. Filters on the partition column benefit from partition pruning."""
        base_path, *delta_paths = self._paths()
        value = F.col(self.column).cast("int")
        latest_paths = {
            int(name): path for path in delta_paths for name in self._partitions(path)
        }
        unchanged_df = self.spark.read.parquet(base_path).filter(
            value.isNull() | ~value.isin(*latest_paths)
        )
        return union_all(
            [unchanged_df, *map(self.spark.read.parquet, latest_paths.values())]
        ).withColumn(self.column, value)

    def replace_partition(
        self, rows: DataFrame, value: int, tag: str | None = None
    ) -> bool:
        """Overwrite the partition for ``value`` with the matching rows, leaving other partitions untouched."""
        partition_df = rows.filter(F.col(self.column) == value).drop(self.column)
        return self.versions.write(
            DELTA,
            tag,
            lambda version: write_uncommitted(
                partition_df, f"{version.path}/{self.column}={value}"
            ),
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        write_uncommitted(rows, path, self.column)

    def _partitions(self, path: str) -> list[str]:
        prefix = f"{self.column}="
        return [
            name[len(prefix) :]
            for name in files.list_names(self.spark, path)
            if name.startswith(prefix)
        ]


class Layer:
    """A directory of stored tables. Defaults to a new directory in the shared working storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = resolve_work_dir(spark, path)

    def table(self, name: str) -> Table:
        """Return the named table, which supports overwrites and appends."""
        return Table(self.spark, f"{self.path}/{name}")

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return the named table, which supports upserts by ``keys``."""
        return KeyedTable(self.spark, f"{self.path}/{name}", keys)

    def partitioned_table(self, name: str, column: str) -> PartitionedTable:
        """Return the named table, partitioned by ``column``."""
        return PartitionedTable(self.spark, f"{self.path}/{name}", column)

    def names(self) -> list[str]:
        """List the tables that exist in this layer."""
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if self.table(name).exists()
        ]

    def read(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read tables by name, raising ``FileNotFoundError`` if any is missing."""
        return run_concurrently(
            self.spark, lambda name: self.table(name).read(), dict.fromkeys(names)
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite several tables concurrently and return their row counts."""
        return run_concurrently(
            self.spark,
            lambda name: self.table(name).replace_counted(tables[name]),
            tables,
        )
