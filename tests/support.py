"""Helpers for comparing results and for building small datasets."""

import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.sources.schemas import SOURCE_TABLES


def sample_data_dir(scale: str) -> str:
    """Return the path of the sample dataset for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return conn


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so that actions on it don't need to start Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_source_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping], **defaults
) -> DataFrame:
    """Create a source table DataFrame from partial rows; missing columns fall back to ``defaults``, then null."""
    types = SOURCE_TABLES[table].types
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())
    return create_df(
        spark,
        [[(defaults | dict(row)).get(name) for name in types] for row in rows],
        schema,
    )


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset of tuples, for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def _normalise_value(value: object) -> object:
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted((tuple(map(_normalise_value, row)) for row in rows), key=sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other and type(one) is type(other)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a relative tolerance of 1e-9."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def assert_matches_sql(
    actual_df: DataFrame, conn: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = conn.sql(query).to_arrow_table()
    assert actual_df.columns == expected.column_names
    assert_same_rows(_to_tuples(actual_df.toArrow()), _to_tuples(expected))


def edit_distance(one: str, other: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    costs = list(range(len(other) + 1))
    for char in one:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, other_char in enumerate(other):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[i + 1] + 1,
                    prev_costs[i] + (char != other_char),
                )
            )
    return costs[-1]


def write_dataset(output_dir: Path, **tables: DataFrame) -> str:
    """Append each DataFrame to its table as a single Parquet file and return the dataset directory."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("append").parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def with_failing_task(rows: DataFrame) -> DataFrame:
    """Add a partition whose task fails while the other tasks are writing their rows."""
    failing_df = rows.sparkSession.range(1, numPartitions=1).where(
        F.raise_error("made to fail").isNull()
    )
    return rows.unionByName(failing_df.drop("id"), allowMissingColumns=True)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan printed by ``explain``; after an action, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()
