"""Column profiling for any table, used to design data quality rules and detect skew."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from touchline.functions.columns import named, total
from touchline.functions.text import strip
from touchline.operators.keys import union_all
from touchline.operators.summaries import ReportRow, summarise

COLUMN_KEY = ["table_name", "column_name"]
STORAGE_SCHEMA = "table_name string, column_name string, data_type string, row_count bigint, null_count bigint, total_chars bigint"


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each value in each column, as ``rows``.

    Integers are returned in ``number`` and all other values in ``text``; both are null for null values. Every column
    also gets a zero-count placeholder row so that empty tables are still profiled. Each column is scanned by separate
    tasks, which adds no I/O for columnar files and limits each task's aggregation state to one column's values.
    """
    columns = [
        (name, column) for name, table in tables.items() for column in table.schema
    ]
    null_number = F.lit(None).cast("bigint")
    null_text = F.lit(None).cast("string")

    def select_values(index: int) -> DataFrame:
        name, column = columns[index]
        value = named(column.name)
        is_integer = isinstance(column.dataType, IntegralType)
        number, text = (
            (value.cast("bigint"), null_text)
            if is_integer
            else (null_number, value.cast("string"))
        )
        return tables[name].select(
            F.lit(index).alias("index"), number.alias("number"), text.alias("text")
        )

    all_values = union_all(map(select_values, range(len(columns))))
    counts = all_values.groupBy("index", "number", "text").agg(
        F.count("*").alias("rows")
    )
    placeholders = counts.sparkSession.range(len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("index"), F.lit(0).alias("rows")
    )
    return union_all([counts, placeholders]).select(
        F.get(F.lit([name for name, _ in columns]), "index").alias("table_name"),
        F.get(F.lit([column.name for _, column in columns]), "index").alias(
            "column_name"
        ),
        "number",
        "text",
        "rows",
    )


def profile_columns(counts: DataFrame) -> DataFrame:
    """Summarise ``value_counts`` per column: null, distinct, blank and padded counts, plus min and max.

    For text columns, min and max refer to string length.
    """
    text, row_count = F.col("text"), F.col("rows")
    value_or_length = F.coalesce("number", F.length(text))
    return counts.groupBy(*COLUMN_KEY).agg(
        total(row_count).alias("total_rows"),
        total(F.when(value_or_length.isNull(), row_count)).alias("null_count"),
        F.count(value_or_length).alias("distinct_count"),
        total(F.when(strip(text) == "", row_count)).alias("blank_count"),
        total(F.when(strip(text) != text, row_count)).alias("padded_count"),
        F.min(value_or_length).alias("min_value"),
        F.max(value_or_length).alias("max_value"),
    )


def describe_storage(
    tables: Mapping[str, DataFrame], exclude_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each column's type and its row, null and character counts, for detecting data loss in a load."""

    def describe_columns(name: str) -> Iterator[ReportRow]:
        for column, data_type in tables[name].dtypes:
            if column not in exclude_columns:
                text = named(column).cast("string")
                yield name, column, data_type, F.count("*"), F.count_if(
                    text.isNull()
                ), total(F.length(text))

    return union_all(
        summarise(table, STORAGE_SCHEMA, describe_columns(name))
        for name, table in tables.items()
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float, merge_tasks: int = 256
) -> DataFrame:
    """Find values that occur in at least ``share`` of the rows, in one scan and without shuffling any keys.

    There are no false negatives, values below half of ``share`` are never returned, and the error in ``approx_rows``
    is less than ``share * total_rows / 4``. Each task builds a fixed-size frequent-items sketch. The sketches are
    first merged in ``merge_tasks`` groups so that no single task receives them all.
    """
    # Sketch error is below 3.5 / max_tracked of the row count, and fewer than 2 / share values can qualify.
    max_tracked = int(20 / share)
    top_k = int(2 / share)
    sketch_columns = {f"_sketch_{index}": name for index, name in enumerate(columns)}
    partial_sketches = rows.groupBy(
        (F.spark_partition_id() % merge_tasks).alias("_group")
    ).agg(
        F.count("*").alias("_rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate",
                named(name).cast("string"),
                F.lit(max_tracked),
            ).alias(sketch)
            for sketch, name in sketch_columns.items()
        ),
    )
    merged_sketches = (
        partial_sketches.select(
            "_rows",
            F.explode(
                F.map_from_arrays(F.lit(list(columns)), F.array(*sketch_columns))
            ),
        )
        .groupBy(F.col("key").alias("column_name"))
        .agg(
            F.sum("_rows").alias("total_rows"),
            F.call_function(
                "approx_top_k_combine", F.col("value"), F.lit(max_tracked)
            ).alias("_sketch"),
        )
    )
    estimates = F.inline(
        F.call_function("approx_top_k_estimate", F.col("_sketch"), F.lit(top_k))
    )
    return (
        merged_sketches.select(
            "column_name", estimates.alias("key_value", "approx_rows"), "total_rows"
        )
        .filter(F.col("approx_rows") >= 0.75 * share * F.col("total_rows"))
        .dropna(subset=["key_value"])
    )
