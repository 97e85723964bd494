"""Tests for column profiling and frequent value detection."""

import json
from collections import Counter
from pathlib import Path

import pytest

from tests.support import bag, create_df
from touchline.operators.profiling import frequent_values, profile_columns, value_counts

NAN = float("nan")


def column(spark, values, data_type="bigint"):
    return create_df(spark, [(value,) for value in values], f"v {data_type}")


def test_profile_columns_handles_null_columns_and_empty_tables(spark):
    tables = {
        "text": column(spark, ["𐌰b", "𐌰b", " a", "\t", "", None], "string"),
        "nulls": column(spark, [None]),
        "empty": column(spark, []),
    }
    assert bag(profile_columns(value_counts(tables))) == bag(
        [
            ("text", "v", 6, 1, 4, 2, 2, 0, 2),
            ("nulls", "v", 1, 1, 0, 0, 0, None, None),
            ("empty", "v", 0, 0, 0, 0, 0, None, None),
        ]
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    total_rows = 300_000
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2, 4) THEN -2 WHEN id % 300 = 5 THEN -3 ELSE id END"
    df = spark.range(total_rows, numPartitions=12).selectExpr(
        f"{key_expr} AS key", "IF(id % 2 = 0, NULL, id) AS sparse"
    )
    exact_counts = Counter(str(row.key) for row in df.filter("key < 0").collect())
    estimates = frequent_values(
        df, ["key", "sparse"], share=0.01, merge_tasks=5
    ).collect()
    assert sorted(
        (row.column_name, row.key_value, row.total_rows) for row in estimates
    ) == [
        ("key", "-1", total_rows),
        ("key", "-2", total_rows),
    ]
    assert all(
        abs(row.approx_rows - exact_counts[row.key_value]) <= 0.0025 * total_rows
        for row in estimates
    )
