"""Tests that block sums match a plain ``groupBy`` and shuffle one row per block rather than per key."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import bag, create_df, physical_plan, spark_settings
from tests.test_task_sizes import rows_per_shuffle
from touchline.operators import repeats, sizing
from touchline.operators.block_sums import sum_per_key
from touchline.operators.cleaning import deduplicate
from touchline.plans.gold import PLAYER_PERFORMANCE

ROWS = 4_000


@pytest.fixture(autouse=True)
def four_tasks(spark, monkeypatch):
    for module in (repeats, sizing):
        monkeypatch.setattr(module, "ROWS_PER_TASK", ROWS // 4)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)


@pytest.mark.parametrize(
    "key",
    [
        "xxhash64(id % 3990)",
        "IF(id % 2 = 0, 9223372036854775807, -9223372036854775808)",
        "CAST(IF(id % 3 = 0, NULL, id % 100) AS TINYINT)",
        "ELT(CAST(id % 6 AS INT) + 1, NULL, '', ' ', 'é', CAST(X'FF00' AS STRING), CAST(id AS STRING))",
    ],
    ids=["few repeats", "extremes", "hot null", "odd text"],
)
def test_block_sums_match_group_by(spark, key):
    key_exprs = [f"{key} AS `a.key`", "NULLIF(id % 5, 0) AS task"]
    df = spark.range(ROWS, numPartitions=2).selectExpr(
        "NULLIF(id % 5, 1) - 3 AS c0", *key_exprs, "1 AS block"
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        sums_df = sum_per_key(df, ["a.key", "task"], ROWS)
        expected_df = df.groupBy("`a.key`", "task").agg(
            F.sum("c0").alias("c0"), F.sum("block").alias("block")
        )
        assert sums_df.dtypes == expected_df.dtypes and bag(sums_df) == bag(expected_df)
    assert max(rows_per_shuffle(sums_df)) <= 16


def test_empty_input_returns_no_rows(spark):
    df = spark.range(ROWS).filter("id < 0").withColumn("value", F.lit(1))
    assert sum_per_key(df, ["id"], ROWS).collect() == []


def test_sum_overflow_raises_instead_of_wrapping(spark):
    df = create_df(spark, [(1, 2**62), (1, 2**62)], "key int, value bigint")
    with pytest.raises(PySparkException, match="out of bounds"):
        sum_per_key(df, ["key"], ROWS).collect()


@pytest.mark.parametrize(
    ("key", "value", "count", "total"),
    [
        ("1", "0.25D", ROWS, 0.5),
        ("IF(id = 0, 'a', 'A') COLLATE UTF8_LCASE", "1", ROWS, 2),
        ("1", "1", 100 * ROWS, 2),
    ],
    ids=["fractions", "collated text", "tiny blocks"],
)
def test_unsuitable_input_falls_back_to_group_by(spark, key, value, count, total):
    sums_df = sum_per_key(
        spark.range(2).selectExpr(f"{key} AS key", f"{value} AS value"), ["key"], count
    )
    assert [row.value for row in sums_df.collect()] == [total]
    assert "MapInArrow" not in physical_plan(sums_df)


def test_fingerprints_are_shuffled_in_blocks(spark):
    df = spark.range(ROWS, numPartitions=4).selectExpr("NULLIF(id % 3990, 0) AS key")
    assert bag(deduplicate(df)) == bag(df.distinct())
    duplicates_df = repeats._count_duplicate_fingerprints(
        df.fillna(0).toDF(repeats._FINGERPRINT_COLUMN), ROWS
    )
    assert bag(duplicates_df) == bag((fingerprint, 2) for fingerprint in range(10))
    assert rows_per_shuffle(duplicates_df) == [16]


def test_player_totals_are_shuffled_in_blocks(spark):
    metric_exprs = ["1 AS goals", "0 AS assists", "90 AS minutes_played"]
    appearances_df = spark.range(ROWS, numPartitions=4).selectExpr(
        "id AS appearance_id",
        "CAST(NULLIF(id % 1000, 0) AS STRING) AS player_id",
        "DATE '2025-03-01' AS date",
        *metric_exprs,
    )
    totals_df = PLAYER_PERFORMANCE.build(appearances_df)
    assert bag(totals_df) == bag(
        (str(player_id), 2025, 4, 0, 360, 4) for player_id in range(1, 1_000)
    )
    assert rows_per_shuffle(totals_df) == [16]
