"""Skew-tolerant joins and per-key aggregations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import named


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, breaking ties on the non-key columns. Nulls sort lowest.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    columns = df.columns
    value_cols = [name for name in columns if name not in keys]
    sort_key = F.struct(
        F.struct(*order_by).alias("rank"),
        F.struct(*map(named, value_cols)).alias("row"),
    )
    max_df = df.groupBy(*keys).agg(F.max(sort_key)["row"].alias("_best"))
    return max_df.select(
        *(
            name if name in keys else F.col("_best")[name].alias(name)
            for name in columns
        )
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join to a lookup table on shared key columns in a way that allows Spark's skew join optimisation.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle, which a table
    just grouped by the join key does not. Null-safe equality partitions by different expressions than the grouping,
    which restores that shuffle on the small side. Broadcasting is left to Spark's size threshold.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    right_df = (
        lookup_df if nulls_match else lookup_df.dropna(subset=list(keys))
    ).withColumnsRenamed(aliases)
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(right_df, join_condition, how).drop(*aliases.values())


def flag_matching_rows(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Set ``flag_col`` to whether each row's key exists in ``lookup_df``. Duplicate lookup keys cause no fan-out."""
    keys_df = lookup_df.select(*keys).distinct().withColumn("_member", F.lit(True))
    joined_df = lookup(df, keys_df, keys, nulls_match=nulls_match)
    return joined_df.withColumn(flag_col, F.col("_member").isNotNull()).drop("_member")


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df``, using null-safe equality."""
    return lookup(
        df, lookup_df.select(*keys).distinct(), keys, "left_semi", nulls_match=True
    )


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``lookup_df``, using null-safe equality."""
    return lookup(
        df, lookup_df.select(*keys).distinct(), keys, "left_anti", nulls_match=True
    )
