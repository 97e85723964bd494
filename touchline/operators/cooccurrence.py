"""Exact search for frequently co-occurring members that avoids generating all pairs in oversized groups."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import total
from touchline.operators.keys import lookup, anti_join
from touchline.sources.workspace import materialize

MAX_SMALL_GROUP_SIZE = 32
PAIRS_PER_TASK = 2_000_000


def find_shared_groups(
    memberships: DataFrame,
    keys: Sequence[str],
    min_shared: int,
    size_threshold: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return one row per shared group for every pair ``a < b`` that shares at least ``min_shared`` groups.

    ``memberships`` has one row per group (identified by ``keys``) and ``member``, with a ``value``; the result holds
    the sum of both values. Pairs below ``min_shared`` may also appear, so the caller must count and filter.

    Groups of up to ``size_threshold`` members have bounded fan-out, so all their pairs are generated directly.
    Larger groups are only checked for candidate pairs, which come from small groups or from prefix filtering.
    """
    memberships = materialize(memberships)
    sizes_df = memberships.groupBy(*keys).agg(F.count("*").alias("size"))
    size = F.col("size")
    pair_count_expr = total(F.when(size <= size_threshold, size * (size - 1) / 2))
    pair_count, any_oversized = sizes_df.agg(
        pair_count_expr, F.bool_or(size > size_threshold)
    ).first()
    if not any_oversized:
        return _generate_all_pairs(memberships, keys, pair_count)

    oversized_groups = materialize(sizes_df.filter(size > size_threshold))
    direct_pairs = _generate_all_pairs(
        anti_join(memberships, oversized_groups, keys), keys, pair_count
    )
    large_df = materialize(lookup(memberships, oversized_groups, keys, "inner"))
    candidates = direct_pairs.select("a", "b").union(
        _generate_prefix_candidates(large_df, keys, min_shared, size_threshold)
    )
    return direct_pairs.unionByName(
        _verify_candidates(candidates.distinct(), large_df, keys)
    )


def _generate_all_pairs(
    memberships: DataFrame, keys: Sequence[str], pair_count: float
) -> DataFrame:
    """Generate all pairs within each group. Tasks are sized by ``pair_count``, as output rows far exceed input rows."""
    num_tasks = max(
        memberships.sparkSession.sparkContext.defaultParallelism,
        math.ceil(pair_count / PAIRS_PER_TASK),
    )
    members = F.col("members")
    first = F.col("first")
    second = F.col("second")
    return (
        memberships.repartition(num_tasks, *keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("member", "value"))).alias("members"))
        .select("*", F.posexplode(members).alias("place", "second"))
        .select(
            *keys, F.explode(F.slice(members, 1, F.col("place"))).alias("first"), second
        )
        .select(
            *keys,
            first["member"].alias("a"),
            second["member"].alias("b"),
            (first["value"] + second["value"]).alias("value"),
        )
    )


def _generate_prefix_candidates(
    large_df: DataFrame, keys: Sequence[str], min_shared: int, tile_size: int
) -> DataFrame:
    """Generate pairs that could reach ``min_shared`` in large groups alone (prefix filtering; Chaudhuri et al., 2006).

    The smallest group that such a pair shares is not among the ``min_shared - 1`` largest of either member, so those
    memberships are pruned. The rest are self-joined in salted tiles to spread each group over many tasks.
    """
    member_window = Window.partitionBy("member").orderBy(F.desc("size"), *keys)
    excluded_df = large_df.withColumn(
        "place", F.row_number().over(member_window)
    ).filter(F.col("place") < min_shared)
    prefix_df = anti_join(large_df, excluded_df, [*keys, "member"])
    tile_counts = prefix_df.groupBy(*keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiled_df = materialize(lookup(prefix_df, tile_counts, keys))
    salted_df = tiled_df.select(
        *keys,
        F.pmod(F.xxhash64("member"), "tiles").alias("tile"),
        F.col("member").alias("a"),
    )
    replicated_df = tiled_df.select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        F.col("member").alias("b"),
    )
    return (
        salted_df.join(replicated_df, [*keys, "tile"])
        .filter(F.col("a") < F.col("b"))
        .select("a", "b")
    )


def _verify_candidates(
    pairs: DataFrame, large_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the large groups that each pair shares, joining from the member with fewer groups."""
    group_counts = large_df.groupBy("member").agg(F.count("*").alias("groups"))
    for side in "ab":
        pairs = lookup(
            pairs, group_counts.toDF(side, f"{side}_groups"), [side], "inner"
        )
    a_has_fewer = F.col("a_groups") <= F.col("b_groups")
    oriented_pairs = pairs.select(
        "a",
        "b",
        F.when(a_has_fewer, F.col("a")).otherwise(F.col("b")).alias("member"),
        F.when(a_has_fewer, F.col("b")).otherwise(F.col("a")).alias("partner"),
    )
    partners_df = large_df.select(
        *keys, F.col("member").alias("partner"), F.col("value").alias("partner_value")
    )
    shared_df = lookup(
        lookup(oriented_pairs, large_df, ["member"], "inner"),
        partners_df,
        [*keys, "partner"],
        "inner",
    )
    return shared_df.select(
        *keys, "a", "b", (F.col("value") + F.col("partner_value")).alias("value")
    )
