"""Iterative graph algorithms over edge lists, built from joins and aggregations and checkpointed to limit lineage."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import total
from touchline.operators.keys import lookup, semi_join, union_all
from touchline.sources.workspace import materialize, materialize_counted


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    cut_every: int,
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing every ``cut_every`` steps to limit recomputation after executor loss."""
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % cut_every == 0 and iteration < iterations:
            state = materialize(state)
    return state


def connected_components(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Find the connected components of the edge list ``links`` (columns ``a`` and ``b``), separately per ``scope``.

    Returns ``scope``, ``node``, ``component`` (its smallest node) and ``size``. In each pass every node merges
    into the neighbour with the minimum hash, and the edges between the merged groups form the next, smaller graph
    (randomised contraction; Boegeholz, Brand and Todor, 2020). It shrinks by a constant factor in expectation,
    so even a long chain needs only a logarithmic number of passes. The first pass merges only into ``b`` endpoints,
    so star graphs whose edges already point to the centre are resolved in one pass.
    """
    node_keys = [*scope, "node"]

    def to_undirected(pairs: DataFrame) -> DataFrame:
        return pairs.select(
            *scope, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()

    def relabel(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
        mapping_df = parents.select(
            *scope, F.col("node").alias(column), F.col("leader").alias("_next")
        )
        joined_df = lookup(df, mapping_df, [*scope, column])
        return joined_df.withColumn(column, F.coalesce("_next", column)).drop("_next")

    edges = materialize(links.select(*scope, "a", "b").distinct())
    parent_mappings = []
    for seed in count():
        priority = partial(F.xxhash64, F.lit(seed))
        candidate = (
            F.when(priority("a") <= priority("b"), F.col("a")).otherwise(F.col("b"))
            if seed
            else F.col("b")
        )
        parents = (
            edges.withColumn("node", F.explode(F.array("a", "b")))
            .groupBy(*node_keys)
            .agg(F.min_by(candidate, priority(candidate)).alias("leader"))
        )
        parent_mappings.append(parents)
        contracted_edges = relabel(relabel(edges, "a", parents), "b", parents).filter(
            F.col("a") != F.col("b")
        )
        edges, edge_count = materialize_counted(to_undirected(contracted_edges))
        if not edge_count:
            break

    roots = parent_mappings.pop()
    while parent_mappings:
        roots = relabel(parent_mappings.pop(), "leader", roots)
    components = roots.groupBy(*scope, "leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, components, [*scope, "leader"]).drop("leader")


def pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over ``links`` from ``source`` to ``target``. Duplicate links increase the edge weight.

    Returns ``node``, ``links_in``, ``links_out`` and ``score``. Dangling nodes (those with no outgoing links)
    distribute their score across all nodes. A virtual hub node with a null id tracks and redistributes their total
    score, so each iteration is a single join and sum with no separate pass for that total.
    """
    edges = materialize(
        links.groupBy("source", "target").agg(F.count("*").alias("links"))
    )
    endpoints = [
        edges.select(F.col("target").alias("node"), F.col("links").alias("links_in")),
        edges.select(F.col("source").alias("node"), F.col("links").alias("links_out")),
    ]
    nodes = materialize(
        union_all(endpoints)
        .groupBy("node")
        .agg(*(total(name).alias(name) for name in ("links_in", "links_out")))
    )
    is_dangling = F.col("links_out") == 0
    node_count, dangling_count = nodes.agg(
        F.count("*"), F.count_if(is_dangling)
    ).first()
    uniform_score = 1 / max(node_count, 1)

    hub = nodes.sparkSession.range(1, numPartitions=1).select(
        F.lit(dangling_count * uniform_score).alias("score")
    )
    initial_scores = union_all(
        [nodes.select("node", F.lit(uniform_score).alias("score")), hub]
    )
    weighted_edges = lookup(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    ).select("node", "target", (F.col("links") / F.col("links_out")).alias("share"))
    hub_in_edges = semi_join(
        weighted_edges,
        nodes.filter(is_dangling).select(F.col("node").alias("target")),
        ["target"],
    )
    hub_out_edges = initial_scores.select(
        F.col("node").alias("target"), F.col("score").alias("share")
    )
    transitions = materialize(
        union_all([weighted_edges, hub_in_edges.drop("target"), hub_out_edges])
    )

    # Teleportation has the same distribution as the hub's outgoing edges, so add it to the hub's contribution.
    contribution = damping * F.col("score") + F.when(
        F.isnull("node"), 1 - damping
    ).otherwise(0.0)
    new_score = F.sum(F.col("share") * contribution).alias("score")
    target_node = F.col("target").alias("node")

    def propagate_scores(scores: DataFrame) -> DataFrame:
        return (
            lookup(transitions, scores, ["node"], "inner", nulls_match=True)
            .groupBy(target_node)
            .agg(new_score)
        )

    return nodes.join(
        iterate(initial_scores, propagate_scores, iterations, cut_every=7), "node"
    )
