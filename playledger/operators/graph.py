"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration joins the edges to a table with one row per key and aggregates the result, so skew from high-degree nodes
is handled by adaptive query execution and map-side aggregation. Intermediate results are materialized to the shared
directory every few iterations to truncate lineage.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.numbers import truncating_div
from playledger.operators.joins import lookup_join
from playledger.runtime import materialize

_CHECKPOINT_INTERVAL = 6
_HOP_RANGE = 2**20


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected (node, other) edge into two directed edges."""
    directions = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    return edges.select(F.inline(directions))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, the smallest node ID in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), until every component is a star. Long chains converge in a logarithmic number of iterations.
    """
    node = F.col("node")
    other = F.col("other")
    min_neighbour = F.col("least")

    def with_min_neighbour(df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            df.groupBy("node").agg(F.least(node, F.min(other)).alias("least")),
            ["node"],
        )

    def has_converged(df: DataFrame) -> bool:
        node_stats = (
            to_bidirectional_edges(df)
            .groupBy("node")
            .agg(F.count("*").alias("degree"), F.min(other).alias("least"))
        )
        return node_stats.filter(
            (min_neighbour < node) & (F.col("degree") > 1)
        ).isEmpty()

    star_edges = materialize(
        edges.select(
            F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
        )
    )
    while not has_converged(star_edges):
        large_star = (
            with_min_neighbour(to_bidirectional_edges(star_edges))
            .filter(other > node)
            .select(other, min_neighbour)
        )
        small_star = with_min_neighbour(large_star.toDF("node", "other"))
        new_source = F.when(other == min_neighbour, node).otherwise(other)
        star_edges = materialize(
            small_star.select(
                new_source.alias("node"), min_neighbour.alias("other")
            ).distinct()
        )
    return (
        to_bidirectional_edges(star_edges)
        .groupBy("node")
        .agg(F.least(node, F.min(other)).alias("component"))
    )


def page_rank(
    degrees: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Add each node's PageRank to ``degrees`` (node, degree) as ``rank``, given distinct undirected ``edges``.

    The ranks are proportional to the solution of ``w = 1 + damping * (sum of the neighbours' w / degree)``, where
    isolated nodes have w = 1. For an undirected graph the system has real eigenvalues in [-damping, damping], so
    Chebyshev semi-iteration reaches the relative ``tolerance`` in under a third of the power method's iterations.
    """
    degree, weight = F.col("degree"), F.col("weight")
    connected_nodes = degrees.filter(degree > 0)
    self_loops = connected_nodes.select("node", F.col("node").alias("other"))
    directed_edges = materialize(to_bidirectional_edges(edges).unionByName(self_loops))
    is_self_loop = F.col("node") == F.col("other")

    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    num_iterations = math.ceil(math.log(tolerance / 2) / math.log(convergence_rate))
    state = connected_nodes.select(
        "node",
        "degree",
        F.lit(1 / (1 - damping)).alias("weight"),
        F.lit(0.0).alias("earlier"),
    )
    for iteration in range(1, num_iterations + 1):
        relaxation = (
            1.0
            if iteration == 1
            else 1 / (1 - damping**2 * (relaxation / 4 if iteration > 2 else 1 / 2))
        )
        power_step = 1 + damping * F.sum(F.when(~is_self_loop, weight / degree))
        state = (
            lookup_join(directed_edges, state, ["node"], "inner")
            .groupBy("other")
            .agg(
                F.max(F.when(is_self_loop, degree)).alias("degree"),
                (
                    relaxation * power_step
                    + (1 - relaxation) * F.max(F.when(is_self_loop, F.col("earlier")))
                ).alias("weight"),
                F.max(F.when(is_self_loop, weight)).alias("earlier"),
            )
            .withColumnRenamed("other", "node")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == num_iterations:
            state = materialize(state)

    weights = state.drop("earlier").unionByName(
        degrees.filter(degree == 0).withColumn("weight", F.lit(1.0))
    )
    return weights.select(
        "node", "degree", (weight / weights.agg(F.sum(weight)).scalar()).alias("rank")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over directed edges (origin, target, cost >= 0).

    Returns the minimum ``cost`` for each reachable pair, and the fewest ``hops`` at that cost.

    Each iteration doubles the hop limit. An improved path must start with a shortest path that is at the current limit,
    so only those paths are extended, and the search ends when none remain.
    """
    # Pack cost and hops into one integer so that a single sum or min handles both.
    packed_length = F.col("length")
    hops = packed_length % _HOP_RANGE
    paths = materialize(
        edges.select(
            "origin", "target", (F.col("cost") * _HOP_RANGE + 1).alias("length")
        )
    )
    max_hops = 1
    while not (frontier := paths.filter(hops == max_hops)).isEmpty():
        extended_paths = frontier.join(paths.toDF("target", "end", "more"), "target")
        paths = materialize(
            paths.union(
                extended_paths.select("origin", "end", packed_length + F.col("more"))
            )
            .filter(F.col("origin") != F.col("target"))
            .groupBy("origin", "target")
            .agg(F.min(packed_length).alias("length"))
        )
        max_hops *= 2
    return paths.select(
        "origin",
        "target",
        truncating_div(packed_length, _HOP_RANGE).alias("cost"),
        hops.cast("int").alias("hops"),
    )
