"""Graph analytics on characters who appear in each other's combat logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.events import is_event
from playledger.operators.graph import (
    to_bidirectional_edges,
    connected_components,
    page_rank,
)
from playledger.operators.joins import lookup_join
from playledger.rules import COMBAT
from playledger.runtime import checkpoint, materialize


def build_party_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes (node, degree) and unique undirected edges (node, other), excluding pets, monsters and unknown players."""
    character = F.col("character_name")
    source = F.col("source_name")
    candidate_edges = checkpoint(
        events.select(
            character.alias("node"),
            F.when(is_event(COMBAT) & (source != character), source).alias("other"),
        ).distinct()
    )
    nodes = candidate_edges.select("node").distinct()
    edges = materialize(
        lookup_join(
            candidate_edges.dropna(), nodes.toDF("other"), ["other"], "left_semi"
        )
        .select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        .distinct()
    )
    adjacency = to_bidirectional_edges(edges).unionByName(
        nodes, allowMissingColumns=True
    )
    return (
        materialize(adjacency.groupBy("node").agg(F.count("other").alias("degree"))),
        edges,
    )


def find_party_components(events: DataFrame) -> DataFrame:
    """Assign each character to its connected component, labelled with the lexicographically smallest member name."""
    nodes, edges = build_party_graph(events)
    members = checkpoint(
        nodes.join(connected_components(edges), "node", "left").select(
            F.col("node").alias("character_name"),
            F.col("degree").alias("mate_count"),
            F.coalesce("component", "node").alias("circle_name"),
        )
    )
    return lookup_join(
        members,
        members.groupBy("circle_name").agg(F.count("*").alias("circle_size")),
        ["circle_name"],
    )


def compute_party_pagerank(events: DataFrame) -> DataFrame:
    """Compute each character's PageRank in the party graph. The scores sum to 1."""
    return page_rank(*build_party_graph(events)).toDF(
        "character_name", "mate_count", "influence"
    )
