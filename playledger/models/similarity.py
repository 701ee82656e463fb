"""Character similarity based on time spent per zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.neighbours import find_nearest_neighbours
from playledger.rules import DEFAULT_RULES, Rules
from playledger.warehouse.played import filter_explored_zones


def build_zone_profiles(
    staged_zones: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a sparse, L2-normalized vector of seconds per explored zone for each character."""
    seconds = F.col("seconds")
    return (
        filter_explored_zones(staged_zones, rules)
        .groupBy(
            F.col("character_name").alias("id"), F.xxhash64("zone_name").alias("zone")
        )
        .agg(F.sum(F.col("duration_seconds").cast("double")).alias("seconds"))
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("zone", seconds))).alias("times"),
            F.sqrt(F.sum(seconds * seconds)).alias("norm"),
        )
        .select(
            "id",
            F.col("times.zone").alias("features"),
            F.transform(
                "times.seconds", lambda duration: duration / F.col("norm")
            ).alias("weights"),
        )
    )


def find_similar_characters(
    staged_zones: DataFrame, size: int = 5, recall: float = 0.95
) -> DataFrame:
    """Find each character's nearest neighbours by cosine similarity of zone profiles."""
    neighbours = find_nearest_neighbours(
        build_zone_profiles(staged_zones), size, recall
    )
    return neighbours.toDF(
        "character_name", "neighbour_name", "neighbour_rank", "similarity"
    )
