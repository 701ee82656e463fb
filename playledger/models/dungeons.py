"""Dungeon recommendations using collaborative filtering on visit history."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import timestamp_ntz_lit
from playledger.operators.joins import broadcast_if_small
from playledger.operators.ranking import top_n_per_group
from playledger.runtime import checkpoint
from playledger.schemas import LONG, TEXT, columns
from playledger.sources.tables import literal_table
from playledger.warehouse.played import filter_valid_start

# Round scores before ranking so that floating-point summation order cannot affect tie-breaking.
_SCORE_DECIMALS = 10


def recommend_dungeons(
    staged_dungeons: DataFrame,
    dungeons: DataFrame,
    cutoff: date,
    top_n: int = 3,
    reg_param: float = 50.0,
) -> DataFrame:
    """Recommend the top unvisited entries of ``dungeons`` to each character, based on visits before the cutoff.

    Visits to each dungeon are predicted from visits to all others using the closed-form ridge regression in Steck,
    "Embarrassingly Shallow Autoencoders for Sparse Data" (2019). Ties are broken by popularity, then by name.
    The model is a table with one weight per dungeon pair. Characters with no visits before the cutoff are excluded.
    """
    spark = dungeons.sparkSession
    dungeon_names = sorted(row.dungeon_name for row in dungeons.collect())
    dungeon_lookup = broadcast_if_small(
        literal_table(
            spark, list(enumerate(dungeon_names)), columns(dungeon=LONG, zone_name=TEXT)
        )
    )
    history = (
        filter_valid_start(staged_dungeons)
        .filter(F.col("started_at") < timestamp_ntz_lit(cutoff))
        .dropna(subset="character_name")
    )
    visits = checkpoint(
        history.join(dungeon_lookup, "zone_name")
        .select("character_name", "dungeon")
        .distinct()
    )

    cooccurrence = _build_cooccurrence_matrix(visits, len(dungeon_names))
    precision = np.linalg.inv(cooccurrence + reg_param * np.eye(len(dungeon_names)))
    visited_ids, candidate_ids = np.indices(cooccurrence.shape).reshape(2, -1)
    model = {
        "dungeon": visited_ids,
        "candidate": candidate_ids,
        "weight": (-precision / np.diag(precision)).ravel(),
    }
    weights = spark.createDataFrame(
        pa.table(model | {"visitors": np.diag(cooccurrence)[candidate_ids]})
    )

    unvisited = (
        visits.repartition("character_name")
        .join(broadcast_if_small(weights), "dungeon")
        .groupBy("character_name", "candidate", "visitors")
        .agg(
            F.sum("weight").alias("fit"),
            F.bool_or(F.col("dungeon") == F.col("candidate")).alias("is_visited"),
        )
        .filter(~F.col("is_visited"))
    )
    rank_order = [
        F.round("fit", _SCORE_DECIMALS).desc(),
        F.desc("visitors"),
        "candidate",
    ]
    return (
        top_n_per_group(unvisited, ["character_name"], rank_order, top_n, "pick_rank")
        .join(dungeon_lookup.toDF("candidate", "dungeon_name"), "candidate")
        .select("character_name", "pick_rank", "dungeon_name")
    )


def _build_cooccurrence_matrix(visits: DataFrame, num_dungeons: int) -> np.ndarray:
    """Count the characters that visited each pair of dungeons. Counts are partially aggregated before the shuffle."""
    visits_by_character = visits.groupBy("character_name").agg(
        F.collect_list("dungeon").alias("visited")
    )
    pairs = visits_by_character.withColumn("one", F.explode("visited")).withColumn(
        "other", F.explode("visited")
    )
    counts = pairs.groupBy("one", "other").count().toArrow()
    cooccurrence = np.zeros((num_dungeons, num_dungeons))
    cooccurrence[counts["one"].to_numpy(), counts["other"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    return cooccurrence
