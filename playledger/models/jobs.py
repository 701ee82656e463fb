"""Model jobs over the tables in ``data_dir``. Jobs that take a ``cutoff`` train only on data before that date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.models import (
    churn,
    dungeons,
    gold,
    script_detection,
    scripted,
    similarity,
    styles,
    zones,
)
from playledger.sources.tables import read_dungeons, read_events, read_table
from playledger.warehouse.played import read_played_sessions

DEFAULT_CUTOFF = date(2026, 1, 1)


def similar_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each character's five nearest neighbours by time spent per zone."""
    return similarity.find_similar_characters(read_table(spark, data_dir, "stg_zones"))


def play_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster characters into six play styles by hourly activity rates."""
    return styles.cluster_play_styles(read_played_sessions(spark, data_dir))


def scripted_play_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each character for scripted play based on event timing and order."""
    return scripted.score_scripted_play(read_events(spark, data_dir))


def trial_script_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely each trial character is to be scripted, using moderator reviews as labels."""
    events, reviews = (
        read_table(spark, data_dir, name) for name in ("trial_events", "script_reviews")
    )
    return script_detection.detect_scripts(events, reviews)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    num_training_cutoffs: int = churn.NUM_TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict which recently active characters won't play in the two weeks after the cutoff."""
    return churn.predict_churn(
        read_played_sessions(spark, data_dir), cutoff, num_training_cutoffs
    )


def gold_backfill_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate the gold earned while tracking was faulty, which the reports show as zero."""
    return gold.backfill_gold(read_played_sessions(spark, data_dir), cutoff)


def dungeon_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend three unvisited dungeons to each character."""
    visits = read_table(spark, data_dir, "stg_dungeons")
    return dungeons.recommend_dungeons(visits, read_dungeons(spark, data_dir), cutoff)


def next_zone_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which zone a travelling character enters next."""
    return zones.predict_next_zone(read_events(spark, data_dir), cutoff)


def zone_visit_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast daily visits to every zone for the two weeks after the cutoff."""
    return zones.forecast_zone_visits(read_table(spark, data_dir, "stg_zones"), cutoff)
