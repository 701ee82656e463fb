"""Filter staging rows to actual gameplay, the input to most analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.clock import parse_start_time
from playledger.rules import DEFAULT_RULES, Rules
from playledger.warehouse.inputs import open_staging


def filter_valid_start(staging_df: DataFrame) -> DataFrame:
    """Parse ``start_text`` into ``started_at`` and drop rows where it is missing or invalid."""
    return staging_df.withColumn(
        "started_at", parse_start_time(F.col("start_text"))
    ).filter(F.col("started_at").isNotNull())


def filter_played_sessions(
    sessions_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sessions with a character name, a valid start time and a duration above the minimum.

    The minimum duration excludes quick logins. Duplicate rows are preserved.
    """
    is_played = F.col("character_name").isNotNull() & (
        F.col("session_duration") > rules.min_session_seconds
    )
    return filter_valid_start(sessions_df.filter(is_played))


def filter_explored_zones(
    zones_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return zone visits with a character name, a zone name and a duration above the minimum (to exclude flyovers)."""
    is_explored = (F.col("zone_name") != "") & (
        F.col("duration_seconds") > rules.min_zone_seconds
    )
    return zones_df.filter(F.col("character_name").isNotNull() & is_explored)


def read_played_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input or published ``stg_sessions`` table in ``data_dir`` and apply ``filter_played_sessions``."""
    return filter_played_sessions(
        open_staging(spark, data_dir, names=["stg_sessions"])["stg_sessions"]
    )
