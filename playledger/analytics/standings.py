"""Character leaderboards and percentile rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import week_start
from playledger.functions.numbers import total
from playledger.operators.joins import lookup_join
from playledger.operators.ranking import cumulative_counts, top_n_per_group
from playledger.runtime import checkpoint

LEADERBOARD_METRICS = ("kills", "elite_kills", "quests_turned_in", "jump_count")

_PERCENTILE_METRICS = {
    "seconds": "session_duration",
    "kills": "kills",
    "quests": "quests_turned_in",
}


def build_weekly_leaderboards(sessions: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` characters per week and metric. Tied characters share a rank and are all included."""
    scores = (
        sessions.groupBy(
            week_start(F.col("started_at")).alias("week_start"), "character_name"
        )
        .agg(*(total(metric).alias(metric) for metric in LEADERBOARD_METRICS))
        .unpivot(
            ["week_start", "character_name"], LEADERBOARD_METRICS, "board", "score"
        )
        .filter(F.col("score") > 0)
        .select("week_start", "board", "character_name", "score")
    )
    return top_n_per_group(
        scores,
        ["week_start", "board"],
        [F.desc("score")],
        size,
        "board_rank",
        keep_ties=True,
    )


def compute_character_percentiles(sessions: DataFrame) -> DataFrame:
    """Compute each character's exact playtime, kill and quest percentiles, using histograms to avoid a global sort."""

    def pivot_metric(metric: str, value: Column) -> Column:
        return F.max(F.when(F.col("metric") == metric, value))

    totals = checkpoint(
        sessions.groupBy("character_name")
        .agg(
            *(
                total(column).alias(metric)
                for metric, column in _PERCENTILE_METRICS.items()
            )
        )
        .unpivot("character_name", list(_PERCENTILE_METRICS), "metric", "value")
        .dropna()
    )
    cumulative_count = F.col("at_most")
    total_count = F.col("in_all")
    return (
        lookup_join(
            totals, cumulative_counts(totals, ["metric"], "value"), ["metric", "value"]
        )
        .groupBy("character_name")
        .agg(
            *(
                pivot_metric(metric, F.col("value")).alias(f"total_{metric}")
                for metric in _PERCENTILE_METRICS
            ),
            pivot_metric("kills", total_count - cumulative_count + 1).alias(
                "kills_rank"
            ),
            *(
                pivot_metric(metric, cumulative_count / total_count).alias(
                    f"{metric}_percentile"
                )
                for metric in _PERCENTILE_METRICS
            ),
        )
    )
