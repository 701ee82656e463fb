"""Unsupervised detection of scripted play from event timing and order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.events import event_epoch_seconds, is_event, is_tracked
from playledger.functions.numbers import total
from playledger.operators.timeline import previous_value, scan
from playledger.rules import FALL_SAMPLE, LOGIN, LOGOUT
from playledger.runtime import checkpoint
from playledger.sessions.fold import CHARACTER_KEY, EVENT_ORDER

FEATURE_COLUMNS = ("rhythm_repetition", "order_repetition", "steps_per_break")

# Gaps are bucketed on a log2 scale. Gaps in this bucket or higher (63 seconds or more) count as breaks.
_BREAK_BUCKET = 6

# Step count at which a character's confidence weight reaches 0.5.
_HALF_CONFIDENCE_STEPS = 200

# Confidence-weighted mean z-score that maps to a script score of 0.5.
_SCORE_MIDPOINT = 1.5


def score_scripted_play(events: DataFrame) -> DataFrame:
    """Return one row per character with its features and a ``script_score`` between 0 and 1.

    A step is a transition between consecutive actions with no logout or login in between. Scripts are more repetitive
    and take fewer breaks than human players, which these features measure:

    - ``rhythm_repetition``: the probability that two of the character's steps fall in the same duration bucket.
    - ``order_repetition``: the probability that two steps have the same pair of action types.
    - ``steps_per_break``: the average number of steps between pauses of about a minute or longer.

    The score increases with the features' z-scores across characters and is discounted for low step counts.
    It ranks characters for review and is not a calibrated probability.
    """
    features_df = checkpoint(_compute_features(events))
    confidence = F.col("step_count") / (F.col("step_count") + _HALF_CONFIDENCE_STEPS)
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]

    def weighted_mean(value: Column) -> Column:
        return F.coalesce(
            F.try_divide(F.sum(confidence * value), F.sum(confidence)), F.lit(0.0)
        )

    moments = features_df.agg(
        *(
            F.array(weighted_mean(value), weighted_mean(value * value))
            for value in log_features
        )
    ).first()
    z_scores = (
        (value - mean) / max(mean_square - mean**2, 1e-9) ** 0.5
        for value, (mean, mean_square) in zip(log_features, moments, strict=True)
    )
    anomaly_score = confidence * sum(z_scores) / len(FEATURE_COLUMNS)
    return features_df.withColumn(
        "script_score", 1 / (1 + F.exp(2 * (_SCORE_MIDPOINT - anomaly_score)))
    )


def _compute_features(events: DataFrame) -> DataFrame:
    # Fall samples are polled and untracked events are client-generated, so neither reflects player behaviour.
    actions = events.filter(is_tracked() & ~is_event(FALL_SAMPLE)).select(
        "character_name",
        event_epoch_seconds().alias("second"),
        "seq",
        F.concat_ws(" ", "event_name", "subevent").alias("action"),
    )
    steps = (
        scan(
            actions,
            CHARACTER_KEY,
            EVENT_ORDER,
            {"before": previous_value(F.struct("action", "second"))},
            distinct=True,
        )
        .filter((F.col("action") != LOGIN) & (F.col("before.action") != LOGOUT))
        .select(
            "character_name",
            F.floor(F.log2(F.col("second") - F.col("before.second") + 1.5)).alias(
                "gap_class"
            ),
            F.xxhash64("before.action", "action").alias("transition"),
        )
    )
    pattern_counts = steps.groupingSets(
        [["character_name", "gap_class"], ["character_name", "transition"]],
        *steps.columns
    ).agg(F.count("*").alias("steps"))

    count = F.col("steps")
    gap_bucket = F.col("gap_class")
    step_count = total(F.when(gap_bucket.isNotNull(), count))

    def estimate_match_probability(pattern_col: str) -> Column:
        matching_pairs = total(F.when(F.isnotnull(pattern_col), count * (count - 1.0)))
        return F.coalesce(
            F.try_divide(matching_pairs, step_count * (step_count - 1.0)), F.lit(0.0)
        )

    return (
        pattern_counts.unionByName(
            events.select("character_name").distinct(), allowMissingColumns=True
        )
        .groupBy("character_name")
        .agg(
            step_count.alias("step_count"),
            estimate_match_probability("gap_class").alias("rhythm_repetition"),
            estimate_match_probability("transition").alias("order_repetition"),
            (
                step_count / (total(F.when(gap_bucket >= _BREAK_BUCKET, count)) + 1)
            ).alias("steps_per_break"),
        )
    )
