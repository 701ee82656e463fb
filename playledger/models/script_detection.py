"""Supervised detection of scripted trial characters, using moderator verdicts as labels."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.events import event_epoch_seconds, is_event, is_tracked
from playledger.functions.numbers import total
from playledger.operators.timeline import (
    next_value,
    previous_value,
    scan,
    compute_task_count,
)
from playledger.rules import FALL_SAMPLE, LOGIN, LOGOUT
from playledger.runtime import at_least_partitions, checkpoint
from playledger.sessions.fold import CHARACTER_KEY, EVENT_ORDER

# Gaps between actions are bucketed on a log scale, with bucket boundaries about 20% apart.
_BUCKETS_PER_DOUBLING = 4


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each character's latest non-null verdict. Names are entered manually, so they are trimmed and lowercased."""
    valid_reviews = reviews.dropna(subset=["character_name", "judged_scripted"])
    latest_verdict = F.max_by(
        "judged_scripted", F.struct("reviewed_at", "review_id")
    ).alias("judged_scripted")
    return valid_reviews.groupBy(_normalize_character_name()).agg(latest_verdict)


def detect_scripts(
    events: DataFrame, reviews: DataFrame, num_trees: int = 60, seed: int = 7
) -> DataFrame:
    """Return each character's step count, verdict (if any), ``held_out`` flag and ``script_score``.

    A random forest is trained on reviewed characters, with features measuring how predictable their timing and actions
    are. A quarter of the characters, selected by name hash, are held out for evaluation. If the training set is empty
    or contains only one class, all characters get the same score.
    """
    spark = events.sparkSession
    # Partition by row count: events are small on disk, but each one is sorted and exploded into several pattern rows.
    with at_least_partitions(spark, compute_task_count(spark, events.count())):
        characters = checkpoint(
            _compute_features(events)
            .withColumn("typed_name", _normalize_character_name())
            .join(get_latest_verdicts(reviews), "typed_name", "left")
            .withColumn("held_out", F.crc32("typed_name") % 4 == 0)
            .sortWithinPartitions("character_name")
        )
    characters = characters.withColumns(
        {
            "features": array_to_vector(F.col("signals")),
            "label": F.col("judged_scripted").cast("double"),
        }
    )
    train_df = characters.filter(~F.col("held_out") & F.isnotnull("label"))
    num_examples, num_scripted = train_df.agg(F.count("*"), total("label")).first()
    score = F.lit((num_scripted + 1) / (num_examples + 2))
    if 0 < num_scripted < num_examples:
        forest = RandomForestRegressor(
            numTrees=num_trees, maxDepth=7, minInstancesPerNode=3, seed=seed
        )
        characters = forest.fit(train_df).transform(characters)
        score = F.col("prediction")
    return characters.select(
        "character_name",
        "step_count",
        "judged_scripted",
        "held_out",
        score.alias("script_score"),
    )


def _normalize_character_name() -> Column:
    return F.lower(F.trim("character_name")).alias("typed_name")


def _compute_features(events: DataFrame) -> DataFrame:
    """Compute per-character log probabilities that two steps share a pattern, and their lift over its components."""
    actions = events.filter(is_tracked() & ~is_event(FALL_SAMPLE)).select(
        "character_name",
        event_epoch_seconds().alias("second"),
        "seq",
        F.col("event_name").alias("action"),
    )
    step = F.struct("action", "second")
    event_time = F.col("second")
    gap_bucket, next_gap_bucket = (
        F.floor(_BUCKETS_PER_DOUBLING * F.log2(gap + 1))
        for gap in (
            event_time - F.col("before.second"),
            F.col("after.second") - event_time,
        )
    )
    patterns = {
        "wait": [gap_bucket],
        "two_waits": [gap_bucket, next_gap_bucket],
        "change_of_wait": [next_gap_bucket - gap_bucket],
        "action": ["action"],
        "two_actions": ["before.action", "action"],
        "three_actions": ["before.action", "action", "after.action"],
        "timed_step": ["before.action", "action", gap_bucket],
    }
    crosses_session_boundary = (F.col("before.action") == LOGOUT) | (
        F.col("after.action") == LOGIN
    )
    pattern_counts = (
        scan(
            actions,
            CHARACTER_KEY,
            EVENT_ORDER,
            {"before": previous_value(step), "after": next_value(step)},
            distinct=True,
        )
        .filter(~crosses_session_boundary & ~F.col("action").isin(LOGIN, LOGOUT))
        .select(
            "character_name",
            F.posexplode(F.array(*(F.xxhash64(*cols) for cols in patterns.values()))),
        )
        .groupBy("character_name", "pos", "col")
        .count()
    )

    def estimate_log_match_probability(pattern_index: int) -> Column:
        count = F.when(F.col("pos") == pattern_index, F.col("count").cast("double"))
        return F.log(
            (total(count * (count - 1)) + 1) / (total(count) * (total(count) - 1) + 1)
        )

    log_probs = {
        name: estimate_log_match_probability(index)
        for index, name in enumerate(patterns)
    }
    log_lifts = (
        log_probs["two_waits"] - 2 * log_probs["wait"],
        log_probs["two_actions"] - 2 * log_probs["action"],
        log_probs["three_actions"] - log_probs["two_actions"],
        log_probs["three_actions"] - 2 * log_probs["two_actions"] + log_probs["action"],
        log_probs["timed_step"] - log_probs["two_actions"],
        log_probs["timed_step"] - log_probs["two_actions"] - log_probs["wait"],
    )
    step_count = total(F.when(F.col("pos") == 0, F.col("count")))
    return (
        pattern_counts.unionByName(
            events.select("character_name").distinct(), allowMissingColumns=True
        )
        .groupBy("character_name")
        .agg(
            step_count.alias("step_count"),
            F.array(F.log1p(step_count), *log_probs.values(), *log_lifts).alias(
                "signals"
            ),
        )
    )
