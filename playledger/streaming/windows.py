"""Event-time queries over ``filter_on_time_events`` output. Each row is emitted once the watermark finalizes it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import MINUTE
from playledger.functions.events import is_event, is_own_drop, is_own_kill
from playledger.functions.numbers import indicator, truncating_div
from playledger.rules import LEVEL_UP, LOGIN, QUEST
from playledger.streaming.punctuality import (
    INSTANT,
    deduplicate_events,
    to_timestamp_ntz,
)

# Column holding the earliest epoch second that each result row depends on.
FIRST_SECOND = "first_second"


def hourly_activity(events: DataFrame) -> DataFrame:
    """Count events, exact distinct characters, logins, quests, level-ups and kills per hourly tumbling window.

    Pre-aggregating by character distributes each hour's state across tasks instead of collecting all names in one set.
    """
    metric_conditions = {
        "logins": is_event(LOGIN),
        "quests": is_event(QUEST),
        "level_ups": is_event(LEVEL_UP),
        "kills": is_own_kill(),
    }
    sums = [F.sum(name).alias(name) for name in metric_conditions]
    return (
        deduplicate_events(
            events,
            *(
                indicator(condition).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
        .groupBy(F.window(INSTANT, "1 hour"), "character_name")
        .agg(F.count("*").alias("events"), *sums)
        .groupBy("window")
        .agg(
            F.sum("events").alias("event_count"),
            F.count("*").alias("character_count"),
            *sums,
        )
        .select(
            *_window_start_columns(),
            "event_count",
            "character_count",
            *metric_conditions,
        )
    )


def kill_bursts(
    events: DataFrame,
    min_kills: int = 6,
    length: str = "10 minutes",
    step: str = "2 minutes",
) -> DataFrame:
    """Emit an alert for each sliding window in which a character has at least ``min_kills`` kills."""
    return (
        deduplicate_events(events.filter(is_own_kill()))
        .groupBy("character_name", F.window(INSTANT, length, step))
        .agg(
            F.count("*").alias("kills"),
            F.min(INSTANT).alias("first"),
            F.max(INSTANT).alias("last"),
        )
        .filter(F.col("kills") >= min_kills)
        .select(
            "character_name",
            *_window_start_columns(),
            "kills",
            to_timestamp_ntz(F.col("first")).alias("first_kill_at"),
            to_timestamp_ntz(F.col("last")).alias("last_kill_at"),
        )
    )


def kill_loot_matches(events: DataFrame, max_lag_seconds: int = 10) -> DataFrame:
    """Left join each kill to the character's loot events that follow within ``max_lag_seconds``.

    The join key includes the kill's minute to reduce skew from very active characters and keep state lookups small.
    """
    kill_at = F.col("kill_at")
    loot_at = F.col("loot_at")
    is_kill = F.col("is_kill")
    # Both join sides share one scan by reusing the shuffle that ``deduplicate_events`` needs anyway. Without ``observe``,
    # Spark would push each side's filter below that shuffle and scan the events twice.
    kills_and_loot_df = (
        events.filter(is_own_kill() | is_own_drop())
        .select("seq", "character_name", INSTANT, is_own_kill().alias("is_kill"))
        .repartition("seq", INSTANT)
        .observe("kills_and_loot", F.count("*").alias("rows"))
    )
    kills_df = deduplicate_events(kills_and_loot_df.filter(is_kill)).select(
        F.col("seq").alias("kill_seq"),
        F.col("character_name").alias("killer"),
        F.col(INSTANT).alias("kill_at"),
        truncating_div(F.unix_seconds(INSTANT), MINUTE).alias("kill_minute"),
    )
    minute_buckets = F.sequence(
        *(
            truncating_div(F.unix_seconds(INSTANT) - lag, MINUTE)
            for lag in (max_lag_seconds, 0)
        )
    )
    loot_df = deduplicate_events(kills_and_loot_df.filter(~is_kill)).select(
        F.col("seq").alias("loot_seq"),
        F.col("character_name").alias("looter"),
        F.col(INSTANT).alias("loot_at"),
        F.explode(minute_buckets).alias("loot_minute"),
    )
    join_conditions = [
        F.col("killer") == F.col("looter"),
        F.col("kill_minute") == F.col("loot_minute"),
        loot_at >= kill_at,
        loot_at <= kill_at + F.expr(f"INTERVAL {max_lag_seconds:d} SECONDS"),
    ]
    delay = F.unix_seconds(loot_at) - F.unix_seconds(kill_at)
    joined_df = kills_df.join(loot_df, join_conditions, "left").withColumn(
        FIRST_SECOND, F.unix_seconds(kill_at)
    )
    joined_df = joined_df.withColumnRenamed("killer", "character_name")
    return joined_df.select(
        "kill_seq",
        "loot_seq",
        "character_name",
        delay.alias("delay_seconds"),
        FIRST_SECOND,
    )


def _window_start_columns() -> tuple[Column, Column]:
    start = F.col("window.start")
    return to_timestamp_ntz(start).alias("window_start"), F.unix_seconds(start).alias(
        FIRST_SECOND
    )
