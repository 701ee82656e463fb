"""Data quality checks for the event feed: invalid events, missing logouts and delivery delays."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import from_epoch
from playledger.functions.events import (
    arrival_delay_seconds,
    event_epoch_seconds,
    is_event,
    is_tracked,
)
from playledger.operators.joins import broadcast_if_small
from playledger.operators.timeline import min_before, scan
from playledger.rules import (
    COMBAT,
    DEFAULT_RULES,
    FALL_SAMPLE,
    LOGIN,
    LOGOUT,
    LOOT,
    MONEY,
    SPELLCAST,
    ZONE_CHANGE,
    Rules,
)
from playledger.sessions import measures
from playledger.sessions.fold import (
    BY_LOGOUT,
    CHARACTER_KEY,
    SESSION_KEY,
    Measure,
    combine_measures,
    assign_sessions,
    extract_readings,
)

# Payload columns that must be non-null for each event type.
REQUIRED_PAYLOAD_COLUMNS = {
    LOGIN: ("money_copper", "player_level", "zone_name"),
    MONEY: ("money_copper",),
    LOGOUT: ("money_copper",),
    ZONE_CHANGE: ("zone_name",),
    LOOT: ("message",),
    COMBAT: ("subevent",),
    SPELLCAST: ("unit", "spell_id"),
    FALL_SAMPLE: ("is_falling",),
}


def find_invalid_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return deduplicated invalid events with all columns, the first ``problem`` found and a ``deliveries`` count."""
    is_missing_payload = reduce(
        or_,
        (
            is_event(event) & F.isnull(column)
            for event, required in REQUIRED_PAYLOAD_COLUMNS.items()
            for column in required
        ),
    )
    problem = (
        F.when(~is_tracked(), "untracked")
        .when(is_missing_payload, "missing_payload")
        .when(is_event(SPELLCAST) & F.isnull("is_known_spell"), "unknown_spell")
    )
    known_spells = broadcast_if_small(
        catalog.select("spell_id", F.lit(True).alias("is_known_spell"))
    )
    return (
        events.join(known_spells, "spell_id", "left")
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .groupBy(*events.columns, "problem")
        .agg(F.count("*").alias("deliveries"))
    )


def find_unfinished_sessions(events: DataFrame) -> DataFrame:
    """Return one row per login without a matching logout, summarizing the activity missing from the session log."""
    measure = combine_measures(Measure(F.lit(True)), measures.progress_measure())
    return (
        assign_sessions(extract_readings(events, measure), measure)
        .filter(F.col("ended_by") != BY_LOGOUT)
        .groupBy(*SESSION_KEY, "ended_by")
        .agg(
            F.count("*").alias("event_count"),
            F.max(F.col("second") - F.col("login_second")).alias("lost_seconds"),
            F.sum(measure.amounts["quests_turned_in"]).alias("lost_quests"),
            F.sum(measure.amounts["levels_gained"]).alias("lost_levels"),
        )
        .select(
            "login_seq",
            "character_name",
            from_epoch(F.col("login_second")).alias("started_at"),
            "event_count",
            "lost_seconds",
            "lost_quests",
            "lost_levels",
            "ended_by",
        )
    )


def compute_delivery_delays(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily counts of events, redeliveries, late events and out-of-order events, plus the maximum delay."""
    deduplicated_events = (
        events.groupBy("character_name", "event_time", "seq", "received_at")
        .agg(F.count("*").alias("deliveries"))
        .withColumns(
            {"backward_second": -event_epoch_seconds(), "backward_seq": -F.col("seq")}
        )
    )
    lookbacks = {"first_later_arrival": min_before(F.col("received_at"))}
    return (
        scan(
            deduplicated_events,
            CHARACTER_KEY,
            ["backward_second", "backward_seq"],
            lookbacks,
        )
        .groupBy(F.col("event_time").cast("date").alias("event_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.sum(F.col("deliveries") - 1).alias("redeliveries"),
            F.count_if(arrival_delay_seconds() > rules.max_delay_seconds).alias(
                "late_events"
            ),
            F.count_if(F.col("first_later_arrival") < F.col("received_at")).alias(
                "overtaken_events"
            ),
            F.max(arrival_delay_seconds()).cast("double").alias("max_delay_seconds"),
        )
    )
