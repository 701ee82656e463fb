"""Sessionize each character's live combat log into encounters.

Spark processes all session windows for a key in one task, so events are keyed by character and hour to limit skew.
An encounter that crosses an hour boundary produces multiple segments, which are merged on write.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playledger.functions.clock import HOUR, epoch_seconds, from_epoch
from playledger.functions.events import is_event
from playledger.functions.numbers import floor_div
from playledger.operators.timeline import next_value, scan_in_slices
from playledger.rules import CAST_SUCCESS, COMBAT, DEFAULT_RULES, PARTY_KILL, Rules
from playledger.runtime import checkpoint
from playledger.schemas import LONG, TEXT, TIMESTAMP_NTZ, columns
from playledger.sources.tables import Tables
from playledger.streaming.punctuality import (
    INSTANT,
    deduplicate_events,
    filter_on_time_events,
    quarantine_writer,
)
from playledger.streaming.sinks import stateful_batch_writer, open_state, read_batches

MAX_GAP_SECONDS = 30

ENCOUNTER = columns(
    character_name=TEXT,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    event_count=LONG,
    casts=LONG,
    party_kills=LONG,
)

_COUNT_COLUMNS = ("event_count", "casts", "party_kills")


def writers(
    feed: DataFrame, location: str, rules: Rules = DEFAULT_RULES
) -> list[DataStreamWriter]:
    """Build the writers that emit each finished encounter exactly once and quarantine late events."""
    pieces = _build_hourly_segments(filter_on_time_events(feed, rules))
    return [
        stateful_batch_writer(pieces, location, "encounters", _merge_segments),
        quarantine_writer(feed, location, rules),
    ]


def read_encounters(spark: SparkSession, location: str) -> DataFrame:
    """Read the encounters finished so far."""
    return read_batches(spark, f"{location}/encounters", ENCOUNTER)


def get_provisional_encounters(
    recent_events: DataFrame, location: str, since: int
) -> DataFrame:
    """Return unwritten encounters, assuming no more events arrive. ``recent_events`` starts at the hour ``since``."""
    spark = recent_events.sparkSession
    state = open_state(spark, location, "encounters").read()
    written = read_encounters(spark, location).select(
        "character_name", epoch_seconds(F.col("ended_at")).alias("until")
    )
    if state:
        processed_until = floor_div(F.col("last_second"), HOUR) * HOUR - 1
        written = written.union(
            state["unfinished"].select("character_name", processed_until)
        )
    high_water_marks = (
        written.filter(F.col("until") >= since)
        .groupBy("character_name")
        .agg(F.max("until").alias("until"))
    )
    pieces = _build_hourly_segments(recent_events).join(
        high_water_marks, "character_name", "left"
    )
    unwritten = pieces.filter(
        F.isnull("until") | (F.col("first_second") > F.col("until"))
    ).drop("until")
    return _merge_segments(state, unwritten)[0]


def _build_hourly_segments(events: DataFrame) -> DataFrame:
    """Aggregate events into hourly encounter segments, looking ahead into the next hour to set ``goes_on``."""
    event_seconds = F.unix_seconds(INSTANT)
    subevent = F.col("subevent")
    hour_buckets = F.sequence(
        floor_div(event_seconds - MAX_GAP_SECONDS, HOUR), floor_div(event_seconds, HOUR)
    )
    is_in_hour = F.col("hour") == floor_div(event_seconds, HOUR)
    return (
        deduplicate_events(events.filter(is_event(COMBAT)), subevent)
        .withColumn("hour", F.explode(hour_buckets))
        .groupBy(
            "character_name",
            "hour",
            F.session_window(INSTANT, f"{MAX_GAP_SECONDS} seconds"),
        )
        .agg(
            F.min(event_seconds).alias("first_second"),
            F.max(event_seconds).alias("last_second"),
            F.count_if(is_in_hour).alias("event_count"),
            F.count_if(is_in_hour & (subevent == CAST_SUCCESS)).alias("casts"),
            F.count_if(is_in_hour & (subevent == PARTY_KILL)).alias("party_kills"),
            F.bool_or(~is_in_hour).alias("goes_on"),
        )
        .filter(F.col("event_count") > 0)
        .drop("hour", "session_window")
    )


def _merge_segments(state: Tables, pieces: DataFrame) -> tuple[DataFrame, Tables]:
    if state:
        pieces = pieces.unionByName(state["unfinished"])
    encounter_end = F.when(~F.col("goes_on"), F.col("last_second"))
    hour = floor_div(F.col("first_second"), HOUR)
    encounters = checkpoint(
        scan_in_slices(
            pieces,
            ["character_name"],
            ["first_second"],
            {"later_end": next_value(encounter_end)},
            hour,
        )
        .groupBy("character_name", F.coalesce(encounter_end, "later_end").alias("end"))
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.bool_and("goes_on").alias("goes_on"),
        )
        .drop("end")
    )
    finished = encounters.filter(~F.col("goes_on")).select(
        "character_name",
        from_epoch(F.col("first_second")).alias("started_at"),
        from_epoch(F.col("last_second")).alias("ended_at"),
        *_COUNT_COLUMNS,
    )
    return finished, {"unfinished": encounters.filter("goes_on")}
