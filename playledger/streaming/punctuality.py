"""Split the event stream into watermarked on-time events and quarantined late events."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from playledger.functions.clock import HOUR, from_epoch
from playledger.functions.events import event_epoch_seconds, is_on_time
from playledger.rules import Rules
from playledger.schemas import GAME_EVENTS, TEXT, columns
from playledger.sources import files
from playledger.streaming.sinks import (
    Progress,
    foreach_batch_writer,
    read_batches,
    write_idempotent,
)

# Watermarks require a timezone-aware timestamp, so the event's wall-clock time is interpreted as UTC.
INSTANT = "event_instant"

QUARANTINE_TABLE = "set_aside"

# Quarantine reasons. LATE: the receive time is too far from the event time. OVERDUE: the event reached the job after
# the watermark had passed it, which means it is a duplicate unless the feed is out of order.
LATE, OVERDUE = "late", "overdue"

_QUARANTINED_EVENT = StructType([*GAME_EVENTS, *columns(reason=TEXT)])


def to_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a stream timestamp back to its wall-clock time without a time zone."""
    return from_epoch(F.unix_seconds(timestamp))


def drop_heartbeats(feed: DataFrame) -> DataFrame:
    """Remove heartbeat rows and the ``is_heartbeat`` column."""
    return feed.filter(~F.col("is_heartbeat").eqNullSafe(True)).drop("is_heartbeat")


def filter_on_time_events(feed: DataFrame, rules: Rules) -> DataFrame:
    """Keep events that arrive within the allowed delay and apply a watermark that drops none of them.

    One client's clock may be ahead by the maximum delay while another's events lag by the same amount, so the
    watermark delay is just over twice that maximum.
    """
    watermarked = (
        feed.filter(is_on_time(rules))
        .withColumn(INSTANT, F.timestamp_seconds(event_epoch_seconds()))
        .withWatermark(INSTANT, f"{_watermark_delay_seconds(rules)} seconds")
        # The observation blocks predicate pushdown, so every event and heartbeat advances the watermark.
        .observe("punctual", F.count("*").alias("rows"))
    )
    return drop_heartbeats(watermarked)


def deduplicate_events(events: DataFrame, *payload: Column) -> DataFrame:
    """Deduplicate on-time events, keeping only the ID, character, timestamp and ``payload`` columns."""
    return events.select("seq", "character_name", INSTANT, *payload).dropDuplicates(
        ["seq", INSTANT]
    )


def get_recent_events(events: DataFrame, since: int, rules: Rules) -> DataFrame:
    """Return stored on-time events from epoch second ``since`` onward, with ``filter_on_time_events``'s columns."""
    recent_events = events.filter(is_on_time(rules) & (event_epoch_seconds() >= since))
    return recent_events.withColumn(INSTANT, F.timestamp_seconds(event_epoch_seconds()))


def get_open_window_start(
    spark: SparkSession, location: str, rules: Rules
) -> int | None:
    """Return an hour boundary such that all windows starting earlier are written, or None before the first event."""
    watermark = (Progress(spark, location).latest() or {}).get("watermark")
    return None if watermark is None else (watermark // HOUR - 2) * HOUR


def quarantine_reason(rules: Rules, cutoff_seconds: int | None) -> Column:
    """Return ``LATE`` if outside the allowed delay, ``OVERDUE`` if before ``cutoff_seconds``, or null if usable."""
    reason = F.when(~is_on_time(rules), LATE).when(
        event_epoch_seconds() < F.lit(cutoff_seconds), OVERDUE
    )
    return F.when(F.isnotnull("seq"), reason)


def quarantine_writer(feed: DataFrame, location: str, rules: Rules) -> DataStreamWriter:
    """Build the writer that quarantines events excluded by ``filter_on_time_events`` or behind its watermark."""

    def quarantine_batch(events: DataFrame, batch_name: str) -> None:
        progress = Progress(events.sparkSession, location)
        previous_watermark = (progress.before(batch_name) or {}).get("watermark")
        reason = quarantine_reason(
            rules, None if previous_watermark is None else previous_watermark + 1
        )
        batch_watermark = F.max(
            F.when(is_on_time(rules), event_epoch_seconds())
        ) - _watermark_delay_seconds(rules)
        observation = Observation()
        watermark = F.greatest(batch_watermark, F.lit(previous_watermark)).alias(
            "watermark"
        )
        classified = events.observe(observation, watermark).select(
            *GAME_EVENTS.names, reason.alias("reason")
        )
        folder = f"{location}/{QUARANTINE_TABLE}/{batch_name}"
        # The watermark is observed during the write. If an earlier attempt already wrote this batch, compute it directly.
        is_written = files.exists(events.sparkSession, folder)
        write_idempotent(classified.dropna(subset="reason"), folder)
        progress.record(
            batch_name,
            events.agg(watermark).first().asDict() if is_written else observation.get,
        )

    return foreach_batch_writer(feed, location, quarantine_batch, QUARANTINE_TABLE)


def read_quarantined_events(
    spark: SparkSession, location: str, reasons: tuple[str, ...] = (LATE, OVERDUE)
) -> DataFrame:
    """Read the distinct events that the job at this location quarantined for the given reasons."""
    quarantined = read_batches(
        spark, f"{location}/{QUARANTINE_TABLE}", _QUARANTINED_EVENT
    )
    return quarantined.filter(F.col("reason").isin(*reasons)).drop("reason").distinct()


def _watermark_delay_seconds(rules: Rules) -> int:
    return 2 * rules.max_delay_seconds + 1
