"""Jobs that process the game events in ``data_dir``. Jobs that persist results write them under ``output``."""

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.events import is_on_time
from playledger.rules import DEFAULT_RULES, Rules
from playledger.sessions import backfill, quality, records
from playledger.sources.layout import OutputLayout
from playledger.sources.tables import read_events, read_table


def capture_session_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate all events into session records and publish them as the session log, replacing the previous version."""
    session_records = records.build_session_records(
        read_events(spark, data_dir),
        read_table(spark, data_dir, "spell_catalog"),
        rules,
    )
    published = OutputLayout(spark, output).session_log.publish(
        "capture_session_records", {"sessions": session_records}
    )
    return records.format_map_columns(published["sessions"])


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every tracked event to its play session."""
    return records.sessionize(read_events(spark, data_dir))


def session_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start time, duration, starting level, levels gained and quest count."""
    return records.compute_progress(read_events(spark, data_dir))


def gold_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold earned, gold spent and net change per session from consecutive balances."""
    return records.compute_gold_flow(read_events(spark, data_dir))


def zone_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time in seconds per session and zone."""
    return records.compute_zone_dwell(read_events(spark, data_dir))


def zones_entered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones entered during each session."""
    return records.get_zones_entered(read_events(spark, data_dir))


def jump_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jumps per session from the client's fall samples."""
    return records.count_jumps(read_events(spark, data_dir))


def loot_and_crafting(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count items looted and alchemy items crafted per session from chat messages."""
    return records.count_loot_and_crafting(read_events(spark, data_dir), rules)


def kill_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the character's own kills and elite kills per session."""
    return records.count_kills(read_events(spark, data_dir), rules)


def combat_spell_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the character's own casts per session and tracked combat spell."""
    return records.count_combat_spells(read_events(spark, data_dir), rules)


def profession_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count herbs gathered per session, looking up spell IDs in the spell catalog."""
    return records.count_herbs_gathered(
        read_events(spark, data_dir),
        read_table(spark, data_dir, "spell_catalog"),
        rules,
    )


def validate_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy events that session aggregation can't use to quarantine and return their validation errors."""
    invalid_events = quality.find_invalid_events(
        read_events(spark, data_dir), read_table(spark, data_dir, "spell_catalog")
    )
    published = OutputLayout(spark, output).quarantine.publish(
        "validate_events", {"flagged_events": invalid_events}
    )
    return published["flagged_events"].select(
        "seq", "character_name", "event_name", "problem", "deliveries"
    )


def unfinished_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that produce no session record because they have no logout event."""
    return quality.find_unfinished_sessions(read_events(spark, data_dir))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics on duplicate, late and out-of-order events, for tuning streaming watermarks."""
    return quality.compute_delivery_delays(read_events(spark, data_dir))


def late_event_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the session table from on-time events, backfill it with late events and return the changes."""
    events = read_events(spark, data_dir)
    on_time = is_on_time(DEFAULT_RULES)
    table = backfill.open_session_table(
        spark, OutputLayout(spark, output).path("session_extents")
    )
    table.merge(
        "punctual-events", backfill.compute_session_extents(events.filter(on_time))
    )
    return backfill.backfill_sessions(table, events, events.filter(~on_time))
