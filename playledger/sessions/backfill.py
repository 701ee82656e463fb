"""Backfill a stored session table with late-arriving events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.events import event_epoch_seconds
from playledger.operators.joins import lookup_join
from playledger.runtime import checkpoint, materialize
from playledger.schemas import LONG, TEXT, columns
from playledger.sessions.fold import CHARACTER_KEY, Measure, get_session_readings
from playledger.sources.keyed import KeyedTable

SESSION_EXTENT = columns(
    login_seq=LONG,
    character_name=TEXT,
    logout_second=LONG,
    logout_seq=LONG,
    events=LONG,
    seconds=LONG,
)

_KEY = ["login_seq", "character_name"]


def open_session_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the keyed table that stores the output of ``compute_session_extents``."""
    return KeyedTable(spark, location, SESSION_EXTENT, ["login_seq"])


def compute_session_extents(events: DataFrame) -> DataFrame:
    """Return each session's login, logout position, event count (all event types) and duration."""
    return (
        get_session_readings(events, Measure(F.lit(True)))
        .groupBy(*_KEY)
        .agg(
            F.max("second").alias("logout_second"),
            F.max(F.when(F.col("is_logout"), F.col("seq"))).alias("logout_seq"),
            F.count("*").alias("events"),
            F.max(F.col("second") - F.col("login_second")).alias("seconds"),
        )
    )


def backfill_sessions(
    table: KeyedTable, events: DataFrame, late_events: DataFrame
) -> DataFrame:
    """Recompute affected sessions, merge them into the table and return the inserts, updates and deletes.

    ``events`` must include ``late_events``. Each character is reprocessed only from the last stored logout before its
    first late event. Events are append-only, so a session with the same login, logout and event count is unchanged,
    and the backfill is idempotent.
    """
    logout_position = _position(F.col("logout_second"), F.col("logout_seq"))
    first_late = late_events.groupBy(*CHARACTER_KEY).agg(
        F.min(event_epoch_seconds()).alias("late_second")
    )
    unaffected_sessions = lookup_join(
        table.read(), first_late, CHARACTER_KEY, "inner"
    ).filter("logout_second < late_second")
    start_positions = materialize(
        first_late.unionByName(unaffected_sessions, allowMissingColumns=True)
        .groupBy(*CHARACTER_KEY)
        .agg(F.max(logout_position).alias("start"))
    )

    def filter_to_backfill_range(df: DataFrame, position: Column) -> DataFrame:
        return lookup_join(df, start_positions, CHARACTER_KEY, "inner").filter(
            F.isnull("start") | (position > F.col("start"))
        )

    backfill_events = filter_to_backfill_range(
        events, _position(event_epoch_seconds(), F.col("seq"))
    )
    recomputed = compute_session_extents(
        checkpoint(
            backfill_events.select(*CHARACTER_KEY, "event_time", "seq", "event_name")
        )
    )
    extent = F.struct("logout_second", "logout_seq", "events", "seconds")
    old_sessions = filter_to_backfill_range(table.read(), logout_position).select(
        *_KEY, extent.alias("old")
    )
    new_sessions = recomputed.select(*_KEY, extent.alias("new"))

    old, new = F.col("old"), F.col("new")
    changes = checkpoint(
        old_sessions.join(new_sessions, _KEY, "full").filter(~old.eqNullSafe(new))
    )
    table.merge(
        None,
        changes.filter(new.isNotNull()).select(*_KEY, "new.*"),
        deletes=changes.filter(new.isNull()),
    )
    return changes.select(
        *_KEY,
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
        .alias("change_kind"),
        old["events"].alias("old_events"),
        new["events"].alias("new_events"),
        old["seconds"].alias("old_seconds"),
        new["seconds"].alias("new_seconds"),
    )


def _position(second: Column, seq: Column) -> Column:
    return F.struct(second.alias("second"), seq.alias("seq"))
