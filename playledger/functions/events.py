"""Predicates and time expressions for the game event table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.chat import OWN_LOOT_MARKER
from playledger.functions.clock import epoch_seconds, seconds_between
from playledger.rules import COMBAT, LOOT, PARTY_KILL, TRACKED_EVENTS, Rules


def is_event(*event_names: str) -> Column:
    """Match events of any of the given types."""
    return F.col("event_name").isin(*event_names)


def is_tracked() -> Column:
    """Match the event types used in sessionization."""
    return is_event(*TRACKED_EVENTS)


def is_combat(subevent: str) -> Column:
    """Match combat log events with the given subevent, regardless of source."""
    return is_event(COMBAT) & (F.col("subevent") == subevent)


def is_own_kill() -> Column:
    """Match kills made by the character, excluding those by its pet or party members."""
    return is_combat(PARTY_KILL) & (F.col("source_guid") == F.col("player_guid"))


def is_own_drop() -> Column:
    """Match chat messages for loot received by the character."""
    return is_event(LOOT) & F.col("message").contains(OWN_LOOT_MARKER)


def event_epoch_seconds() -> Column:
    """Return the event time in epoch seconds."""
    return epoch_seconds(F.col("event_time"))


def arrival_delay_seconds() -> Column:
    """Return the seconds from event time to arrival; negative if the client clock is ahead."""
    return seconds_between(F.col("event_time"), F.col("received_at"))


def is_on_time(rules: Rules) -> Column:
    """Match events whose absolute arrival delay is at most ``rules.max_delay_seconds``."""
    return F.abs(arrival_delay_seconds()) <= rules.max_delay_seconds
