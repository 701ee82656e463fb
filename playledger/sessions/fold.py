"""Sessionize events and aggregate per-session metrics.

A session runs from a login through the character's next logout, with no login between. There is no inactivity timeout.
Events are ordered by (event_time, seq) and redeliveries are deduplicated.

Events are projected to a few columns (readings) before any shuffle and ordered by a time-bucketed ``scan``. This avoids
skew: a scripted character, a very long session or a heavily duplicated event is not processed by a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.events import event_epoch_seconds, is_event
from playledger.functions.numbers import try_cast_long
from playledger.operators.timeline import (
    WindowFunction,
    next_value,
    previous_value,
    scan,
)
from playledger.rules import LOGIN, LOGOUT

CHARACTER_KEY = ("character_name",)
EVENT_ORDER = ("second", "seq")
SESSION_KEY = ("login_seq", "character_name", "login_second")

# End reasons for the activity that follows a login. Only a logout produces a finished session.
BY_LOGOUT = "logout"
BY_NEXT_LOGIN = "next_login"
BY_END_OF_DATA = "end_of_data"


@dataclass(frozen=True)
class Measure:
    """Definition of a session metric. Multiple measures can share a single pass over the events.

    ``events`` is the predicate for the events needed besides logins and logouts, and ``readings`` holds the columns
    projected from them. ``looks`` holds window functions over the readings of neighbouring events, and ``amounts``
    holds the per-event expressions to sum for each session.
    The predicate is pushed down to the Parquet reader as long as ``events`` compares columns only with literals.
    """

    events: Column
    readings: Mapping[str, Column] = field(default_factory=dict)
    looks: Mapping[str, WindowFunction] = field(default_factory=dict)
    amounts: Mapping[str, Column] = field(default_factory=dict)


def combine_measures(*measures: Measure) -> Measure:
    """Combine measures into one by ORing their predicates and merging their column definitions."""
    return Measure(
        reduce(or_, (measure.events for measure in measures)),
        {name: expr for measure in measures for name, expr in measure.readings.items()},
        {
            name: window_func
            for measure in measures
            for name, window_func in measure.looks.items()
        },
        {name: expr for measure in measures for name, expr in measure.amounts.items()},
    )


def extract_readings(events: DataFrame, measure: Measure) -> DataFrame:
    """Filter to the events a measure needs and select their character, position, login/logout flags and readings."""
    return events.filter(is_event(LOGIN, LOGOUT) | measure.events).select(
        "character_name",
        event_epoch_seconds().alias("second"),
        "seq",
        is_event(LOGIN).alias("is_login"),
        is_event(LOGOUT).alias("is_logout"),
        *(expr.alias(name) for name, expr in measure.readings.items()),
    )


def assign_sessions(readings: DataFrame, measure: Measure) -> DataFrame:
    """Assign readings to sessions, dropping those recorded while logged out.

    Adds the measure's window columns, ``login_seq``, ``login_second`` and ``ended_by``.
    """
    is_login = F.col("is_login")
    is_logout = F.col("is_logout")
    boundary = F.when(is_login | is_logout, F.struct("is_login", "seq", "second"))
    window_funcs = {
        "last_marker": previous_value(boundary),
        "logout_is_next": next_value(F.when(is_login | is_logout, is_logout)),
    }
    login = F.when(is_login, boundary).otherwise(F.col("last_marker"))
    ended_by = (
        F.when(is_logout | F.col("logout_is_next"), BY_LOGOUT)
        .when(F.col("logout_is_next").isNotNull(), BY_NEXT_LOGIN)
        .otherwise(BY_END_OF_DATA)
    )
    return (
        scan(
            readings,
            CHARACTER_KEY,
            EVENT_ORDER,
            {**window_funcs, **measure.looks},
            distinct=True,
        )
        .filter(login["is_login"])
        .withColumns(
            {
                "login_seq": login["seq"],
                "login_second": login["second"],
                "ended_by": ended_by,
            }
        )
        .drop(*window_funcs)
    )


def get_session_readings(events: DataFrame, measure: Measure) -> DataFrame:
    """Return a measure's readings for finished sessions, including logins and logouts."""
    return assign_sessions(extract_readings(events, measure), measure).filter(
        F.col("ended_by") == BY_LOGOUT
    )


def sum_amounts(measure: Measure) -> Sequence[Column]:
    """Return aggregate expressions that sum a measure's amounts. A sum that overflows 64 bits is null."""
    return [
        try_cast_long(F.sum(expr)).alias(name) for name, expr in measure.amounts.items()
    ]


def compute_session_totals(events: DataFrame, measure: Measure) -> DataFrame:
    """Return one row per finished session with a measure's summed amounts."""
    return (
        get_session_readings(events, measure)
        .groupBy(*SESSION_KEY)
        .agg(*sum_amounts(measure))
    )
