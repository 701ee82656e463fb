"""Level progression analytics: level history, leveling pace and milestones."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import from_epoch
from playledger.functions.events import event_epoch_seconds, is_event
from playledger.functions.numbers import to_wide_decimal
from playledger.operators.ranking import MEDIAN, exact_quantiles
from playledger.operators.timeline import next_value, previous_value, scan, sum_before
from playledger.rules import BASE_LEVEL, LEVEL_UP, LOGIN
from playledger.runtime import checkpoint
from playledger.sessions.fold import (
    CHARACTER_KEY,
    EVENT_ORDER,
    Measure,
    get_session_readings,
)

MILESTONES = (10, 20, 30, 40, 50, 60)


def build_level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each character's level changes, up or down. Current rows have a null ``valid_to``."""
    level = F.col("player_level")
    level_events = events.filter(is_event(LOGIN, LEVEL_UP) & level.isNotNull()).select(
        "character_name", event_epoch_seconds().alias("second"), "seq", level
    )
    lagged = scan(
        level_events,
        CHARACTER_KEY,
        EVENT_ORDER,
        {"level_before": previous_value(level)},
        distinct=True,
    )
    changes = checkpoint(lagged.filter(~level.eqNullSafe(F.col("level_before"))))
    window_exprs = {
        "earlier_versions": sum_before(F.lit(1)),
        "next_second": next_value(F.col("second")),
    }
    return scan(changes, CHARACTER_KEY, EVENT_ORDER, window_exprs).select(
        "character_name",
        (F.col("earlier_versions") + 1).alias("version_no"),
        level,
        from_epoch(F.col("second")).alias("valid_from"),
        from_epoch(F.col("next_second")).alias("valid_to"),
    )


def compute_leveling_pace(events: DataFrame) -> DataFrame:
    """Summarize the play time taken to reach each level from the previous level-up, excluding time offline."""
    level = F.col("player_level")
    elapsed = F.col("second") - F.col("login_second")
    session_readings = get_session_readings(
        events, Measure(is_event(LEVEL_UP), readings={"player_level": level})
    )
    level_ups_and_logouts = checkpoint(session_readings.filter(~F.col("is_login")))

    window_exprs = {"earlier_sessions": sum_before(F.when(F.col("is_logout"), elapsed))}
    level_ups = checkpoint(
        scan(level_ups_and_logouts, CHARACTER_KEY, EVENT_ORDER, window_exprs)
        .filter(~F.col("is_logout"))
        .select(
            "character_name",
            *EVENT_ORDER,
            level,
            (F.col("earlier_sessions") + elapsed).alias("played")
        )
    )
    level_durations = (
        scan(
            level_ups,
            CHARACTER_KEY,
            EVENT_ORDER,
            {"before": previous_value(F.struct(level, "played"))},
        )
        .filter(level.cast("long") - F.col("before.player_level") == 1)
        .select(level, (F.col("played") - F.col("before.played")).alias("seconds"))
    )
    quantiles = {"median_seconds": MEDIAN, "p90_seconds": Fraction(9, 10)}
    duration_stats = exact_quantiles(
        level_durations, ["player_level"], "seconds", quantiles
    )
    return duration_stats.withColumnsRenamed(
        {"row_count": "climb_count", "mean": "mean_seconds"}
    )


def compute_level_milestones(
    sessions: DataFrame, milestones: Sequence[int] = MILESTONES
) -> DataFrame:
    """Compute how many characters that started at level 1 reach each milestone, and the median days taken."""
    play_date = F.col("started_at").cast("date")
    level_reached = to_wide_decimal("start_level") + F.coalesce(
        "levels_gained", F.lit(0)
    )
    days_to_milestones = [
        F.struct(
            F.lit(milestone).alias("milestone"),
            F.datediff(
                F.min(F.when(level_reached >= milestone, play_date)), F.min(play_date)
            ).alias("days"),
        )
        for milestone in milestones
    ]
    new_characters = checkpoint(
        sessions.groupBy("character_name")
        .agg(
            F.min("start_level").alias("first_level"),
            F.array(*days_to_milestones).alias("waits"),
        )
        .filter(F.col("first_level") == BASE_LEVEL)
    )
    reached_milestones = new_characters.select(F.inline("waits")).dropna()
    reached_count = F.coalesce("row_count", F.lit(0))
    return (
        new_characters.agg(F.count("*").alias("beginners"))
        .withColumn("milestone", F.explode(F.lit(list(milestones))))
        .join(
            exact_quantiles(
                reached_milestones, ["milestone"], "days", {"median_days": MEDIAN}
            ),
            "milestone",
            "left",
        )
        .select(
            "milestone",
            "beginners",
            reached_count.alias("reached"),
            F.try_divide(reached_count, F.col("beginners")).alias("reached_share"),
            "median_days",
        )
    )
