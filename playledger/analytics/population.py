"""Player base metrics: activity, play time distribution, concurrency and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.clock import (
    DAY,
    HOUR,
    end_epoch_seconds,
    epoch_seconds,
    from_epoch,
    week_start,
)
from playledger.functions.numbers import (
    floor_div,
    try_cast_long,
    indicator,
    truncating_div,
    total,
    to_wide_decimal,
)
from playledger.operators.joins import lookup_join
from playledger.operators.timeline import scan, scan_by_range, sum_before
from playledger.runtime import checkpoint

ACTIVE_WINDOW_DAYS = (1, 7, 28)

_HOURS_PER_WEEK = 168

# The Unix epoch fell on a Thursday.
_MONDAY_TO_EPOCH_SECONDS = 3 * DAY


def compute_daily_activity(sessions: DataFrame) -> DataFrame:
    """Compute session totals, new characters and exact 1-, 7- and 28-day active character counts per play date.

    Each character is counted only through its most recent play day, so distinct counts reduce to sums of small histograms.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    age = F.col("age")
    day_window = Window.partitionBy("character_name").orderBy("day")
    histogram = (
        sessions.groupBy(
            "character_name", F.unix_date(F.col("started_at").cast("date")).alias("day")
        )
        .agg(
            F.count("*").alias("sessions"),
            F.sum(to_wide_decimal("session_duration")).alias("seconds"),
        )
        .withColumns(
            {
                "newcomers": indicator(F.lag("day").over(day_window).isNull()),
                "days_covered": F.least(
                    F.lead("day").over(day_window) - F.col("day"),
                    F.lit(max_window_days),
                ),
            }
        )
        .groupBy("day", "days_covered")
        .agg(
            F.count("*").alias("characters"),
            *(F.sum(c).alias(c) for c in ("sessions", "seconds", "newcomers")),
        )
    )
    return (
        histogram.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1))
        )
        .groupBy(F.date_from_unix_date(F.col("day") + age).alias("play_date"))
        .agg(
            total(F.when(age == 0, F.col("sessions"))).alias("session_count"),
            try_cast_long(total(F.when(age == 0, F.col("seconds")))).alias(
                "total_seconds"
            ),
            total(F.when(age == 0, F.col("newcomers"))).alias("new_characters"),
            *(
                total(F.when(age < days, F.col("characters"))).alias(f"active_{days}d")
                for days in ACTIVE_WINDOW_DAYS
            ),
        )
        .filter(F.col("session_count") > 0)
    )


def compute_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute the fraction of each cohort active in each week, with cohorts defined by first play week."""
    weeks_since = F.col("weeks_since")
    active = F.col("active_characters")
    cohort_size = F.max(F.when(weeks_since == 0, active)).over(
        Window.partitionBy("cohort_week")
    )
    return (
        sessions.select("character_name", week_start(F.col("started_at")).alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("character_name"))
        )
        .groupBy(
            "cohort_week",
            truncating_div(F.datediff("week", "cohort_week"), 7)
            .cast("int")
            .alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_characters"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_week",
            weeks_since,
            "cohort_size",
            active,
            (active / F.col("cohort_size")).alias("retention"),
        )
    )


def compute_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """For each date with a session start, compute the peak number of concurrent sessions and when it first occurred."""
    start = F.col("start")
    end = end_epoch_seconds(F.col("start"), F.col("session_duration"))
    sweep_events = F.array(
        *(
            F.struct(second.alias("second"), F.lit(delta).alias("change"))
            for second, delta in (
                (start - F.pmod(start, DAY), 0),
                (start, 1),
                (end, -1),
            )
        )
    )
    deltas = checkpoint(
        sessions.withColumn("start", epoch_seconds(F.col("started_at")))
        .select(F.inline(sweep_events))
        .groupBy("second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    open_sessions = F.col("open_before") + F.col("change")
    return (
        scan(deltas, [], ["second"], {"open_before": sum_before(F.col("change"))})
        .groupBy(floor_div(F.col("second"), DAY))
        .agg(
            F.sum("starts").alias("starts"),
            F.max(open_sessions).alias("peak_sessions"),
            F.min_by("second", F.struct(-open_sessions, "second")).alias("peak_second"),
        )
        .filter(F.col("starts") > 0)
        .withColumn("peak_at", from_epoch(F.col("peak_second")))
        .select(
            F.col("peak_at").cast("date").alias("play_date"), "peak_sessions", "peak_at"
        )
    )


def compute_playtime_by_hour(sessions: DataFrame) -> DataFrame:
    """Compute seconds played and distinct characters by weekday and hour. A session explodes to at most 168 rows."""
    start = F.col("start")
    end = end_epoch_seconds(F.col("start"), F.col("session_duration"))
    hour = F.col("hour_of_week")
    week_seconds = _HOURS_PER_WEEK * HOUR
    first_hour = truncating_div(start, HOUR)
    hours = F.sequence(
        first_hour,
        F.least(truncating_div(end - 1, HOUR), first_hour + _HOURS_PER_WEEK - 1),
    )

    # Cumulative seconds elapsed in this hour-of-week bucket as of the session's start and end.
    elapsed_at_start, elapsed_at_end = (
        truncating_div(ts, week_seconds) * HOUR
        + F.least(F.greatest(ts % week_seconds - hour * HOUR, F.lit(0)), F.lit(HOUR))
        for ts in (start, end)
    )
    return (
        sessions.withColumn(
            "start",
            F.pmod(
                epoch_seconds(F.col("started_at")) + _MONDAY_TO_EPOCH_SECONDS,
                week_seconds,
            ),
        )
        .withColumn("hour", F.explode(hours))
        .withColumn("hour_of_week", (F.col("hour") % _HOURS_PER_WEEK).cast("int"))
        .groupBy(
            (truncating_div(hour, 24) + 1).cast("int").alias("weekday_no"),
            (hour % 24).alias("hour_of_day"),
        )
        .agg(
            F.sum(elapsed_at_end - elapsed_at_start).alias("total_seconds"),
            F.count_distinct("character_name").alias("character_count"),
        )
    )


def count_overlapping_dungeon_visits(
    sessions: DataFrame, staged_dungeons: DataFrame
) -> DataFrame:
    """For each dungeon visit, count other characters' visits to the same dungeon in overlapping sessions.

    A sweep line avoids a self-join: a visit's overlaps are the visits started before its end minus those ended by its
    start. One pass computes this across all characters and per character, then the character's own count is subtracted.
    """
    session_key = ["character_name", "start_text"]
    intervals = sessions.groupBy(*session_key, "started_at").agg(
        F.max("session_duration").alias("length")
    )
    visits = staged_dungeons.select(
        *session_key, F.col("zone_name").alias("dungeon_name")
    ).distinct()
    is_start = F.col("is_start")
    start = epoch_seconds(F.col("started_at"))
    sweep_events = (
        lookup_join(visits, intervals, session_key, "inner")
        .withColumn("among", F.explode(F.array(F.lit(None), "character_name")))
        .withColumn("is_start", F.explode(F.lit([True, False])))
        .withColumn(
            "second",
            F.when(is_start, start).otherwise(
                end_epoch_seconds(start, F.col("length"))
            ),
        )
    )
    window_exprs = {
        "begun": sum_before(indicator(is_start)),
        "ended": sum_before(indicator(~is_start)),
    }
    overlap = F.when(is_start, -F.col("ended")).otherwise(F.col("begun"))
    return (
        scan_by_range(
            sweep_events,
            ["dungeon_name", "among"],
            ["second", "is_start"],
            window_exprs,
        )
        .groupBy("character_name", "started_at", "dungeon_name")
        .agg(
            F.sum(F.when(F.isnull("among"), overlap).otherwise(-overlap)).alias(
                "overlapping_visits"
            )
        )
    )
