"""Per-character analytics. Window functions run over pre-aggregated rows, such as play days, never over raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.clock import epoch_seconds, per_hour
from playledger.functions.events import is_event
from playledger.functions.numbers import (
    floor_div,
    try_cast_long,
    indicator,
    total,
    to_wide_decimal,
)
from playledger.operators.timeline import previous_value
from playledger.rules import BASE_LEVEL, DEFAULT_RULES, FALL_SAMPLE, SUMMON, Rules
from playledger.sessions.fold import Measure, get_session_readings
from playledger.sources.tables import Tables, union_tables

# Maps each demon with a dedicated output column to its summon spell.
DEMON_SPELLS = {
    "imp": "Summon Imp",
    "voidwalker": "Summon Voidwalker",
    "succubus": "Summon Succubus",
    "felhunter": "Summon Felhunter",
}


def compute_daily_progress(sessions: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each character's daily totals, running totals and kill rate over the last ``window_days`` play days."""
    daily_totals = sessions.groupBy(
        "character_name", F.col("started_at").cast("date").alias("play_date")
    ).agg(
        total(to_wide_decimal("session_duration")).alias("seconds"),
        total(to_wide_decimal("kills")).alias("kills"),
        total(to_wide_decimal("levels_gained")).alias("levels"),
    )
    date_window = Window.partitionBy("character_name").orderBy("play_date")
    rolling_window = date_window.rowsBetween(1 - window_days, Window.currentRow)
    return daily_totals.select(
        "character_name",
        "play_date",
        F.count("*").over(date_window).alias("play_day"),
        F.datediff("play_date", F.lag("play_date").over(date_window)).alias(
            "days_since_previous"
        ),
        try_cast_long(F.col("seconds")).alias("day_seconds"),
        try_cast_long(F.col("kills")).alias("day_kills"),
        try_cast_long(F.sum("seconds").over(date_window)).alias("running_seconds"),
        try_cast_long(F.sum("kills").over(date_window)).alias("running_kills"),
        try_cast_long(F.sum("levels").over(date_window) + BASE_LEVEL).alias(
            "character_level"
        ),
        per_hour(
            F.sum("kills").over(rolling_window), F.sum("seconds").over(rolling_window)
        ).alias("recent_kills_per_hour"),
    )


def compute_play_streaks(sessions: DataFrame) -> DataFrame:
    """Summarize each character's streaks of consecutive play days: streak count, longest streak and longest break."""
    date_window = Window.partitionBy("character_name").orderBy("play_date")
    gap_days = F.coalesce(
        F.datediff("play_date", F.lag("play_date").over(date_window)) - 1, F.lit(0)
    ).cast("long")
    return (
        sessions.select(
            "character_name", F.col("started_at").cast("date").alias("play_date")
        )
        .distinct()
        .withColumns(
            {
                "days_off": gap_days,
                "streak": F.unix_date("play_date") - F.row_number().over(date_window),
            }
        )
        .groupBy("character_name", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("play_date").alias("first_date"),
            F.max("days_off").alias("days_off"),
        )
        .groupBy("character_name")
        .agg(
            F.sum("days").alias("play_days"),
            F.count("*").alias("streak_count"),
            F.max("days").alias("longest_streak_days"),
            F.min_by("first_date", F.struct(-F.col("days"), "first_date")).alias(
                "longest_streak_start"
            ),
            F.max("days_off").alias("longest_break_days"),
        )
    )


def compute_merged_playtime(
    sessions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each character's play time after merging overlapping, nested or adjacent sessions into blocks.

    Played sessions are longer than ``min_session_seconds``, so those starting in the same time bucket of that width
    overlap and can be pre-aggregated. The window then processes at most one row per bucket, even for skewed keys.
    """
    start = epoch_seconds(F.col("started_at"))
    duration = to_wide_decimal("session_duration")
    buckets = sessions.groupBy(
        "character_name", floor_div(start, max(rules.min_session_seconds, 1))
    ).agg(
        F.min(start).alias("start"),
        F.max(start + duration).alias("end"),
        F.count("*").alias("sessions"),
        F.sum(duration).alias("recorded"),
    )
    start_window = Window.partitionBy("character_name").orderBy("start")
    follows_gap = F.col("start") > F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("follows_pause", follows_gap)
        .withColumn(
            "block", F.sum(indicator(F.col("follows_pause"))).over(start_window)
        )
        .groupBy("character_name", "block")
        .agg(
            (F.max("end") - F.min("start")).alias("length"),
            F.sum("sessions").alias("sessions"),
            F.sum("recorded").alias("recorded"),
        )
        .groupBy("character_name")
        .agg(
            F.sum("sessions").alias("session_count"),
            F.count("*").alias("block_count"),
            try_cast_long(F.sum("recorded")).alias("recorded_seconds"),
            try_cast_long(F.sum("length")).alias("merged_seconds"),
            try_cast_long(F.max("length")).alias("longest_block_seconds"),
        )
    )


def compute_idle_time(
    events: DataFrame, max_active_gap_seconds: int = 300
) -> DataFrame:
    """Split each session into active and idle time. Fall samples are polled, so they do not count as activity."""
    activity = Measure(
        ~is_event(FALL_SAMPLE), looks={"second_before": previous_value(F.col("second"))}
    )
    gap = F.col("second") - F.col("second_before")
    is_idle = gap > max_active_gap_seconds
    return (
        get_session_readings(events, activity)
        .filter(~F.col("is_login"))
        .groupBy("login_seq", "character_name")
        .agg(
            F.count_if(is_idle).alias("idle_gaps"),
            total(F.when(is_idle, gap)).alias("idle_seconds"),
            total(F.when(~is_idle, gap)).alias("active_seconds"),
            F.max(gap).alias("longest_gap_seconds"),
        )
    )


def build_character_overview(
    staging: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each character's dungeon visits, zones explored, and favourite zone and spell."""
    visits = (
        staging["stg_dungeons"]
        .select("character_name", "start_text", "zone_name")
        .distinct()
    )
    is_explored = (F.col("zone_name") != "") & (
        F.col("duration_seconds") > rules.min_zone_seconds
    )
    dfs_by_kind = {
        "dungeon": visits.select("character_name", "zone_name", F.lit(1)),
        "zone": staging["stg_zones"].select(
            "character_name",
            F.when(is_explored, F.col("zone_name")),
            "duration_seconds",
        ),
        "spell": staging["stg_combat_spells"].select(
            "character_name", "spell_name", "spell_count"
        ),
    }
    is_kind = {
        kind: (F.col("kind") == kind) & F.col("name").isNotNull()
        for kind in dfs_by_kind
    }
    sort_key = F.struct(-F.col("amount"), "name")
    return (
        union_tables(
            {
                kind: df.toDF("character_name", "name", "amount")
                for kind, df in dfs_by_kind.items()
            },
            "kind",
        )
        .filter(F.col("character_name").isNotNull())
        .groupBy("character_name", "kind", "name")
        .agg(F.sum(to_wide_decimal("amount")).alias("amount"))
        .groupBy("character_name")
        .agg(
            total(F.when(is_kind["dungeon"], try_cast_long(F.col("amount")))).alias(
                "dungeon_visits"
            ),
            F.count_if(is_kind["dungeon"]).alias("distinct_dungeons"),
            F.count_if(is_kind["zone"]).alias("zones_explored"),
            F.min(F.when(is_kind["zone"], sort_key))["name"].alias("favourite_zone"),
            F.min(F.when(is_kind["spell"], sort_key))["name"].alias("favourite_spell"),
        )
    )


def count_demon_summons(staged_combat_spells: DataFrame) -> DataFrame:
    """Count each character's summons, in total and by demon."""
    spell = F.col("spell_name")
    cast_count = F.col("spell_count")
    return (
        staged_combat_spells.filter(
            F.col("character_name").isNotNull() & spell.contains(SUMMON)
        )
        .groupBy("character_name")
        .agg(
            total(cast_count).alias("total_summons"),
            *(
                total(F.when(spell == name, cast_count)).alias(demon)
                for demon, name in DEMON_SPELLS.items()
            ),
            total(F.when(~spell.isin(*DEMON_SPELLS.values()), cast_count)).alias(
                "other_summons"
            ),
        )
    )
