"""The five dashboard reports, computed for all characters from a mapping of production tables by name."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import format_duration, epoch_seconds, timestamp_ntz_lit
from playledger.functions.numbers import truncating_div, to_wide_decimal
from playledger.operators.joins import lookup_join
from playledger.operators.timeline import scan, scan_by_range, sum_before
from playledger.rules import BASE_LEVEL, DEFAULT_RULES, Rules
from playledger.sources.tables import Tables
from playledger.warehouse.production import SESSION_KEY

# Maps each cleaned session counter to its lifetime total column, in report order.
_LIFETIME_SUMS = {
    "monster_kills": "total_monster_kills",
    "monster_elite_kills": "total_monster_elite_kills",
    "items_looted": "total_items_looted",
    "quests_completed": "total_quests_completed",
    "total_gold_earned": "total_gold_earned",
    "total_gold_spent": "total_gold_spent",
    "shadow_bolts_casts": "total_shadow_bolts_casts",
    "demons_summoned": "total_demons_summoned",
    "alchemy_creations": "total_alchemy_creations",
    "herb_gathered": "total_herb_gathered",
    "jump_count": "total_jump_count",
}


def session_report(production: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one cleaned row per session.

    ``adventure_day`` is the row number per character, ordered by start time and then by the remaining columns.
    """
    return _numbered_sessions(production, rules, scan_by_range)


def spell_report(production: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return total casts per character and combat spell, ordered by character and spell name."""
    return sum_casts_per_spell(production["session_combat_spells"])


def zone_report(production: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return total duration per character and zone, longest first.

    Excludes flyovers (short visits) and zones recorded as a dungeon for any character.
    """
    visits = production["session_zones"].filter(
        F.col("duration_seconds") > rules.min_zone_seconds
    )
    return _order_by_duration_desc(
        exclude_dungeons(_sum_duration_by(visits, "zone"), production), "zone"
    )


def dungeon_report(production: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return total duration per character and dungeon, longest first, with no minimum visit duration."""
    return _order_by_duration_desc(
        _sum_duration_by(production["session_dungeons"], "dungeon"), "dungeon"
    )


def totals_report(production: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return lifetime metrics per character. A sum is null if all its inputs are null or it overflows 64 bits."""
    duration = F.col("session_duration_seconds")
    avg_duration = truncating_div(F.sum(to_wide_decimal(duration)), F.count("*"))
    max_duration = F.max(duration)
    return (
        _clean_sessions(production, rules)
        .groupBy("character_name")
        .agg(
            (F.sum("levels_gained") + BASE_LEVEL).alias("character_level"),
            avg_duration.alias("avg_session_duration_seconds"),
            format_duration(avg_duration).alias("avg_session_duration_text"),
            max_duration.alias("longest_session_seconds"),
            format_duration(max_duration).alias("longest_session_text"),
            *(
                F.try_sum(counter).alias(name)
                for counter, name in _LIFETIME_SUMS.items()
            ),
        )
    )


REPORTS: dict[str, Callable[[Tables, Rules], DataFrame]] = {
    report.__name__: report
    for report in (
        session_report,
        spell_report,
        zone_report,
        dungeon_report,
        totals_report,
    )
}


def filter_by_character(production: Tables, character: str | None) -> Tables:
    """Filter the production tables to one character, or return them unchanged if ``character`` is None.

    The unfiltered dungeon visits are kept as ``known_dungeons``, since identifying dungeons needs all characters.
    """
    if character is None:
        return production
    filtered = {
        name: df.filter(F.col("character_name") == character)
        for name, df in production.items()
    }
    return filtered | (
        {"known_dungeons": production["session_dungeons"]}
        if "session_dungeons" in production
        else {}
    )


def build_reports(
    production: Tables, rules: Rules = DEFAULT_RULES, character: str | None = None
) -> Tables:
    """Build the five reports, keyed by name, optionally filtered to one character."""
    return {
        name: report(filter_by_character(production, character), rules)
        for name, report in REPORTS.items()
    }


def build_report_views(production: Tables, rules: Rules = DEFAULT_RULES) -> Tables:
    """Build the reports as query plans that let a later character filter be pushed down to the stored tables.

    Sessions are numbered in hourly buckets here, so only rows in oversized buckets are sorted up front.
    """
    hourly_scan = partial(scan, second=epoch_seconds(F.col("session_date_time")))
    lazy_reports = {
        **REPORTS,
        "session_report": partial(_numbered_sessions, scanner=hourly_scan),
    }
    return {name: report(production, rules) for name, report in lazy_reports.items()}


def sum_casts_per_spell(session_spells: DataFrame) -> DataFrame:
    """Sum the casts in a combat or profession spell table, grouped and ordered by character and spell name."""
    return (
        _drop_null_characters(session_spells)
        .groupBy("character_name", "spell_name")
        .agg(F.sum("spell_count").alias("total_spell_count"))
        .orderBy("character_name", "spell_name")
    )


def exclude_dungeons(df: DataFrame, production: Tables) -> DataFrame:
    """Drop rows whose ``zone_name`` is recorded as a dungeon for any character."""
    visits = production.get("known_dungeons", production["session_dungeons"])
    return lookup_join(
        df,
        visits.select(F.col("dungeon_name").alias("zone_name")).distinct(),
        ["zone_name"],
        "left_anti",
    )


def get_reported_sessions(
    production: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the sessions included in the session and totals reports."""
    return _drop_null_characters(production["session_data"]).filter(
        F.col("session_duration_seconds") > rules.min_session_seconds
    )


def with_herb_casts(
    sessions: DataFrame, production: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add total ``herb_casts`` per session, or null if there are none. Aggregating before the join avoids fan-out."""
    herb_casts = (
        production["session_profession_spells"]
        .filter(F.col("spell_name").isin(list(rules.profession_spells)))
        .dropna(subset=SESSION_KEY)
        .groupBy(*SESSION_KEY)
        .agg(F.sum("spell_count").alias("herb_casts"))
    )
    return lookup_join(sessions, herb_casts, SESSION_KEY)


def _numbered_sessions(
    production: Tables, rules: Rules, scanner: Callable[..., DataFrame]
) -> DataFrame:
    sessions = _clean_sessions(production, rules).fillna({"herb_gathered": 0})
    value_cols = sessions.columns[1:]
    numbered = scanner(
        sessions, ["character_name"], value_cols, {"earlier": sum_before(F.lit(1))}
    )
    return numbered.select(
        "character_name", (F.col("earlier") + 1).alias("adventure_day"), *value_cols
    )


def _clean_sessions(production: Tables, rules: Rules) -> DataFrame:
    """Zero out gold from the period of faulty tracking, and fill in herb and jump counts missing from older clients."""

    def valid_gold_or_zero(gold_col: str) -> Column:
        return F.when(
            F.col("session_date_time") > timestamp_ntz_lit(rules.gold_valid_after),
            F.col(gold_col),
        ).otherwise(0.0)

    return with_herb_casts(
        get_reported_sessions(production, rules), production, rules
    ).select(
        *SESSION_KEY,
        "session_duration_seconds",
        format_duration(F.col("session_duration_seconds")).alias(
            "session_duration_text"
        ),
        "monster_kills",
        "monster_elite_kills",
        "items_looted",
        "levels_gained",
        "quests_completed",
        valid_gold_or_zero("gold_earned").alias("total_gold_earned"),
        valid_gold_or_zero("gold_spent").alias("total_gold_spent"),
        "shadow_bolts_casts",
        "demons_summoned",
        "alchemy_creations",
        F.coalesce("herbs_gathered", "herb_casts").alias("herb_gathered"),
        F.coalesce("jump_count", F.lit(0)).alias("jump_count"),
    )


def _drop_null_characters(df: DataFrame) -> DataFrame:
    return df.filter(F.col("character_name").isNotNull())


def _sum_duration_by(visits: DataFrame, area_type: str) -> DataFrame:
    seconds = F.try_sum("duration_seconds")
    return (
        _drop_null_characters(visits)
        .groupBy("character_name", f"{area_type}_name")
        .agg(
            seconds.alias(f"{area_type}_duration_seconds"),
            format_duration(seconds).alias(f"{area_type}_duration_text"),
        )
    )


def _order_by_duration_desc(durations: DataFrame, area_type: str) -> DataFrame:
    return durations.orderBy(
        "character_name", F.desc(f"{area_type}_duration_seconds"), f"{area_type}_name"
    )
