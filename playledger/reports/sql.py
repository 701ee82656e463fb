"""Reference DuckDB SQL for the report jobs, run over the input tables. Tests compare its results with job output."""

from playledger.warehouse.sql import REFRESH_PRODUCTION, fit


def format_duration(seconds: str) -> str:
    """Return SQL that formats an integer seconds expression as hours and minutes."""
    return f"format('{{}}h {{}}m', ({seconds})::BIGINT // 3600, ({seconds})::BIGINT % 3600 // 60)"


_HERB_CASTS = f"""(
    SELECT character_name, session_date_time, sum(spell_count)::BIGINT AS casts
    FROM {fit("stg_profession_spells")} WHERE spell_name = 'Herb Gathering' GROUP BY ALL
)"""

_CLEANED = f"""(
    SELECT s.* EXCLUDE (jump_count), coalesce(jump_count, 0) AS jumps, coalesce(herbs_gathered, casts) AS herbs,
           if(session_date_time > TIMESTAMP '2025-11-05', gold_earned, 0) AS earned,
           if(session_date_time > TIMESTAMP '2025-11-05', gold_spent, 0) AS spent
    FROM ({REFRESH_PRODUCTION}) s LEFT JOIN {_HERB_CASTS} USING (character_name, session_date_time)
    WHERE character_name IS NOT NULL AND session_duration_seconds > 480
)"""

_SESSION_VALUES = (
    "session_date_time,session_duration_seconds,session_duration_text,monster_kills,monster_elite_kills,items_looted,"
    "levels_gained,quests_completed,total_gold_earned,total_gold_spent,shadow_bolts_casts,demons_summoned,"
    "alchemy_creations,herb_gathered,jump_count"
)

SESSION_REPORT = f"""
SELECT character_name, row_number() OVER (
           PARTITION BY character_name ORDER BY {_SESSION_VALUES.replace(",", " NULLS FIRST, ")} NULLS FIRST
       ) AS adventure_day, {_SESSION_VALUES}
FROM (
    SELECT *, {format_duration("session_duration_seconds")} AS session_duration_text, earned AS total_gold_earned,
           spent AS total_gold_spent, coalesce(herbs, 0) AS herb_gathered, jumps AS jump_count
    FROM {_CLEANED}
)
"""

SPELL_REPORT = f"""
SELECT character_name, spell_name, sum(spell_count)::BIGINT AS total_spell_count
FROM {fit("stg_combat_spells")} WHERE character_name IS NOT NULL GROUP BY ALL
"""

PROFESSION_REPORT = f"""
SELECT character_name, spell_name, sum(spell_count)::BIGINT AS total_spell_count
FROM {fit("stg_profession_spells")} WHERE character_name IS NOT NULL GROUP BY ALL
"""

REPORT_EXCLUSIONS = f"""
SELECT character_name, coalesce(COLUMNS(* EXCLUDE character_name), 0) AS '\\0'
FROM (
    SELECT character_name, count(*) FILTER (is_reported) AS reported_sessions,
           count(*) FILTER (is_zeroed) AS zeroed_gold_sessions,
           sum(gold_earned) FILTER (is_zeroed AND isfinite(gold_earned)) AS zeroed_gold_earned,
           sum(gold_spent) FILTER (is_zeroed AND isfinite(gold_spent)) AS zeroed_gold_spent,
           count(*) FILTER (NOT is_reported) AS short_sessions,
           sum(kills) FILTER (NOT is_reported)::BIGINT AS unreported_kills,
           sum(levels_gained) FILTER (NOT is_reported)::BIGINT AS unreported_levels
    FROM (
        SELECT *, (session_duration > 480) IS TRUE AS is_reported,
               is_reported AND (session_date_time > '2025-11-05') IS NOT TRUE AS is_zeroed
        FROM {fit("stg_sessions")}
    ) GROUP BY ALL
) FULL JOIN (
    SELECT character_name, count(*) AS flyovers, sum(duration_seconds)::BIGINT AS flyover_seconds
    FROM {fit("stg_zones")} ANTI JOIN {fit("stg_dungeons")} USING (zone_name)
    WHERE duration_seconds <= 180 GROUP BY ALL
) USING (character_name) WHERE character_name IS NOT NULL
"""

HERB_COUNTER_AUDIT = f"""
SELECT date_trunc('week', session_date_time)::DATE AS week_start,
       count(*) FILTER (counter = coalesce(casts, 0)) AS agreeing_sessions,
       count(*) FILTER (counter <> coalesce(casts, 0)) AS disagreeing_sessions,
       count(casts) FILTER (counter IS NULL) AS backfilled_sessions,
       count(*) - count(coalesce(counter, casts)) AS unknown_sessions,
       coalesce(sum(casts) FILTER (counter IS NULL), 0)::BIGINT AS backfilled_herbs,
       count(*) FILTER (records > 1) AS repeated_sessions
FROM (
    SELECT character_name, session_date_time, count(*) AS records,
           if(bool_or(herb_gathering IS NULL), NULL, sum(herb_gathering)) AS counter
    FROM {fit("stg_sessions")} WHERE character_name IS NOT NULL AND session_date_time IS NOT NULL
    GROUP BY ALL HAVING max(session_duration) > 480
) LEFT JOIN {_HERB_CASTS} USING (character_name, session_date_time) GROUP BY ALL
"""

ZONE_REPORT = f"""
SELECT character_name, zone_name, sum(duration_seconds)::BIGINT AS zone_duration_seconds,
       {format_duration("sum(duration_seconds)")} AS zone_duration_text
FROM {fit("stg_zones")} ANTI JOIN {fit("stg_dungeons")} USING (zone_name)
WHERE character_name IS NOT NULL AND duration_seconds > 180 GROUP BY ALL
"""

DUNGEON_REPORT = f"""
SELECT character_name, zone_name AS dungeon_name, sum(duration_seconds)::BIGINT AS dungeon_duration_seconds,
       {format_duration("sum(duration_seconds)")} AS dungeon_duration_text
FROM {fit("stg_dungeons")} WHERE character_name IS NOT NULL GROUP BY ALL
"""

DATABASE_REPORT_EXPORT = DUNGEON_REPORT

TOTALS_REPORT = f"""
SELECT character_name, (1 + sum(levels_gained))::BIGINT AS character_level,
       (sum(session_duration_seconds) // count(*))::BIGINT AS avg_session_duration_seconds,
       {format_duration("avg_session_duration_seconds")} AS avg_session_duration_text,
       max(session_duration_seconds) AS longest_session_seconds,
       {format_duration("longest_session_seconds")} AS longest_session_text,
       sum(COLUMNS('monster_kills|monster_elite_kills|items_looted|quests_completed'))::BIGINT AS 'total_\\0',
       sum(earned) AS total_gold_earned, sum(spent) AS total_gold_spent,
       sum(COLUMNS('shadow_bolts_casts|demons_summoned|alchemy_creations'))::BIGINT AS 'total_\\0',
       sum(herbs)::BIGINT AS total_herb_gathered, sum(jumps)::BIGINT AS total_jump_count
FROM {_CLEANED} GROUP BY character_name
"""

# Maps each report name to its query and summary metric column.
_REPORTS = {
    "session_report": (SESSION_REPORT, "session_duration_seconds"),
    "spell_report": (SPELL_REPORT, "total_spell_count"),
    "zone_report": (ZONE_REPORT, "zone_duration_seconds"),
    "dungeon_report": (DUNGEON_REPORT, "dungeon_duration_seconds"),
    "totals_report": (TOTALS_REPORT, "total_monster_kills"),
}

EXPORT_MANIFEST = " UNION ALL ".join(
    f"""SELECT '{name}' AS report_name, count(*) AS exported_rows,
               (SELECT string_agg(column_name, ',') FROM (DESCRIBE {query})) AS header_line
        FROM ({query})""" for name, (query, _) in _REPORTS.items()
)

NAMED_REPORTS_FOR_CHARACTER = f"""
WITH busiest AS (SELECT character_name FROM ({SESSION_REPORT}) GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS report_name, b.character_name, count(r.character_name) AS row_count,
               coalesce(sum({metric_col}), 0)::BIGINT AS measure_sum
        FROM busiest b LEFT JOIN ({query}) r ON r.character_name = b.character_name GROUP BY b.character_name"""
    for name, (query, metric_col) in _REPORTS.items()
)
