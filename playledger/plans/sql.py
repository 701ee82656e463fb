"""DuckDB SQL equivalents of the end-to-end jobs, written against the input tables."""

from playledger.reports import sql as reports
from playledger.reports.sql import format_duration
from playledger.sessions.sql import ZONE_DWELL
from playledger.warehouse.sql import START_TIMESTAMP_EXPR, fit

EVENTS_TO_REPORTS = f"""
SELECT character_name, zone_name, sum(duration_seconds)::BIGINT AS zone_duration_seconds,
       {format_duration("sum(duration_seconds)")} AS zone_duration_text
FROM ({ZONE_DWELL}) ANTI JOIN dungeon_list ON zone_name = dungeon_name
WHERE duration_seconds > 180 AND length(character_name) <= 255 AND length(zone_name) <= 255
GROUP BY ALL
"""

# Maps each staging table to its backup dataset name and production table name.
_STAGING_TARGETS = {
    "stg_sessions": ("Sessions", "session_data"),
    "stg_zones": ("ZoneDurations", "session_zones"),
    "stg_dungeons": ("Dungeons", "session_dungeons"),
    "stg_combat_spells": ("CombatSpells", "session_combat_spells"),
    "stg_profession_spells": ("professionSpells", None),
}
_REPORTS = (
    "session_report",
    "spell_report",
    "zone_report",
    "dungeon_report",
    "totals_report",
)
_DATASETS = {
    **{
        name: table
        for table, (backup, _) in _STAGING_TARGETS.items()
        for name in (table, backup)
    },
    **{
        production: fit(table)
        for table, (_, production) in _STAGING_TARGETS.items()
        if production
    },
    **{name: f"({getattr(reports, name.upper())})" for name in _REPORTS},
}
_DATASET_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS held, count(DISTINCT character_name) AS names FROM {relation}"
    for name, relation in _DATASETS.items()
)

PURGE_INACTIVE_CHARACTERS = f"""
WITH expired AS (
    SELECT character_name
    FROM ({" UNION ALL ".join(f"SELECT character_name, start_text FROM {table}" for table in _STAGING_TARGETS)})
    GROUP BY ALL HAVING max({START_TIMESTAMP_EXPR}) < TIMESTAMP '2025-11-01'
), {", ".join(f"kept_{table} AS (FROM {table} ANTI JOIN expired USING (character_name))" for table in _STAGING_TARGETS)}
SELECT dataset, b.held AS rows_before, a.held AS rows_after, b.names AS characters_before, a.names AS characters_after
FROM ({_DATASET_COUNTS}) b
JOIN (WITH {", ".join(f"{table} AS (FROM kept_{table})" for table in _STAGING_TARGETS)} {_DATASET_COUNTS}) a USING (dataset)
"""
