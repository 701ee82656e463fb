"""DuckDB reference queries over the input tables. Tests compare their results with the warehouse jobs' output."""

_PARSED_START_EXPR = "try_strptime(start_text, '%Y-%m-%d %H:%M:%S')"
START_TIMESTAMP_EXPR = f"(CASE WHEN strftime({_PARSED_START_EXPR}, '%Y-%m-%d %H:%M:%S') = start_text AND year({_PARSED_START_EXPR}) > 0 THEN {_PARSED_START_EXPR} END)"

PLAYED_SESSIONS = f"""(
    SELECT *, {START_TIMESTAMP_EXPR} AS started_at FROM stg_sessions
    WHERE character_name IS NOT NULL AND {START_TIMESTAMP_EXPR} IS NOT NULL AND session_duration > 480
)"""

_SESSION_COUNTERS = "kills, elite_kills, items_looted, levels_gained, quests_turned_in, alchemy_creations, herb_gathering"

# Staging table -> (backup dataset name, entry name column, 32-bit integer columns, control column).
_TABLE_SPECS = {
    "stg_sessions": ("Sessions", "''", _SESSION_COUNTERS, "session_duration"),
    "stg_zones": ("ZoneDurations", "zone_name", "0", "duration_seconds"),
    "stg_dungeons": ("Dungeons", "zone_name", "0", "duration_seconds"),
    "stg_combat_spells": ("CombatSpells", "spell_name", "spell_count", "spell_count"),
    "stg_profession_spells": (
        "professionSpells",
        "spell_name",
        "spell_count",
        "spell_count",
    ),
}


def _build_validation_subquery(table: str) -> str:
    _, name_col, int_cols, _ = _TABLE_SPECS[table]
    return f"""(
    SELECT *, {START_TIMESTAMP_EXPR} AS session_date_time, CASE
        WHEN start_text IS NOT NULL AND {START_TIMESTAMP_EXPR} IS NULL THEN 'bad_start'
        WHEN length(character_name) > 255 OR length({name_col}) > 255 THEN 'long_name'
        WHEN greatest({int_cols}) > 2147483647 OR least({int_cols}) < -2147483648 THEN 'overflow' END AS reason
    FROM {table})"""


def fit(table: str) -> str:
    """Build a subquery that selects a staging table's valid rows, with their ``session_date_time``."""
    return f"(SELECT * FROM {_build_validation_subquery(table)} WHERE reason IS NULL)"


VALIDATE_STAGING = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, character_name, start_text, reason FROM {_build_validation_subquery(table)} WHERE reason IS NOT NULL"
    for table in _TABLE_SPECS
)

REFRESH_PRODUCTION = f"""
SELECT character_name, session_date_time, session_duration AS session_duration_seconds, kills::INT AS monster_kills,
       elite_kills::INT AS monster_elite_kills, items_looted::INT AS items_looted, levels_gained::INT AS levels_gained,
       quests_turned_in::INT AS quests_completed, gold_earned, gold_spent, shadow_bolts_casts, demons_summoned,
       alchemy_creations::INT AS alchemy_creations, herb_gathering::INT AS herbs_gathered, jump_count
FROM {fit("stg_sessions")} LEFT JOIN (
    SELECT character_name, start_text,
           coalesce(sum(spell_count) FILTER (spell_name = 'Shadow Bolt'), 0)::BIGINT AS shadow_bolts_casts,
           coalesce(sum(spell_count) FILTER (contains(spell_name, 'Summon')), 0)::BIGINT AS demons_summoned
    FROM {fit("stg_combat_spells")} GROUP BY ALL
) USING (character_name, start_text)
"""

REFRESH_CHILD_TABLES = " UNION ALL ".join(
    f"""SELECT 'session_{kind}' AS table_name, character_name, session_date_time,
               {_TABLE_SPECS[f"stg_{kind}"][1]} AS entry_name, {_TABLE_SPECS[f"stg_{kind}"][3]} AS amount
        FROM {fit(f"stg_{kind}")}""" for kind in ("zones", "dungeons", "combat_spells")
)

# Expected result immediately after a refresh, when there must be no missing or surplus rows.
REFRESH_RECONCILIATION = " UNION ALL ".join(
    f"""SELECT '{table.replace("sessions", "data").replace("stg", "session")}' AS table_name, count(*) AS staged_rows,
               count(*) - count(reason) AS published_rows, count(reason) AS quarantined_rows,
               0::BIGINT AS missing_rows, 0::BIGINT AS surplus_rows, 'current' AS status
        FROM {_build_validation_subquery(table)}"""
    for table in _TABLE_SPECS
)

BACKUP_SNAPSHOT = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, count(*) AS row_count,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
               count(DISTINCT character_name) AS character_count, coalesce(sum({control_col}), 0)::BIGINT AS measure_sum
        FROM {table}""" for table, (dataset, _, _, control_col) in _TABLE_SPECS.items()
)

DATABASE_STAGING_LOAD = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, character_name, count(*) AS row_count,
               coalesce(sum({control_col}), 0)::BIGINT AS measure_sum
        FROM {table} GROUP BY character_name"""
    for table, (_, _, _, control_col) in _TABLE_SPECS.items()
)


def _build_consistency_query(table: str, map_col: str, condition: str = "true") -> str:
    _, name_col, _, amount_col = _TABLE_SPECS[table]
    return f"""
SELECT '{table}' AS table_name, coalesce(p.character_name, c.character_name) AS character_name,
       coalesce(p.start_text, c.start_text) AS start_text, coalesce(p.entry_name, c.entry_name) AS entry_name,
       parent_total, child_total
FROM (
    SELECT character_name, start_text, entry_name, sum(amount)::BIGINT AS parent_total
    FROM (
        SELECT character_name, start_text, entry.key AS entry_name,
               arg_max(TRY_CAST(entry.value AS BIGINT), entry.id) AS amount,
               bool_and(entry.type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(entry.value AS BIGINT) IS NOT NULL) AS is_whole
        FROM (
            SELECT *, row_number() OVER () AS record, TRY_CAST('{{' || {map_col} || '}}' AS JSON) AS object
            FROM stg_sessions WHERE NOT ends_with(rtrim({map_col}), ',')
        ), json_each(object) entry
        GROUP BY record, character_name, start_text, entry.key QUALIFY bool_and(is_whole) OVER (PARTITION BY record)
    ) WHERE {condition} GROUP BY ALL
) p FULL JOIN (
    SELECT character_name, start_text, {name_col} AS entry_name, sum({amount_col})::BIGINT AS child_total
    FROM {table} GROUP BY ALL
) c ON p.character_name IS NOT DISTINCT FROM c.character_name AND p.start_text IS NOT DISTINCT FROM c.start_text
   AND p.entry_name = c.entry_name
WHERE parent_total IS DISTINCT FROM child_total
"""


STAGING_CONSISTENCY_AUDIT = " UNION ALL ".join(
    [
        _build_consistency_query("stg_zones", "zone_durations"),
        _build_consistency_query(
            "stg_dungeons",
            "zone_durations",
            "entry_name IN (SELECT dungeon_name FROM dungeon_list)",
        ),
        _build_consistency_query("stg_combat_spells", "spell_combat_count"),
        _build_consistency_query("stg_profession_spells", "spell_profession_count"),
    ]
)

INCREMENTAL_TOTALS_MERGE = f"""
WITH played AS (SELECT *, date_trunc('month', started_at)::DATE AS batch_month FROM {PLAYED_SESSIONS})
SELECT m.character_name, m.batch_month,
       CASE WHEN min(p.batch_month) = m.batch_month THEN 'insert' ELSE 'update' END AS change_kind,
       count(*) AS session_count, sum(session_duration)::BIGINT AS total_seconds,
       coalesce(sum(kills), 0)::BIGINT AS total_kills, max(session_duration) AS longest_seconds,
       (sum(session_duration) // count(*))::BIGINT AS avg_seconds,
       (1 + coalesce(sum(levels_gained), 0))::BIGINT AS character_level
FROM (SELECT DISTINCT character_name, batch_month FROM played) m
JOIN played p ON p.character_name = m.character_name AND p.batch_month <= m.batch_month
GROUP BY m.character_name, m.batch_month
"""
