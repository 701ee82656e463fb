"""DuckDB reference queries over the input tables. Tests compare their results with the session jobs' output."""

ON_TIME = "abs(epoch(received_at - event_time)) <= 3600"
OWN_KILL = "(event_name = 'COMBAT_LOG_EVENT_UNFILTERED' AND subevent = 'PARTY_KILL' AND source_guid = player_guid)"
TRACKED = """event_name IN (
    'PLAYER_LOGIN', 'PLAYER_MONEY', 'PLAYER_LEVEL_UP', 'QUEST_TURNED_IN',
    'CHAT_MSG_LOOT', 'COMBAT_LOG_EVENT_UNFILTERED',
    'UNIT_SPELLCAST_SUCCEEDED', 'ZONE_CHANGED_NEW_AREA', 'PLAYER_LOGOUT', 'FALL_SAMPLE')"""


def with_sessions(condition: str = "true") -> str:
    """Build CTEs for event order, sessions, zone stays and balance changes over events matching ``condition``."""
    return f"""
WITH ordered AS (
    SELECT *, epoch(event_time)::BIGINT AS clock,
           row_number() OVER (PARTITION BY character_name ORDER BY event_time, seq) AS place
    FROM (SELECT DISTINCT * FROM game_events WHERE {condition})
), markers AS (
    SELECT *, lead(event_name) OVER w AS next_name, lead(place) OVER w AS next_place,
           lead(clock) OVER w AS next_clock, lead(money_copper) OVER w AS next_copper
    FROM ordered WHERE event_name IN ('PLAYER_LOGIN', 'PLAYER_LOGOUT')
    WINDOW w AS (PARTITION BY character_name ORDER BY place)
), sessions AS (
    SELECT seq AS login_seq, character_name, event_time AS started_at, place AS first_place, next_place AS last_place,
           clock AS first_clock, next_clock AS last_clock, player_level AS start_level,
           money_copper AS login_copper, next_copper AS logout_copper
    FROM markers WHERE event_name = 'PLAYER_LOGIN' AND next_name = 'PLAYER_LOGOUT'
), played AS (
    SELECT e.*, s.login_seq, s.first_clock, s.first_place
    FROM ordered e JOIN sessions s
      ON e.character_name = s.character_name AND e.place BETWEEN s.first_place AND s.last_place
), stays AS (
    SELECT login_seq, character_name, zone_name, seq, event_time, place, lead(place) OVER w AS end_place,
           lead(clock) OVER w - clock AS seconds, lead(event_name) OVER w AS ended_by
    FROM played WHERE event_name IN ('PLAYER_LOGIN', 'ZONE_CHANGED_NEW_AREA', 'PLAYER_LOGOUT')
    WINDOW w AS (PARTITION BY login_seq ORDER BY place) QUALIFY ended_by IS NOT NULL
), balances AS (
    SELECT *, money_copper - lag(money_copper) OVER (PARTITION BY login_seq ORDER BY place) AS change
    FROM played WHERE event_name IN ('PLAYER_LOGIN', 'PLAYER_MONEY') AND money_copper IS NOT NULL
)"""


_PROGRESS = """
SELECT login_seq, s.character_name, started_at, last_clock - s.first_clock AS session_duration,
       start_level::BIGINT AS start_level,
       count(*) FILTER (event_name = 'PLAYER_LEVEL_UP') AS levels_gained,
       count(*) FILTER (event_name = 'QUEST_TURNED_IN') AS quests_turned_in
FROM sessions s JOIN played USING (login_seq) GROUP BY ALL
"""

_GOLD = """
SELECT login_seq, s.character_name,
       coalesce(sum(change) FILTER (change > 0), 0) / 10000 AS gold_earned,
       coalesce(sum(-change) FILTER (change < 0), 0) / 10000 AS gold_spent,
       (logout_copper - login_copper) / 10000 AS gold_net_change
FROM sessions s LEFT JOIN balances USING (login_seq) GROUP BY ALL
"""

_DWELL = """
SELECT login_seq, character_name, zone_name, sum(seconds)::BIGINT AS duration_seconds
FROM stays WHERE zone_name <> '' OR (zone_name = '' AND ended_by = 'PLAYER_LOGOUT') GROUP BY ALL
"""

_ENTERED = """
SELECT DISTINCT login_seq, character_name, zone_name
FROM played WHERE event_name = 'ZONE_CHANGED_NEW_AREA' AND zone_name <> ''
"""

_JUMPS = """
SELECT login_seq, character_name, count(*) FILTER (is_falling AND was_falling IS NOT TRUE) AS jump_count
FROM sessions LEFT JOIN (
    SELECT login_seq, is_falling, lag(is_falling) OVER (PARTITION BY login_seq ORDER BY place) AS was_falling
    FROM played WHERE event_name = 'FALL_SAMPLE'
) USING (login_seq) GROUP BY ALL
"""

_LOOT = r"""
SELECT login_seq, character_name,
       coalesce(sum(quantity) FILTER (
           contains(message, 'You receive loot:') OR contains(message, character_name || ' receives loot')
       ), 0)::BIGINT AS items_looted,
       coalesce(sum(
           quantity * (contains(item, 'Flask')::INT + contains(item, 'Elixir')::INT + contains(item, 'Potion')::INT)
       ) FILTER (contains(message, 'You create:')), 0)::BIGINT AS alchemy_creations
FROM sessions LEFT JOIN (
    SELECT login_seq, message, regexp_extract(message, '(?s)\[(.*?)\]', 1) AS item,
           coalesce(TRY_CAST(CASE WHEN regexp_matches(message, 'x\d') THEN regexp_extract(message, 'x(\d+)', 1)
                                  ELSE regexp_extract(message, '(\d+)[[:space:]]*\[', 1) END AS BIGINT), 1) AS quantity
    FROM played WHERE event_name = 'CHAT_MSG_LOOT'
) USING (login_seq) GROUP BY login_seq, character_name
"""

_KILLS = f"""
SELECT login_seq, character_name, count(*) FILTER {OWN_KILL} AS kills,
       count(*) FILTER (
           {OWN_KILL} AND target_guid = dest_guid AND target_class IN ('elite', 'rareelite')
       ) AS elite_kills
FROM played GROUP BY ALL
"""

_COMBAT_CASTS = """
SELECT login_seq, character_name, spell_name, count(*) AS spell_count
FROM played
WHERE event_name = 'COMBAT_LOG_EVENT_UNFILTERED' AND subevent = 'SPELL_CAST_SUCCESS' AND source_name = character_name
  AND spell_name IN (
      'Shadow Bolt', 'Summon Imp', 'Summon Voidwalker', 'Summon Succubus', 'Summon Felhunter', 'Create Healthstone')
GROUP BY ALL
"""

_HERBS = """
SELECT login_seq, character_name, count(*) FILTER (
           event_name = 'UNIT_SPELLCAST_SUCCEEDED' AND unit = 'player' AND c.spell_name = 'Herb Gathering'
       ) AS herb_gathering
FROM played LEFT JOIN spell_catalog c USING (spell_id) GROUP BY ALL
"""


def _format_map(query: str, key: str, value: str) -> str:
    entries = f"string_agg({key} || '=' || {value}, ';' ORDER BY {key})"
    return f"coalesce((SELECT {entries} FROM ({query}) entry WHERE entry.login_seq = p.login_seq), '')"


RECORDS_OF_SESSIONS = f"""
SELECT login_seq, p.character_name, strftime(started_at, '%Y-%m-%d %H:%M:%S') AS start_text, session_duration,
       start_level, levels_gained, quests_turned_in, kills, elite_kills, gold_earned, gold_spent, gold_net_change,
       items_looted, alchemy_creations, herb_gathering, jump_count,
       {_format_map(_DWELL, "zone_name", "duration_seconds")} AS zone_durations,
       {_format_map(_ENTERED, "zone_name", "'true'")} AS zones_visited,
       {_format_map(_COMBAT_CASTS, "spell_name", "spell_count")} AS spell_combat_count,
       CASE WHEN herb_gathering > 0 THEN 'Herb Gathering=' || herb_gathering ELSE '' END AS spell_profession_count
FROM ({_PROGRESS}) p JOIN ({_KILLS}) USING (login_seq) JOIN ({_GOLD}) USING (login_seq)
JOIN ({_LOOT}) USING (login_seq) JOIN ({_HERBS}) USING (login_seq) JOIN ({_JUMPS}) USING (login_seq)
"""

CAPTURE_SESSION_RECORDS = with_sessions() + RECORDS_OF_SESSIONS
SESSION_PROGRESS = with_sessions() + _PROGRESS
GOLD_FLOW = with_sessions() + _GOLD
ZONE_DWELL = with_sessions() + _DWELL
ZONES_ENTERED = with_sessions() + _ENTERED
JUMP_COUNTS = with_sessions() + _JUMPS
LOOT_AND_CRAFTING = with_sessions() + _LOOT
KILL_COUNTS = with_sessions() + _KILLS
COMBAT_SPELL_COUNTS = with_sessions() + _COMBAT_CASTS
PROFESSION_COUNTS = with_sessions() + _HERBS

SESSIONIZE_EVENTS = f"""{with_sessions()}
SELECT seq, character_name, event_name, login_seq,
       dense_rank() OVER (PARTITION BY character_name ORDER BY first_place) AS session_no,
       row_number() OVER (PARTITION BY login_seq ORDER BY place) AS event_no,
       clock - first_clock AS elapsed_seconds
FROM played WHERE {TRACKED}
"""

VALIDATE_EVENTS = f"""
SELECT seq, character_name, event_name, problem, count(*) AS deliveries
FROM (
    SELECT *, CASE
        WHEN NOT {TRACKED} THEN 'untracked'
        WHEN CASE event_name
            WHEN 'PLAYER_LOGIN' THEN money_copper IS NULL OR player_level IS NULL OR zone_name IS NULL
            WHEN 'PLAYER_MONEY' THEN money_copper IS NULL
            WHEN 'PLAYER_LOGOUT' THEN money_copper IS NULL
            WHEN 'ZONE_CHANGED_NEW_AREA' THEN zone_name IS NULL
            WHEN 'CHAT_MSG_LOOT' THEN message IS NULL
            WHEN 'COMBAT_LOG_EVENT_UNFILTERED' THEN subevent IS NULL
            WHEN 'UNIT_SPELLCAST_SUCCEEDED' THEN unit IS NULL OR spell_id IS NULL
            WHEN 'FALL_SAMPLE' THEN is_falling IS NULL END THEN 'missing_payload'
        WHEN event_name = 'UNIT_SPELLCAST_SUCCEEDED' AND spell_id NOT IN (SELECT spell_id FROM spell_catalog)
            THEN 'unknown_spell' END AS problem
    FROM game_events
) WHERE problem IS NOT NULL GROUP BY ALL
"""

UNFINISHED_SESSIONS = f"""{with_sessions()}
SELECT m.seq AS login_seq, m.character_name, m.event_time AS started_at, count(*) AS event_count,
       max(e.clock - m.clock) AS lost_seconds,
       count(*) FILTER (e.event_name = 'QUEST_TURNED_IN') AS lost_quests,
       count(*) FILTER (e.event_name = 'PLAYER_LEVEL_UP') AS lost_levels,
       CASE WHEN m.next_name IS NULL THEN 'end_of_data' ELSE 'next_login' END AS ended_by
FROM markers m JOIN ordered e
  ON e.character_name = m.character_name AND e.place >= m.place AND (m.next_place IS NULL OR e.place < m.next_place)
WHERE m.event_name = 'PLAYER_LOGIN' AND m.next_name IS DISTINCT FROM 'PLAYER_LOGOUT'
GROUP BY ALL
"""

DELIVERY_DELAYS = """
SELECT event_time::DATE AS event_date, count(*) AS event_count, sum(copies - 1)::BIGINT AS redeliveries,
       count(*) FILTER (delay > 3600) AS late_events,
       count(*) FILTER (first_later_arrival < received_at) AS overtaken_events, max(delay) AS max_delay_seconds
FROM (
    SELECT *, epoch(received_at - event_time) AS delay, min(received_at) OVER (
        PARTITION BY character_name ORDER BY event_time, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS first_later_arrival
    FROM (SELECT seq, character_name, event_time, received_at, count(*) AS copies FROM game_events GROUP BY ALL)
) GROUP BY ALL
"""

_EVENT_SETS = """
SELECT login_seq, character_name, list(seq ORDER BY seq) AS members, max(clock) - min(clock) AS seconds
FROM played GROUP BY ALL
"""

LATE_EVENT_BACKFILL = f"""
SELECT login_seq, character_name,
       CASE WHEN o.members IS NULL THEN 'insert' WHEN n.members IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       len(o.members) AS old_events, len(n.members) AS new_events, o.seconds AS old_seconds, n.seconds AS new_seconds
FROM ({with_sessions(ON_TIME)} {_EVENT_SETS}) o
FULL JOIN ({with_sessions()} {_EVENT_SETS}) n USING (login_seq, character_name)
WHERE o.members IS DISTINCT FROM n.members
"""
