"""DuckDB reference queries over the input tables. Tests compare them with the output of the fully processed streams."""

from playledger.sessions.sql import (
    ON_TIME,
    OWN_KILL,
    RECORDS_OF_SESSIONS,
    TRACKED,
    with_sessions,
)

_PUNCTUAL = f"WITH punctual AS (SELECT DISTINCT *, epoch(event_time)::BIGINT AS clock FROM game_events WHERE {ON_TIME})"

STREAM_SESSION_LOG = with_sessions(ON_TIME) + RECORDS_OF_SESSIONS

STREAM_EVENT_ARCHIVE = f"""
SELECT event_time::DATE AS event_date, event_name, count(DISTINCT seq) AS event_count,
       count(DISTINCT character_name) AS character_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM game_events WHERE {TRACKED} GROUP BY ALL
"""

STREAM_LIVE_STATUS = """
SELECT character_name, max(event_time) AS last_event_time,
       coalesce(last(event_name = 'PLAYER_LOGIN' ORDER BY event_time, seq)
           FILTER (event_name IN ('PLAYER_LOGIN', 'PLAYER_LOGOUT')), false) AS is_online,
       last(zone_name ORDER BY event_time, seq)
           FILTER (event_name IN ('PLAYER_LOGIN', 'ZONE_CHANGED_NEW_AREA') AND zone_name <> '') AS zone_name,
       last(player_level ORDER BY event_time, seq)
           FILTER (event_name IN ('PLAYER_LOGIN', 'PLAYER_LEVEL_UP') AND player_level IS NOT NULL) AS player_level,
       last(money_copper ORDER BY event_time, seq)
           FILTER (event_name IN ('PLAYER_LOGIN', 'PLAYER_MONEY') AND money_copper IS NOT NULL) AS money_copper
FROM game_events GROUP BY character_name
"""

STREAM_ACTIVITY_WINDOWS = f"""{_PUNCTUAL}
SELECT date_trunc('hour', event_time) AS window_start, count(*) AS event_count,
       count(DISTINCT character_name) AS character_count, count(*) FILTER (event_name = 'PLAYER_LOGIN') AS logins,
       count(*) FILTER (event_name = 'QUEST_TURNED_IN') AS quests,
       count(*) FILTER (event_name = 'PLAYER_LEVEL_UP') AS level_ups, count(*) FILTER {OWN_KILL} AS kills
FROM punctual GROUP BY ALL
"""

STREAM_KILL_BURSTS = f"""{_PUNCTUAL}
SELECT character_name, time_bucket(INTERVAL 2 MINUTE, event_time) - to_minutes(back) AS window_start,
       count(*) AS kills, min(event_time) AS first_kill_at, max(event_time) AS last_kill_at
FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS back FROM punctual WHERE {OWN_KILL}) GROUP BY ALL HAVING kills >= 6
"""

STREAM_KILL_LOOT_MATCH = f"""{_PUNCTUAL}
SELECT k.seq AS kill_seq, l.seq AS loot_seq, k.character_name, l.clock - k.clock AS delay_seconds
FROM (FROM punctual WHERE {OWN_KILL}) k
LEFT JOIN (FROM punctual WHERE event_name = 'CHAT_MSG_LOOT' AND contains(message, 'You receive loot:')) l
  ON l.character_name = k.character_name AND l.clock BETWEEN k.clock AND k.clock + 10
"""

STREAM_COMBAT_ENCOUNTERS = f"""{_PUNCTUAL}, paused AS (
    SELECT *, clock - lag(clock) OVER (PARTITION BY character_name ORDER BY clock) AS pause
    FROM punctual WHERE event_name = 'COMBAT_LOG_EVENT_UNFILTERED'
)
SELECT character_name, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
       count(*) FILTER (subevent = 'SPELL_CAST_SUCCESS') AS casts,
       count(*) FILTER (subevent = 'PARTY_KILL') AS party_kills
FROM (SELECT *, count(*) FILTER (pause > 30) OVER (PARTITION BY character_name ORDER BY clock) AS encounter FROM paused)
GROUP BY character_name, encounter
"""
