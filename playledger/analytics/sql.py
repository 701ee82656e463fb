"""What the analyses return, stated in plain DuckDB SQL over the input tables. The tests compare the two."""

from playledger.sessions.sql import OWN_KILL, with_sessions
from playledger.warehouse.sql import PLAYED_SESSIONS, START_TIMESTAMP_EXPR

MOVES = f"""{with_sessions()}, moves AS (
    SELECT seq, character_name, event_time, lag(zone_name) OVER w AS from_zone, zone_name AS to_zone,
           clock - lag(clock) OVER w AS seconds
    FROM ordered WHERE event_name IN ('PLAYER_LOGIN', 'PLAYER_LOGOUT', 'ZONE_CHANGED_NEW_AREA')
    WINDOW w AS (PARTITION BY character_name ORDER BY place)
    QUALIFY event_name = 'ZONE_CHANGED_NEW_AREA' AND lag(event_name) OVER w <> 'PLAYER_LOGOUT'
        AND from_zone <> '' AND to_zone <> '' AND from_zone <> to_zone
)"""

ZONE_TRANSITIONS = f"""{MOVES}
SELECT from_zone, to_zone, count(*) AS move_count, count(DISTINCT character_name) AS character_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_zone) AS move_share,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds
FROM moves GROUP BY from_zone, to_zone
"""

_DURING_STAY = "e.login_seq = s.login_seq AND e.place BETWEEN s.place AND s.end_place"
_KILLS_DURING_STAY = (
    f"(SELECT count(*) FROM played e WHERE {_DURING_STAY} AND {OWN_KILL})"
)

ZONE_YIELD = f"""{with_sessions()}
SELECT zone_name, sum(seconds)::BIGINT AS total_seconds, sum(stay_kills)::BIGINT AS kills,
       coalesce(sum(earned), 0)::BIGINT AS copper_earned,
       copper_earned * 3600 / nullif(total_seconds, 0) AS copper_per_hour
FROM (
    SELECT zone_name, seconds, {_KILLS_DURING_STAY} AS stay_kills,
           (SELECT sum(change) FROM balances e WHERE {_DURING_STAY} AND change > 0) AS earned
    FROM stays s WHERE zone_name <> ''
) GROUP BY zone_name
"""

TOP_ITEMS_BY_ZONE = rf"""{with_sessions()}, drops AS (
    SELECT z.zone_name, d.character_name, regexp_extract(d.message, '(?s)\[(.*?)\]', 1) AS item_name
    FROM (FROM ordered WHERE event_name = 'CHAT_MSG_LOOT' AND contains(message, 'You receive loot:')) d
    ASOF JOIN (FROM ordered WHERE event_name IN ('PLAYER_LOGIN', 'ZONE_CHANGED_NEW_AREA')) z
      ON d.character_name = z.character_name AND d.place > z.place
)
SELECT zone_name, row_number() OVER (PARTITION BY zone_name ORDER BY count(*) DESC, item_name)::INT AS item_rank,
       item_name, count(*) AS drop_count, count(DISTINCT character_name) AS character_count
FROM drops WHERE zone_name <> '' AND item_name <> '' GROUP BY zone_name, item_name QUALIFY item_rank <= 10
"""

DUNGEON_RUNS = f"""{with_sessions()}, stretches AS (
    SELECT *, {_KILLS_DURING_STAY} AS stay_kills,
           row_number() OVER (PARTITION BY login_seq ORDER BY place)
           - row_number() OVER (PARTITION BY login_seq, zone_name ORDER BY place) AS stretch
    FROM stays s
)
SELECT arg_min(seq, place) AS entry_seq, character_name, dungeon_name,
       row_number() OVER (PARTITION BY character_name, dungeon_name ORDER BY min(place)) AS run_no,
       min(event_time) AS entered_at, sum(seconds)::BIGINT AS run_seconds, sum(stay_kills)::BIGINT AS kills
FROM stretches JOIN dungeon_list ON zone_name = dungeon_name GROUP BY login_seq, character_name, dungeon_name, stretch
"""

GOLD_SOURCES = f"""{with_sessions()}, causes AS (
    SELECT login_seq, place, clock, if(event_name = 'QUEST_TURNED_IN', 'quest', 'kill') AS cause
    FROM played
    WHERE event_name = 'QUEST_TURNED_IN' OR (event_name = 'COMBAT_LOG_EVENT_UNFILTERED' AND subevent = 'PARTY_KILL')
)
SELECT character_name, if(b.clock - c.clock <= 15, cause, 'other') AS income_source, count(*) AS rise_count,
       sum(change)::BIGINT AS copper_earned
FROM balances b ASOF LEFT JOIN causes c ON b.login_seq = c.login_seq AND b.place > c.place
WHERE change > 0 GROUP BY ALL
"""

GOLD_RECONCILIATION = f"""{with_sessions()}
SELECT login_seq, character_name, logout_copper - tracked AS logout_gap_copper,
       login_copper - lag(tracked) OVER (PARTITION BY character_name ORDER BY first_place) AS offline_gap_copper
FROM sessions
LEFT JOIN (SELECT login_seq, arg_max(money_copper, place) AS tracked FROM balances GROUP BY ALL) USING (login_seq)
QUALIFY logout_gap_copper <> 0 OR offline_gap_copper <> 0
"""

ECONOMY_ROLLUP = f"""
SELECT month_label, level_band, count(*) AS session_count, count(DISTINCT character_name) AS character_count,
       sum(earned) AS gold_earned, sum(spent) AS gold_spent,
       sum(earned) * 3600 / sum(session_duration) AS earned_per_hour
FROM (
    SELECT *, if(isfinite(gold_earned), gold_earned, 0) AS earned, if(isfinite(gold_spent), gold_spent, 0) AS spent
    FROM {PLAYED_SESSIONS} WHERE started_at > TIMESTAMP '2025-11-05'
), unnest([strftime(started_at, '%Y-%m'), 'all']) months(month_label),
   unnest([coalesce((floor(start_level / 10)::BIGINT * 10)::VARCHAR, 'unknown'), 'all']) bands(level_band)
GROUP BY ALL
"""

LEVEL_HISTORY = f"""{with_sessions()}
SELECT character_name, row_number() OVER w AS version_no, player_level, event_time AS valid_from,
       lead(event_time) OVER w AS valid_to
FROM (
    FROM ordered WHERE event_name IN ('PLAYER_LOGIN', 'PLAYER_LEVEL_UP') AND player_level IS NOT NULL
    QUALIFY player_level IS DISTINCT FROM lag(player_level) OVER (PARTITION BY character_name ORDER BY place)
) WINDOW w AS (PARTITION BY character_name ORDER BY place)
"""

LEVELING_PACE = f"""{with_sessions()}, climbs AS (
    SELECT seq, character_name, player_level, lag(clock) OVER w AS began, clock AS ended
    FROM played WHERE event_name = 'PLAYER_LEVEL_UP'
    WINDOW w AS (PARTITION BY character_name ORDER BY place) QUALIFY player_level = lag(player_level) OVER w + 1
), timed AS (
    SELECT seq, player_level,
           sum(greatest(least(ended, last_clock) - greatest(began, first_clock), 0))::BIGINT AS seconds
    FROM climbs JOIN sessions USING (character_name) GROUP BY ALL
)
SELECT player_level, count(*) AS climb_count, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM timed GROUP BY player_level
"""

LEVEL_MILESTONES = f"""
WITH milestones AS (SELECT unnest([10, 20, 30, 40, 50, 60]) AS milestone), waits AS (
    SELECT milestone, character_name,
           min(started_at::DATE) FILTER (start_level + coalesce(levels_gained, 0) >= milestone)
           - min(started_at::DATE) AS days
    FROM {PLAYED_SESSIONS}, milestones GROUP BY milestone, character_name HAVING min(start_level) = 1
)
SELECT milestone, count(character_name) AS beginners, count(days) AS reached,
       reached / nullif(beginners, 0) AS reached_share,
       (list(days ORDER BY days NULLS LAST)[(reached + 1) // 2])::INT AS median_days
FROM milestones LEFT JOIN waits USING (milestone) GROUP BY milestone
"""

ADVENTURE_JOURNEY = f"""
SELECT character_name, play_date, row_number() OVER w AS play_day,
       (play_date - lag(play_date) OVER w)::INT AS days_since_previous, day_seconds, day_kills,
       (sum(day_seconds) OVER w)::BIGINT AS running_seconds, (sum(day_kills) OVER w)::BIGINT AS running_kills,
       (1 + sum(day_levels) OVER w)::BIGINT AS character_level,
       sum(day_kills) OVER recent * 3600 / sum(day_seconds) OVER recent AS recent_kills_per_hour
FROM (
    SELECT character_name, started_at::DATE AS play_date, sum(session_duration)::BIGINT AS day_seconds,
           sum(coalesce(kills, 0))::BIGINT AS day_kills, sum(coalesce(levels_gained, 0)) AS day_levels
    FROM {PLAYED_SESSIONS} GROUP BY ALL
) WINDOW w AS (PARTITION BY character_name ORDER BY play_date),
         recent AS (PARTITION BY character_name ORDER BY play_date ROWS 6 PRECEDING)
"""

PLAY_STREAKS = f"""
WITH days AS (SELECT DISTINCT character_name, started_at::DATE AS play_date FROM {PLAYED_SESSIONS}), streaks AS (
    SELECT character_name, min(play_date) AS first_date, max(play_date) AS last_date, count(*) AS days
    FROM (SELECT *, play_date - (rank() OVER (PARTITION BY character_name ORDER BY play_date))::INT AS streak FROM days)
    GROUP BY character_name, streak
)
SELECT character_name, sum(days)::BIGINT AS play_days, count(*) AS streak_count, max(days) AS longest_streak_days,
       first(first_date ORDER BY days DESC, first_date) AS longest_streak_start,
       coalesce(max(days_off), 0) AS longest_break_days
FROM (
    SELECT *, first_date - lag(last_date) OVER (PARTITION BY character_name ORDER BY first_date) - 1 AS days_off
    FROM streaks
) GROUP BY character_name
"""

_SESSION_INTERVALS = f"(SELECT *, epoch(started_at)::BIGINT AS began, began + session_duration AS ended FROM {PLAYED_SESSIONS})"

MERGED_PLAYTIME = f"""
WITH marked AS (
    SELECT *, began > max(ended) OVER (
        PARTITION BY character_name ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS follows_pause
    FROM {_SESSION_INTERVALS}
), blocks AS (
    SELECT character_name, count(*) AS sessions, sum(session_duration) AS recorded, max(ended) - min(began) AS seconds
    FROM (
        SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY character_name ORDER BY began) AS block FROM marked
    )
    GROUP BY character_name, block
)
SELECT character_name, sum(sessions)::BIGINT AS session_count, count(*) AS block_count,
       sum(recorded)::BIGINT AS recorded_seconds, sum(seconds)::BIGINT AS merged_seconds,
       max(seconds) AS longest_block_seconds
FROM blocks GROUP BY ALL
"""

IDLE_TIME = f"""{with_sessions()}
SELECT login_seq, character_name, count(*) FILTER (gap > 300) AS idle_gaps,
       sum(if(gap > 300, gap, 0))::BIGINT AS idle_seconds, sum(if(gap <= 300, gap, 0))::BIGINT AS active_seconds,
       max(gap) AS longest_gap_seconds
FROM (
    SELECT *, clock - lag(clock) OVER (PARTITION BY login_seq ORDER BY place) AS gap
    FROM played WHERE event_name <> 'FALL_SAMPLE'
) GROUP BY ALL
"""

CHARACTER_OVERVIEW = """
WITH dungeons AS (
    SELECT character_name, count(*) AS visits, count(DISTINCT zone_name) AS dungeons
    FROM (SELECT DISTINCT character_name, start_text, zone_name FROM stg_dungeons) GROUP BY ALL
), zones AS (
    SELECT character_name, count(*) AS zones, first(zone_name ORDER BY seconds DESC, zone_name) AS favourite_zone
    FROM (
        SELECT character_name, zone_name, sum(duration_seconds) AS seconds
        FROM stg_zones WHERE zone_name <> '' AND duration_seconds > 180 GROUP BY ALL
    ) GROUP BY ALL
), spells AS (
    SELECT character_name, first(spell_name ORDER BY casts DESC, spell_name) AS favourite_spell
    FROM (SELECT character_name, spell_name, sum(spell_count) AS casts FROM stg_combat_spells GROUP BY ALL) GROUP BY ALL
)
SELECT character_name, coalesce(visits, 0) AS dungeon_visits, coalesce(dungeons, 0) AS distinct_dungeons,
       coalesce(zones, 0) AS zones_explored, favourite_zone, favourite_spell
FROM (SELECT DISTINCT character_name FROM stg_zones)
FULL JOIN dungeons USING (character_name) FULL JOIN spells USING (character_name) LEFT JOIN zones USING (character_name)
WHERE character_name IS NOT NULL
"""

DEMON_SUMMON_SPLIT = """
SELECT character_name, sum(spell_count)::BIGINT AS total_summons,
       sum(if(spell_name = 'Summon Imp', spell_count, 0))::BIGINT AS imp,
       sum(if(spell_name = 'Summon Voidwalker', spell_count, 0))::BIGINT AS voidwalker,
       sum(if(spell_name = 'Summon Succubus', spell_count, 0))::BIGINT AS succubus,
       sum(if(spell_name = 'Summon Felhunter', spell_count, 0))::BIGINT AS felhunter,
       total_summons - imp - voidwalker - succubus - felhunter AS other_summons
FROM stg_combat_spells WHERE character_name IS NOT NULL AND contains(spell_name, 'Summon') GROUP BY character_name
"""

WEEKLY_LEADERBOARDS = f"""
SELECT week_start, board, character_name, score,
       (rank() OVER (PARTITION BY week_start, board ORDER BY score DESC))::INT AS board_rank
FROM (
    SELECT date_trunc('week', started_at)::DATE AS week_start, board, character_name, sum(points)::BIGINT AS score
    FROM {PLAYED_SESSIONS} UNPIVOT (points FOR board IN (kills, elite_kills, quests_turned_in, jump_count)) GROUP BY ALL
) WHERE score > 0 QUALIFY board_rank <= 10
"""

CHARACTER_PERCENTILES = f"""
SELECT *, rank() OVER (ORDER BY total_kills DESC) AS kills_rank,
       cume_dist() OVER (ORDER BY total_seconds) AS seconds_percentile,
       cume_dist() OVER (ORDER BY total_kills) AS kills_percentile,
       cume_dist() OVER (ORDER BY total_quests) AS quests_percentile
FROM (
    SELECT character_name, sum(session_duration)::BIGINT AS total_seconds,
           sum(coalesce(kills, 0))::BIGINT AS total_kills,
           sum(coalesce(quests_turned_in, 0))::BIGINT AS total_quests
    FROM {PLAYED_SESSIONS} GROUP BY ALL
)
"""

DAILY_ACTIVITY = f"""
WITH days AS (
    SELECT character_name, started_at::DATE AS play_date, count(*) AS sessions, sum(session_duration) AS seconds
    FROM {PLAYED_SESSIONS} GROUP BY ALL
), dates AS (
    SELECT play_date, sum(sessions)::BIGINT AS session_count, sum(seconds)::BIGINT AS total_seconds,
           count(*) FILTER (play_date = first_date) AS new_characters, count(*) AS active_1d
    FROM (SELECT *, min(play_date) OVER (PARTITION BY character_name) AS first_date FROM days) GROUP BY play_date
)
SELECT d.*, count(DISTINCT character_name) FILTER (d.play_date - e.play_date < 7) AS active_7d,
       count(DISTINCT character_name) AS active_28d
FROM dates d JOIN days e ON e.play_date BETWEEN d.play_date - 27 AND d.play_date GROUP BY ALL
"""

RETENTION_COHORTS = f"""
WITH weeks AS (SELECT DISTINCT character_name, date_trunc('week', started_at)::DATE AS monday FROM {PLAYED_SESSIONS}),
cohorts AS (
    SELECT character_name, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM weeks GROUP BY character_name
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, cohort_size, count(*) AS active_characters,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (character_name) GROUP BY cohort_week, monday, cohort_size
"""

PEAK_CONCURRENCY = f"""
WITH spans AS {_SESSION_INTERVALS}, instants AS (SELECT started_at AS instant FROM spans UNION SELECT started_at::DATE FROM spans)
SELECT instant::DATE AS play_date, max(sessions) AS peak_sessions,
       first(instant ORDER BY sessions DESC, instant) AS peak_at
FROM (
    SELECT instant, count(began) AS sessions
    FROM instants LEFT JOIN spans ON began <= epoch(instant)::BIGINT AND epoch(instant)::BIGINT < ended GROUP BY ALL
) GROUP BY ALL
"""

PLAYTIME_BY_HOUR = f"""
SELECT isodow(make_timestamp(hour * 3600000000))::INT AS weekday_no,
       hour(make_timestamp(hour * 3600000000))::INT AS hour_of_day,
       sum(least(ended, (hour + 1) * 3600) - greatest(began, hour * 3600))::BIGINT AS total_seconds,
       count(DISTINCT character_name) AS character_count
FROM (SELECT *, unnest(range(floor(began / 3600)::BIGINT, ceil(ended / 3600)::BIGINT)) AS hour FROM {_SESSION_INTERVALS})
GROUP BY ALL
"""

DUNGEON_COMPANIONS = f"""
WITH visits AS (
    SELECT character_name, started_at, zone_name AS dungeon_name, began, max(ended) AS ended
    FROM {_SESSION_INTERVALS} JOIN stg_dungeons USING (character_name, start_text) GROUP BY ALL
)
SELECT v.character_name, v.started_at, v.dungeon_name, count(o.began) AS overlapping_visits
FROM visits v LEFT JOIN visits o
  ON o.dungeon_name = v.dungeon_name AND o.character_name <> v.character_name
 AND o.began < v.ended AND v.began < o.ended
GROUP BY ALL
"""

_NUMERIC_COLUMNS = """kills, elite_kills, start_level, levels_gained, quests_turned_in, gold_earned, gold_spent,
    session_duration, items_looted, alchemy_creations, herb_gathering, jump_count"""

FIELD_DRIFT_PROFILE = f"""
SELECT coalesce(strftime(date_trunc('week', {START_TIMESTAMP_EXPR}), '%Y-%m-%d'), 'unknown') AS week_label, field_name,
       count(*) AS row_count, count(*) - count(number) AS null_count, count(*) FILTER (number = 0) AS zero_count,
       count(*) FILTER (number < 0) AS negative_count,
       min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value
FROM stg_sessions UNPIVOT INCLUDE NULLS (number FOR field_name IN ({_NUMERIC_COLUMNS})) GROUP BY ALL
"""

SESSION_OUTLIERS = f"""
WITH rated AS (
    SELECT character_name, started_at, floor(start_level / 10)::BIGINT * 10 AS level_band,
           floor(kills * 3600 / session_duration)::BIGINT AS kill_rate
    FROM {PLAYED_SESSIONS} WHERE kills IS NOT NULL AND start_level IS NOT NULL
)
SELECT *, quantile_disc(abs(kill_rate - band_median), 0.5) OVER (PARTITION BY level_band) AS band_deviation
FROM (SELECT *, quantile_disc(kill_rate, 0.5) OVER (PARTITION BY level_band) AS band_median FROM rated)
QUALIFY kill_rate > band_median + 6 * band_deviation
"""

PARTY_EDGES = """
WITH RECURSIVE characters AS (SELECT DISTINCT character_name FROM game_events), sightings AS (
    SELECT character_name, source_name AS mate FROM game_events
    WHERE event_name = 'COMBAT_LOG_EVENT_UNFILTERED' AND mate <> character_name AND mate IN (FROM characters)
), links AS (FROM sightings UNION SELECT mate, character_name FROM sightings)"""

PARTY_CIRCLES = f"""{PARTY_EDGES}, reach AS (
    SELECT character_name, character_name AS member FROM characters
    UNION SELECT r.character_name, l.mate FROM reach r JOIN links l ON l.character_name = r.member
)
SELECT character_name, (SELECT count(*) FROM links l WHERE l.character_name = r.character_name) AS mate_count,
       min(member) AS circle_name, count(*) AS circle_size
FROM reach r GROUP BY character_name
"""

FREQUENT_ZONE_SETS = """
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY character_name, start_text) AS basket, zone_name FROM stg_zones
    WHERE character_name IS NOT NULL AND start_text IS NOT NULL AND zone_name <> '' AND duration_seconds > 180
), grown AS (
    SELECT basket, [zone_name] AS zone_names, max(basket) OVER () AS baskets FROM items
    UNION ALL
    SELECT g.basket, list_append(zone_names, zone_name) AS larger, baskets
    FROM grown g JOIN items i ON i.basket = g.basket AND zone_name > zone_names[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) >= greatest(3, baskets / 1000)
)
SELECT zone_names, len(zone_names)::INT AS set_size, count(*) AS basket_count, count(*) / max(baskets) AS support
FROM grown WHERE len(zone_names) >= 2 GROUP BY zone_names
"""
