"""Tests for session aggregation on hand-written event sequences. The chat messages are synthetic."""

from dataclasses import replace

import pytest

from playledger.functions.events import is_on_time
from playledger.rules import (
    CAST_SUCCESS,
    COMBAT,
    DEFAULT_RULES,
    FALL_SAMPLE,
    LEVEL_UP,
    LOGIN,
    LOGOUT,
    LOOT,
    MONEY,
    PARTY_KILL,
    QUEST,
    SPELLCAST,
    ZONE_CHANGE,
)
from playledger.schemas import SESSION_RECORD
from playledger.sessions import backfill, jobs, records
from playledger.sources.layout import OutputLayout
from playledger.sources.tables import read_events
from tests.support.tables import assert_same_rows, make_input_df, make_events

CAST_PAYLOAD = {"subevent": CAST_SUCCESS, "source_name": "Ada"}
KILL_PAYLOAD = {
    "subevent": PARTY_KILL,
    "source_guid": "me",
    "player_guid": "me",
    "dest_guid": "mob",
    "target_class": "elite",
}

SAMPLE_SESSION_EVENTS = make_events(
    (0, LOGIN, {"money_copper": 10_000, "player_level": 5, "zone_name": "Plains"}),
    (10, MONEY, {"money_copper": 12_500}),
    (20, MONEY, {"money_copper": 12_000}),
    (30, LOOT, {"message": "You receive loot: [Linen Cloth]x3."}),
    (31, LOOT, {"message": "Ada receives loot: 2 [Leaf]."}),
    (32, LOOT, {"message": "Other receives loot: [Wool Cloth]x4."}),
    (33, LOOT, {"message": "You create: [Elixir Flask]x2."}),
    (40, COMBAT, CAST_PAYLOAD | {"spell_name": "Shadow Bolt"}),
    (41, COMBAT, CAST_PAYLOAD | {"spell_name": "Summon Imp"}),
    (42, COMBAT, CAST_PAYLOAD | {"spell_name": "Corruption"}),
    (50, COMBAT, KILL_PAYLOAD | {"target_guid": "mob"}),
    (51, COMBAT, KILL_PAYLOAD | {"target_guid": "another mob"}),
    (52, COMBAT, KILL_PAYLOAD | {"source_guid": "pet"}),
    (60, SPELLCAST, {"unit": "player", "spell_id": 1}),
    (61, SPELLCAST, {"unit": "player", "spell_id": 2}),
    *(
        (70 + i, FALL_SAMPLE, {"is_falling": is_falling})
        for i, is_falling in enumerate([True, True, False, True])
    ),
    (200, ZONE_CHANGE, {"zone_name": "City"}),
    (300, ZONE_CHANGE, {"zone_name": "Chasm"}),
    (400, LEVEL_UP),
    (410, QUEST),
    (900, ZONE_CHANGE, {"zone_name": "City"}),
    (1000, LOGOUT, {"money_copper": 11_000}),
    (1010, QUEST),
    (2000, LOGIN),
)


@pytest.fixture
def fold(spark):
    catalog_rows = [
        {"spell_id": 1, "spell_name": "Herb Gathering"},
        {"spell_id": 2, "spell_name": "Mining"},
    ]

    def collect_session_records(events, rules=DEFAULT_RULES):
        catalog_df = make_input_df(spark, "spell_catalog", catalog_rows)
        sessions_df = records.build_session_records(
            make_input_df(spark, "game_events", events), catalog_df, rules
        )
        return sessions_df.orderBy("login_seq").collect()

    return collect_session_records


def test_duplicate_and_out_of_order_events_produce_one_session_record(fold):
    (record,) = fold(SAMPLE_SESSION_EVENTS[::-1] + SAMPLE_SESSION_EVENTS)
    assert record.asDict() == {
        "login_seq": 1,
        "character_name": "Ada",
        "start_text": "2025-11-06 10:00:00",
        "session_duration": 1000,
        "start_level": 5,
        "levels_gained": 1,
        "quests_turned_in": 1,
        "kills": 2,
        "elite_kills": 1,
        "gold_earned": 0.25,
        "gold_spent": 0.05,
        "gold_net_change": 0.1,
        "items_looted": 5,
        "alchemy_creations": 4,
        "herb_gathering": 1,
        "jump_count": 2,
        "zone_durations": {"Plains": 200, "City": 200, "Chasm": 600},
        "zones_visited": {"City": True, "Chasm": True},
        "spell_combat_count": {"Shadow Bolt": 1, "Summon Imp": 1},
        "spell_profession_count": {"Herb Gathering": 1},
    }


def test_session_metrics_respect_custom_rules(fold):
    professions = ("Herb Gathering", "Mining")
    rules = replace(
        DEFAULT_RULES,
        combat_spells=(),
        profession_spells=professions,
        craft_keywords=("Flask",),
        elite_classes=(),
    )
    (record,) = fold(SAMPLE_SESSION_EVENTS, rules)
    assert (record.spell_combat_count, record.spell_profession_count) == (
        {},
        dict.fromkeys(professions, 1),
    )
    assert (record.herb_gathering, record.alchemy_creations, record.elite_kills) == (
        2,
        2,
        0,
    )


def test_handles_repeated_logins_and_logouts_and_resets_state_between_sessions(fold):
    seconds_per_year = 365 * 86_400
    first, second = fold(
        make_events(
            (0, LOGIN),
            (5, LOGIN, {"money_copper": 100, "zone_name": ""}),
            (6, FALL_SAMPLE, {"is_falling": True}),
            (7, ZONE_CHANGE, {"zone_name": ""}),
            (10, LOGOUT),
            (11, LOGOUT),
            (11, LOGIN),
            (12, FALL_SAMPLE, {"is_falling": True}),
            (13, MONEY, {"money_copper": 50_000}),
            (seconds_per_year, MONEY, {"money_copper": 60_000}),
            (seconds_per_year + 11, LOGOUT, {"money_copper": 0}),
        )
    )
    assert (
        first.login_seq,
        first.session_duration,
        first.zone_durations,
        first.zones_visited,
    ) == (2, 5, {"": 3}, {})
    assert (second.session_duration, second.jump_count) == (seconds_per_year, 1)
    assert (second.gold_earned, second.gold_net_change) == (1.0, None)
    assert second.zone_durations == {}


def test_session_capture_is_idempotent_and_preserves_nested_schema(
    spark, messy_dir, tmp_path
):
    first_run_rows = jobs.capture_session_records(
        spark, messy_dir, str(tmp_path)
    ).collect()
    assert_same_rows(
        jobs.capture_session_records(spark, messy_dir, str(tmp_path)).collect(),
        first_run_rows,
    )
    log_df = OutputLayout(spark, str(tmp_path)).session_log.read()["sessions"]
    assert log_df.count() == len(first_run_rows)
    assert log_df.drop("login_seq").schema == SESSION_RECORD


def test_backfill_matches_full_rebuild_and_is_idempotent(spark, messy_dir, tmp_path):
    events_df = read_events(spark, messy_dir)
    on_time = is_on_time(DEFAULT_RULES)
    table = backfill.open_session_table(spark, str(tmp_path))
    table.merge("first", backfill.compute_session_extents(events_df.filter(on_time)))

    changes_df = backfill.backfill_sessions(
        table, events_df, events_df.filter(~on_time)
    )
    assert {row.change_kind for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert_same_rows(
        table.read().collect(), backfill.compute_session_extents(events_df).collect()
    )
    assert backfill.backfill_sessions(
        table, events_df, events_df.filter(~on_time)
    ).isEmpty()
