"""Generate small, random synthetic tables that cover threshold boundaries and data quality issues."""

import random
from datetime import datetime, timedelta

from playledger import rules
from tests.support.saved_text import corrupt, render, build_staging_rows

LONG_NAME = "é" * 256
CHARACTERS = [
    "Ada",
    "ada",
    "Ada ",
    "",
    "O'Neil",
    "#1",
    'a,"b"\nc',
    "back\\slash",
    "～",
    "😀" * 255,
    LONG_NAME,
]
DUNGEONS = ["Deep Vault", "Tomb of K'ar", "Höhle", "Unvisited Pit"]
ZONES = [
    *DUNGEONS[:3],
    "deep vault",
    "",
    "Vanilla",
    "A, B: C",
    'k="v" -- {x}',
    "～",
    "😀",
    LONG_NAME,
]
SPELLS = [
    "Shadow Bolt",
    "shadow bolt",
    "Summon Imp",
    "Summon Felhunter",
    "Resummon",
    "Summoning",
    "Create Healthstone",
]
PROFESSIONS = ["Herb Gathering", "herb gathering", "Mining"]
GOLD_FIELDS = ["goldEarned", "goldSpent", "goldNetChange"]
MESSAGES = [
    "You receive loot: [Linen]x3.",
    "You receive loot: [Linen].",
    "You receive loot: [Hex9 Totem]x4.",
    "You receive loot: [] [Second].",
    "You receive loot: [Two\nLines]",
    "You receive loot: [Hoard]x99999999999999999999 7 [",
    "You receive loot: [Unclosed x007",
    "You receive loot: [😀]x٣",
    "you receive loot: [Lower]x2.",
    "Ada receives loot: 12\t [Leaf].",
    "O'Neil receives loot: [Wool]x0.",
    "You create: [Elixir Flask]x2.",
    "You create: Potion x5.",
    "You create: [Bandage] [Potion].",
    "",
    None,
]

# In New York, daylight saving time ends on the first of these dates and starts on the last.
FIRST_EVENT_TIMES = [
    datetime(2025, 11, 2, 0, 50),
    datetime(2025, 12, 31, 23),
    datetime(2026, 3, 8, 1, 50),
]
EVENT_GAPS = [0, 0, 0, 0, 1, 1, 2, 5, 5, 10, 11, 15, 16, 30, 31] * 4 + [
    300,
    301,
    481,
    3600,
    90_000,
]
ARRIVAL_DELAYS = [0, 0.5, 2, 40] * 6 + [3599, 3600, 3600.000001, -3600, -3601, 200_000]

INVALID_START_TIMES = [None, "", "n/a", "2025-02-30 10:00:00", "2025-11-06 24:00:00"]
INVALID_START_TIMES += ["2025-11-6 10:00:00", "2025-11-06T10:00:00"]
INVALID_START_TIMES += [
    " 2025-11-06 10:00:00",
    "2025-11-06 10:00:00\n",
    "2025-11-06 10:00:60",
    "2025-11-06 10:00:00.0",
]
EDGE_CASE_START_TIMES = [
    "2025-11-05 00:00:00",
    "2025-11-05 00:00:01",
    "2026-01-01 00:00:00",
    "2026-03-08 02:30:00",
]
EDGE_CASE_START_TIMES += [
    "2025-11-30 23:50:00",
    "2025-12-01 00:00:00",
    "2025-12-01 00:10:00",
    "1969-12-31 23:55:00",
]


def generate_messy_tables(seed):
    rng = random.Random(seed)
    return {
        "game_events": _generate_events(rng),
        "saved_files": _generate_uploads(rng),
        "spell_catalog": [
            {"spell_id": n, "spell_name": name}
            for n, name in enumerate([*PROFESSIONS, None] * 2)
        ],
        "dungeon_list": [{"dungeon_name": name} for name in DUNGEONS],
        **_generate_staging(rng),
    }


def _generate_events(rng):
    frequent_events = (
        [rules.COMBAT] * 9
        + [rules.LOOT] * 3
        + [rules.ZONE_CHANGE, rules.MONEY, rules.FALL_SAMPLE] * 2
    )
    event_names = [
        *rules.TRACKED_EVENTS,
        *frequent_events,
        rules.LEVEL_UP,
        "player_logout",
        "",
    ]
    sequence_numbers = iter(rng.sample(range(-100, 10**5), 10**4))
    events = []
    for i, character in enumerate(CHARACTERS):
        event_time = rng.choice(FIRST_EVENT_TIMES)
        event_name = None
        for _ in range(1200 if character == "Ada" else 200):
            event_time += timedelta(seconds=rng.choice(EVENT_GAPS))
            event_name = (
                rules.LOGIN
                if event_name == rules.LOGOUT and rng.random() < 0.7
                else rng.choice(event_names)
            )
            # Populate every payload column, whether or not the event type uses it.
            event = {
                "seq": next(sequence_numbers),
                "character_name": character,
                "event_time": event_time,
                "received_at": event_time
                + timedelta(seconds=rng.choice(ARRIVAL_DELAYS)),
                "event_name": event_name,
                "money_copper": rng.choice([None, 0, 5, 12_345, 2**40]),
                "player_level": rng.choice([None, 1, 2, 3]),
                "zone_name": rng.choice([None, DUNGEONS[0], *ZONES]),
                "message": rng.choice(MESSAGES),
                "subevent": rng.choice(
                    [None, "SPELL_DAMAGE", *[rules.CAST_SUCCESS, rules.PARTY_KILL] * 3]
                ),
                "source_name": rng.choice(
                    [None, "Wolf", character, character, CHARACTERS[i - i % 4 // 2]]
                ),
                "source_guid": rng.choice([None, "pet", "me", "me", "me"]),
                "player_guid": rng.choice([None, "me", "me", "me"]),
                "dest_guid": rng.choice([None, "mob", "mob"]),
                "target_guid": rng.choice([None, "mob", "mob", "other"]),
                "target_class": rng.choice(
                    [None, "elite", "rareelite", "Elite", "rare"]
                ),
                "spell_name": rng.choice([None, *SPELLS, PROFESSIONS[0]]),
                "unit": rng.choice([None, "player", "player", "Player"]),
                "spell_id": rng.choice([None, 0, 0, 1, 3, 4, 99]),
                "is_falling": rng.choice([None, True, True, False]),
            }
            events += [event] * rng.choice([1] * 9 + [3])
    rng.shuffle(events)
    return events


def _generate_start_text(rng):
    start_time = datetime(2025, 10, 20) + timedelta(
        days=rng.randrange(90), minutes=10 * rng.randrange(144)
    )
    return rng.choice(
        rng.choice(
            [INVALID_START_TIMES, EDGE_CASE_START_TIMES, *[[str(start_time)]] * 4]
        )
    )


def _generate_counters(rng, keys, values):
    return {
        key: rng.choice(values)
        for key in rng.sample(keys, rng.randrange(min(len(keys), 6)))
    }


def _generate_record(rng):
    def random_count():
        return rng.choice(
            [None, 0, -3, 2**31 - 1, 2**31, -(2**31) - 1, *range(1, 60), *[None] * 5]
        )

    return {
        "character": rng.choice([None, *CHARACTERS, *["Ada"] * 5]),
        "date": _generate_start_text(rng),
        "sessionDuration": rng.choice(
            [None, -5, 0, 480, 481, 482, 600, 600, 3600, 90_000, 700_000]
        ),
        "startLevel": rng.choice([None, 1, 1, 9, 10, 25, 59]),
        "levelsGained": rng.choice([None, 0, 1, 2]),
        **{
            name: random_count()
            for name in (
                "questsTurnedIn",
                "kills",
                "eliteKills",
                "itemsLooted",
                "alchemyCreations",
            )
        },
        "herbGathering": rng.choice([None, None, 0, 4]),
        "jumpCount": rng.choice([None, 7, 2**33]),
        **{
            name: rng.choice([None, 0.0, 0.0001, -2.5, 6.095400000000002, 12_345_678.0])
            for name in GOLD_FIELDS
        },
        "zoneDurations": _generate_counters(
            rng, ZONES, [-61, 0, 59, 180, 181, 181, 3600, 2**33]
        ),
        "zonesVisited": _generate_counters(rng, ZONES, [True, True, False]),
        "spellCombatCount": _generate_counters(
            rng, SPELLS, [0, 1, 2, 7, 2**31 - 1, 2**31]
        ),
        "spellProfessionCount": _generate_counters(rng, PROFESSIONS, [1, 7, 2**31]),
    }


def _generate_uploads(rng):
    file_ids = iter(rng.sample(range(1000), 1000))
    shared_record = _generate_record(rng)
    uploads = []
    for account in range(12):
        history = [shared_record]
        for _ in range(rng.randrange(1, 7)):
            history = rng.choice([[], history, history, history * 2]) + [
                _generate_record(rng) for _ in range(rng.randrange(4))
            ]
            history = [
                {**record, "kills": 1} if rng.random() < 0.2 else record
                for record in history
            ]
            text = render(history, rng)
            uploads.append(
                {
                    "file_id": next(file_ids),
                    "file_path": f"accounts/{account}",
                    "uploaded_at": datetime(
                        2025,
                        rng.choice([11, 12]),
                        rng.choice([1, 30]),
                        rng.choice([0, 23]),
                    ),
                    "file_text": rng.choice(
                        [None, "", corrupt(text, rng), corrupt(text, rng), *[text] * 12]
                    ),
                }
            )
    return uploads


def _generate_staging(rng):
    records = [_generate_record(rng) for _ in range(400)]
    for record in rng.sample(records, 6):
        record["goldEarned"] = rng.choice([float("nan"), float("inf")])
    staging = build_staging_rows(records + records[:20], DUNGEONS)
    for row in rng.sample(staging["stg_sessions"], 12):
        row["zone_durations"] = rng.choice(
            [
                '"a": 1.5',
                '"a": 1,',
                "'a': 1",
                '"a": null',
                '"a": 1}, {"b": 2',
                '"a": "1"',
            ]
        )
    for table_name, rows in staging.items():
        staging[table_name] = rng.sample(rows, len(rows) - 5) + rng.sample(rows, 5)
    return staging
