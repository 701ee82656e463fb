"""Schema definitions for the input, staging and production tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
WIDE_DECIMAL = DecimalType(38, 0)
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
COUNTERS = MapType(TEXT, LONG)
NAME_SET = MapType(TEXT, BOOLEAN)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


GAME_EVENTS = columns(
    seq=LONG,
    character_name=TEXT,
    event_time=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
    event_name=TEXT,
    money_copper=LONG,
    player_level=INT,
    zone_name=TEXT,
    message=TEXT,
    subevent=TEXT,
    source_name=TEXT,
    source_guid=TEXT,
    dest_guid=TEXT,
    spell_name=TEXT,
    player_guid=TEXT,
    target_guid=TEXT,
    target_class=TEXT,
    unit=TEXT,
    spell_id=LONG,
    is_falling=BOOLEAN,
)

SAVED_FILES = columns(
    file_id=LONG, file_path=TEXT, uploaded_at=TIMESTAMP_NTZ, file_text=TEXT
)

SESSION_RECORD = columns(
    character_name=TEXT,
    start_text=TEXT,
    session_duration=LONG,
    start_level=LONG,
    levels_gained=LONG,
    quests_turned_in=LONG,
    kills=LONG,
    elite_kills=LONG,
    gold_earned=DOUBLE,
    gold_spent=DOUBLE,
    gold_net_change=DOUBLE,
    items_looted=LONG,
    alchemy_creations=LONG,
    herb_gathering=LONG,
    jump_count=LONG,
    zone_durations=COUNTERS,
    zones_visited=NAME_SET,
    spell_combat_count=COUNTERS,
    spell_profession_count=COUNTERS,
)

_STAGED_ZONES = columns(
    character_name=TEXT, start_text=TEXT, zone_name=TEXT, duration_seconds=LONG
)
_STAGED_SPELLS = columns(
    character_name=TEXT, start_text=TEXT, spell_name=TEXT, spell_count=LONG
)

STAGING = {
    "stg_sessions": columns(
        character_name=TEXT,
        start_text=TEXT,
        session_duration=LONG,
        start_level=LONG,
        levels_gained=LONG,
        quests_turned_in=LONG,
        kills=LONG,
        elite_kills=LONG,
        gold_earned=DOUBLE,
        gold_spent=DOUBLE,
        items_looted=LONG,
        alchemy_creations=LONG,
        herb_gathering=LONG,
        jump_count=LONG,
        zone_durations=TEXT,
        spell_combat_count=TEXT,
        spell_profession_count=TEXT,
    ),
    "stg_zones": _STAGED_ZONES,
    "stg_dungeons": _STAGED_ZONES,
    "stg_combat_spells": _STAGED_SPELLS,
    "stg_profession_spells": _STAGED_SPELLS,
}

_SESSION_SPELLS = columns(
    character_name=TEXT,
    session_date_time=TIMESTAMP_NTZ,
    spell_name=TEXT,
    spell_count=INT,
)

PRODUCTION = {
    "session_data": columns(
        character_name=TEXT,
        session_date_time=TIMESTAMP_NTZ,
        session_duration_seconds=LONG,
        monster_kills=INT,
        monster_elite_kills=INT,
        items_looted=INT,
        levels_gained=INT,
        quests_completed=INT,
        gold_earned=DOUBLE,
        gold_spent=DOUBLE,
        shadow_bolts_casts=LONG,
        demons_summoned=LONG,
        alchemy_creations=INT,
        herbs_gathered=INT,
        jump_count=LONG,
    ),
    "session_zones": columns(
        character_name=TEXT,
        session_date_time=TIMESTAMP_NTZ,
        zone_name=TEXT,
        duration_seconds=LONG,
    ),
    "session_dungeons": columns(
        character_name=TEXT,
        session_date_time=TIMESTAMP_NTZ,
        dungeon_name=TEXT,
        duration_seconds=LONG,
    ),
    "session_combat_spells": _SESSION_SPELLS,
    "session_profession_spells": _SESSION_SPELLS,
}

# Maximum name length, in characters, allowed in a production table.
MAX_NAME_LENGTH = 255

INPUTS = {
    "game_events": GAME_EVENTS,
    "saved_files": SAVED_FILES,
    "trial_events": columns(
        seq=LONG, character_name=TEXT, event_time=TIMESTAMP_NTZ, event_name=TEXT
    ),
    "script_reviews": columns(
        review_id=LONG,
        character_name=TEXT,
        reviewed_at=TIMESTAMP_NTZ,
        judged_scripted=BOOLEAN,
    ),
    "spell_catalog": columns(spell_id=LONG, spell_name=TEXT),
    "dungeon_list": columns(dungeon_name=TEXT),
    **STAGING,
}
