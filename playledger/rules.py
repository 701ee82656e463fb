"""Game constants and the configurable business rules that the jobs apply."""

import json
from dataclasses import dataclass
from datetime import datetime
from typing import Self

# Event types sent by game clients and handled by session aggregation.
LOGIN = "PLAYER_LOGIN"
MONEY = "PLAYER_MONEY"
LEVEL_UP = "PLAYER_LEVEL_UP"
QUEST = "QUEST_TURNED_IN"
LOOT = "CHAT_MSG_LOOT"
COMBAT = "COMBAT_LOG_EVENT_UNFILTERED"
SPELLCAST = "UNIT_SPELLCAST_SUCCEEDED"
ZONE_CHANGE = "ZONE_CHANGED_NEW_AREA"
LOGOUT = "PLAYER_LOGOUT"
FALL_SAMPLE = "FALL_SAMPLE"
TRACKED_EVENTS = (
    LOGIN,
    MONEY,
    LEVEL_UP,
    QUEST,
    LOOT,
    COMBAT,
    SPELLCAST,
    ZONE_CHANGE,
    LOGOUT,
    FALL_SAMPLE,
)

# Combat log subevent types.
CAST_SUCCESS = "SPELL_CAST_SUCCESS"
PARTY_KILL = "PARTY_KILL"

# Spell names that have their own columns in production; any name containing SUMMON counts as a demon summon.
SHADOW_BOLT = "Shadow Bolt"
SUMMON = "Summon"
HERB_GATHERING = "Herb Gathering"

COPPER_PER_GOLD = 10_000
BASE_LEVEL = 1

# The zones that count as dungeons when no dungeon list is supplied.
STANDARD_DUNGEONS = (
    "Ragefire Chasm",
    "Wailing Caverns",
    "The Deadmines",
    "Shadowfang Keep",
    "The Stockade",
    "Blackfathom Deeps",
    "Gnomeregan",
    "Razorfen Kraul",
    "Scarlet Monastery",
    "Graveyard",
    "Library",
    "Armory",
    "Cathedral",
    "Razorfen Downs",
    "Uldaman",
    "Zul'Farrak",
    "Maraudon",
    "Wicked Grotto",
    "Foulspore Cavern",
    "Earth Song Falls",
    "The Temple of Atal'Hakkar",
    "Blackrock Depths",
    "Blackrock Spire",
    "Scholomance",
    "Stratholme",
    "Dire Maul",
)


@dataclass(frozen=True)
class Rules:
    """Tracking and reporting configuration. All thresholds are exclusive and all names are matched exactly."""

    # Spells, item keywords and monster classes counted by session aggregation.
    combat_spells: tuple[str, ...] = (
        "Shadow Bolt",
        "Summon Imp",
        "Summon Voidwalker",
        "Summon Succubus",
        "Summon Felhunter",
        "Create Healthstone",
    )
    profession_spells: tuple[str, ...] = (HERB_GATHERING,)
    craft_keywords: tuple[str, ...] = ("Flask", "Elixir", "Potion")
    elite_classes: tuple[str, ...] = ("elite", "rareelite")

    # Duration thresholds that exclude quick logins and zone flyovers from reports.
    min_session_seconds: int = 480
    min_zone_seconds: int = 180

    # Clients tracked gold incorrectly up to and including this timestamp.
    gold_valid_after: datetime = datetime(2025, 11, 5)

    # An event is late if its arrival time and event time differ by more than this.
    max_delay_seconds: int = 3600

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Return the default rules with overrides from a JSON object, such as ``{"min_zone_seconds": 60}``."""
        overrides = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        if "gold_valid_after" in overrides:
            overrides["gold_valid_after"] = datetime.fromisoformat(
                overrides["gold_valid_after"]
            )
        if invalid_fields := [
            name
            for name, value in overrides.items()
            if type(value) is not type(getattr(cls, name, cls))
        ]:
            raise ValueError(f"Unknown or mistyped rules: {', '.join(invalid_fields)}")
        return cls(**overrides)


DEFAULT_RULES = Rules()
