"""Per-event session measures, shared by the batch aggregation, the streaming job and the analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions import chat
from playledger.functions.events import is_combat, is_event, is_own_kill
from playledger.functions.numbers import indicator, to_wide_decimal
from playledger.operators.joins import broadcast_if_small
from playledger.operators.timeline import previous_value
from playledger.rules import (
    CAST_SUCCESS,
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
    Rules,
)
from playledger.schemas import COUNTERS
from playledger.sessions.fold import Measure


def progress_measure() -> Measure:
    """Measure session duration, starting level, levels gained and quests turned in."""
    return Measure(
        is_event(LEVEL_UP, QUEST),
        readings={
            "login_level": F.when(is_event(LOGIN), F.col("player_level")),
            "is_level_up": is_event(LEVEL_UP),
            "is_quest": is_event(QUEST),
        },
        amounts={
            "session_duration": F.when(
                F.col("is_logout"), F.col("second") - F.col("login_second")
            ),
            "start_level": F.col("login_level"),
            "levels_gained": indicator(F.col("is_level_up")),
            "quests_turned_in": indicator(F.col("is_quest")),
        },
    )


def kills(rules: Rules) -> Measure:
    """Measure the player's kills. A victim counts as elite only if targeted, so that the client can see its class."""
    is_targeted = F.col("target_guid") == F.col("dest_guid")
    is_elite_target = is_targeted & F.col("target_class").isin(
        list(rules.elite_classes)
    )
    return Measure(
        is_combat(PARTY_KILL),
        readings={
            "kill_is_elite": F.when(
                is_own_kill(), F.coalesce(is_elite_target, F.lit(False))
            )
        },
        amounts={
            "kills": indicator(F.col("kill_is_elite").isNotNull()),
            "elite_kills": indicator(F.col("kill_is_elite")),
        },
    )


def money_measure() -> Measure:
    """Measure increases and decreases between consecutive non-null balances, in whole copper.

    A login resets the baseline. The logout balance is recorded separately and doesn't count as earned or spent.
    """
    is_login = F.col("is_login")
    is_logout = F.col("is_logout")
    copper = F.col("copper")
    is_balance_update = ~is_login & ~is_logout & copper.isNotNull()
    prev_copper = F.col("last_balance.copper")
    return Measure(
        is_event(MONEY),
        readings={
            "copper": F.when(is_event(LOGIN, MONEY, LOGOUT), F.col("money_copper"))
        },
        looks={
            "last_balance": previous_value(
                F.when(is_login | is_balance_update, F.struct("copper"))
            )
        },
        amounts={
            "copper_earned": _init_zero_at_login(
                F.when(
                    is_balance_update & (copper > prev_copper),
                    to_wide_decimal(copper) - prev_copper,
                )
            ),
            "copper_spent": _init_zero_at_login(
                F.when(
                    is_balance_update & (copper < prev_copper),
                    to_wide_decimal(prev_copper) - copper,
                )
            ),
            "login_copper": F.when(is_login, copper),
            "logout_copper": F.when(is_logout, copper),
            "tracked_copper": F.when(is_logout, F.col("last_balance.copper")),
        },
    )


def loot_measure(rules: Rules) -> Measure:
    """Measure items looted and alchemy items crafted. Messages are parsed first to avoid shuffling their text."""
    message = F.col("message")
    return Measure(
        is_event(LOOT),
        readings={
            "looted": F.when(
                is_event(LOOT), chat.items_looted(message, F.col("character_name"))
            ),
            "crafted": F.when(
                is_event(LOOT), chat.count_crafted_items(message, rules.craft_keywords)
            ),
        },
        amounts={
            "items_looted": _init_zero_at_login(to_wide_decimal("looted")),
            "alchemy_creations": _init_zero_at_login(F.col("crafted")),
        },
    )


def jump_measure() -> Measure:
    """Measure jumps as transitions from not falling to falling. Each session starts as not falling."""
    return Measure(
        is_event(FALL_SAMPLE),
        readings={
            "falling": F.when(
                is_event(FALL_SAMPLE), F.coalesce("is_falling", F.lit(False))
            )
        },
        looks={
            "was_falling": previous_value(
                F.when(F.col("is_login"), False).otherwise(F.col("falling"))
            )
        },
        amounts={"jump_count": indicator(F.col("falling") & ~F.col("was_falling"))},
    )


def zone_stay_measure() -> Measure:
    """Measure zone stays, each running from a login or zone change to the next zone change or logout.

    ``stay_seconds`` is the duration of every stay. ``dwell_seconds`` excludes null zones, and includes a blank zone
    (a loading screen) only if the player logs out there. ``entries`` counts transitions into named zones.
    """
    is_zone_change = F.col("is_zone_change")
    is_logout = F.col("is_logout")
    last_stay = F.col("last_stay")
    stay_start = F.struct(
        "zone_name", "second", "seq", is_zone_change.alias("is_entered")
    )
    is_named_zone = last_stay["zone_name"] != ""
    stay_seconds = F.col("second") - last_stay["second"]
    return Measure(
        is_event(ZONE_CHANGE),
        readings={
            "is_zone_change": is_event(ZONE_CHANGE),
            "zone_name": F.when(is_event(LOGIN, ZONE_CHANGE), F.col("zone_name")),
        },
        looks={
            "last_stay": previous_value(
                F.when(F.col("is_login") | is_zone_change, stay_start)
            )
        },
        amounts={
            "stay_seconds": F.when(is_zone_change | is_logout, stay_seconds),
            "dwell_seconds": F.when(
                (is_zone_change & is_named_zone)
                | (is_logout & last_stay["zone_name"].isNotNull()),
                stay_seconds,
            ),
            "entries": indicator(
                (is_zone_change | is_logout) & last_stay["is_entered"] & is_named_zone
            ),
        },
    )


def current_stay() -> Column:
    """Return the zone stay that an event belongs to or ends. Null for the login, which precedes the first stay."""
    return F.when(~F.col("is_login"), F.col("last_stay"))


def combat_cast_measure(rules: Rules) -> Measure:
    """Measure successful casts of each tracked combat spell where the source name matches the character name."""
    is_cast = is_combat(CAST_SUCCESS) & F.col("spell_name").isin(
        list(rules.combat_spells)
    )
    own_spell = F.when(
        F.col("source_name") == F.col("character_name"), F.col("spell_name")
    )
    return _cast_measure("combat", is_cast, own_spell, rules.combat_spells)


def profession_cast_measure(rules: Rules) -> Measure:
    """Measure the player's casts of each tracked profession spell. Requires events from ``with_catalog_names``."""
    is_cast = is_event(SPELLCAST) & (F.col("unit") == "player")
    return _cast_measure(
        "profession", is_cast, F.col("catalog_name"), rules.profession_spells
    )


def with_catalog_names(
    events: DataFrame, catalog: DataFrame, rules: Rules
) -> DataFrame:
    """Left join the spell catalog on ``spell_id`` to add ``catalog_name`` for tracked profession spells."""
    tracked_spells = catalog.filter(
        F.col("spell_name").isin(list(rules.profession_spells))
    )
    spell_lookup = tracked_spells.select(
        "spell_id", F.col("spell_name").alias("catalog_name")
    )
    return events.join(broadcast_if_small(spell_lookup), "spell_id", "left")


def _init_zero_at_login(amount: Column) -> Column:
    """Initialize a wide decimal amount to 0 at login. Unrelated events stay null to avoid the cost of summing zeros."""
    return F.when(F.col("is_login"), 0).otherwise(amount)


def _cast_measure(
    category: str, is_cast: Column, spell: Column, spells: Sequence[str]
) -> Measure:
    index_column = f"{category}_spell_no"
    return Measure(
        is_cast,
        readings={
            index_column: F.when(
                is_cast,
                F.array_position(F.lit(list(spells)).cast("array<string>"), spell),
            )
        },
        amounts={
            f"{category}_casts_{n}": indicator(F.col(index_column) == n)
            for n in range(1, len(spells) + 1)
        },
    )


def cast_counters(category: str, spells: Sequence[str]) -> Column:
    """Build a spell-to-count map from the aggregated ``combat`` or ``profession`` casts, omitting zero counts."""
    map_args = [
        arg
        for n, spell in enumerate(spells, 1)
        for arg in (F.lit(spell), F.col(f"{category}_casts_{n}"))
    ]
    return F.map_filter(
        F.create_map(*map_args).cast(COUNTERS), lambda _, count: count > 0
    )


def cast_total(category: str, spells: Sequence[str]) -> Column:
    """Sum the aggregated ``combat`` or ``profession`` cast counts across all spells."""
    return sum(
        (F.col(f"{category}_casts_{n}") for n in range(1, len(spells) + 1)),
        F.lit(0).cast("long"),
    )
