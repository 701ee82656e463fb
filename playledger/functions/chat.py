"""Column expressions for parsing loot and crafting messages from game chat."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.numbers import indicator, to_wide_decimal

# Substrings that identify loot and crafting messages.
OWN_LOOT_MARKER = "You receive loot:"
NAMED_LOOT_MARKER = " receives loot"
OWN_CRAFT_MARKER = "You create:"

# Item names are enclosed in brackets; quantities appear as "[Item]x3" or "3 [Item]".
_ITEM_PATTERN = r"\A[^\[]*+\[([^\]]*+)\]"
_QUANTITY_PATTERN = r"(?s)\A(?:.*?x|.*?(?<!\d)(?=\d++\s*+\[))(\d++)"


def item_name(message: Column) -> Column:
    """Extract the text between the first ``[`` and the next ``]``, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract(message, _ITEM_PATTERN, 1), F.lit(""))


def parse_item_quantity(message: Column) -> Column:
    """Parse the first number after an ``x``, falling back to the first number before a ``[``.

    Defaults to 1 if the quantity is missing or overflows a long.
    """
    # Appending "1 [" guarantees a match, which avoids a slow failed cast for the many messages without a quantity.
    digits = F.regexp_extract(F.concat(message, F.lit(" 1 [")), _QUANTITY_PATTERN, 1)
    return F.coalesce(digits.try_cast("long"), F.lit(1))


def items_looted(message: Column, character_name: Column) -> Column:
    """Return the item quantity if the message reports loot for this character, otherwise 0."""
    is_own_loot = message.contains(OWN_LOOT_MARKER) | message.contains(
        F.concat(character_name, F.lit(NAMED_LOOT_MARKER))
    )
    return F.when(is_own_loot, parse_item_quantity(message)).otherwise(0)


def count_crafted_items(message: Column, keywords: Sequence[str]) -> Column:
    """Return the crafted quantity multiplied by the number of keywords found in the item name.

    The result is a wide decimal, or null for non-crafting messages.
    """
    item = F.regexp_extract(message, _ITEM_PATTERN, 1)
    match_count = sum(
        (indicator(item.contains(keyword)) for keyword in keywords), F.lit(0)
    )
    return F.when(
        message.contains(OWN_CRAFT_MARKER),
        to_wide_decimal(parse_item_quantity(message)) * match_count,
    )
