"""Serialization, parsing and display formatting for the map columns of a session record."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.schemas import COUNTERS

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_JSON_ENTRY_PATTERN = rf'{_WHITESPACE_PATTERN}"(?:[^"\\]++|\\.)*+"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}-?\d++{_WHITESPACE_PATTERN}'
_JSON_ENTRIES_PATTERN = rf"\A{_JSON_ENTRY_PATTERN}(?:,{_JSON_ENTRY_PATTERN})*+\z"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once. Spark does no subexpression elimination in lambdas."""
    return F.transform(F.array(value), func)[0]


def keep_last_per_key(entries: Column) -> Column:
    """Deduplicate an array of structs by its ``key`` field, keeping the last occurrence."""

    def filter_last_occurrences(key_positions: Column) -> Column:
        return F.filter(
            key_positions,
            lambda pos, i: ~pos["key"].eqNullSafe(F.get(key_positions, i + 1)["key"]),
        )

    def deduplicate(items: Column) -> Column:
        key_positions = F.sort_array(
            F.transform(
                items,
                lambda item, i: F.struct(item["key"].alias("key"), i.alias("index")),
            )
        )
        deduplicated = F.transform(
            evaluate_once(key_positions, filter_last_occurrences),
            lambda pos: F.get(items, pos["index"]),
        )
        return F.when(
            F.size(F.array_distinct(items["key"])) < F.size(items), deduplicated
        ).otherwise(items)

    return evaluate_once(entries, deduplicate)


def serialize_map(counters: Column) -> Column:
    """Serialize a map for staging as key-sorted JSON without the outer braces; an empty map gives an empty string."""
    json_text = F.to_json(F.map_from_entries(F.sort_array(F.map_entries(counters))))
    return F.coalesce(F.substring(json_text, 2, F.length(json_text) - 2), F.lit(""))


def parse_map_entries(text: Column) -> Column:
    """Parse a staged map into (key, value) entries; null unless it is a JSON object of integers without braces."""
    parsed = F.from_json(F.concat(F.lit("{"), text, F.lit("}")), COUNTERS)
    return F.when(
        text.rlike(_JSON_ENTRIES_PATTERN), keep_last_per_key(F.map_entries(parsed))
    )


def format_map(map_col: Column) -> Column:
    """Format a map for display as semicolon-separated ``key=value`` entries, sorted by key."""
    entries = F.sort_array(F.map_entries(map_col))
    return F.concat_ws(
        ";",
        F.transform(
            entries, lambda e: F.concat(e["key"], F.lit("="), e["value"].cast("string"))
        ),
    )
