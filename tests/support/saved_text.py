"""Pure-Python helpers for saved files: a randomized serializer, a recursive descent parser and staging row builders."""

import json
import re

TEXT_FIELDS = {"character": "character_name", "date": "start_text"}
GOLD_FIELDS = ("goldEarned", "goldSpent", "goldNetChange")
MAP_FIELDS = {
    "zoneDurations": int,
    "zonesVisited": bool,
    "spellCombatCount": int,
    "spellProfessionCount": int,
}
SCALAR_FIELDS = (
    *TEXT_FIELDS,
    *(
        "sessionDuration",
        "startLevel",
        "levelsGained",
        "questsTurnedIn",
        "kills",
        "eliteKills",
    ),
    *GOLD_FIELDS,
    *("itemsLooted", "alchemyCreations", "herbGathering", "jumpCount"),
)

_TOKEN_PATTERN = re.compile(
    r'\s+|--[^\r\n]*|("(?:[^"\\]|\\.)*"|-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|\w+|.)',
    re.ASCII | re.DOTALL,
)
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_]\w*", re.ASCII)


def render(records, rng):
    def pad():
        return rng.choice(["", "", " ", "\r\n", "\n\t", ' -- "nil", {x = [1]}\n'])

    def render_table(items):
        return (
            "{"
            + pad()
            + f",{pad()}".join(items)
            + (rng.choice(["", ","]) if items else "")
            + pad()
            + "}"
        )

    def render_value(value):
        if isinstance(value, dict):
            entries = [
                f"{render_key(name)}{pad()}={pad()}{render_value(item)}{pad()}"
                for name, item in value.items()
            ]
            return render_table(rng.sample(entries, len(entries)))
        return (
            "nil"
            if value is None
            else json.dumps(value, ensure_ascii=rng.random() < 0.3)
        )

    def render_key(name):
        return (
            name
            if _IDENTIFIER_PATTERN.fullmatch(name) and rng.random() < 0.5
            else f"[{pad()}{render_value(name)}{pad()}]"
        )

    extra_fields = [
        {},
        {},
        {"Kills": "other case"},
        {"notes": {"kills": "many", "deep": {"on": True}}},
    ]
    table = render_table(
        [render_value(record | rng.choice(extra_fields)) for record in records]
    )
    return "\N{BYTE ORDER MARK}-- saved\nLog = " + table + "\n"


def corrupt(text, rng):
    """Apply a random mutation to simulate corruption. The result may occasionally still be well-formed."""
    position = rng.randrange(len(text))
    fragments = [
        "",
        "",
        "nil",
        "null",
        "true",
        "--",
        "{}",
        '""',
        "kills=",
        ",kills=1.0,",
    ]
    insertion = rng.choice([*'{}[]",=:-\\.e0 \n', *fragments])
    return (
        text[:position]
        + insertion
        + text[position + rng.choice([0, 0, 1, 1, 2, 5, len(text)]) :]
    )


def read(text):
    """Parse a saved file and return (rejection reason, records). The reason is None for a valid file."""
    if text is None or "{" not in text:
        return "no_table", []
    tokens = [
        token
        for token in _TOKEN_PATTERN.findall(text[text.index("{") : text.rfind("}") + 1])
        if token
    ][::-1]
    try:
        records = _parse_items(tokens, _table)
    except (IndexError, ValueError):
        return "syntax", []
    if tokens:
        return "syntax", []
    return (
        (None, records) if all(map(_has_valid_types, records)) else ("field_type", [])
    )


def _expect(tokens, expected):
    if tokens.pop() != expected:
        raise ValueError(expected)


def _parse_items(tokens, parse_item):
    _expect(tokens, "{")
    items = []
    while tokens[-1] != "}":
        items.append(parse_item(tokens))
        if tokens[-1] != "}":
            _expect(tokens, ",")
    tokens.pop()
    return items


def _table(tokens):
    return {
        key: value
        for key, value in dict(_parse_items(tokens, _entry)).items()
        if value is not None
    }


def _entry(tokens):
    key = tokens.pop()
    if key == "[" and tokens[-1].startswith('"'):
        key = json.loads(tokens.pop())
        _expect(tokens, "]")
    elif not _IDENTIFIER_PATTERN.fullmatch(key):
        raise ValueError(key)
    _expect(tokens, "=")
    if tokens[-1] == "{":
        return key, _table(tokens)
    token = tokens.pop()
    if token in ("null", "NaN", "Infinity"):
        raise ValueError(token)
    return key, None if token == "nil" else json.loads(token)


def _has_valid_types(record):
    def has_type(value, *types):
        return type(value) in types and (types != (int,) or -(2**63) <= value < 2**63)

    def is_valid_field(name, value):
        if name in MAP_FIELDS:
            return has_type(value, dict) and all(
                has_type(item, MAP_FIELDS[name]) for item in value.values()
            )
        return has_type(
            value,
            *(
                [str]
                if name in TEXT_FIELDS
                else [int, float] if name in GOLD_FIELDS else [int]
            ),
        )

    return all(
        is_valid_field(name, value)
        for name, value in record.items()
        if name in SCALAR_FIELDS or name in MAP_FIELDS
    )


def scalar(record, name):
    value = record.get(name)
    return float(value) if name in GOLD_FIELDS and value is not None else value


def flatten_record(record):
    """Return a record's 19 fields as a tuple, with each map serialized as sorted ``key=value`` pairs."""
    serialized_maps = (
        ";".join(
            f"{k}={str(v).lower()}" for k, v in sorted(record.get(name, {}).items())
        )
        for name in MAP_FIELDS
    )
    return *(scalar(record, name) for name in SCALAR_FIELDS), *serialized_maps


def parse_valid_uploads(uploads):
    """Return (upload, records) for each valid upload, ordered from oldest to newest."""
    sorted_uploads = sorted(
        uploads, key=lambda upload: (upload["uploaded_at"], upload["file_id"])
    )
    parse_results = ((upload, *read(upload["file_text"])) for upload in sorted_uploads)
    return [
        (upload, records) for upload, reason, records in parse_results if reason is None
    ]


def get_current_records(uploads):
    """Return (file ID, record number, record) for each record in the latest valid upload per file path."""
    latest_by_path = {
        upload["file_path"]: (upload["file_id"], records)
        for upload, records in parse_valid_uploads(uploads)
    }
    return [
        (file_id, n, record)
        for file_id, records in latest_by_path.values()
        for n, record in enumerate(records, 1)
    ]


def build_staging_rows(records, dungeons):
    """Return the rows for the five staging tables, keyed by table name."""

    def to_column_name(name):
        return TEXT_FIELDS.get(name) or re.sub("([A-Z])", r"_\1", name).lower()

    def build_session_row(record):
        map_columns = {
            to_column_name(name): json.dumps(record.get(name, {}))[1:-1]
            for name in MAP_FIELDS
            if name != "zonesVisited"
        }
        return {
            to_column_name(name): scalar(record, name)
            for name in SCALAR_FIELDS
            if name != "goldNetChange"
        } | map_columns

    def explode_map(map_field, key_col, value_col):
        return [
            {
                "character_name": record.get("character"),
                "start_text": record.get("date"),
                key_col: key,
                value_col: value,
            }
            for record in records
            for key, value in record.get(map_field, {}).items()
        ]

    zones = explode_map("zoneDurations", "zone_name", "duration_seconds")
    return {
        "stg_sessions": [build_session_row(record) for record in records],
        "stg_zones": zones,
        "stg_dungeons": [row for row in zones if row["zone_name"] in dungeons],
        "stg_combat_spells": explode_map(
            "spellCombatCount", "spell_name", "spell_count"
        ),
        "stg_profession_spells": explode_map(
            "spellProfessionCount", "spell_name", "spell_count"
        ),
    }
