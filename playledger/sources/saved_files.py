"""Parse the session logs that game clients save and players upload.

A saved file contains a brace-delimited list of records, each a table of ``["key"] = value`` or ``key = value`` entries::

    Log = { { ["character"] = "Ada", kills = 3, zoneDurations = { ["Old Mill"] = 620, }, }, -- [1]
    }

A few quote-aware regex replacements convert this to JSON for Spark's built-in parser. Files are parsed independently,
with no shuffle or Python UDFs, and every regex runs in linear time.
"""

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField

from playledger.functions.clock import from_epoch
from playledger.functions.maps import keep_last_per_key, evaluate_once
from playledger.runtime import ensure_min_partitions
from playledger.schemas import DOUBLE, BOOLEAN, SESSION_RECORD, TEXT, columns
from playledger.sources import files
from playledger.sources.tables import read_table

# Maps each session record column to its field name in a saved file.
SAVED_FIELD_NAMES = {
    "character_name": "character",
    "start_text": "date",
    "session_duration": "sessionDuration",
    "start_level": "startLevel",
    "levels_gained": "levelsGained",
    "quests_turned_in": "questsTurnedIn",
    "kills": "kills",
    "elite_kills": "eliteKills",
    "gold_earned": "goldEarned",
    "gold_spent": "goldSpent",
    "gold_net_change": "goldNetChange",
    "items_looted": "itemsLooted",
    "alchemy_creations": "alchemyCreations",
    "herb_gathering": "herbGathering",
    "jump_count": "jumpCount",
    "zone_durations": "zoneDurations",
    "zones_visited": "zonesVisited",
    "spell_combat_count": "spellCombatCount",
    "spell_profession_count": "spellProfessionCount",
}

PREVIEW_LENGTH = 100

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = rf'"{_STRING_BODY}"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_KEY = rf'(?:\[\s*+"({_STRING_BODY})"\s*+\]|([A-Za-z_]\w*+))\s*+'
_OUTER_TABLE = r"(?s)\A[^{]*+(\{.*\})"

# Values are first parsed as text. Strings keep the preceding "=" as a marker to distinguish "12" from 12.
_STRING_MARKER = "="
_ENTRY = rf'{_KEY}(?:(=)\s*+(")({_STRING_BODY}")|=)'
_JSON_ENTRY = '"$1$2":$4$3$5'

# Matches comments and whitespace characters that the JSON parser doesn't support.
_COMMENT_OR_CONTROL_CHAR = (
    rf'\G((?:[^"\f\x0B-]++|{_STRING}|-(?!-))*+)(?:--[^\r\n]*+|[\f\x0B])'
)

# The JSON parser rejects very long keys, so those entries are split in two: one holding the key, then one the value.
_KEY_ENTRY, _VALUE_ENTRY = (f"{part}_{uuid.uuid4().hex}" for part in ("key", "value"))
_SHORT_KEY = (
    r'(?:\[\s*+"(?:[^"\\]{1,100}+|\\.){0,100}+"\s*+\]|[A-Za-z_]\w{0,10000}+(?!\w))\s*+'
)
_LONG_KEY = rf'\G((?:[^"\[A-Za-z_]++|{_SHORT_KEY}|{_STRING})*+){_KEY}'
_SPLIT_ENTRY = f'$1{_KEY_ENTRY}="$2$3",{_VALUE_ENTRY}'

# It also rejects very long numbers, so those are passed as strings without the string marker.
_NUMBER_MARKER = f"number_{uuid.uuid4().hex}"
_SHORT_NUMBER = r"-?\d[\d.eE+-]{0,500}+"
_MANY_DIGITS = r"[\d.eE+-]{500,}+"
_LONG_NUMBER = (
    rf'\G((?:[^"=]++|{_STRING}|=(?!\s*+{_MANY_DIGITS}))*+)=\s*+({_MANY_DIGITS})'
)
_QUOTED_NUMBER = f'$1="{_NUMBER_MARKER}$2"'

_UNTYPED_FILE_SCHEMA = columns(
    records=ArrayType(columns(**dict.fromkeys(SAVED_FIELD_NAMES.values(), TEXT))),
    unreadable=TEXT,
)


def read_folder(spark: SparkSession, folder: str, pattern: str = "*.lua") -> DataFrame:
    """Recursively read saved files as UTF-8, one row per file, using the modification time as the upload time."""
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder)
    )
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.col("path").alias("file_path"),
        from_epoch(F.unix_seconds("modificationTime")).alias("uploaded_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("file_text"),
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads table in ``data_dir``, falling back to the raw saved files if it doesn't exist."""
    if files.exists(spark, f"{data_dir}/saved_files.parquet"):
        return read_table(spark, data_dir, "saved_files")
    uploads = read_folder(spark, data_dir)
    if not uploads.inputFiles():
        raise FileNotFoundError(
            f"{data_dir} holds neither saved_files.parquet nor saved files"
        )
    return uploads


def decode(uploads: DataFrame) -> DataFrame:
    """Replace each upload's ``file_text`` with typed ``records``, or with a rejection ``reason`` and a ``preview``.

    The reason is ``no_table`` if there is no opening brace, ``syntax`` if the braces don't contain a list of records,
    ``field_type`` if a known field of any record has the wrong type, and null for a well-formed upload.
    """
    passthrough_columns = [name for name in uploads.columns if name != "file_text"]
    text = F.col("file_text")
    table = F.col("table")
    parsed = F.col("parsed")
    reason = (
        F.when(text.isNull() | ~text.contains("{"), "no_table")
        .when(parsed["records"].isNull() | parsed["unreadable"].isNotNull(), "syntax")
        .when(
            F.array_contains(
                F.zip_with(parsed["records"], "records", _has_type_mismatch), True
            ),
            "field_type",
        )
    )
    is_rejected = F.col("reason").isNotNull()
    parse_result = F.struct(
        "reason",
        F.when(is_rejected, F.substring(text, 1, PREVIEW_LENGTH)).alias("preview"),
        F.when(~is_rejected, F.col("records")).alias("records"),
    )
    return (
        ensure_min_partitions(uploads)
        .withColumn(
            "table",
            F.regexp_replace(
                F.regexp_extract(text, _OUTER_TABLE, 1), _COMMENT_OR_CONTROL_CHAR, "$1 "
            ),
        )
        .withColumn("json", _to_json(_normalize_tokens(table)))
        .withColumn(
            "parsed",
            F.from_json(
                "json",
                _UNTYPED_FILE_SCHEMA,
                {"columnNameOfCorruptRecord": "unreadable"},
            ),
        )
        .withColumn("records", F.transform(parsed["records"], _cast_record))
        .withColumn("reason", reason)
        # The generator blocks predicate pushdown, which would otherwise parse every file twice.
        .select(*passthrough_columns, F.inline(F.array(parse_result)))
    )


def _replace_outside_strings(
    text: Column, first_char: str, suffix_pattern: str, replacement: str
) -> Column:
    """Replace ``first_char`` followed by ``suffix_pattern``, except inside quoted strings."""
    skip_pattern = (
        rf'\G((?:[^"{first_char}]++|{_STRING}|{first_char}(?!{suffix_pattern}))*+)'
    )
    return F.regexp_replace(
        text, skip_pattern + first_char + suffix_pattern, f"$1{replacement}"
    )


def _normalize_tokens(table: Column) -> Column:
    """Return the table text, or null if a token is invalid. Only long keys or numbers need extra rewriting passes."""
    rewritten = F.regexp_replace(
        F.regexp_replace(table, _LONG_KEY, _SPLIT_ENTRY), _LONG_NUMBER, _QUOTED_NUMBER
    )
    has_only_short_tokens = table.rlike(_build_token_pattern(_SHORT_KEY, _SHORT_NUMBER))
    return F.when(has_only_short_tokens, table).when(
        table.rlike(_build_token_pattern(_KEY, _NUMBER)), rewritten
    )


def _build_token_pattern(key_pattern: str, number_pattern: str) -> str:
    """Build a regex allowing only entries, braces and commas. The JSON parser checks nesting, numbers and escapes."""
    scalar = rf"(?:{_STRING}|{number_pattern}|true|false|nil)"
    token = (
        rf"[\s,}}]++|\{{(?!\s*+,)|{key_pattern}=\s*+(?:(?=\{{)|{scalar}(?=\s*+[,}}]))"
    )
    return rf"\A(?=(?s:.*)\}}\s*+\z)(?:{token})++\z"


def _map_entries(parsed: Column) -> Column:
    """Return the entries of a parsed table with long keys restored."""

    def restore_long_keys(entries: Column) -> Column:
        def restore_key(entry: Column, index: Column) -> Column:
            long_key = F.substr(
                F.get(entries, index - 1)["value"], F.lit(len(_STRING_MARKER) + 1)
            )
            return F.when(
                entry["key"] == _VALUE_ENTRY, entry.withField("key", long_key)
            ).otherwise(entry)

        return F.filter(
            F.transform(entries, restore_key), lambda entry: entry["key"] != _KEY_ENTRY
        )

    return evaluate_once(F.map_entries(parsed), restore_long_keys)


def _to_json(table: Column) -> Column:
    text = F.replace(
        F.regexp_replace(table, _ENTRY, _JSON_ENTRY),
        F.lit(_STRING_MARKER + _NUMBER_MARKER),
    )
    text = _replace_outside_strings(text, "n", "il", "null")
    text = _replace_outside_strings(text, ",", r"(?=\s*+\})", "")
    return F.regexp_replace(text, r"(?s)\A\{(.*)\}\s*+\z", '{"records":[$1]}')


def _cast_value(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null on a type mismatch. Map entries set to nil are dropped."""
    if isinstance(data_type, MapType):
        parsed = F.from_json(F.coalesce(text, F.lit("{}")), MapType(TEXT, TEXT))
        non_null_entries = F.filter(
            keep_last_per_key(_map_entries(parsed)),
            lambda entry: entry["value"].isNotNull(),
        )
        return F.transform_values(
            F.map_from_entries(non_null_entries),
            lambda _, v: _cast_value(v, data_type.valueType),
        )
    if data_type == TEXT:
        return F.when(text.startswith(_STRING_MARKER), F.substr(text, F.lit(2)))
    if data_type == BOOLEAN:
        return F.when(text.isin("true", "false"), text == "true")
    if data_type == DOUBLE:
        # The JSON parser renders a number that overflows a double as "Infinity", including the quotes.
        return F.btrim(text, F.lit('"')).try_cast(DOUBLE)
    return text.try_cast(data_type)


def _cast_record(untyped: Column) -> Column:
    return F.struct(
        *(
            _cast_value(untyped[SAVED_FIELD_NAMES[field.name]], field.dataType).alias(
                field.name
            )
            for field in SESSION_RECORD
        )
    )


def _has_type_mismatch(untyped: Column, typed: Column) -> Column:
    def has_failed_cast(field: StructField) -> Column:
        value = typed[field.name]
        if isinstance(field.dataType, MapType):
            return value.isNull() | F.exists(F.map_values(value), F.isnull)
        return value.isNull() & untyped[SAVED_FIELD_NAMES[field.name]].isNotNull()

    return reduce(or_, map(has_failed_cast, SESSION_RECORD))
