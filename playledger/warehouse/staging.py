"""Flatten nested session records into the five staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.maps import serialize_map
from playledger.operators.joins import broadcast_if_small
from playledger.schemas import SESSION_RECORD, STAGING
from playledger.sources.tables import Tables

STAGING_KEY = ("character_name", "start_text")

# Child table -> (source map column in the session record, output key column, output value column).
CHILD_TABLES = {
    "stg_zones": ("zone_durations", "zone_name", "duration_seconds"),
    "stg_dungeons": ("zone_durations", "zone_name", "duration_seconds"),
    "stg_combat_spells": ("spell_combat_count", "spell_name", "spell_count"),
    "stg_profession_spells": ("spell_profession_count", "spell_name", "spell_count"),
}

# The column whose sum serves as each table's control total.
CONTROL_COLUMNS = {
    "stg_sessions": "session_duration",
    **{name: spec[2] for name, spec in CHILD_TABLES.items()},
}


def stage_records(records_df: DataFrame, dungeons_df: DataFrame) -> Tables:
    """Build all five staging tables. Lineage columns, such as the source file, come first in each table."""
    return {
        "stg_sessions": flatten(records_df),
        **{name: explode_child_rows(records_df, name) for name in CHILD_TABLES},
        "stg_dungeons": filter_dungeons(
            explode_child_rows(records_df, "stg_zones"), dungeons_df
        ),
    }


def flatten(records_df: DataFrame) -> DataFrame:
    """Return one flat row per record, with its three counter maps serialized as strings."""
    serialized_maps = {
        map_col: serialize_map(F.col(map_col))
        for map_col, _, _ in CHILD_TABLES.values()
    }
    return records_df.withColumns(serialized_maps).select(
        *_get_lineage_columns(records_df), *STAGING["stg_sessions"].names
    )


def explode_child_rows(records_df: DataFrame, table: str) -> DataFrame:
    """Explode a child table's source map into one row per entry. Empty maps produce no rows."""
    map_col, name_col, amount_col = CHILD_TABLES[table]
    return records_df.select(
        *_get_lineage_columns(records_df),
        *STAGING_KEY,
        F.explode(map_col).alias(name_col, amount_col)
    )


def filter_dungeons(
    df: DataFrame, dungeons_df: DataFrame, zone_col: str = "zone_name"
) -> DataFrame:
    """Return the rows whose zone exactly matches a name in the dungeon lookup table."""
    lookup_df = broadcast_if_small(
        dungeons_df.select(F.col("dungeon_name").alias("listed_name"))
    )
    return df.join(lookup_df, F.col(zone_col) == F.col("listed_name"), "left_semi")


def _get_lineage_columns(records_df: DataFrame) -> list[str]:
    return [name for name in records_df.columns if name not in SESSION_RECORD.names]
