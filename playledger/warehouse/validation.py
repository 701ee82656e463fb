"""Row-level validation and cross-table consistency checks for the staging tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import parse_start_time
from playledger.functions.maps import parse_map_entries
from playledger.schemas import MAX_NAME_LENGTH
from playledger.sources.tables import Tables, union_tables
from playledger.warehouse.staging import CHILD_TABLES, STAGING_KEY, filter_dungeons

_NAME_COLUMNS = ("character_name", "zone_name", "spell_name")

# Narrowed from 64-bit integers in staging to 32-bit integers in production.
_NARROWED_COLUMNS = (
    "kills",
    "elite_kills",
    "items_looted",
    "levels_gained",
    "quests_turned_in",
    "alchemy_creations",
    "herb_gathering",
    "spell_count",
)


def rejection_reason(staging_df: DataFrame) -> Column:
    """Return each row's rejection reason: ``bad_start``, ``long_name``, ``overflow``, or null if the row is valid."""
    start_text = F.col("start_text")
    length_checks = [
        F.length(name) > MAX_NAME_LENGTH
        for name in _NAME_COLUMNS
        if name in staging_df.columns
    ]
    overflow_checks = [
        ~F.col(name).between(-(2**31), 2**31 - 1)
        for name in _NARROWED_COLUMNS
        if name in staging_df.columns
    ]
    return (
        F.when(
            start_text.isNotNull() & parse_start_time(start_text).isNull(), "bad_start"
        )
        .when(reduce(or_, length_checks), "long_name")
        .when(reduce(or_, overflow_checks, F.lit(False)), "overflow")
    )


def filter_valid_rows(staging_df: DataFrame) -> DataFrame:
    """Return the staging rows that are valid for production. Each row is validated independently."""
    return staging_df.filter(rejection_reason(staging_df).isNull())


def get_invalid_rows(staging: Tables) -> DataFrame:
    """Return the invalid rows of every table in ``staging``, with all columns plus ``table_name`` and ``reason``."""
    validated_tables = {
        name: df.select(rejection_reason(df).alias("reason"), "*")
        for name, df in staging.items()
    }
    return union_tables(validated_tables, "table_name").filter(
        F.col("reason").isNotNull()
    )


def find_inconsistencies(staging: Tables, dungeons_df: DataFrame) -> DataFrame:
    """Find entries whose total in a child table differs from that in the staged sessions' serialized maps.

    Both sides are unioned and aggregated instead of joined, so null and skewed keys add no extra cost.
    """

    def union_parent_and_child(table: str) -> DataFrame:
        map_col, name_col, amount_col = CHILD_TABLES[table]
        entries = F.inline(parse_map_entries(F.col(map_col))).alias(
            "entry_name", "parent_total"
        )
        parent_df = staging["stg_sessions"].select(*STAGING_KEY, entries)
        if table == "stg_dungeons":
            parent_df = filter_dungeons(parent_df, dungeons_df, "entry_name")
        child_df = staging[table].select(
            *STAGING_KEY,
            F.col(name_col).alias("entry_name"),
            F.col(amount_col).alias("child_total")
        )
        return parent_df.unionByName(child_df, allowMissingColumns=True)

    return (
        union_tables(
            {
                table: union_parent_and_child(table)
                for table in CHILD_TABLES
                if table in staging
            },
            "table_name",
        )
        .groupBy("table_name", *STAGING_KEY, "entry_name")
        .agg(
            F.try_sum("parent_total").alias("parent_total"),
            F.try_sum("child_total").alias("child_total"),
        )
        .filter(~F.col("parent_total").eqNullSafe(F.col("child_total")))
    )
