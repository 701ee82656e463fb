"""Build the typed production tables and refresh them atomically from staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import parse_start_time
from playledger.functions.numbers import total
from playledger.operators.joins import lookup_join
from playledger.rules import SHADOW_BOLT, SUMMON
from playledger.schemas import PRODUCTION
from playledger.sources.tables import Tables, union_tables
from playledger.sources.versioned import VersionedTables
from playledger.warehouse.validation import filter_valid_rows, get_invalid_rows

SESSION_KEY = ("character_name", "session_date_time")

# Maps each child table to its source staging table.
CHILD_SOURCES = {
    "session_zones": "stg_zones",
    "session_dungeons": "stg_dungeons",
    "session_combat_spells": "stg_combat_spells",
    "session_profession_spells": "stg_profession_spells",
}

_QUARANTINE_PREFIX = "quarantined_"

# Maps production column names to staging column names, where they differ.
_STAGING_COLUMN_NAMES = {
    "session_duration_seconds": "session_duration",
    "monster_kills": "kills",
    "monster_elite_kills": "elite_kills",
    "quests_completed": "quests_turned_in",
    "herbs_gathered": "herb_gathering",
    "dungeon_name": "zone_name",
}


def build_child_tables(staging: Tables) -> Tables:
    """Build the production child tables whose source tables are in ``staging``."""
    return {
        table: _conform_to_schema(_prepare_valid_rows(staging[source]), table)
        for table, source in CHILD_SOURCES.items()
        if source in staging
    }


def session_data(sessions_df: DataFrame, combat_spells_df: DataFrame) -> DataFrame:
    """Return one row per valid staged session with its spell totals, which are null if it has no combat spell rows."""
    spell_name = F.col("spell_name")
    spell_count = F.col("spell_count")
    spell_totals_df = (
        combat_spells_df.dropna(subset=SESSION_KEY)
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum(F.when(spell_name == SHADOW_BOLT, spell_count).otherwise(0)).alias(
                "shadow_bolts_casts"
            ),
            F.sum(F.when(spell_name.contains(SUMMON), spell_count).otherwise(0)).alias(
                "demons_summoned"
            ),
        )
    )
    return _conform_to_schema(
        lookup_join(_prepare_valid_rows(sessions_df), spell_totals_df, SESSION_KEY),
        "session_data",
    )


def build_production_tables(staging: Tables) -> Tables:
    """Build the production tables as lazy DataFrames, for reports that don't need to publish them with ``refresh``."""
    tables = dict(build_child_tables(staging))
    if "stg_sessions" in staging:
        tables["session_data"] = session_data(
            staging["stg_sessions"], tables["session_combat_spells"]
        )
    return tables


def refresh(
    staging: Tables, production: VersionedTables, label: str | None = None
) -> Tables:
    """Reload the production tables whose source tables are in ``staging``, and return the published version.

    All tables are published atomically, including one quarantine table of invalid rows per source.
    Every attempt is logged; on failure, the previous data is preserved and the error is re-raised.
    """
    with production.transaction("refresh_production", label) as transaction:
        for table, schema in PRODUCTION.items():
            transaction.create_if_absent(table, schema)
        child_tables = transaction.replace_all(
            {
                table: _sort_within_partitions(df)
                for table, df in build_child_tables(staging).items()
            }
        )
        remaining_tables = {
            _QUARANTINE_PREFIX + source: get_invalid_rows({source: df})
            for source, df in staging.items()
        }
        if "stg_sessions" in staging:
            sessions_df = session_data(
                staging["stg_sessions"], child_tables["session_combat_spells"]
            )
            remaining_tables["session_data"] = _sort_within_partitions(sessions_df)
        transaction.replace_all(remaining_tables)
    return production.read()


def get_quarantined_rows(published: Tables) -> DataFrame:
    """Return the rows quarantined by each table's latest refresh, with their ``table_name`` and ``reason``."""
    quarantine_tables = {
        name: df
        for name, df in published.items()
        if name.startswith(_QUARANTINE_PREFIX)
    }
    return union_tables(quarantine_tables, "quarantine").drop("quarantine")


def reconcile_with_staging(staging: Tables, published: Tables) -> DataFrame:
    """Reconcile each published table with staging by comparing row counts per session.

    ``missing_rows`` are staged but neither published nor quarantined, and ``surplus_rows`` are no longer staged. The
    ``status`` is ``current`` if both counts are zero and ``stale`` otherwise.
    """
    sources = {"session_data": "stg_sessions", **CHILD_SOURCES}
    staging_key = (
        "character_name",
        parse_start_time(F.col("start_text")).alias("session_date_time"),
    )
    count_cols = ("staged_rows", "published_rows", "quarantined_rows")
    count_diff = F.expr("staged_rows - published_rows - quarantined_rows")

    def compare_row_counts(table: str, source: str) -> DataFrame:
        quarantined_df = published.get(
            _QUARANTINE_PREFIX + source, staging[source].limit(0)
        ).select(*staging_key)
        key_dfs = (
            staging[source].select(*staging_key),
            published[table].select(*SESSION_KEY),
            quarantined_df,
        )
        return (
            union_tables(dict(zip(count_cols, key_dfs, strict=True)), "side")
            .groupBy(*SESSION_KEY)
            .agg(
                *(F.count_if(F.col("side") == name).alias(name) for name in count_cols)
            )
            .withColumn("missing_rows", F.greatest(count_diff, F.lit(0)))
            .withColumn("surplus_rows", F.greatest(-count_diff, F.lit(0)))
            .agg(
                *(
                    total(name).alias(name)
                    for name in (*count_cols, "missing_rows", "surplus_rows")
                )
            )
        )

    counts_df = union_tables(
        {
            table: compare_row_counts(table, source)
            for table, source in sources.items()
            if source in staging
        },
        "table_name",
    )
    return counts_df.withColumn(
        "status", F.expr("if(missing_rows + surplus_rows = 0, 'current', 'stale')")
    )


def _prepare_valid_rows(staging_df: DataFrame) -> DataFrame:
    return filter_valid_rows(staging_df).withColumn(
        "session_date_time", parse_start_time(F.col("start_text"))
    )


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    fields = PRODUCTION[table].fields
    return df.select(
        *(
            F.col(_STAGING_COLUMN_NAMES.get(f.name, f.name))
            .cast(f.dataType)
            .alias(f.name)
            for f in fields
        )
    )


def _sort_within_partitions(df: DataFrame) -> DataFrame:
    """Sort each partition by session key so single-character reports can skip most pages. Requires no shuffle."""
    return df.sortWithinPartitions(*SESSION_KEY)
