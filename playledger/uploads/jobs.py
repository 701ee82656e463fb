"""Jobs that process the uploads in ``data_dir``, read from either a ``saved_files`` table or the raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.runtime import checkpoint
from playledger.sessions.records import format_map_columns
from playledger.sources.layout import OutputLayout
from playledger.sources.saved_files import decode, read_uploads
from playledger.sources.tables import read_dungeons, union_tables
from playledger.uploads import history, load
from playledger.warehouse import backup
from playledger.warehouse.staging import (
    CHILD_TABLES,
    STAGING_KEY,
    explode_child_rows,
    filter_dungeons,
)


def decode_saved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record from the valid uploads, with all 19 fields."""
    return format_map_columns(
        load.explode_records(decode(read_uploads(spark, data_dir)))
    )


def quarantine_saved_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine and return uploads that cannot be decoded. With ``strict``, raise instead of writing if any exist."""
    malformed_df = load.get_rejected_uploads(decode(read_uploads(spark, data_dir)))
    if strict:
        malformed_df = checkpoint(malformed_df)
        load.require_valid_uploads(malformed_df)
    published_tables = OutputLayout(spark, output).quarantine.publish(
        "quarantine_saved_files", {"quarantined_files": malformed_df}
    )
    return published_tables["quarantined_files"]


def load_staging(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the staging tables from each account's current file, back them up and return the staged sessions."""
    layout = OutputLayout(spark, output)
    staging_tables = load.load(
        read_uploads(spark, data_dir),
        read_dungeons(spark, data_dir),
        layout.staging,
        strict,
    )
    backup.save(staging_tables, layout.backup())
    return staging_tables["stg_sessions"]


def stage_zone_durations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite only the zone staging table from the current files and return it."""
    zones_df = explode_child_rows(
        _read_current_records(spark, data_dir, "stg_zones"), "stg_zones"
    )
    return OutputLayout(spark, output).staging.publish(
        "stage_zone_durations", {"stg_zones": zones_df}
    )["stg_zones"]


def stage_dungeon_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite only the dungeon staging table from the current files and return it."""
    zones_df = explode_child_rows(
        _read_current_records(spark, data_dir, "stg_zones"), "stg_zones"
    )
    visits_df = filter_dungeons(zones_df, read_dungeons(spark, data_dir))
    return OutputLayout(spark, output).staging.publish(
        "stage_dungeon_visits", {"stg_dungeons": visits_df}
    )["stg_dungeons"]


def stage_spell_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite only the two spell staging tables from the current files and return their union."""
    table_by_kind = {
        "combat": "stg_combat_spells",
        "profession": "stg_profession_spells",
    }
    records_df = checkpoint(
        _read_current_records(spark, data_dir, *table_by_kind.values())
    )
    tables = {
        table: explode_child_rows(records_df, table) for table in table_by_kind.values()
    }
    published_tables = OutputLayout(spark, output).staging.publish(
        "stage_spell_counts", tables
    )
    return union_tables(
        {kind: published_tables[table] for kind, table in table_by_kind.items()},
        "spell_kind",
    ).select(
        "file_id", "record_no", *STAGING_KEY, "spell_kind", "spell_name", "spell_count"
    )


def upsert_uploaded_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all uploads into a persistent, deduplicated session table, retaining sessions missing from later uploads."""
    layout = OutputLayout(spark, output)
    table = history.merge_uploads_by_month(
        read_uploads(spark, data_dir), layout.path("merged_sessions"), layout.quarantine
    )
    return table.read().select(
        *STAGING_KEY,
        F.col("first_upload.file_id").alias("first_file_id"),
        F.col("last_upload.file_id").alias("last_file_id"),
        "upload_count",
        "session_duration",
        "kills",
        "gold_earned",
    )


def upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload with the previous one to detect deleted or edited history."""
    return history.diff_consecutive_uploads(read_uploads(spark, data_dir))


def _read_current_records(
    spark: SparkSession, data_dir: str, *tables: str
) -> DataFrame:
    fields = [*STAGING_KEY, *(CHILD_TABLES[table][0] for table in tables)]
    return load.get_current_records(decode(read_uploads(spark, data_dir)), fields)
