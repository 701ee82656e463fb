"""Back up and restore the staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.numbers import try_cast_long, total, to_wide_decimal
from playledger.schemas import STAGING
from playledger.sources.tables import Tables, literal_table, union_tables
from playledger.sources.versioned import VersionedTables
from playledger.warehouse.staging import CONTROL_COLUMNS

# Maps each staging table to its backup dataset name.
DATASETS = {
    "stg_sessions": "Sessions",
    "stg_zones": "ZoneDurations",
    "stg_dungeons": "Dungeons",
    "stg_combat_spells": "CombatSpells",
    "stg_profession_spells": "professionSpells",
}


def save(staging: Tables, backup: VersionedTables, label: str | None = None) -> None:
    """Replace the backup. The previous one stays restorable until all five new datasets are complete."""
    datasets = {
        dataset: (
            staging[table]
            if table in staging
            else literal_table(backup.spark, [], STAGING[table])
        )
        for table, dataset in DATASETS.items()
    }
    backup.publish("backup_snapshot", datasets, label)


def restore(backup: VersionedTables) -> Tables:
    """Read the staging tables from the backup with their original schemas."""
    datasets = backup.read()
    if not datasets:
        raise FileNotFoundError(f"There is no complete backup at {backup.location}")
    return {table: datasets[dataset] for table, dataset in DATASETS.items()}


def compute_control_totals(staging: Tables) -> DataFrame:
    """Compute each dataset's counts and control sum, used to reconcile a restored copy with its source."""

    def compute_table_totals(table: str) -> DataFrame:
        df = staging[table]
        distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        return distinct_df.agg(
            total("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("character_name").alias("character_count"),
            try_cast_long(
                total(to_wide_decimal(CONTROL_COLUMNS[table]) * F.col("copies"))
            ).alias("measure_sum"),
        )

    return union_tables(
        {dataset: compute_table_totals(table) for table, dataset in DATASETS.items()},
        "dataset",
    )
