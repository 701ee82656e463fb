"""Data retention: purge inactive characters from the datasets stored at a location."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import timestamp_ntz_lit, parse_start_time
from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.reports.dashboard import build_reports
from playledger.reports.export import export, read_exports
from playledger.rules import DEFAULT_RULES, Rules
from playledger.runtime import materialize
from playledger.schemas import STAGING
from playledger.sources import files
from playledger.sources.layout import OutputLayout
from playledger.sources.tables import Tables, union_tables

_CORE_PRODUCTION_TABLES = (
    "session_data",
    "session_zones",
    "session_dungeons",
    "session_combat_spells",
)


def find_expired_characters(staging: Tables, cutoff: datetime) -> DataFrame:
    """Return the characters whose latest parseable start time across all staging tables is before ``cutoff``."""
    start_time = parse_start_time(F.col("start_text")).alias("start")
    starts_by_table = {
        name: staging[name].select("character_name", start_time)
        for name in STAGING
        if name in staging
    }
    latest_starts = (
        union_tables(starts_by_table, "table")
        .dropna()
        .groupBy("character_name")
        .agg(F.max("start").alias("start"))
    )
    return latest_starts.filter(F.col("start") < timestamp_ntz_lit(cutoff)).select(
        "character_name"
    )


def purge(
    layout: OutputLayout, cutoff: datetime, rules: Rules = DEFAULT_RULES
) -> list[str]:
    """Delete expired characters from the location's table stores, including quarantine, and re-export the reports.

    Streams and merged tables have their own inputs and are not modified. Each store is updated atomically. Staging
    determines which characters have expired, so it is purged last and an interrupted purge is safe to retry.
    Superseded versions are deleted only if this run wrote them. The library never deletes pre-existing data, so folders
    left by earlier runs are returned, and the caller must delete them to complete the erasure.
    """
    spark = layout.staging.spark
    expired = broadcast_if_small(
        materialize(find_expired_characters(layout.staging.read(), cutoff))
    )
    derived_stores = (
        layout.production,
        *layout.backups(),
        layout.quarantine,
        layout.session_log,
        layout.analytics,
    )
    stores = (*derived_stores, layout.staging)
    for store in stores:
        character_tables = {
            name: df
            for name, df in store.read().items()
            if "character_name" in df.columns
        }
        if character_tables and not expired.isEmpty():
            retained = {
                name: lookup_join(df, expired, ["character_name"], "left_anti")
                for name, df in character_tables.items()
            }
            store.publish("purge_inactive_characters", retained)
    if production := layout.production.read():
        export(build_reports(production, rules), layout.exports)
    superseded = [
        folder
        for store in (*stores, layout.exports)
        for folder in store.superseded_folders()
    ]
    return [folder for folder in superseded if not files.remove_if_owned(spark, folder)]


def read_stored_datasets(layout: OutputLayout) -> Tables:
    """Read the existing staging tables, backup datasets, core production tables and exported reports, keyed by name."""
    staging = {
        name: df for name, df in layout.staging.read().items() if name in STAGING
    }
    production = {
        name: df
        for name, df in layout.production.read().items()
        if name in _CORE_PRODUCTION_TABLES
    }
    return {
        **staging,
        **layout.backup().read(),
        **production,
        **read_exports(layout.exports),
    }


def count_rows_and_characters(layout: OutputLayout, suffix: str) -> DataFrame:
    """Materialize the current row count and distinct character count of each stored dataset."""
    counts = (
        F.count("*").alias(f"rows_{suffix}"),
        F.count_distinct("character_name").alias(f"characters_{suffix}"),
    )
    return materialize(
        union_tables(
            {
                name: df.agg(*counts)
                for name, df in read_stored_datasets(layout).items()
            },
            "dataset",
        )
    )
