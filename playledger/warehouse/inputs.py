"""Resolve each stage's input so that load, refresh and export can run as separate commands on one location.

A job's ``data_dir`` contains either Parquet input tables or the tables published by earlier stages. If it contains
neither, the job falls back to its own ``output`` location.
"""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from playledger.schemas import STAGING
from playledger.sources import files
from playledger.sources.layout import OutputLayout
from playledger.sources.tables import Tables, literal_table, read_staging
from playledger.warehouse.production import build_production_tables

_OPTIONAL_TABLE = "stg_profession_spells"


def open_staging(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    names: Iterable[str] = tuple(STAGING),
) -> Tables:
    """Read the named staging tables. Only ``stg_profession_spells`` is optional."""
    for folder in filter(None, (data_dir, output)):
        if published := OutputLayout(spark, folder).staging.read():
            return {
                name: published[name]
                for name in names
                if name != _OPTIONAL_TABLE or name in published
            }
        if staging := _read_available_staging(spark, folder, names):
            return staging
    raise FileNotFoundError(f"There are no staging tables in {data_dir}")


def open_production(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sources: Iterable[str] = tuple(STAGING),
) -> Tables:
    """Read the latest published production tables, or build them from the staging tables named in ``sources``."""
    for folder in filter(None, (data_dir, output)):
        if published := OutputLayout(spark, folder).production.read():
            return published
        if staging := _read_available_staging(spark, folder, sources):
            if _OPTIONAL_TABLE in sources and _OPTIONAL_TABLE not in staging:
                staging = {
                    **staging,
                    _OPTIONAL_TABLE: literal_table(spark, [], STAGING[_OPTIONAL_TABLE]),
                }
            return build_production_tables(staging)
    raise FileNotFoundError(
        f"There are neither production nor staging tables in {data_dir}"
    )


def target(spark: SparkSession, data_dir: str, output: str | None) -> OutputLayout:
    """Return the layout for ``output``, defaulting to ``data_dir`` if that already contains published tables."""
    input_layout = OutputLayout(spark, data_dir)
    return (
        input_layout
        if not output
        and (input_layout.staging.version() or input_layout.production.version())
        else OutputLayout(spark, output)
    )


def _read_available_staging(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> Tables:
    existing = {
        name for name in names if files.exists(spark, f"{folder}/{name}.parquet")
    }
    return read_staging(
        spark,
        folder,
        [
            name
            for name in names
            if existing and (name != _OPTIONAL_TABLE or name in existing)
        ],
    )
