"""Readers for the input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger import schemas
from playledger.rules import STANDARD_DUNGEONS
from playledger.sources import files

Tables = Mapping[str, DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw game events, including duplicate deliveries."""
    return read_table(spark, data_dir, "game_events")


def read_staging(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(schemas.STAGING)
) -> Tables:
    """Read the staging tables, keyed by name. Defaults to all five."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_dungeons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dungeon list in ``data_dir``, falling back to the standard dungeons if it doesn't exist."""
    if files.exists(spark, f"{data_dir}/dungeon_list.parquet"):
        return read_table(spark, data_dir, "dungeon_list")
    return literal_table(
        spark, [(name,) for name in STANDARD_DUNGEONS], schemas.INPUTS["dungeon_list"]
    )


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows that Spark can evaluate without Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_tables(tables: Tables, source_column: str) -> DataFrame:
    """Union tables by column name, prepending the table name as ``source_column``. Missing columns are null."""
    labelled_dfs = (
        df.select(F.lit(name).alias(source_column), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
