"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "hash",
    "_hash",
    "slot",
    "_slot",
    "size",
    "text_key",
    "_text_key",
    "_doc_id",
    "label",
    "rows",
    "_spans",
)


def table(spark, rows, schema="doc_id long, text string", num_partitions=2):
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).repartition(num_partitions)


def with_conflicting_columns(df, *extra_cols):
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def prose(
    seed, words, syllables=("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "zé")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
