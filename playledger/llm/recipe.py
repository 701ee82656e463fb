"""Inputs and configuration shared by the corpus jobs and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.runtime import ensure_min_partitions

# Minimum score (inclusive) for a document to pass the quality filter.
MIN_QUALITY_SCORE = 0.7

# Weights are assigned round-robin to the sorted sources. The total budget is a multiple of the corpus's token count.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full Parquet table from ``data_dir``, with enough partitions to use all cores."""
    return ensure_min_partitions(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from all model training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
