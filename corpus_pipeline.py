"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. All but the last preserve the input columns, regardless of
their names. Handling of nulls, duplicates and empty input is documented by each operator; an empty corpus yields no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import decontamination, mixing, quality, sharding, simhash
from playledger.llm.frames import free_name
from playledger.llm.recipe import (
    MIN_QUALITY_SCORE,
    MIX_BUDGET,
    MIX_WEIGHTS,
    is_held_out,
    read_corpus_table,
)
from playledger.runtime import materialize, ensure_min_partitions


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. With no labels, none pass."""
    docs, score_col = ensure_min_partitions(docs), free_name(docs, "score")
    model = quality.train_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return (
        quality.score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= MIN_QUALITY_SCORE)
        .drop(score_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(
        ensure_min_partitions(docs), shingle=3, max_distance=2
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where passages from the benchmark in ``sf_dir`` make up at least 5% of the words."""
    return decontamination.drop_contaminated(
        ensure_min_partitions(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Documents are dropped, trimmed to sampled blocks, kept or repeated."""
    mixed = mixing.mix(
        ensure_min_partitions(docs), mixing.cycle_weights(*MIX_WEIGHTS), MIX_BUDGET
    ).rows()
    return (
        mixed.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a size-bounded shard and repartition by shard."""
    return sharding.repartition_by_shard(sharding.assign_shards(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
