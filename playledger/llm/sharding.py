"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only built-in Spark expressions.

A shard is the set of rows that share a hash prefix. All rows start in one bucket, and only buckets over the size limit
are split on the next bit. When the corpus grows, shards that still fit keep their ids and their rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.frames import (
    MAX_BROADCAST_KEYS,
    content_hash,
    free_name,
    match,
    utf8_bytes,
)
from playledger.operators.joins import broadcast_if_small
from playledger.runtime import materialize

SHARD_BYTES = 16 << 20
_HASH_BITS = 62
_SPARE_BITS = 2
_BITS_PER_LEVEL = 10


def assign_shards(
    documents: DataFrame,
    max_bytes: int = SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row to a shard, adding ``shard``, ``shard_prefix`` (a bit string) and the total ``shard_bytes``.

    Rows are assigned by a hash of ``keys`` and sized by the UTF-8 byte length of their text. The shard id is its hash
    prefix with a leading 1 bit, so shard n splits into 2n and 2n + 1. No shard exceeds ``max_bytes`` unless it holds a
    single oversized text.

    Null and empty texts count as zero bytes, and null keys are hashed like any other key. Rows with the same key,
    including duplicates, share a shard if they fit and are otherwise salted individually; no rows are dropped. Empty
    input gives an empty result. Existing columns are preserved unless they share a name with an added column.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hash_name = free_name(documents, "hash")
    hash_col = F.col(hash_name)
    text_bytes = F.length(utf8_bytes()).cast("long")
    hashed_df = documents.withColumn(
        hash_name, F.shiftrightunsigned(content_hash(*keys), 64 - _HASH_BITS)
    )

    def compute_hash_stats(df: DataFrame) -> DataFrame:
        totals = df.groupBy(hash_col.alias("hash")).agg(
            F.sum(text_bytes).alias("bytes"), F.count("*").alias("rows")
        )
        return materialize(totals)

    hash_stats = compute_hash_stats(hashed_df)
    skewed_hashes = hash_stats.filter(~_fits_in_shard(max_bytes)).select("hash")
    if not skewed_hashes.isEmpty():
        skewed_hashes = broadcast_if_small(skewed_hashes, MAX_BROADCAST_KEYS)
        salted_hash = F.shiftrightunsigned(
            F.xxhash64(hash_col, F.monotonically_increasing_id()), 64 - _HASH_BITS
        )
        # Materialize so that a task retry can't change a row's salt after the row has been counted.
        salted_df = materialize(
            match(hashed_df, skewed_hashes, "semi", hash=hash_col).withColumn(
                hash_name, salted_hash
            )
        )
        hashed_df = match(hashed_df, skewed_hashes, "anti", hash=hash_col).union(
            salted_df
        )
        hash_stats = compute_hash_stats(hashed_df)

    entry_names = []
    for depth, directory in _build_directory_levels(hash_stats, max_bytes):
        entry_names.append(free_name(documents, f"entry{depth}"))
        lookup_df = directory.select(
            "slot", F.struct("shard", "bytes").alias(entry_names[-1])
        )
        slot_name = free_name(hashed_df, "slot")
        lookup_df = broadcast_if_small(
            lookup_df.withColumnRenamed("slot", slot_name), MAX_BROADCAST_KEYS
        )
        hashed_df = hashed_df.join(
            lookup_df, _bucket(hash_col, depth) == F.col(slot_name), "left"
        ).drop(slot_name)
    entry = F.coalesce(*entry_names)
    prefix = F.substring(F.bin(entry["shard"]), 2, _HASH_BITS)
    sharded_df = hashed_df.withColumns(
        {"shard": entry["shard"], "shard_prefix": prefix, "shard_bytes": entry["bytes"]}
    )
    return sharded_df.drop(hash_name, *entry_names)


def repartition_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Repartition the output of ``assign_shards`` so that each shard is contiguous within a single partition."""
    return sharded_df.repartition("shard").sortWithinPartitions("shard")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory, one Parquet file per shard, and read it back."""
    repartition_by_shard(sharded_df).write.partitionBy("shard").parquet(path)
    return (
        sharded_df.sparkSession.read.schema(sharded_df.schema)
        .parquet(path)
        .to(sharded_df.schema.toNullable())
    )


def _fits_in_shard(max_bytes: int) -> Column:
    return (F.col("bytes") <= max_bytes) | (F.col("rows") == 1)


def _bucket(hash_col: Column, depth: int) -> Column:
    """Return the bucket id: a leading 1 bit followed by the first ``depth`` bits of the hash."""
    return F.shiftright(hash_col.bitwiseOR(1 << _HASH_BITS), _HASH_BITS - depth)


def _build_directory_levels(
    hash_stats: DataFrame, max_bytes: int
) -> list[tuple[int, DataFrame]]:
    """Return each directory level's depth and its lookup table from ``slot`` (a bucket at that depth) to shard.

    The first level is deep enough for uniformly distributed data. A few large rows could force a flat directory to
    double many more times, so slots that still overflow are resolved in an additional level instead.
    """
    total_bytes = hash_stats.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    depth = min((total_bytes // max_bytes).bit_length() + _SPARE_BITS, _HASH_BITS)
    levels = []
    while True:
        directory = materialize(_split_buckets(hash_stats, min_depth, depth, max_bytes))
        levels.append((depth, directory.filter(F.col("shard").isNotNull())))
        overflow_df = directory.filter(F.col("shard").isNull()).select("slot")
        if overflow_df.isEmpty():
            return levels
        overflow_df = broadcast_if_small(overflow_df, MAX_BROADCAST_KEYS)
        hash_stats = materialize(
            hash_stats.join(
                overflow_df, _bucket(F.col("hash"), depth) == F.col("slot"), "semi"
            )
        )
        min_depth = depth + 1
        depth = min(depth + _BITS_PER_LEVEL, _HASH_BITS)


def _split_buckets(
    hash_stats: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Apply all splits from ``min_depth`` to ``depth`` at once, mapping each slot to its shallowest bucket that fits."""
    agg_exprs = (F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    slot_stats = hash_stats.groupBy(_bucket(F.col("hash"), depth).alias("slot")).agg(
        *agg_exprs
    )
    ancestors = F.array(
        *(F.shiftright("slot", shift) for shift in range(depth - min_depth + 1))
    )
    candidates = slot_stats.withColumn("shard", F.explode(ancestors))
    at_max_depth = F.col("shard") >= 1 << _HASH_BITS
    valid_df = (
        candidates.groupBy("shard")
        .agg(*agg_exprs)
        .filter(_fits_in_shard(max_bytes) | at_max_depth)
        .drop("rows")
    )
    return (
        candidates.select("slot", "shard")
        .join(valid_df, "shard", "left")
        .groupBy("slot")
        .agg(
            F.min(F.when(F.col("bytes").isNotNull(), F.col("shard"))).alias("shard"),
            F.max("bytes").alias("bytes"),
        )
    )
