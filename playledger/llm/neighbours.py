"""Approximate nearest neighbour search using multi-index hashing (Norouzi et al., 2012).

Vectors are encoded as binary codes using a learned rotation (iterative quantization; Gong and Lazebnik, 2011). Each code
is split into m substrings, which are indexed separately. Two codes within Hamming distance r differ by at most r/m bits
in some substring, so probing every table at that radius retrieves all codes within r. These candidates are then
re-ranked by exact distance.

The index is split into shards and the queries into blocks, both of bounded size; a task searches one shard for one
block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import mark_run_starts, concat_ranges
from playledger.operators.ranking import top_n_per_group
from playledger.runtime import materialize

_ROTATION_ITERATIONS = 30
_TRIAL_QUERIES = 256
_MIN_SHARD_ROWS = 4096
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantizer:
    """Binarizes vectors by centring them, rotating them and taking the signs."""

    centre: np.ndarray
    rotation: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of 64-bit words."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1).view(
            np.uint64
        )

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Apply ``codes`` to an Arrow array of vectors."""
        codes = self.codes(_to_matrix(vectors, len(self.centre)))
        offsets = np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, codes.view(np.int64).ravel())


@dataclass(frozen=True)
class HashIndex:
    """The materialized ``rows`` (vec_id, vector, code), the quantizer, and its training sample."""

    rows: DataFrame
    quantizer: Quantizer
    sample: np.ndarray

    def radius_for(self, k: int, recall: float) -> int:
        """Return the Hamming radius that achieves ``recall`` at ``k`` on the sample. More rows only bring neighbours closer."""
        codes = self.quantizer.codes(self.sample)
        distances = []
        for i, vector in enumerate(self.sample[:_TRIAL_QUERIES]):
            nearest = np.argsort(_euclidean_distances(self.sample, vector))[1 : k + 1]
            distances.extend(_hamming_distances(codes[nearest], codes[i]))
        if recall >= 1 or not distances:
            return self.quantizer.rotation.shape[1]
        return int(np.quantile(distances, recall, method="higher"))


class SubstringTables:
    """One hash table per code substring. Substrings have about log2(len(codes)) bits, giving about one code per bucket."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.bits = codes, 64 * codes.shape[1]
        self.count = math.ceil(self.bits / max(len(codes).bit_length() - 1, 4))
        self.width = math.ceil(self.bits / self.count)
        buckets = self._entries(codes).ravel()
        self.members = np.argsort(buckets, kind="stable") // self.count
        self.sizes = np.bincount(buckets, minlength=self.count << self.width)
        self.starts = np.cumsum(self.sizes) - self.sizes
        popcounts = np.bitwise_count(np.arange(1 << self.width))
        self.flips = [
            np.flatnonzero(popcounts <= max_flips)
            for max_flips in range(self.width + 1)
        ]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the indexes of all codes within Hamming distance ``radius`` of ``code``."""
        # Pigeonhole principle: a missed code exceeds every table's probe radius, so it differs by at least radius + 1 bits.
        probe_radii = ((radius - np.arange(self.count)) // self.count).clip(
            max=self.width
        )
        query_buckets = self._entries(code[None])[0]
        probes = np.concatenate(
            [
                bucket ^ self.flips[probe_radius]
                for bucket, probe_radius in zip(query_buckets, probe_radii)
                if probe_radius >= 0
            ]
        )
        seen = np.zeros(len(self.codes), bool)
        seen[self.members[concat_ranges(self.starts[probes], self.sizes[probes])]] = (
            True
        )
        candidates = np.flatnonzero(seen)
        return candidates[_hamming_distances(self.codes[candidates], code) <= radius]

    def _entries(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket in each table: the table index in the high bits and the substring in the low bits."""
        substrings = np.array_split(
            np.unpackbits(codes.view(np.uint8), axis=1), self.count, axis=1
        )
        values = [bits @ (1 << np.arange(bits.shape[1])) for bits in substrings]
        return np.column_stack(values) + (np.arange(self.count) << self.width)


def build_index(
    embeddings: DataFrame, bits: int = 128, sample_rows: int = 8192
) -> HashIndex:
    """Encode each row (vec_id, embedding) in ``bits`` bits, fitting on at most ``sample_rows`` distinct vectors.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero, contain null or non-finite values,
    or don't have the most common dimension. Duplicate rows are removed. Empty input produces an empty index, and other
    columns are ignored.
    """
    if bits < 64 or bits % 64:
        raise ValueError("bits must be a positive multiple of 64")
    vectors = _filter_valid_embeddings(embeddings)
    dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dimension, count = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        1,
    )
    vectors = vectors.filter(F.size("vector") == dimension)

    sample_key = F.pmod(F.xxhash64("vector"), F.lit(count))
    sample_df = (
        vectors.filter(sample_key < 2 * sample_rows)
        .select("vector")
        .distinct()
        .orderBy(sample_key, "vector")
        .limit(sample_rows)
    )
    sample = _to_matrix(sample_df.toArrow()["vector"].combine_chunks(), dimension)
    quantizer = _fit_quantizer(sample, bits)
    return HashIndex(
        materialize(_encode_vectors(vectors.distinct(), quantizer)), quantizer, sample
    )


def search(
    index: HashIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    shard_rows: int = 1 << 16,
    block_queries: int = 1 << 14,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours: query_id, rank, vec_id and the Euclidean ``score``.

    The query's own id is excluded. The Hamming radius is chosen to target ``recall``; 1 makes the search exact. The
    radius is expanded when it yields too few candidates, so a query gets fewer than ``k`` results only if no more rows
    exist. Ties go to the smaller id. Queries (vec_id, embedding) are filtered and deduplicated like the indexed rows;
    results for different vectors with the same id are ranked together. An empty index or query set produces no rows.
    """
    dimension = len(index.quantizer.centre)
    radius = index.radius_for(k, recall)
    encoded_queries = materialize(
        _encode_vectors(
            _filter_valid_embeddings(queries)
            .filter(F.size("vector") == dimension)
            .distinct(),
            index.quantizer,
        )
    )
    index_size = index.rows.count()
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        1,
        math.ceil(index_size / shard_rows),
        min(parallelism, index_size // _MIN_SHARD_ROWS),
    )
    num_blocks = max(
        math.ceil(encoded_queries.count() / block_queries),
        math.ceil(2 * parallelism / num_shards),
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucket = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_buckets)).cast("int")
        return df.withColumn(bucket_col, bucket).withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            (
                _search_shard(shard, block, dimension, radius, k)
                if shard and block
                else []
            ),
            _NEIGHBOURS_SCHEMA,
        )

    candidates = (
        bucket_and_replicate(index.rows, "shard", num_shards, "block", num_blocks)
        .groupBy("shard", "block")
        .cogroup(
            bucket_and_replicate(
                encoded_queries, "block", num_blocks, "shard", num_shards
            ).groupBy("shard", "block")
        )
        .applyInArrow(search_cogroup, "query_id long, vec_id long, score double")
    )
    top_k = top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _encode_vectors(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    return vectors.withColumn(
        "code", F.arrow_udf(quantizer.encode, "array<long>")("vector")
    )


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def _euclidean_distances(vectors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    differences = vectors - vector
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _hamming_distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return sum(
        np.bitwise_count(words ^ word).astype(np.int32)
        for words, word in zip(codes.T, code)
    )


def _fit_quantizer(sample: np.ndarray, bits: int) -> Quantizer:
    """Project onto the principal components, then alternate between binarizing and solving for the best-fit rotation.

    Centring on the median and normalizing each vector prevent a few large outliers from dominating the fit.
    """
    if not len(sample):
        return Quantizer(np.zeros(sample.shape[1]), np.zeros((sample.shape[1], bits)))
    centre = np.median(sample, axis=0)
    directions = sample / 2 - centre / 2
    directions /= np.maximum(
        np.abs(directions).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    components = np.linalg.eigh(directions.T @ directions).eigenvectors[:, -bits:]
    projected = directions @ components
    target = np.random.default_rng(0).normal(size=(components.shape[1], bits))
    for _ in range(_ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vt
        target = projected.T @ np.sign(projected @ rotation)
    return Quantizer(centre, components @ rotation)


def _to_numpy_columns(
    table: pa.Table, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    codes = _to_matrix(table["code"].combine_chunks(), -1).view(np.uint64)
    return (
        table["vec_id"].to_numpy(),
        _to_matrix(table["vector"].combine_chunks(), dimension),
        codes,
    )


def _prune_duplicate_vectors(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indexes of each vector's first ``k + 1`` copies. Later ones miss the top ``k`` whichever is the query."""
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.argsort(group_ids, kind="stable")
    rank_in_group = (
        np.arange(len(order))
        - np.flatnonzero(mark_run_starts(group_ids[order]))[group_ids[order]]
    )
    return np.sort(order[rank_in_group <= k])


def _search_shard(
    shard: pa.Table, block: pa.Table, dimension: int, radius: int, k: int
) -> Iterator[pa.RecordBatch]:
    ids, vectors, codes = _to_numpy_columns(shard, dimension)
    retained_indices = _prune_duplicate_vectors(vectors, k)
    tables = SubstringTables(codes[retained_indices])
    results = []
    for query_id, vector, code in zip(*_to_numpy_columns(block, dimension)):
        for search_radius in range(radius, tables.bits + tables.count, tables.count):
            candidates = retained_indices[tables.within(code, search_radius)]
            candidates = candidates[ids[candidates] != query_id]
            if len(candidates) >= k:
                break
        scores = _euclidean_distances(vectors[candidates], vector)
        top_k = np.argsort(scores, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    yield pa.record_batch(
        [np.concatenate(column) for column in zip(*results)], _NEIGHBOURS_SCHEMA
    )
