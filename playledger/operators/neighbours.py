"""Nearest-neighbour search by cosine similarity over sparse, non-negative unit vectors.

Spherical k-means builds a two-level index: Spark clusters the vectors into regions, and the task that searches a region
clusters it into cells of a fixed mean size. Each query probes only the nearest cells of its nearest regions. The probe
counts are calibrated to the target recall by first running an exhaustive search on a sample. Oversized regions are
tiled into blocks of bounded size, so no vector is dropped and task size does not grow with the input. Tasks return only
the top matches for each query, never all candidate pairs.
"""

import math
import sys
from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import broadcast_if_small
from playledger.operators.ranking import top_n_per_group
from playledger.runtime import checkpoint

# Pickle this module's helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Features are hashed to this many dimensions for region and cell assignment.
_HASH_DIMENSIONS = 512

_KMEANS_ITERATIONS = 2
_MATMUL_BATCH_ROWS = 512


def find_nearest_neighbours(
    vectors: DataFrame,
    size: int,
    recall: float = 0.95,
    margin: float = 0.02,
    cell_rows: int = 128,
    block_rows: int = 250_000,
) -> DataFrame:
    """Return up to ``size`` rows of (id, neighbour, rank, similarity > 0) for each (id, features, weights) row.

    ``features`` are 64-bit integers. Similarities are exact, and a ``recall`` of 1 makes the search exhaustive.
    Otherwise recall is estimated on a sample large enough to keep two standard errors within ``margin``.
    """
    vectors = checkpoint(vectors)
    # Duplicate vectors are interchangeable, so size + 1 copies are enough to answer any query.
    candidates = checkpoint(
        top_n_per_group(
            vectors, ["features", "weights"], ["id"], size + 1, "twin"
        ).drop("twin")
    )
    centroids = _train_centroids(
        candidates, math.isqrt(candidates.count() // cell_rows)
    )
    candidates = checkpoint(
        candidates.withColumn("region", _find_nearest_regions(centroids, 1)[0])
    )

    def search(queries: DataFrame, max_regions: int, max_cells: int) -> DataFrame:
        routed_queries = checkpoint(
            queries.withColumn("regions", _find_nearest_regions(centroids, max_regions))
        )
        probes = routed_queries.select(
            *vectors.columns, F.posexplode("regions").alias("region_no", "region")
        )
        return _find_top_matches(
            probes,
            candidates,
            size,
            block_rows,
            lambda tile: _search_tile(tile, size, cell_rows, max_cells),
        )

    probe_limits = len(centroids), sys.maxsize
    if recall < 1:
        ground_truth = search(
            _sample_by_hash(vectors, math.ceil(4 * recall * (1 - recall) / margin**2)),
            *probe_limits,
        )
        probe_depths = ground_truth.agg(
            *(F.percentile(name, (1 + recall) / 2) for name in ("region_no", "cell_no"))
        ).first()
        probe_limits = (1 + math.ceil(depth or 0) for depth in probe_depths)
    return search(vectors, *probe_limits).select(
        "id", "neighbour", "rank", "similarity"
    )


def _sample_by_hash(vectors: DataFrame, sample_size: int) -> DataFrame:
    """Sample vectors deterministically by ID hash. The pre-filter avoids collecting a full sample from every task."""
    uniform_hash = F.xxhash64("id", F.lit(sample_size)) / 2.0**64 + 0.5
    return (
        vectors.filter(uniform_hash * vectors.count() <= 2 * sample_size + 50)
        .orderBy(uniform_hash, "id")
        .limit(sample_size)
    )


def _train_centroids(vectors: DataFrame, num_regions: int) -> np.ndarray:
    if num_regions < 2:
        return np.ones((1, _HASH_DIMENSIONS), np.float32)
    seeds = _sample_by_hash(vectors, num_regions).toArrow()
    centroids = _hash_features(
        seeds["features"].combine_chunks(), seeds["weights"].combine_chunks()
    )
    for _ in range(_KMEANS_ITERATIONS):
        weight_sums = (
            vectors.select(
                _find_nearest_regions(centroids, 1)[0].alias("region"),
                "features",
                "weights",
            )
            .select("region", F.inline(F.arrays_zip("features", "weights")))
            .groupBy(
                "region", F.pmod("features", F.lit(_HASH_DIMENSIONS)).alias("axis")
            )
            .agg(F.sum("weights").alias("weight"))
            .toArrow()
        )
        centroids = np.zeros_like(centroids)
        centroids[weight_sums["region"].to_numpy(), weight_sums["axis"].to_numpy()] = (
            weight_sums["weight"].to_numpy()
        )
        centroids = centroids[centroids.any(axis=1)]
    return centroids


def _find_nearest_regions(centroids: np.ndarray, k: int) -> Column:
    @F.arrow_udf("array<int>")
    def nearest_regions_udf(features: pa.Array, weights: pa.Array) -> pa.Array:
        regions = _find_nearest_centroids(features, weights, centroids, k)
        return pa.ListArray.from_arrays(
            np.arange(len(regions) + 1) * regions.shape[1], regions.ravel()
        )

    return nearest_regions_udf("features", "weights")


def _find_top_matches(
    probes: DataFrame,
    candidates: DataFrame,
    size: int,
    block_rows: int,
    search_tile: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("region").agg(
            F.ceil(F.count("*") / block_rows).alias(count_col)
        )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(tile_grid, "region")
            .withColumn(salt_col, F.pmod(F.xxhash64("id"), F.col(salt_col)))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
        )

    block_counts = count_blocks(probes, "probe_block").join(
        count_blocks(candidates, "member_block"), "region"
    )
    tile_grid = broadcast_if_small(checkpoint(block_counts))
    id_type = candidates.schema["id"].dataType.simpleString()
    matches = (
        assign_tiles(probes, "probe_block", "member_block")
        .unionByName(
            assign_tiles(candidates, "member_block", "probe_block"),
            allowMissingColumns=True,
        )
        .groupBy("region", "probe_block", "member_block")
        .applyInArrow(
            search_tile,
            f"id {id_type}, neighbour {id_type}, similarity double, region_no int, cell_no long",
        )
    )
    return top_n_per_group(
        matches,
        ["id"],
        [F.desc("similarity"), "region_no", "cell_no", "neighbour"],
        size,
        "rank",
    )


def _search_tile(tile: pa.Table, size: int, cell_rows: int, max_cells: int) -> pa.Table:
    """Return each probe's top matches from its nearest ``max_cells`` cells. Candidate rows have a null region_no."""
    tile = tile.sort_by("id")
    ids, features, weights, region_ranks = (
        tile[name].combine_chunks()
        for name in ("id", "features", "weights", "region_no")
    )
    is_candidate = region_ranks.is_null().to_numpy(zero_copy_only=False)
    probes = np.flatnonzero(~is_candidate)
    candidates = np.flatnonzero(is_candidate)
    id_codes = ids.dictionary_encode().indices.to_numpy()

    def take_vectors(indices: np.ndarray) -> tuple[pa.Array, pa.Array]:
        return features.take(indices), weights.take(indices)

    centroids = _train_cell_centroids(
        *take_vectors(candidates), math.ceil(len(candidates) / cell_rows)
    )
    assigned_cells = _find_nearest_centroids(*take_vectors(candidates), centroids, 1)
    probed_cells = _find_nearest_centroids(*take_vectors(probes), centroids, max_cells)
    scores, neighbours, cell_ranks = (
        np.zeros((len(probes), size), dtype) for dtype in (float, int, int)
    )
    for candidate_positions, probe_positions in zip(
        _group_indices_by_cell(assigned_cells, len(centroids)),
        _group_indices_by_cell(probed_cells, len(centroids)),
    ):
        for probe_slice, candidate_slice in product(
            _make_batch_slices(len(probe_positions)),
            _make_batch_slices(len(candidate_positions)),
        ):
            (probe_batch, cell_rank), candidate_batch = (
                np.divmod(probe_positions[probe_slice], probed_cells.shape[1]),
                candidates[candidate_positions[candidate_slice]],
            )
            vocabulary = features.take(candidate_batch).flatten().unique()
            similarity = (
                _to_dense(*take_vectors(probes[probe_batch]), vocabulary)
                @ _to_dense(*take_vectors(candidate_batch), vocabulary).T
            )
            similarity[
                id_codes[probes[probe_batch], None] == id_codes[candidate_batch]
            ] = 0
            top_indices = np.argpartition(
                -np.hstack([scores[probe_batch], similarity]), size - 1
            )[:, :size]
            for top_values, batch_values in (
                (scores, similarity),
                (neighbours, candidate_batch),
                (cell_ranks, cell_rank[:, None]),
            ):
                combined = np.hstack(
                    [
                        top_values[probe_batch],
                        np.broadcast_to(batch_values, similarity.shape),
                    ]
                )
                top_values[probe_batch] = np.take_along_axis(
                    combined, top_indices, axis=1
                )
    is_match = scores > 0
    matched_probes = probes[np.nonzero(is_match)[0]]
    columns = [
        ids.take(matched_probes),
        ids.take(neighbours[is_match]),
        np.minimum(scores[is_match], 1),
        region_ranks.take(matched_probes),
    ]
    return pa.table(
        [*columns, cell_ranks[is_match]],
        names=["id", "neighbour", "similarity", "region_no", "cell_no"],
    )


def _train_cell_centroids(
    features: pa.Array, weights: pa.Array, num_cells: int
) -> np.ndarray:
    seed_indices = np.linspace(0, len(features) - 1, num_cells).astype(int)
    centroids = _hash_features(features.take(seed_indices), weights.take(seed_indices))
    for _ in range(_KMEANS_ITERATIONS):
        assigned_cells = _find_nearest_centroids(features, weights, centroids, 1)[
            _get_parent_indices(features), 0
        ]
        centroids = np.zeros_like(centroids)
        np.add.at(
            centroids,
            (assigned_cells, features.flatten().to_numpy() % _HASH_DIMENSIONS),
            weights.flatten().to_numpy(),
        )
        centroids = centroids[centroids.any(axis=1)]
    return centroids


def _find_nearest_centroids(
    features: pa.Array, weights: pa.Array, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of up to ``k`` nearest centroids for each vector, nearest first."""
    unit_centroids = (centroids / np.linalg.norm(centroids, axis=1, keepdims=True)).T
    k = min(k, len(centroids))
    nearest = np.empty((len(features), k), np.int32)
    for batch in _make_batch_slices(len(features)):
        distances = -_hash_features(features[batch], weights[batch]) @ unit_centroids
        top_indices = np.argpartition(distances, k - 1)[:, :k]
        nearest[batch] = np.take_along_axis(
            top_indices,
            np.take_along_axis(distances, top_indices, axis=1).argsort(),
            axis=1,
        )
    return nearest


def _group_indices_by_cell(cell_ids: np.ndarray, num_cells: int) -> list[np.ndarray]:
    """Return, for each cell, the indices at which it occurs in the flattened ``cell_ids``."""
    return np.split(
        np.argsort(cell_ids, axis=None, kind="stable"),
        np.cumsum(np.bincount(cell_ids.ravel(), minlength=num_cells)),
    )


def _to_dense(
    features: pa.Array, weights: pa.Array, vocabulary: pa.Array
) -> np.ndarray:
    """Build a dense matrix over ``vocabulary``. Out-of-vocabulary features go to an extra column that is dropped."""
    matrix = np.zeros((len(features), len(vocabulary) + 1))
    column_indices = (
        pc.index_in(features.flatten(), vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
    )
    matrix[_get_parent_indices(features), column_indices] = weights.flatten().to_numpy()
    return matrix[:, :-1]


def _hash_features(features: pa.Array, weights: pa.Array) -> np.ndarray:
    matrix = np.zeros((len(features), _HASH_DIMENSIONS), np.float32)
    np.add.at(
        matrix,
        (
            _get_parent_indices(features),
            features.flatten().to_numpy() % _HASH_DIMENSIONS,
        ),
        weights.flatten().to_numpy(),
    )
    return matrix


def _get_parent_indices(list_array: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(list_array)), list_array.value_lengths().to_numpy())


def _make_batch_slices(length: int) -> list[slice]:
    return [
        slice(start, start + _MATMUL_BATCH_ROWS)
        for start in range(0, length, _MATMUL_BATCH_ROWS)
    ]
