"""Near-duplicate detection with SimHash (Charikar, 2002), using a grid of per-segment bit counts to find candidates.

Counting the set bits in each segment maps a fingerprint to a point on an integer grid. Flipping a bit moves the point
by one step, so the Manhattan distance between two points is a lower bound on their fingerprints' Hamming distance. A
range join on the grid therefore finds every close pair, and candidates are then verified by exact Hamming distance.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import batch_by_weight, chunk_text
from playledger.llm.frames import (
    content_hash,
    doc_id,
    map_texts,
    filter_documents_by_keys,
)
from playledger.operators.graph import connected_components
from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.runtime import materialize

_SEED = 42


def near_duplicates(
    documents: DataFrame,
    shingle: int = 3,
    max_distance: int = 2,
    segments: int = 32,
    block_links: int = 1_000_000,
) -> DataFrame:
    """Return doc_id, text_key, fingerprint, component and component_id for each row of ``documents``.

    A fingerprint bit is set if it is set in more than half the XXH64 hashes of the text's ``shingle``-word shingles.
    Words are split on ASCII whitespace, and A-Z is lowercased. Two fingerprints share an edge if their Hamming distance
    is at most ``max_distance``. ``component`` is the minimum fingerprint in the row's connected component, and
    ``component_id`` is the minimum ``doc_id``. ``segments`` and ``block_links`` (the number of edges a task contracts
    at once) only affect performance.

    A text shorter than one shingle is treated as a single shingle. Null or blank texts get fingerprint 0, which is
    matched like any other. Long texts are not truncated. Duplicate input rows give duplicate output rows. Null ids are
    ignored in the minimum, so a component with only null ids has a null ``component_id``. Empty input gives an empty
    result, and other columns are ignored.
    """
    fingerprint = map_texts(
        partial(_compute_fingerprints, shingle=shingle), "long"
    ).alias("fingerprint")
    hashed_df = materialize(
        documents.select(
            doc_id().alias("doc_id"),
            content_hash("text").alias("text_key"),
            fingerprint,
        )
    )
    fingerprint_stats = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("rows")
        )
    )
    edges = materialize(find_close_pairs(fingerprint_stats, max_distance, segments))
    partitioned_edges = edges.repartitionByRange(
        max(1, math.ceil(2 * edges.count() / block_links)), "node"
    )
    contracted_edges = partitioned_edges.mapInArrow(
        partial(_contract_edges, limit=block_links), edges.schema
    )
    components = connected_components(contracted_edges).toDF("fingerprint", "component")

    component = F.coalesce("component", "fingerprint")
    duplicates = materialize(
        fingerprint_stats.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .select("fingerprint", "first", component.alias("component"))
    )
    component_ids = duplicates.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    component_lookup = materialize(
        lookup_join(duplicates.drop("first"), component_ids, ["component"])
    )
    labelled_df = lookup_join(
        hashed_df, broadcast_if_small(component_lookup), ["fingerprint"]
    )
    return labelled_df.withColumns(
        {"component": component, "component_id": F.coalesce("component_id", "doc_id")}
    )


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, with all its columns, per component of ``near_duplicates``.

    Null ids sort last. Ties between different texts are broken by text hash, and duplicate rows are reduced to one.
    """
    labelled_df = near_duplicates(documents, **kwargs)
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ties = materialize(
        labelled_df.filter(has_min_id)
        .groupBy("component", "doc_id")
        .agg(F.min("text_key").alias("text_key"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    flagged_df = lookup_join(
        labelled_df, broadcast_if_small(ties.select("component", "rows")), ["component"]
    )
    duplicate_keys = (
        flagged_df.filter(~has_min_id | F.col("rows").isNotNull())
        .select("doc_id", "text_key")
        .distinct()
    )
    unique_df = filter_documents_by_keys(documents, materialize(duplicate_keys), "anti")
    if ties.isEmpty():
        return unique_df
    return unique_df.union(
        filter_documents_by_keys(documents, ties, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segments: int = 32
) -> DataFrame:
    """Return all pairs (node, other), node < other, of distinct fingerprints within Hamming distance ``max_distance``.

    This is a meet-in-the-middle join: each side expands to the grid cells within half the distance, and the cell is the
    join key. Only the shortest path that follows segment order is kept, so each candidate pair appears once. When each
    side takes one step, both have the same query plan and reuse one shuffle.
    """
    if segments not in (1, 2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segments must be a power of two up to 32, and max_distance not negative"
        )
    left_df = _enumerate_neighbour_cells(
        fingerprints, (max_distance + 1) // 2, segments
    ).alias("one")
    right_df = _enumerate_neighbour_cells(
        fingerprints, max_distance // 2, segments
    ).alias("other")
    left = F.col("one.fingerprint")
    right = F.col("other.fingerprint")
    left_move = F.col("one.last_move")
    right_move = F.col("other.first_move")
    is_midpoint = (F.col("one.steps") - F.col("other.steps")).between(0, 1)
    is_ordered = (
        (right_move == 0)
        | (F.abs(left_move) < F.abs(right_move))
        | (left_move == -right_move)
    )
    # Force a sort-merge join: Spark's size estimates ignore the exploded rows, so it could wrongly choose a broadcast.
    candidates = left_df.join(right_df.hint("merge"), "cell").filter(
        (left < right) & is_midpoint & is_ordered
    )
    verified_pairs = candidates.filter(
        F.bit_count(left.bitwiseXOR(right)) <= max_distance
    )
    return verified_pairs.select(left.alias("node"), right.alias("other"))


def _enumerate_neighbour_cells(
    fingerprints: DataFrame, radius: int, segments: int
) -> DataFrame:
    """Return one row for every grid cell within ``radius`` steps of each fingerprint's point.

    A cell packs each segment's bit count into that segment's bits. A move of +n or -n increments or decrements the
    count of the n-th segment.
    """
    width = 64 // segments
    mask = F.lit(2**width - 1 if width < 64 else -1).cast("long")

    def extract_segment(value: Column, shift: Column) -> Column:
        return F.call_function("shiftrightunsigned", value, shift).bitwiseAND(mask)

    def pack_segment(count: Column, shift: Column) -> Column:
        return F.call_function("shiftleft", count.cast("long"), shift)

    shifts = [F.lit(shift) for shift in range(0, 64, width)]
    counts = [
        pack_segment(F.bit_count(extract_segment(F.col("fingerprint"), shift)), shift)
        for shift in shifts
    ]
    initial_state = (
        F.lit(0).alias(name) for name in ("steps", "first_move", "last_move")
    )
    neighbours = fingerprints.select(
        "fingerprint", reduce(Column.bitwiseOR, counts).alias("cell"), *initial_state
    )

    move = F.col("move")
    last_move = F.col("last_move")
    cell = F.col("cell")
    shift = F.greatest(F.abs(move) - 1, F.lit(0)) * width
    old_count = extract_segment(cell, shift)
    new_count = old_count + F.sign(move).cast("long")
    is_valid_move = (
        (move == last_move) | (F.abs(move) > F.abs(last_move))
    ) & new_count.between(0, width)
    for step in range(radius):
        neighbours = (
            neighbours.withColumn(
                "move", F.explode(F.sequence(F.lit(-segments), F.lit(segments)))
            )
            .filter((move == 0) | ((F.col("steps") == step) & is_valid_move))
            .select(
                "fingerprint",
                cell.bitwiseXOR(
                    pack_segment(old_count.bitwiseXOR(new_count), shift)
                ).alias("cell"),
                (F.col("steps") + (move != 0).cast("int")).alias("steps"),
                (F.col("first_move") if step else move).alias("first_move"),
                (F.when(move == 0, last_move).otherwise(move) if step else move).alias(
                    "last_move"
                ),
            )
        )
    return neighbours


def _compute_fingerprint(text: bytes, shingle: int) -> bytes:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in chunk_text(text):
        words = words[max(len(words) - shingle + 1, 0) :] + chunk.lower().split()
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle))))
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes) // 8
    if words and not num_shingles:
        return xxhash.xxh64_digest(b" ".join(words), _SEED)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _compute_fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    packed = b"".join(_compute_fingerprint(text.as_py(), shingle) for text in texts)
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def _contract_edges(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Contract each block of edges into star graphs with the same connectivity, to reduce work in the global passes."""
    for block in batch_by_weight(batches, len, limit):
        edges = pa.Table.from_batches(block)
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in edges.columns], return_inverse=True
        )
        root = np.arange(len(nodes))
        while (is_unmerged := root[endpoints[0]] != root[endpoints[1]]).any():
            endpoints = root[endpoints[:, is_unmerged]]
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "other": nodes[root[non_roots]]}
        )
