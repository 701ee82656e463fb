import math

import numpy as np
import pytest

from playledger.llm.jobs import nearest_embeddings
from playledger.llm.neighbours import SubstringTables, build_index, search
from tests.llm.support import with_conflicting_columns, table
from tests.support.tables import assert_same_rows, sql_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, queries, k):
    for query_id, query in queries:
        ranked = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("count", [1, 40, 3000])
def test_probing_returns_all_codes_within_hamming_radius(count):
    rng = np.random.default_rng(count)
    query = rng.random(128) < 0.5
    bit_flips = rng.random((count, 128)) < rng.random((count, 1)) ** 2
    tables = SubstringTables(np.packbits(bit_flips ^ query, axis=1).view(np.uint64))
    for radius in range(130):
        actual = tables.within(np.packbits(query).view(np.uint64), radius)
        assert list(actual) == list(np.flatnonzero(bit_flips.sum(axis=1) <= radius))


def test_nearest_embeddings_meets_recall_target(spark, large_dir):
    rows = sql_rows(large_dir, "SELECT vec_id, embedding FROM embeddings")
    expected = {
        (row[0], row[2])
        for row in brute_force_knn(rows, [row for row in rows if row[0] % 100 == 0], 10)
    }
    actual = nearest_embeddings(spark, large_dir).collect()
    vectors = dict(rows)
    assert len(actual) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.9 * len(
        expected
    )
    assert all(
        math.isclose(row.score, math.dist(vectors[row.query_id], vectors[row.vec_id]))
        for row in actual
    )


def test_full_recall_is_exact_across_shards_blocks_and_ties(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, [1.0] * 5 if n % 3 == 0 else rng.normal(size=5).tolist())
        for n in range(300)
    ]
    index = build_index(table(spark, rows, EMBEDDINGS_SCHEMA), sample_rows=50)
    result_df = search(
        index,
        table(spark, rows[::10], EMBEDDINGS_SCHEMA),
        recall=1,
        shard_rows=100,
        block_queries=4,
    )
    assert len(index.sample) <= 50
    assert_same_rows(result_df.collect(), brute_force_knn(rows, rows[::10], 10))


def test_search_skips_invalid_vectors_and_is_exact_on_small_input(spark):
    valid = [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 1e30]), (4, [1.0, 0.0])]
    invalid = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf, 1.0]),
    ]
    df = with_conflicting_columns(
        table(
            spark,
            [*valid, *valid, *invalid, (11, [1.0]), (None, [1.0, 1.0])],
            EMBEDDINGS_SCHEMA,
        ),
        "vector",
        "code",
    )
    index = build_index(df)
    assert_same_rows(
        search(index, df, recall=0.1).collect(), brute_force_knn(valid, valid, 10)
    )
    assert search(index, table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    assert search(build_index(table(spark, [], EMBEDDINGS_SCHEMA)), df).collect() == []
