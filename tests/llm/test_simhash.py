import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from playledger.llm.jobs import near_duplicate_groups
from playledger.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicates,
)
from playledger.runtime import materialize
from tests.llm.support import with_conflicting_columns, prose, table
from tests.support.plans import get_final_plan
from tests.support.tables import sql_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_simhash_groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2 and labels[i] != labels[
            j
        ]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), simhash, component in zip(rows, fingerprints, labels):
        member_ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == component and row[0] is not None
        ]
        yield doc_id, simhash, min(member_ids, default=None)


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 32), (1, 1), (2, 32), (3, 16), (4, 8)]
)
def test_find_close_pairs_returns_each_pair_once(spark, distance, segments):
    rng, values = random.Random(distance), [
        0,
        -1,
        -(2**63),
        2**63 - 1,
        0x5A5A5A5A12345678,
    ]
    while len(values) < 400:
        values.append(
            rng.choice(values)
            ^ rng.choice([-(2**63), 2**62, 1, 2, 4, 8, 1 << rng.randrange(63)])
        )
    values = sorted(set(values))
    expected = [
        pair
        for pair in combinations(values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]
    pairs_df = find_close_pairs(
        table(spark, zip(values), "fingerprint long"), distance, segments
    )
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_self_join_reuses_shuffle_exchange(spark):
    plan = get_final_plan(
        find_close_pairs(materialize(spark.range(100).toDF("fingerprint")))
    )
    assert plan.count("ReusedExchange") == 1


def test_near_duplicate_groups_matches_brute_force(spark, sample_dir):
    rows = sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, f"{simhash:016x}", group_id)
        for doc_id, simhash, group_id in brute_force_simhash_groups(rows)
    ]
    assert sorted(
        map(tuple, near_duplicate_groups(spark, sample_dir).collect())
    ) == sorted(expected)


def test_groups_transitive_matches_across_blocks_and_handles_edge_cases(spark):
    words = prose(1, 2100).split()
    rows = [(100 - n, " ".join(words[n : n + 2000])) for n in range(60)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \t\v"),
        (4, "Two Words"),
        (4, "Two Words"),
        (5, "two\nwords"),
        (6, "ÉCOLE"),
    ]
    rows += [
        (7, "école"),
        (None, "two words"),
        (None, "no id"),
        (None, "NO ID"),
        (7, "other"),
        (8, prose(2, 60_000)),
    ]
    expected = list(brute_force_simhash_groups(rows))
    assert (
        max(
            (a ^ b).bit_count()
            for (_, a, group_a), (_, b, group_b) in combinations(expected, 2)
            if group_a == group_b
        )
        > 2
    )
    actual = near_duplicates(
        with_conflicting_columns(table(spark, rows), "fingerprint", "component"),
        block_links=30,
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "A B"),
        (1, "A B"),
        (None, "a b"),
        (None, "c"),
        (None, "C"),
        (2, "d"),
        (3, None),
        (4, ""),
    ]
    documents_df = with_conflicting_columns(table(spark, rows), "component_id")
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    actual = Counter(
        (row.doc_id, row.text and row.text.lower()) for row in deduplicated_df.collect()
    )
    assert actual == Counter([(1, "a b"), (None, "c"), (2, "d"), (3, None)])
