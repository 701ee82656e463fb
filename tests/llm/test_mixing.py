import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playledger.llm.jobs import source_mix
from playledger.llm.mixing import mix, permute, cycle_weights, allocate_budget
from tests.llm.support import with_conflicting_columns, table
from tests.support.tables import sql_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def redistribute_budget(sizes, weights, budget):
    capped = set()
    while True:
        remaining = budget - 2 * sum(sizes[src] for src in capped)
        total_weight = sum(weights[src] for src in sizes.keys() - capped)
        targets = {
            src: (
                2 * sizes[src]
                if src in capped
                else remaining * weights[src] / total_weight
            )
            for src in sizes
        }
        if not (over_cap := {src for src in sizes if targets[src] > 2 * sizes[src]}):
            return targets
        capped |= over_cap


@given(st.integers(1, 300), st.integers(0, 2**64 - 1))
def test_permute_returns_permutation_for_any_key(size, key):
    assert sorted(
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
    ) == list(range(size))


@given(st.lists(st.integers(0, 1000), max_size=9))
def test_allocate_budget_matches_iterative_redistribution(sizes):
    sizes = {str(i): size for i, size in enumerate(sizes)}
    weights = cycle_weights(5, 2, 1)(sizes)
    budget = 1.5 * sum(sizes.values())
    assert allocate_budget(sizes, weights, budget, 2) == pytest.approx(
        redistribute_budget(sizes, weights, budget)
    )


def test_source_mix_meets_token_targets(spark, sample_dir):
    documents = sql_rows(sample_dir, "SELECT doc_id, text, source FROM documents")
    sizes, sampled_tokens = Counter(), Counter()
    rows = {row.doc_id: row for row in source_mix(spark, sample_dir).collect()}
    for doc_id, text, source in documents:
        assert (
            rows[doc_id].size == len(text.encode().split())
            and rows[doc_id].taken <= 2 * rows[doc_id].size
        )
        sizes[source] += rows[doc_id].size
        sampled_tokens[source] += rows[doc_id].taken
    targets = redistribute_budget(
        sizes, dict(zip(sorted(sizes), [5, 2, 1] * len(sizes))), 1.5 * sizes.total()
    )
    for row in rows.values():
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
    assert sampled_tokens == pytest.approx(targets, abs=0.501)


def test_blocks_rows_and_usage_are_consistent(spark):
    rng = random.Random(1)
    texts = [
        " ".join(f"{n}.{i}" for i in range(rng.randint(1, 30))) for n in range(200)
    ]
    rows = [
        (n, text, rng.choice(["a", "b", "b", "b", None]))
        for n, text in enumerate(texts)
    ]
    rows += [
        (300, "\n".join(f"long.{i}" for i in range(3000)), "b"),
        (301, None, "a"),
        (302, " ", "c"),
    ]
    rows += [(None, "no id", "a"), (0, "same number", "a"), (303, "unweighted", "d")]
    documents_df = with_conflicting_columns(
        table(spark, rows + rows[:9], DOCUMENTS_SCHEMA), "tokens", "epoch", "spans"
    )
    settings = {
        "weights": {"a": 9, "b": 1, "c": 1, None: 1},
        "block_tokens": 16,
        "shard_blocks": 8,
    }
    mixture = mix(documents_df, **settings)

    usage = mixture.usage().collect()
    assert len(usage) == len(rows)
    reordered_df = table(spark, rows[::-1] + rows[:9], DOCUMENTS_SCHEMA, 5)
    assert Counter(usage) == Counter(mix(reordered_df, **settings).usage().collect())
    assert all(
        row.taken
        == {"a": 2 * row.size, "d": 0}.get(row.source, row.taken)
        <= 2 * row.size
        for row in usage
    )

    blocks = mixture.blocks().collect()
    token_counts = Counter(token for block in blocks for token in block.tokens)
    for source, target in {row.source: row.target for row in usage}.items():
        lengths = [len(block.tokens) for block in blocks if block.source == source]
        assert sum(lengths) == round(target) and len(lengths) - lengths.count(16) <= 2
    shard_sizes = Counter(block.shard for block in blocks)
    slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted(block[:2] for block in blocks) == slots
    assert (
        len(shard_sizes) > 16
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert (
        len(
            {
                sum(block.source == "a" for block in blocks if block.shard == shard)
                for shard in shard_sizes
            }
        )
        > 2
    )

    mixed_df = mixture.rows()
    assert mixed_df.columns == documents_df.columns
    assert (
        Counter(token for row in mixed_df.collect() for token in row.text.split())
        == token_counts
    )
    assert (
        token_counts.total() == sum(row.taken for row in usage)
        and max(token_counts.values()) == 2
    )
