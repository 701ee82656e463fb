import random
from collections import Counter, defaultdict

from playledger.llm.frames import content_hash
from playledger.llm.sharding import assign_shards, write_shards
from tests.llm.support import with_conflicting_columns, table
from tests.support.plans import explain_plan


def split_shards_sequentially(rows, limit, prefix=""):
    """Recursively split (doc_id, hash bits, size) rows by hash prefix, returning (doc_id, prefix, shard size)."""
    total_bytes = sum(size for _, _, size in rows)
    if total_bytes <= limit or len(rows) == 1:
        return [(doc_id, prefix, total_bytes) for doc_id, _, _ in rows]
    children = (
        ([row for row in rows if row[1][len(prefix)] == bit], prefix + bit)
        for bit in "01"
    )
    return [
        assignment
        for child_rows, child_prefix in children
        for assignment in split_shards_sequentially(child_rows, limit, child_prefix)
    ]


def test_splits_only_oversized_buckets(spark):
    rng = random.Random(1)
    documents_df = table(
        spark,
        [
            (n, "é" * rng.choice([0, 1, 2, 3, 5] * 60 + [499, 500, 501]))
            for n in range(1500)
        ],
    )
    hashed = documents_df.select("doc_id", content_hash("doc_id"), "text").collect()
    expected = split_shards_sequentially(
        [(n, f"{key % 2**64:064b}", len(text.encode())) for n, key, text in hashed],
        1000,
    )
    assigned_df = assign_shards(documents_df, 1000)
    actual = assigned_df.collect()
    assert sorted(
        (row.doc_id, row.shard_prefix, row.shard_bytes) for row in actual
    ) == sorted(expected)
    assert all(row.shard == int("1" + row.shard_prefix, 2) for row in actual)
    assert len({len(prefix) for _, prefix, _ in expected}) > 5
    assert not any(
        node in explain_plan(assigned_df) for node in ("Python", "Pandas", "InArrow")
    )


def test_splits_skewed_key_and_writes_one_file_per_shard(spark, tmp_path):
    rows = [(1, "copy " * 4)] * 30 + [(None, f"no id {n:03}") for n in range(30)]
    rows += [(2, None), (3, ""), (4, "x" * 10**6)]
    documents_df = with_conflicting_columns(
        table(spark, rows + [(5, "twice")] * 2), "shard", "bytes"
    )
    written_df = write_shards(assign_shards(documents_df, 100), f"{tmp_path}/shards")
    assert set(written_df.columns) == {
        *documents_df.columns,
        "shard_prefix",
        "shard_bytes",
    }
    shards = defaultdict(list)
    for row in written_df.collect():
        shards[row.shard].append(row)
    assert Counter(row[:2] for shard in shards.values() for row in shard) == Counter(
        rows + [(5, "twice")] * 2
    )
    for shard_id, shard in shards.items():
        assert {row.shard_bytes for row in shard} == {
            sum(len(row.text or "") for row in shard)
        }
        assert shard[0].shard_bytes <= 100 or [row.doc_id for row in shard] == [4]
        assert sum(row.doc_id == 5 for row in shard) in (0, 2)
        assert len(list(tmp_path.glob(f"shards/shard={shard_id}/*.parquet"))) == 1


def test_empty_input(spark, tmp_path):
    assert (
        write_shards(assign_shards(table(spark, [])), f"{tmp_path}/shards").collect()
        == []
    )
