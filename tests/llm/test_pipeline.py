from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from playledger.runtime import materialize
from tests.llm.support import with_conflicting_columns, prose, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose(1000, 30)


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, int(n < 60)) for n in range(90)]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder):
    clean = {n: prose(n, 80) for n in range(60)} | {
        None: prose(500, 80),
        200: prose(501, 50_000),
    }
    low_quality = {n: prose(n, 80).upper().replace(" ", "!! ") for n in range(60, 95)}
    texts = (
        clean
        | low_quality
        | {
            100: clean[1],
            101: clean[2].replace(" ", "  "),
            102: f"{prose(102, 80)} {BENCHMARK_ITEM}",
        }
    )
    rows = [
        (n, text, None, "large" if n == 200 else [None, "a"][(n or 0) % 2], len(text))
        for n, text in texts.items()
    ]
    df = with_conflicting_columns(
        table(spark, [*rows, rows[3], (300, None, None, None, None)], DOCUMENTS_SCHEMA),
        "score",
        "spans",
    )
    columns, rows_by_stage = df.columns, {}
    for name, stage in STAGES:
        df = materialize(stage(spark, df, folder))
        assert df.columns == columns + ["shard", "shard_prefix", "shard_bytes"] * (
            name == "sharding"
        )
        rows_by_stage[name] = [row for row in df.collect() if row.text is not None]

    ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }
    assert ids["quality"] == Counter([*clean, 3, 100, 101, 102])
    assert ids["near_duplicates"] == Counter([*clean, 102])
    assert ids["decontamination"] == Counter([*clean])
    assert ids["mixing"] == ids["sharding"] and ids["mixing"][1] == 2
    word_counts = {
        name: sum(len(row.text.split()) for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }
    assert word_counts["mixing"] == pytest.approx(
        1.5 * word_counts["decontamination"], abs=2
    )
    assert all(
        row.n_chars == len(row.text) and row.score == "extra"
        for row in rows_by_stage["sharding"]
    )


def test_empty_input(spark, folder):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert run(spark, folder).collect() == []
