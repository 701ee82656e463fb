import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playledger.llm import substrings
from playledger.llm.substrings import remove_repeats, find_tied_suffixes
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    with_conflicting_columns,
    prose,
    table,
)


def brute_force_substring_dedup(rows, threshold):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, text in texts:
        for start in range(len(text) - threshold + 1) if doc_id is not None else ():
            window = text[start : start + threshold]
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    for doc_id, text in texts:
        removal_mask = [False] * len(text)
        for start in range(len(text) - threshold + 1) if doc_id is not None else ():
            if min_id_by_window[text[start : start + threshold]] < doc_id:
                removal_mask[start : start + threshold] = [True] * threshold
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), retained_bytes


def collect_results(df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


@given(
    st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff" * 9]), max_size=60).map(
        b"".join
    ),
    st.integers(1, 20),
)
def test_find_tied_suffixes_sorts_and_groups_duplicate_windows(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    duplicates = sorted(window for window in windows if windows.count(window) > 1)
    starts, groups = find_tied_suffixes(data, np.arange(len(windows)), depth)
    assert [windows[start] for start in starts] == duplicates
    assert list(groups) == [
        sorted(set(duplicates)).index(window) for window in duplicates
    ]


def test_handles_edge_cases_and_50_byte_threshold(spark):
    passage = prose(1, 60)
    long_text = prose(2, 110_000)
    rows = [
        (-(2**63), "x" * 49),
        (-5, "<" + "x" * 49 + ">"),
        (1, passage),
        (1, passage),
        (2, f"[{passage.encode()[:50].decode()}]"),
        (2, f"The same id, another text: {passage}"),
        (3, None),
        (4, ""),
        (None, passage),
        (None, prose(3, 30)),
        (5, prose(3, 30) * 3),
        (6, long_text),
        (7, "ß" + long_text[200_000:280_000] + passage),
        (8, "ha " * 5000),
        (9, "é" + "ha " * 900),
        (2**63 - 1, passage),
        (2**63 - 1, passage),
    ]
    result_df = remove_repeats(
        with_conflicting_columns(table(spark, rows), "kept", "SPANS", "start")
    )
    assert sorted(result_df.columns) == sorted(
        ["doc_id", "text", *CONFLICTING_COLUMNS, "start", "spans", "kept"]
    )
    actual = collect_results(result_df)
    assert actual == Counter(brute_force_substring_dedup(rows, 50))
    assert actual[2, ((1, 51),), b"[]"] == 1


@pytest.mark.parametrize(("threshold", "fan_out"), [(1, 2048), (7, 4), (64, 16)])
def test_matches_brute_force_with_multiple_passes_waves_and_skewed_minimizers(
    spark, monkeypatch, threshold, fan_out
):
    monkeypatch.setattr(substrings, "_CENSUS_STRIDE", 1)
    rng = random.Random(threshold)
    phrases = [prose(seed, rng.randint(1, 15)) for seed in range(25)]
    rows = [
        (n, phrases[0] * 9 if n % 3 == 0 else " ".join(rng.choices(phrases, k=8)))
        for n in range(150)
    ]
    result_df = remove_repeats(
        table(spark, rows), threshold, bucket_windows=400, fan_out=fan_out
    )
    assert collect_results(result_df) == Counter(
        brute_force_substring_dedup(rows, threshold)
    )


def test_empty_waves_preserve_matches_from_other_waves(spark):
    rows = [(1, "x" * 50), (2, "x" * 50), (3, "short")]
    assert collect_results(remove_repeats(table(spark, rows), fan_out=3)) == Counter(
        brute_force_substring_dedup(rows, 50)
    )


def test_partition_wave_is_independent_of_row_order(spark):
    rows = [(n, 0, f"{prose(n % 3, 40)} {prose(n, 20)}".encode()) for n in range(30)]
    sorter = substrings._SuffixSorter(50, 16, range(16), np.empty(0, np.int64))

    def collect_blocks(input_rows):
        texts = pa.table(list(zip(*input_rows)), ["doc_id", "origin", "text"])
        return Counter(
            substrings._partition_wave(
                spark.createDataFrame(texts).coalesce(1), sorter, fan_out=4
            ).collect()
        )

    assert collect_blocks(rows) == collect_blocks(rows[::-1])


def test_empty_input(spark):
    assert remove_repeats(table(spark, [])).collect() == []
