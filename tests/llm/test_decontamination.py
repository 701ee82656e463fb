import math
import random
import re
from collections import Counter

import pytest

from playledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import with_conflicting_columns, prose, table

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, window, shingle, containment):
    for doc_id, text in rows:
        doc_tokens, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item_tokens in (
            (item_id, tokenize(item_text)) for item_id, item_text in items
        ):
            window_size = min(window, len(item_tokens))
            shingle_size = min(shingle, window_size)
            for item_start in (
                range(len(item_tokens) - window_size + 1) if item_tokens else ()
            ):
                for doc_start in range(len(doc_tokens) - window_size + 1):
                    matches = [
                        doc_tokens[doc_start + i] == item_tokens[item_start + i]
                        for i in range(window_size)
                    ]
                    shared_shingles = sum(
                        all(matches[i : i + shingle_size])
                        for i in range(window_size - shingle_size + 1)
                    )
                    if shared_shingles >= math.ceil(
                        containment * (window_size - shingle_size + 1)
                    ):
                        hit_positions.update(range(doc_start, doc_start + window_size))
                        matched_ids.add(item_id)
        yield doc_id, len(doc_tokens), len(hit_positions), tuple(
            sorted(matched_ids)
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(doc_tokens)


def collect_results(result_df):
    rows = result_df.collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"]), row.contaminated)
        for row in rows
    )


@pytest.mark.parametrize(
    ("window", "shingle", "containment"), [(5, 3, 1.0), (9, 2, 0.75)]
)
def test_find_contamination_matches_brute_force(spark, window, shingle, containment):
    rng = random.Random(window)

    def generate_text(max_words):
        words = rng.choices(["a", "A", "b", "é", "É"], k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", "_", ",\n"]) for word in words)

    rows = [(n, generate_text(60)) for n in range(80)]
    items = [(n, generate_text(16)) for n in range(25)]
    result_df = find_contamination(
        table(spark, rows),
        table(spark, items, ITEMS_SCHEMA),
        window,
        shingle,
        containment,
    )
    assert collect_results(result_df) == Counter(
        brute_force_contamination(rows, items, window, shingle, containment)
    )


def test_handles_edge_cases_and_threshold_boundaries(spark):
    item_text = " ".join(f"w{n}" for n in range(13))
    long_token, similar_token = (f"{'p' * 9}{middle}{'q' * 9}" for middle in "12")
    items = [
        (10, item_text),
        (10, item_text),
        (9, item_text + " w13"),
        (None, "lone pair"),
        (11, None),
        (12, "?!"),
        (13, long_token),
    ]
    rows = [
        (1, item_text.upper().replace(" ", " - ") + " x" * 247),
        (2, item_text + " x" * 248),
        (3, item_text.removesuffix(" w12")),
        (3, "w12 " + item_text + " w13"),
        (4, None),
        (4, None),
        (5, ""),
        (None, "a lone pair"),
        (6, similar_token),
        (7, f"{prose(1, 150_000)} {item_text}"),
    ]
    documents_df = with_conflicting_columns(table(spark, rows), "window", "n_hit")
    benchmark_df = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    assert collect_results(find_contamination(documents_df, benchmark_df)) == {
        (1, 260, 13, (9, 10), True): 1,
        (2, 261, 13, (9, 10), False): 1,
        (3, 12, 0, (), False): 1,
        (3, 15, 14, (9, 10), True): 1,
        (4, 0, 0, (), False): 2,
        (5, 0, 0, (), False): 1,
        (None, 3, 2, (), True): 1,
        (6, 1, 0, (), False): 1,
        (7, 150_013, 13, (9, 10), False): 1,
    }
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert Counter(tuple(row[:2]) for row in clean_df.collect()) == Counter(
        rows[1:3] + rows[4:7] + rows[8:]
    )


def test_empty_benchmark_yields_no_contamination(spark):
    result_df = find_contamination(
        table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_results(result_df) == {(1, 2, 0, (), False): 1}
