import zlib

import numpy as np
import pytest

from playledger.llm.jobs import document_languages, quality_scores
from playledger.llm.language import identify_languages, train_language_classifier
from playledger.llm.linear import fit_svm, sample_per_label
from playledger.llm.quality import (
    log_count_ratios,
    score_quality,
    train_quality_classifier,
)
from tests.llm.support import with_conflicting_columns, prose, table
from tests.support.tables import sql_rows

LABELS_SCHEMA = "doc_id long, quality int"
LANG_TAGGED_SCHEMA = "doc_id long, text string, lang string"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_coordinate_descent_minimises_the_hinge_objective():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 4))
    labels = np.sign(points[:, 0] + 0.5 + rng.normal(size=60))
    weights = fit_svm(
        [(np.arange(4), point) for point in points],
        labels,
        2,
        tolerance=1e-6,
        max_passes=20_000,
    )

    def objective(coefs):
        return (
            coefs @ coefs / 2
            + np.maximum(0, 1 - labels * (points @ coefs[:-1] + coefs[-1])).sum()
        )

    assert all(
        objective(weights) < objective(weights + step)
        for step in rng.normal(0, 0.01, (500, 5))
    )


def test_log_count_ratios_are_normalised_by_class_size():
    negative_only, balanced, unseen, positive_only = log_count_ratios(
        np.array([[50, 49, 0, 0], [0, 490, 0, 509]])
    )
    assert (
        negative_only < -3
        and balanced == pytest.approx(0)
        and unseen == 0
        and positive_only > 3
    )


def test_sample_per_label_caps_size_and_deduplicates(spark):
    rows = (
        [("common", f"text {n}") for n in range(900)]
        + [("common", "copy")] * 400
        + [("rare", "one")] * 3
    )
    sample = sample_per_label(
        table(spark, rows, "label string, text string"), 50
    ).collect()
    assert sorted((row.label, row.rank) for row in sample) == [
        ("common", n) for n in range(1, 51)
    ] + [("rare", 1)]


def test_quality_classifier_accuracy_on_held_out_documents(spark, large_dir):
    labels = dict(
        sql_rows(
            large_dir,
            "SELECT doc_id, quality FROM documents LEFT JOIN labels USING (doc_id)",
        )
    )
    rows = quality_scores(spark, large_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == is_held_out(row.doc_id)
        and row.predicted == (1 >= row.score >= 0.7)
        for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and labels[row.doc_id] == label
                ]
            )
            > 0.95
        )


def test_quality_classifier_handles_edge_cases(spark):
    def generate_junk_text(seed, num_words):
        return prose(seed, num_words).upper().replace(" ", "!! ")

    rows = [(n, (prose if n % 2 else generate_junk_text)(n, 40)) for n in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (None, prose(0, 40)),
        (62, prose(1, 50)),
        (62, prose(1, 50)),
        (63, generate_junk_text(2, 90_000)),
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (99, 0),
        (60, 0),
        (60, 1),
    ]
    documents_df = with_conflicting_columns(table(spark, rows), "score", "quality")
    scored_df = score_quality(
        documents_df,
        train_quality_classifier(
            documents_df,
            with_conflicting_columns(table(spark, labels, LABELS_SCHEMA), "text"),
        ),
    )
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert scored_df.columns == documents_df.columns and scored_df.count() == len(rows)
    assert (
        0 < scores[60] == scores[61] < 1
        and min(scores[None], scores[62]) > 0.7 > scores[63]
    )
    untrained_model = train_quality_classifier(
        documents_df, table(spark, [], LABELS_SCHEMA)
    )
    assert {
        row.score for row in score_quality(documents_df, untrained_model).collect()
    } == {0.5}


def test_language_classifier_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(sql_rows(sample_dir, "SELECT doc_id, lang FROM documents"))
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_language_classifier_handles_related_languages_and_edge_cases(spark):
    shared_syllables = ("ka", "lo", "mi", "ne", "ru")
    syllables_by_lang = {
        "da": (*shared_syllables, "ø"),
        "sv": (*shared_syllables, "ö"),
        "nb": (*shared_syllables, "å"),
        "xx": ("да", "но", "ли"),
    }
    train_rows = [
        (n, prose(n, 60, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for n in range(25)
    ]
    train_rows += [
        train_rows[0],
        (None, None, "da"),
        (30, "123", "digits"),
        (31, "no label", None),
    ]
    model = train_language_classifier(
        with_conflicting_columns(table(spark, train_rows, LANG_TAGGED_SCHEMA), "rank")
    )
    assert model.members == {"germanic": ["da", "nb", "sv"], "xx": ["xx"]}
    assert set(model.pair_weights) == {("da", "nb"), ("da", "sv"), ("nb", "sv")}

    test_rows = [
        (0, prose(99, 60, syllables).upper(), lang)
        for lang, syllables in syllables_by_lang.items()
    ]
    test_rows += [(None, text, "und") for text in (None, "", "12 ?! ½ _")]
    test_rows += [
        (1, "1 " * 300_000 + prose(98, 60, syllables_by_lang["sv"]), "sv"),
        (2, "даноли" * 100_000, "xx"),
    ]
    documents_df = with_conflicting_columns(
        table(spark, test_rows, LANG_TAGGED_SCHEMA), "score", "_guess"
    )
    for row in identify_languages(documents_df, model).collect():
        assert row.lang_pred == row.lang and (
            row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1
        )
    untrained_model = train_language_classifier(table(spark, [], LANG_TAGGED_SCHEMA))
    assert {
        row.lang_pred
        for row in identify_languages(documents_df, untrained_model).collect()
    } == {"und"}
    assert identify_languages(table(spark, []), model).collect() == []
