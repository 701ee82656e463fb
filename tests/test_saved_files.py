"""Test saved file decoding. All file contents here, including the malformed ones, are synthetic."""

import random

import pytest

from playledger.sessions.records import format_map_columns
from playledger.sources.saved_files import decode
from playledger.uploads import jobs
from playledger.uploads.load import explode_records
from tests.support import saved_text
from tests.support.tables import BASE_TIME, assert_same_rows, make_input_df

REJECTION_REASONS = {
    None: "no_table",
    "": "no_table",
    "Log = nil }": "no_table",
    "} {": "syntax",
    "{{kills = 1}": "syntax",
    "{{kills = 1}}}": "syntax",
    "{{kills = 1}} {}": "syntax",
    "{{kills = 1} {kills = 2}}": "syntax",
    "{{kills = 1}, -- }": "syntax",
    "{{kills = 1 2}}": "syntax",
    "{{kills = 1 jumpCount = 2}}": "syntax",
    "{{kills = 01}}": "syntax",
    "{{kills = null}}": "syntax",
    "{{kills: 1}}": "syntax",
    '{{"kills" = 1}}': "syntax",
    "{{kills = 1,,}}": "syntax",
    "{,}": "syntax",
    "{nil}": "syntax",
    "{records = {}}": "syntax",
    "{{{}}}": "syntax",
    "{{notes = {1, 2}}}": "syntax",
    "{{zoneDurations = {a = {} b = 2}}}": "syntax",
    "{{character = 'Ada'}}": "syntax",
    '{{character = "Ada}}': "syntax",
    '{{notes = "\\q"}}': "syntax",
    '{{notes = "two\nlines"}}': "syntax",
    '{{kills = "1"}, {kills = }}': "syntax",
    '{{kills = "1"}}': "field_type",
    "{{}, {kills = 1.0}}": "field_type",
    "{{kills = 1e2}}": "field_type",
    "{{kills = 9223372036854775808}}": "field_type",
    "{{kills = {}}}": "field_type",
    "{{character = 7}}": "field_type",
    "{{date = true}}": "field_type",
    '{{goldEarned = "NaN"}}': "field_type",
    "{{zoneDurations = 3}}": "field_type",
    '{{zoneDurations = "{}"}}': "field_type",
    "{{zoneDurations = {a = true}}}": "field_type",
    "{{zonesVisited = {a = 1}}}": "field_type",
    "{}": None,
    "{{}}": None,
    "{\f{kills\v=\f1,\v}\f}": None,
    '{{character = "a\fb"}}': "syntax",
    "x = {{kills = 1},} -- done }": None,
    "{{kills = -9223372036854775808, goldEarned = 3, goldSpent = 1e999}}": None,
    '{{kills = "many", kills = 2}}': None,
    '{{zoneDurations = {a = "x", a = nil}}}': None,
    '{{date = "31 Feb", notes = {kills = "x"}, KILLS = true}}': None,
}


def make_uploads_df(spark, texts):
    rows = [
        {"file_id": n, "file_path": "p", "uploaded_at": BASE_TIME, "file_text": text}
        for n, text in enumerate(texts)
    ]
    return make_input_df(spark, "saved_files", rows)


def test_assigns_expected_rejection_reasons(spark):
    actual = (
        decode(make_uploads_df(spark, REJECTION_REASONS)).orderBy("file_id").collect()
    )
    assert (
        dict(zip(REJECTION_REASONS, (row.reason for row in actual), strict=True))
        == REJECTION_REASONS
    )
    assert {
        text: saved_text.read(text)[0] for text in REJECTION_REASONS
    } == REJECTION_REASONS


def test_preserves_quoted_text_and_keeps_last_value_for_duplicate_keys(spark):
    text = r"""Log = { -- "{ is no record
        { character = "=nil, a = \"b\" -- {c},}", kills = 1, kills = nil, jumpCount = 1, [ "jumpCount" ] = 2,
          zoneDurations = { Vanilla = 1, ["A, B: C"] = 2, ["Höhle\\"] = 3, Vanilla = 4, Gone = 5, Gone = nil, }, }, }"""
    (record,) = explode_records(decode(make_uploads_df(spark, [text]))).collect()
    assert (record.character_name, record.kills, record.jump_count) == (
        '=nil, a = "b" -- {c},}',
        None,
        2,
    )
    assert record.zone_durations == {"Vanilla": 4, "A, B: C": 2, "Höhle\\": 3}
    assert record.zones_visited == {}


def test_decode_matches_reference_parser_on_corrupted_files(spark):
    rng = random.Random(5)
    visited = {"n--": True, "B": False}
    record = {
        "character": 'A "b"',
        "kills": 10,
        "goldSpent": 1.5,
        "date": None,
        "zonesVisited": visited,
    }
    history = [record, {"zoneDurations": {"x": -2}}]
    texts = [
        saved_text.corrupt(saved_text.render(history, rng), rng) for _ in range(6000)
    ]
    reference_results = [saved_text.read(text) for text in texts]
    assert {reason for reason, _ in reference_results} == {
        None,
        "no_table",
        "syntax",
        "field_type",
    }

    decoded_df = decode(make_uploads_df(spark, texts))
    for row in decoded_df.select("file_id", "reason").collect():
        assert row.reason == reference_results[row.file_id][0], texts[row.file_id]
    expected = [
        (file_id, n, *saved_text.flatten_record(parsed_record))
        for file_id, (_, records) in enumerate(reference_results)
        for n, parsed_record in enumerate(records, 1)
    ]
    assert_same_rows(
        format_map_columns(explode_records(decoded_df)).collect(), expected
    )


def test_decodes_megabyte_files_without_truncation(spark):
    many_records = (
        "{"
        + "".join(
            f'{{["kills"] = {n}, zoneDurations = {{a = {n}}}}}, -- [{n}]\n'
            for n in range(30_000)
        )
        + "}"
    )
    long_string = '{{character = "' + '\\"-- ' * 300_000 + '"}}'
    duplicate_keys = (
        "{{zoneDurations = {"
        + "".join(f"z{n % 40_000} = {n}," for n in range(80_000))
        + "}}}"
    )
    texts = [
        many_records,
        long_string,
        duplicate_keys,
        many_records[:-1] + "?}",
        long_string.replace('"}}', "}}"),
    ]
    actual = decode(make_uploads_df(spark, texts)).orderBy("file_id").collect()
    assert [row.reason for row in actual] == [None, None, None, "syntax", "syntax"]
    assert [record.kills for record in actual[0].records] == list(range(30_000))
    assert actual[1].records[0].character_name == '"-- ' * 300_000
    assert actual[2].records[0].zone_durations == {
        f"z{n}": n + 40_000 for n in range(40_000)
    }


def test_decodes_keys_of_any_length(spark):
    quoted_key = '["' + 'é\\"' * 30_000 + '"]'
    bare_key = "k" * 60_000
    text = '{{BARE = {QUOTED = 1}, character = "BARE", zoneDurations = {QUOTED = 1, a = 2, BARE = 3, QUOTED = 4}}}'
    text = text.replace("BARE", bare_key).replace("QUOTED", quoted_key)
    (record,) = explode_records(decode(make_uploads_df(spark, [text]))).collect()
    assert (record.character_name, record.zone_durations) == (
        bare_key,
        {'é"' * 30_000: 4, "a": 2, bare_key: 3},
    )


def test_decodes_numbers_of_any_length(spark):
    texts = [
        '{{goldEarned = 1.5ZEROS, goldSpent = -25ZEROSe-3001, notes = {a = 7ZEROS}, character = "a = 1ZEROS"}}',
        "{{kills = 1ZEROS}}",
        "{{character = 1ZEROS}}",
        "{{zoneDurations = {a = 1.ZEROS}}}",
        "{{zoneDurations = 1ZEROS}}",
        "{{goldEarned = ZEROS}}",
        "{{goldEarned = 1.ZEROS.5}}",
    ]
    actual = (
        decode(
            make_uploads_df(
                spark, [text.replace("ZEROS", "0" * 3000) for text in texts]
            )
        )
        .orderBy("file_id")
        .collect()
    )
    assert [row.reason for row in actual] == [
        None,
        *["field_type"] * 4,
        "syntax",
        "syntax",
    ]
    (record,) = actual[0].records
    assert (record.gold_earned, record.gold_spent, record.character_name) == (
        1.5,
        -2.5,
        "a = 1" + "0" * 3000,
    )


def test_falls_back_to_raw_files_when_table_is_missing(spark, tmp_path):
    texts = {
        "one": '{{character = "Ünï", zoneDurations = {Uldaman = 9, Meadow = 3}}}',
        "two": "{",
    }
    for account, text in texts.items():
        (tmp_path / account).mkdir()
        (tmp_path / account / "log.lua").write_text(text, encoding="utf-8")
    (visit,) = jobs.stage_dungeon_visits(spark, str(tmp_path)).collect()
    assert (visit.character_name, visit.zone_name, visit.duration_seconds) == (
        "Ünï",
        "Uldaman",
        9,
    )


def test_load_staging_raises_when_folder_has_no_uploads(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.load_staging(spark, str(tmp_path))
