"""Tests that compare the upload jobs with a pure-Python reference implementation."""

import json

import pytest

from playledger.schemas import STAGING
from playledger.sources.layout import OutputLayout
from playledger.uploads import history, jobs
from playledger.warehouse import backup
from tests.support import saved_text
from tests.support.tables import assert_same_rows, read_rows


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def uploads(data_dir):
    return read_rows(data_dir, "saved_files")


def expected_map_entries(uploads, map_field, *labels):
    return [
        (
            file_id,
            record_no,
            record.get("character"),
            record.get("date"),
            *labels,
            key,
            value,
        )
        for file_id, record_no, record in saved_text.get_current_records(uploads)
        for key, value in record.get(map_field, {}).items()
    ]


def index_by_session_key(records):
    return {
        (r["character"], r["date"]): r
        for r in records
        if "character" in r and "date" in r
    }


def test_decodes_valid_uploads(spark, data_dir, uploads):
    expected = [
        (upload["file_id"], record_no, *saved_text.flatten_record(record))
        for upload, records in saved_text.parse_valid_uploads(uploads)
        for record_no, record in enumerate(records, 1)
    ]
    assert_same_rows(jobs.decode_saved_files(spark, data_dir).collect(), expected)


def test_quarantines_malformed_uploads(spark, data_dir, uploads):
    expected = [
        (
            upload["file_id"],
            upload["file_path"],
            reason,
            upload["file_text"] and upload["file_text"][:100],
        )
        for upload in uploads
        if (reason := saved_text.read(upload["file_text"])[0])
    ]
    assert expected
    assert_same_rows(jobs.quarantine_saved_files(spark, data_dir).collect(), expected)


def test_stages_zone_durations(spark, data_dir, uploads):
    assert_same_rows(
        jobs.stage_zone_durations(spark, data_dir).collect(),
        expected_map_entries(uploads, "zoneDurations"),
    )


def test_stages_dungeon_visits(spark, data_dir, uploads):
    dungeons = {row["dungeon_name"] for row in read_rows(data_dir, "dungeon_list")}
    expected = [
        row
        for row in expected_map_entries(uploads, "zoneDurations")
        if row[4] in dungeons
    ]
    assert_same_rows(jobs.stage_dungeon_visits(spark, data_dir).collect(), expected)


def test_stages_spell_counts(spark, data_dir, uploads):
    expected = expected_map_entries(
        uploads, "spellCombatCount", "combat"
    ) + expected_map_entries(uploads, "spellProfessionCount", "profession")
    assert_same_rows(jobs.stage_spell_counts(spark, data_dir).collect(), expected)


def test_load_overwrites_all_staging_tables_and_backup(
    spark, sample_dir, messy_dir, tmp_path
):
    def normalize_row(row, columns):
        map_columns = ("zone_durations", "spell_combat_count", "spell_profession_count")
        return [
            (
                sorted(json.loads(f"{{{row[name]}}}").items())
                if name in map_columns
                else row[name]
            )
            for name in columns
        ]

    jobs.load_staging(spark, sample_dir, str(tmp_path))
    result_df = jobs.load_staging(spark, messy_dir, str(tmp_path))

    uploads = read_rows(messy_dir, "saved_files")
    current_records = saved_text.get_current_records(uploads)
    dungeons = [row["dungeon_name"] for row in read_rows(messy_dir, "dungeon_list")]
    layout = OutputLayout(spark, str(tmp_path))
    for name, expected in saved_text.build_staging_rows(
        [record for *_, record in current_records], dungeons
    ).items():
        columns = STAGING[name].names
        for tables in (layout.staging.read(), backup.restore(layout.backup())):
            actual = [normalize_row(row, columns) for row in tables[name].collect()]
            assert_same_rows(actual, [normalize_row(row, columns) for row in expected])
    assert_same_rows(
        result_df.select("file_id", "record_no").collect(),
        [entry[:2] for entry in current_records],
    )
    assert layout.staging.read()["quarantined_files"].count() == len(uploads) - len(
        saved_text.parse_valid_uploads(uploads)
    )


@pytest.mark.parametrize("job", [jobs.load_staging, jobs.quarantine_saved_files])
def test_strict_mode_fails_before_writing_output(spark, messy_dir, tmp_path, job):
    with pytest.raises(ValueError, match="malformed"):
        job(spark, messy_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_counts_changes_between_consecutive_uploads(spark, data_dir, uploads):
    expected, latest_by_path = [], {}
    for upload, records in saved_text.parse_valid_uploads(uploads):
        current = {
            key: saved_text.flatten_record(record)
            for key, record in index_by_session_key(records).items()
        }
        previous_id, previous = latest_by_path.get(upload["file_path"], (None, {}))
        unchanged_flags = [
            current[key] == previous[key] for key in current.keys() & previous.keys()
        ]
        counts = (
            len(current.keys() - previous.keys()),
            len(previous.keys() - current.keys()),
            unchanged_flags.count(False),
            unchanged_flags.count(True),
        )
        expected.append((upload["file_id"], upload["file_path"], previous_id, *counts))
        latest_by_path[upload["file_path"]] = upload["file_id"], current
    assert_same_rows(jobs.upload_changes(spark, data_dir).collect(), expected)


def merged_sessions(uploads):
    merged = {}
    for upload, records in saved_text.parse_valid_uploads(uploads):
        for key, record in index_by_session_key(records).items():
            first_file_id, _, upload_count, *_ = merged.get(
                key, (upload["file_id"], None, 0)
            )
            values = (
                saved_text.scalar(record, name)
                for name in ("sessionDuration", "kills", "goldEarned")
            )
            merged[key] = (first_file_id, upload["file_id"], upload_count + 1, *values)
    return [(*key, *values) for key, values in merged.items()]


def test_upserts_uploaded_sessions(spark, data_dir, uploads):
    assert_same_rows(
        jobs.upsert_uploaded_sessions(spark, data_dir).collect(),
        merged_sessions(uploads),
    )


def test_upsert_resumes_after_failure_and_applies_each_batch_once(
    spark, messy_dir, tmp_path, monkeypatch
):
    table = history.open_merged_sessions_table(
        spark, OutputLayout(spark, str(tmp_path)).path("merged_sessions")
    )
    original_merge_batch = history.merge_batch

    def merge_twice_or_fail(table, batch, uploads):
        if batch.startswith("2025-12"):
            raise OSError("power cut")
        for _ in range(2):
            original_merge_batch(table, batch, uploads)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(history, "merge_batch", merge_twice_or_fail)
        jobs.upsert_uploaded_sessions(spark, messy_dir, str(tmp_path))

    resumed_df = jobs.upsert_uploaded_sessions(spark, messy_dir, str(tmp_path))
    assert_same_rows(
        resumed_df.collect(), merged_sessions(read_rows(messy_dir, "saved_files"))
    )
    assert [batch[:7] for batch in table.applied_batches()] == ["2025-11", "2025-12"]
    assert (
        not OutputLayout(spark, str(tmp_path))
        .quarantine.read()["keyless_records"]
        .isEmpty()
    )
