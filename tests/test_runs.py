"""Test end-to-end pipeline runs, with and without restarts, and the CLI."""

import pytest
from playledger.plans import jobs, runs
from playledger.plans.sql import EVENTS_TO_REPORTS
from playledger.reports import sql
from playledger.reports.dashboard import REPORTS
from playledger.sources.layout import OutputLayout
from tests.support import saved_text
from tests.support.tables import assert_same_rows, read_rows, sql_rows, write_tables


class InjectedFailure(Exception):
    pass


def fail_before_stage(monkeypatch, target, stage, run_pipeline):
    def raise_failure(*_, **__):
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(target, stage, raise_failure)
        run_pipeline()


def write_reference_staging(data_dir, folder):
    records = [
        record
        for *_, record in saved_text.get_current_records(
            read_rows(data_dir, "saved_files")
        )
    ]
    dungeons = [row["dungeon_name"] for row in read_rows(data_dir, "dungeon_list")]
    return write_tables(folder, **saved_text.build_staging_rows(records, dungeons))


def test_files_to_reports_matches_reference_totals(spark, sample_dir, tmp_path):
    expected = sql_rows(
        write_reference_staging(sample_dir, tmp_path), sql.TOTALS_REPORT
    )
    assert_same_rows(jobs.files_to_reports(spark, sample_dir).collect(), expected)


def test_events_to_reports_commits_each_stage_once_across_restarts(
    spark, messy_dir, tmp_path, monkeypatch
):
    layout = OutputLayout(spark, str(tmp_path))

    def run_pipeline():
        return jobs.events_to_reports(spark, messy_dir, layout.root, run_id="night 1")

    for stage in ("stage_records", "refresh", "export"):
        fail_before_stage(monkeypatch, runs, stage, run_pipeline)
    assert_same_rows(run_pipeline().collect(), sql_rows(messy_dir, EVENTS_TO_REPORTS))
    stores = (layout.session_log, layout.staging, layout.production, layout.exports)
    assert [store.log().count() for store in stores] == [1, 1, 1, 1]
