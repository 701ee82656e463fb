"""Test that rerunning a job on appended or changed input, with the same output location, matches a fresh run."""

import pytest
from playledger.rules import COMBAT, LOGIN, LOGOUT, QUEST
from playledger.streaming import jobs, sql
from playledger.streaming.feed import EventFeed
from playledger.streaming.punctuality import LATE, OVERDUE, read_quarantined_events
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    make_input_df,
    sql_rows,
    make_events,
    write_tables,
)
from tests.test_streaming import SECONDS_PER_DAY

TIME_COLUMNS = {
    "game_events": "received_at",
    "saved_files": "uploaded_at",
    "stg_sessions": "start_text",
}


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.mark.parametrize("job", [jobs.stream_session_log, jobs.stream_event_archive])
def test_rerun_handles_backfilled_and_duplicate_events(spark, tmp_path, job):
    events = make_events(
        (0, LOGIN),
        (10, QUEST),
        (20, LOGOUT),
        (SECONDS_PER_DAY, LOGIN),
        (SECONDS_PER_DAY + 5, LOGOUT),
    )
    for rows in (events[:1] + events[2:], events, events + events[:2]):
        input_dir = write_tables(tmp_path / "data", game_events=rows)
        actual = job(spark, input_dir, str(tmp_path)).collect()
        assert_same_rows(
            actual, sql_rows(input_dir, getattr(sql, job.__name__.upper()))
        )
    assert len(list(tmp_path.glob("streams/*/rebuild-*"))) == (
        job is jobs.stream_session_log
    )


@pytest.mark.parametrize("job", [jobs.stream_session_log, jobs.stream_activity_windows])
def test_stream_resumes_from_live_feed_after_replay(spark, tmp_path, job):
    historical_events = make_events((0, LOGIN), (60, LOGOUT), (SECONDS_PER_DAY, LOGIN))
    live_events = make_events(
        (SECONDS_PER_DAY + 60, COMBAT),
        (SECONDS_PER_DAY + 90, LOGOUT),
        (10 * SECONDS_PER_DAY, LOGIN),
        (10 * SECONDS_PER_DAY + 9, LOGOUT),
        first_seq=10,
    )
    overdue_events = make_events((30, QUEST), first_seq=20)
    input_dir = write_tables(tmp_path / "data", game_events=historical_events)
    feed = EventFeed(spark, f"{tmp_path}/feed")
    job(spark, input_dir, str(tmp_path))
    feed.deliver(0, make_input_df(spark, "game_events", live_events + overdue_events))
    feed.deliver(1, feed.heartbeat(timestamp_at(11 * SECONDS_PER_DAY)))
    actual = job(spark, input_dir, str(tmp_path), feed.folder).collect()

    reference_dir = write_tables(
        tmp_path / "whole", game_events=historical_events + live_events
    )
    assert_same_rows(
        actual, sql_rows(reference_dir, getattr(sql, job.__name__.upper()))
    )
    (stream_dir,) = (tmp_path / "streams").iterdir()
    assert [
        row.seq
        for row in read_quarantined_events(spark, str(stream_dir), (OVERDUE,)).collect()
    ] == [20]
    assert read_quarantined_events(spark, str(stream_dir), (LATE,)).isEmpty()
