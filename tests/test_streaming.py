"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from playledger.rules import (
    COMBAT,
    DEFAULT_RULES,
    FALL_SAMPLE,
    LOGIN,
    LOGOUT,
    LOOT,
    MONEY,
    QUEST,
    ZONE_CHANGE,
)
from playledger.runtime import temporary_settings
from playledger.sessions.records import build_session_records
from playledger.sessions.sql import ON_TIME, TRACKED
from playledger.sources.tables import read_events
from playledger.sources.versioned import VersionedTables
from playledger.streaming import archive, jobs, session_log, sql, upload_totals, windows
from playledger.streaming.feed import (
    BYTES_PER_BATCH_SETTING,
    EventFeed,
    UploadFeed,
    run_available,
    start,
)
from playledger.streaming.punctuality import (
    OVERDUE,
    filter_on_time_events,
    get_recent_events,
    read_quarantined_events,
    quarantine_writer,
)
from playledger.streaming.replay import ROWS_PER_DELIVERY_SETTING
from playledger.streaming.sinks import Progress, append_to
from tests.support import saved_text
from tests.support.plans import count_scanned_rows
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    make_input_df,
    read_rows,
    sql_rows,
    make_events,
    write_tables,
)

SECONDS_PER_DAY = 86_400

# Synthetic test payloads.
KILL_PAYLOAD = {"subevent": "PARTY_KILL", "source_guid": "me", "player_guid": "me"}
LOOT_PAYLOAD = {"message": "You receive loot: [Ore]."}


def fail_once(monkeypatch, table_name, batch):
    """Inject a one-time failure just before the given micro-batch commits to the given table."""
    original_transaction = VersionedTables.transaction

    def failing_transaction(self, job_name, label=None):
        if self.location.endswith(table_name) and label == f"batch-{batch:012d}":
            monkeypatch.undo()
            raise OSError("power cut")
        return original_transaction(self, job_name, label)

    monkeypatch.setattr(VersionedTables, "transaction", failing_transaction)


def count_input_rows(spark, writer):
    """Run a streaming query over all available data and return the number of input rows it read."""
    (query,) = start(spark, [writer], availableNow=True)
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_activity_windows,
        jobs.stream_kill_bursts,
        jobs.stream_kill_loot_match,
        jobs.stream_combat_encounters,
    ],
)
def test_windows_do_not_depend_on_batch_boundaries(spark, messy_dir, tmp_path, job):
    with temporary_settings(spark, {ROWS_PER_DELIVERY_SETTING: "700"}):
        result_df = job(spark, messy_dir, str(tmp_path))
    assert_same_rows(
        result_df.collect(), sql_rows(messy_dir, getattr(sql, job.__name__.upper()))
    )
    (location,) = (tmp_path / "streams").iterdir()
    late_events = sql_rows(
        messy_dir, f"SELECT DISTINCT * FROM game_events WHERE NOT {ON_TIME}"
    )
    assert_same_rows(
        read_quarantined_events(spark, str(location)).collect(), late_events
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(jobs.stream_session_log, "open_sessions"), (jobs.stream_live_status, "status")],
)
def test_partially_failed_batch_is_replayed_exactly_once(
    spark, messy_dir, tmp_path, monkeypatch, job, table
):
    fail_once(monkeypatch, table, batch=1)
    with temporary_settings(spark, {ROWS_PER_DELIVERY_SETTING: "1000"}):
        with pytest.raises(Exception, match="power cut"):
            job(spark, messy_dir, str(tmp_path))
        with pytest.raises(RuntimeError, match="interrupted replay"):
            job(spark, messy_dir, str(tmp_path), f"{tmp_path}/feed")
        result_df = job(spark, messy_dir, str(tmp_path))
    assert_same_rows(
        result_df.collect(), sql_rows(messy_dir, getattr(sql, job.__name__.upper()))
    )


def test_open_session_persists_across_restarts_with_bounded_state(spark, tmp_path):
    def make_daily_event_specs(day):
        event_types = [MONEY, FALL_SAMPLE, QUEST, ZONE_CHANGE]
        payloads = (
            {
                "money_copper": 7 * i % 50,
                "is_falling": i % 3 > 0,
                "zone_name": f"z{i % 3}",
            }
            for i in range(200)
        )
        return [
            (day * SECONDS_PER_DAY + i, event_types[i % 4], payload)
            for i, payload in enumerate(payloads, 1)
        ]

    event_specs = [spec for day in range(3) for spec in make_daily_event_specs(day)]
    login = (0, LOGIN, {"money_copper": 9, "zone_name": "home"})
    events = make_events(
        login,
        *event_specs,
        (400 * SECONDS_PER_DAY, LOGOUT),
        (400 * SECONDS_PER_DAY, LOGIN),
    )
    catalog_df = make_input_df(spark, "spell_catalog", [])
    location = str(tmp_path)
    feed = EventFeed(spark, f"{location}/feed")

    def deliver_and_process(delivery_id, events_df):
        feed.deliver(delivery_id, events_df)
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            run_available(
                spark, session_log.writers(feed.stream(), catalog_df, location)
            )

    deliver_and_process(
        0, make_input_df(spark, "game_events", events[:300] + events[350:401])
    )
    deliver_and_process(1, make_input_df(spark, "game_events", events[100:]))
    assert session_log.read_log(spark, location).isEmpty()
    assert (
        VersionedTables(spark, f"{location}/open_sessions").read()["tallies"].count()
        == 5
    )

    deliver_and_process(2, feed.heartbeat(timestamp_at(401 * SECONDS_PER_DAY)))
    expected_df = build_session_records(
        make_input_df(spark, "game_events", events), catalog_df
    )
    assert session_log.read_log(spark, location).collect() == expected_df.collect()


def test_backlog_is_processed_with_bounded_batch_size_and_state(spark, tmp_path):
    events = make_events(*((1800 * i, [LOGIN, QUEST, LOGOUT][i % 3]) for i in range(7)))
    data_dir = write_tables(tmp_path / "data", game_events=events)
    feed = EventFeed(spark, f"{tmp_path}/feed")
    for delivery_id, event in enumerate(events):
        feed.deliver(delivery_id, make_input_df(spark, "game_events", [event]))
    with temporary_settings(spark, {BYTES_PER_BATCH_SETTING: "1"}):
        log_df = jobs.stream_session_log(spark, data_dir, str(tmp_path), feed.folder)
    assert [row.login_seq for row in log_df.collect()] == [1]
    location = tmp_path / "streams" / "session_log"
    assert len(list(location.glob("sessions/batch-*"))) == len(events)
    assert len(list(location.glob("open_sessions/tallies/*"))) == 2
    assert sorted(
        row.seq
        for row in spark.read.parquet(*map(str, location.glob("_waiting/*"))).collect()
    ) == [5, 6, 7]


def test_replay_does_not_store_copy_of_source_table(spark, sample_dir, tmp_path):
    character_count = jobs.stream_live_status(spark, sample_dir, str(tmp_path)).count()
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == character_count
    )


def test_quarantine_writer_reads_each_delivery_once(spark, tmp_path):
    on_time_event, late_event = make_events((0, QUEST), (SECONDS_PER_DAY, QUEST))
    feed = EventFeed(spark, f"{tmp_path}/feed")
    location = str(tmp_path)
    feed.deliver(
        0,
        make_input_df(
            spark,
            "game_events",
            [
                on_time_event,
                late_event | {"received_at": timestamp_at(9 * SECONDS_PER_DAY)},
            ],
        ),
    )
    assert (
        count_input_rows(
            spark, quarantine_writer(feed.stream(), location, DEFAULT_RULES)
        )
        == 2
    )
    assert [row.seq for row in read_quarantined_events(spark, location).collect()] == [
        2
    ]


def test_quarantine_preserves_watermark_across_restart_and_edge_case_batches(
    spark, tmp_path, monkeypatch
):
    def deliver_and_process(delivery_id, rows):
        feed.deliver(delivery_id, make_input_df(spark, "game_events", rows))
        run_available(
            spark, [quarantine_writer(feed.stream(), location, DEFAULT_RULES)]
        )

    def simulate_failure(*_):
        monkeypatch.undo()
        raise OSError("power cut")

    feed = EventFeed(spark, f"{tmp_path}/feed")
    location = str(tmp_path)
    latest_event, before_watermark, at_watermark = make_events(
        (SECONDS_PER_DAY, QUEST),
        (SECONDS_PER_DAY - 7201, QUEST),
        (SECONDS_PER_DAY - 7200, QUEST),
    )
    deliver_and_process(
        0, [latest_event | {"event_time": None}, latest_event | {"received_at": None}]
    )
    assert Progress(spark, location).latest() == {"watermark": None}

    monkeypatch.setattr(Progress, "record", simulate_failure)
    with pytest.raises(Exception, match="power cut"):
        deliver_and_process(1, [latest_event, latest_event])
    deliver_and_process(2, [])
    deliver_and_process(
        3,
        [
            before_watermark,
            before_watermark,
            at_watermark,
            before_watermark | {"seq": None},
        ],
    )
    assert [
        row.seq
        for row in read_quarantined_events(spark, location, (OVERDUE,)).collect()
    ] == [2]
    assert read_quarantined_events(spark, location).count() == 1


def test_kill_loot_matching_scans_source_once(spark, tmp_path):
    events = make_events(
        (0, COMBAT, KILL_PAYLOAD),
        (5, LOOT, LOOT_PAYLOAD),
        (60, COMBAT, KILL_PAYLOAD),
        (SECONDS_PER_DAY, LOGIN),
    )
    feed = EventFeed(spark, f"{tmp_path}/feed")
    expected = [(1, 2, "Ada", 5), (3, None, "Ada", None)]
    feed.deliver(0, make_input_df(spark, "game_events", events))
    stream_df = windows.kill_loot_matches(
        filter_on_time_events(feed.stream(), DEFAULT_RULES)
    ).drop(windows.FIRST_SECOND)
    assert count_input_rows(
        spark, append_to(stream_df, str(tmp_path), "matches")
    ) == len(events)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/matches").collect(), expected)

    events_df = read_events(spark, write_tables(tmp_path / "data", game_events=events))
    assert count_scanned_rows(
        windows.kill_loot_matches(get_recent_events(events_df, 0, DEFAULT_RULES))
    ) == len(events)


def test_kill_loot_matching_handles_duplicates_and_nulls_in_final_and_provisional_rows(
    spark, tmp_path
):
    def make_kill_loot_events(offset_seconds, first_seq):
        kills = [
            (offset_seconds, COMBAT, KILL_PAYLOAD | overrides)
            for overrides in ({}, {"source_guid": None}, {"subevent": None})
        ]
        loot = [
            (offset_seconds + 3, LOOT, payload)
            for payload in (
                LOOT_PAYLOAD | KILL_PAYLOAD,
                {"message": None},
                {"message": ""},
            )
        ]
        null_character_events = make_events(
            kills[0], loot[0], character=None, first_seq=first_seq + 6
        )
        return make_events(*kills, *loot, first_seq=first_seq) + null_character_events

    data_dir = write_tables(
        tmp_path,
        game_events=(
            make_kill_loot_events(59, 1)
            + make_kill_loot_events(SECONDS_PER_DAY + 59, 11)
        )
        * 2,
    )
    expected = [
        (1, 4, "Ada", 3),
        (7, None, None, None),
        (11, 14, "Ada", 3),
        (17, None, None, None),
    ]
    assert_same_rows(jobs.stream_kill_loot_match(spark, data_dir).collect(), expected)


def test_encounters_span_hour_and_batch_boundaries(spark, tmp_path):
    continuous_combat_offsets = range(0, 12 * 3600 + 1, 30)
    hour_boundary_offsets = {
        "joined": [3570, 3600],
        "also joined": [3599, 3629, 3659],
        "apart": [3569, 3600, 7199, 7230],
    }
    events = make_events(*((offset, COMBAT) for offset in continuous_combat_offsets))
    for character, offsets in hour_boundary_offsets.items():
        events += make_events(
            *((offset, COMBAT) for offset in offsets),
            character=character,
            first_seq=len(events) + 1,
        )
    data_dir = write_tables(tmp_path, game_events=events)
    with temporary_settings(spark, {ROWS_PER_DELIVERY_SETTING: "500"}):
        actual = jobs.stream_combat_encounters(spark, data_dir).collect()
    assert sorted(row.event_count for row in actual) == [
        1,
        1,
        1,
        1,
        2,
        3,
        len(continuous_combat_offsets),
    ]
    assert_same_rows(actual, sql_rows(data_dir, sql.STREAM_COMBAT_ENCOUNTERS))


def test_archive_deduplicates_events_regardless_of_arrival_delay(
    spark, messy_dir, tmp_path
):
    events = read_rows(messy_dir, "game_events")
    location = tmp_path / "streams" / "event_archive"
    feed = EventFeed(spark, f"{tmp_path}/feed")
    for delivery_id, rows in enumerate([events[:2000], events[1000:], events]):
        feed.deliver(delivery_id, make_input_df(spark, "game_events", rows))
        jobs.stream_event_archive(spark, messy_dir, str(tmp_path), feed=feed.folder)
    for table_name, condition in (
        (archive.TRACKED, TRACKED),
        (archive.UNTRACKED, f"NOT {TRACKED}"),
    ):
        expected = sql_rows(
            messy_dir,
            f"SELECT DISTINCT *, event_time::DATE FROM game_events WHERE {condition}",
        )
        assert_same_rows(
            archive.read_archive(spark, str(location), table_name).collect(), expected
        )
        partition_dirs = {
            path.name for path in (location / table_name).glob("event_date=*")
        }
        assert partition_dirs == {f"event_date={row[-1]}" for row in expected}


def expected_current_totals(uploads):
    sessions_by_character = defaultdict(list)
    for *_, record in saved_text.get_current_records(uploads):
        if "character" in record and record.get("sessionDuration", 0) > 480:
            metrics = (
                record.get(name, 0)
                for name in ("sessionDuration", "kills", "questsTurnedIn")
            )
            sessions_by_character[record["character"]].append((1, *metrics))
    return [
        (character, *map(sum, zip(*rows)))
        for character, rows in sessions_by_character.items()
    ]


def test_upload_totals_match_reference(spark, sample_dir):
    expected = expected_current_totals(read_rows(sample_dir, "saved_files"))
    assert_same_rows(jobs.stream_upload_totals(spark, sample_dir).collect(), expected)


def test_upload_totals_handle_out_of_order_uploads_across_restart(
    spark, messy_dir, tmp_path, monkeypatch
):
    uploads = sorted(
        read_rows(messy_dir, "saved_files"), key=lambda row: row["file_id"]
    )
    location = str(tmp_path)
    empty_file_overrides = {
        "uploaded_at": timestamp_at(999 * SECONDS_PER_DAY),
        "file_text": "{}",
    }
    empty_uploads = [
        upload | empty_file_overrides | {"file_id": -i}
        for i, upload in enumerate(uploads, 1)
    ]
    feed = UploadFeed(spark, f"{location}/feed")
    delivered_uploads = []
    for delivery_id, rows in enumerate([uploads[::2], uploads[1::2], empty_uploads]):
        feed.deliver(delivery_id, make_input_df(spark, "saved_files", rows))
        writers = upload_totals.writers(feed.stream(), location)
        if delivery_id == 1:
            fail_once(monkeypatch, "accounts", batch=1)
            with pytest.raises(Exception, match="power cut"):
                run_available(spark, writers)
        run_available(spark, writers)
        delivered_uploads += rows
        assert_same_rows(
            upload_totals.read_totals(spark, location).collect(),
            expected_current_totals(delivered_uploads),
        )
    malformed_count = len(uploads) - len(saved_text.parse_valid_uploads(uploads))
    assert upload_totals.quarantined_files(spark, location).count() == malformed_count
