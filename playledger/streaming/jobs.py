"""Streaming job entry points. Each processes new input, stops, and returns the results stored under ``output``.

By default the input is the table in ``data_dir``. Open windows and sessions, which later events could still change,
are then stored separately as provisional and included in the result. Given a ``feed`` folder, a job instead consumes
the data available there and returns only finalized results.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playledger.rules import DEFAULT_RULES, Rules
from playledger.sessions.records import format_map_columns
from playledger.sources.layout import OutputLayout
from playledger.sources.saved_files import read_uploads
from playledger.sources.tables import literal_table, read_events, read_table
from playledger.streaming import (
    archive,
    encounters,
    punctuality,
    session_log,
    status,
    upload_totals,
    windows,
)
from playledger.streaming.feed import (
    EventFeed,
    Feed,
    StreamJob,
    UploadFeed,
    consume_feed,
)
from playledger.streaming.replay import get_latest_build_path, replay, require_finished
from playledger.streaming.sinks import append_to, read_appended, with_provisional

logger = logging.getLogger(__name__)

_HISTORY_READERS = {EventFeed: read_events, UploadFeed: read_uploads}


def stream_session_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append each finished session's record, exactly once, to a log that persists across restarts."""

    def build_writers(events: DataFrame, location: str) -> list[DataStreamWriter]:
        return session_log.writers(
            events,
            read_table(spark, data_dir, "spell_catalog"),
            location,
            rules,
            feed is None,
        )

    location = _run_incremental(
        spark,
        data_dir,
        output,
        feed,
        "session_log",
        StreamJob(build_writers, needs_order=True),
    )
    return format_map_columns(session_log.read_log(spark, location))


def stream_event_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Archive deduplicated tracked events, partitioned by date, and return a summary of the archive."""
    location = _run_incremental(
        spark, data_dir, output, feed, "event_archive", StreamJob(archive.writers)
    )
    return archive.summarize_archive(archive.read_archive(spark, location))


def stream_live_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Keep each character's online state, zone, level and money up to date."""
    location = _run_incremental(
        spark, data_dir, output, feed, "live_status", StreamJob(status.writers)
    )
    return status.open_status(spark, location).read()


def stream_upload_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Update per-character totals as saved files arrive. Each file replaces the account's previous upload."""
    location = _run_incremental(
        spark,
        data_dir,
        output,
        feed,
        "upload_totals",
        StreamJob(upload_totals.writers),
        UploadFeed,
    )
    return upload_totals.read_totals(spark, location)


def stream_activity_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Write hourly counts of active characters, logins, quests, level-ups and kills."""
    return _store_windows(
        spark, data_dir, output, feed, "activity_windows", windows.hourly_activity
    )


def stream_kill_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Emit an alert when a character makes six or more kills within ten minutes."""
    return _store_windows(
        spark, data_dir, output, feed, "kill_bursts", windows.kill_bursts
    )


def stream_kill_loot_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Join kills to subsequent loot events, keeping kills with no loot."""
    return _store_windows(
        spark, data_dir, output, feed, "kill_loot_match", windows.kill_loot_matches
    )


def stream_combat_encounters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Sessionize each character's combat log into encounters separated by inactivity gaps."""
    job = StreamJob(encounters.writers, needs_order=True)
    location = _run_incremental(spark, data_dir, output, feed, "combat_encounters", job)
    finalized = encounters.read_encounters(spark, location)
    if (
        feed
        or (since := punctuality.get_open_window_start(spark, location, DEFAULT_RULES))
        is None
    ):
        return finalized
    recent_events = punctuality.get_recent_events(
        read_events(spark, data_dir), since, DEFAULT_RULES
    )
    return with_provisional(
        finalized,
        encounters.get_provisional_encounters(recent_events, location, since),
        location,
    )


def _run_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    feed: str | None,
    job_name: str,
    job: StreamJob,
    feed_class: type[Feed] = EventFeed,
) -> str:
    """Run a job on its unprocessed input and return the output location."""
    location = OutputLayout(spark, output).path(f"streams/{job_name}")
    if feed is None:
        return replay(
            _HISTORY_READERS[feed_class](spark, data_dir), feed_class, location, job
        )
    build_path = get_latest_build_path(spark, location)
    require_finished(spark, build_path)
    return consume_feed(feed_class(spark, feed), build_path, job)


def _store_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    feed: str | None,
    job_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def build_writers(events: DataFrame, location: str) -> list[DataStreamWriter]:
        results = transform(punctuality.filter_on_time_events(events, DEFAULT_RULES))
        return [
            append_to(results, location, "results"),
            punctuality.quarantine_writer(events, location, DEFAULT_RULES),
        ]

    location = _run_incremental(
        spark,
        data_dir,
        output,
        feed,
        job_name,
        StreamJob(build_writers, needs_order=True),
    )
    quarantined_count = punctuality.read_quarantined_events(spark, location).count()
    logger.log(
        logging.WARNING if quarantined_count else logging.INFO,
        "%d events set aside in %s",
        quarantined_count,
        location,
    )

    since = (
        None
        if feed
        else punctuality.get_open_window_start(spark, location, DEFAULT_RULES)
    )
    history = (
        literal_table(spark, [], EventFeed.schema)
        if since is None
        else read_events(spark, data_dir)
    )
    recent_results = transform(
        punctuality.get_recent_events(history, since or 0, DEFAULT_RULES)
    )
    results = read_appended(spark, f"{location}/results", recent_results.schema)
    if since is not None:
        is_recent = F.col(windows.FIRST_SECOND) >= since
        results = with_provisional(
            results,
            recent_results.filter(is_recent).subtract(results.filter(is_recent)),
            location,
        )
    return results.drop(windows.FIRST_SECOND)
