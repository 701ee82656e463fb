"""Incrementally replay a stored table through a streaming job.

The table is never copied. The stream source is a small manifest per delivery, stored under ``_tickets``, with one entry
per arrival hour. Source rows are read in place and joined to it. Manifests are retained to track what was consumed.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.clock import HOUR, epoch_microseconds, epoch_seconds
from playledger.functions.numbers import floor_div
from playledger.sources import files
from playledger.streaming.feed import Feed, StreamJob, has_consumed_feed, run_available

logger = logging.getLogger(__name__)

ROWS_PER_DELIVERY_SETTING = "spark.playledger.replay.rowsPerDelivery"

_DEFAULT_ROWS_PER_DELIVERY = 1_000_000_000
_MIN_ARRIVAL_MICROS = -(2**63)


class _ArrivalRange(NamedTuple):
    """An ``hour``'s arrival range (after, last] in microseconds. ``ids`` and ``digest`` are cumulative up to ``last``."""

    hour: int
    after: int
    last: int
    ids: int
    digest: int


def get_latest_build_path(spark: SparkSession, location: str) -> str:
    """Return the job's current output path: its latest rebuild, or ``location`` if it was never rebuilt."""
    rebuild_count = len(files.glob_paths(spark, f"{location}/rebuild-*"))
    return f"{location}/rebuild-{rebuild_count}" if rebuild_count else location


def require_finished(spark: SparkSession, build_path: str) -> None:
    """Raise ``RuntimeError`` if a replay was interrupted, since live rows would be processed before its remaining rows."""
    manifests, done_markers = (
        files.glob_paths(spark, f"{build_path}/_tickets/*.{ext}")
        for ext in ("json", "done")
    )
    if len(manifests) > len(done_markers):
        raise RuntimeError(
            f"Finish the interrupted replay at {build_path} before following a feed."
        )


def replay(
    source_df: DataFrame, kind: type[Feed], location: str, job: StreamJob
) -> str:
    """Replay unprocessed rows through the job in arrival order and return its output path.

    Rows added to already processed hours are detected by a digest of their IDs. An order-independent job reprocesses
    those hours. An order-dependent job rebuilds in a new directory, or quarantines the rows if the table no longer
    contains everything the job has consumed. An interrupted replay resumes from its last delivery.
    """
    spark = source_df.sparkSession
    build_path = get_latest_build_path(spark, location)
    replayer = _TableReplayer(source_df, kind, build_path, job)
    manifests = replayer.tickets()
    if manifests:
        replayer.deliver(len(manifests) - 1, manifests[-1], is_last=True)

    processed = {entry.hour: entry for manifest in manifests for entry in manifest}
    high_water_mark = max(
        (entry.last for entry in processed.values()), default=_MIN_ARRIVAL_MICROS
    )
    old, new = replayer.census(high_water_mark)
    pending = {
        hour: entry
        for hour, entry in old.items()
        if hour not in processed or processed[hour][-2:] != entry[-2:]
    }
    has_full_history = all(
        hour in old and old[hour].ids >= entry.ids for hour, entry in processed.items()
    )
    if (
        pending
        and job.needs_order
        and has_full_history
        and not has_consumed_feed(spark, build_path)
    ):
        logger.warning(
            "%d hours that %s has consumed have changed; it starts over.",
            len(pending),
            location,
        )
        files.make_folder(
            spark,
            f"{location}/rebuild-{len(files.glob_paths(spark, f'{location}/rebuild-*')) + 1}",
        )
        return replay(source_df, kind, location, job)

    for hour, entry in new.items():
        previous = old.get(
            hour, _ArrivalRange(hour, high_water_mark, high_water_mark, 0, 0)
        )
        after = _MIN_ARRIVAL_MICROS if hour in pending else high_water_mark
        pending[hour] = _ArrivalRange(
            hour,
            after,
            entry.last,
            previous.ids + entry.ids,
            previous.digest ^ entry.digest,
        )
    target_rows = int(
        spark.conf.get(ROWS_PER_DELIVERY_SETTING, str(_DEFAULT_ROWS_PER_DELIVERY))
    )
    new_manifests = list(_group_into_deliveries(sorted(pending.values()), target_rows))
    for delivery_id, manifest in enumerate(new_manifests, len(manifests)):
        replayer.deliver(delivery_id, manifest, is_last=manifest is new_manifests[-1])
    return build_path


def _group_into_deliveries(
    entries: Sequence[_ArrivalRange], target_rows: int
) -> Iterator[list[_ArrivalRange]]:
    """Group hourly ranges into manifests, closing each once it reaches ``target_rows``. Ranges are never split."""
    manifest, row_count = [], 0
    for entry in entries:
        manifest.append(entry)
        row_count += entry.ids
        if row_count >= target_rows or entry is entries[-1]:
            yield manifest
            manifest, row_count = [], 0


class _TableReplayer:
    """Replays one table's rows through one streaming job."""

    def __init__(
        self, source_df: DataFrame, kind: type[Feed], location: str, job: StreamJob
    ):
        self._spark = source_df.sparkSession
        self._table = source_df
        self._kind = kind
        self._location, self._job = location, job
        self._folder = f"{location}/_tickets"
        self._hour = floor_div(epoch_seconds(F.col(kind.arrival)), HOUR)
        self._arrival = epoch_microseconds(F.col(kind.arrival))
        self._file_spans = None

    def tickets(self) -> list[list[_ArrivalRange]]:
        texts = (
            files.read_text(self._spark, path)
            for path in files.glob_paths(self._spark, f"{self._folder}/*.json")
        )
        return [
            [_ArrivalRange(**json.loads(line)) for line in text.splitlines()]
            for text in texts
        ]

    def census(
        self, high_water_mark: int
    ) -> tuple[dict[int, _ArrivalRange], dict[int, _ArrivalRange]]:
        """Return hourly statistics for rows up to ``high_water_mark`` and for rows after it, ignoring duplicates."""
        arrivals_df = self._table.select(
            self._hour.alias("hour"),
            self._arrival.alias("arrival"),
            F.xxhash64(self._kind.identity).alias("id"),
        )
        by_hour = arrivals_df.distinct().groupBy(
            F.col("arrival") > high_water_mark, "hour"
        )
        hourly_stats = by_hour.agg(
            F.max("arrival"), F.count("*"), F.bit_xor("id")
        ).collect()
        return tuple(
            {
                hour: _ArrivalRange(hour, _MIN_ARRIVAL_MICROS, *stats)
                for is_new, hour, *stats in hourly_stats
                if is_new == select_new
            }
            for select_new in (False, True)
        )

    def deliver(
        self, delivery_id: int, manifest: Sequence[_ArrivalRange], is_last: bool
    ) -> None:
        """Run the job on a delivery unless it is already done. Closed windows are flushed after the last delivery."""
        spark, name = self._spark, f"{delivery_id:08d}"
        if files.exists(spark, f"{self._folder}/{name}.done"):
            return
        if not files.exists(spark, f"{self._folder}/{name}.json"):
            files.create_text(
                spark,
                self._folder,
                f"{name}.json",
                "\n".join(json.dumps(x._asdict()) for x in manifest),
            )
        source_df = (
            self._table
            if delivery_id == 0 and is_last
            else self._table.filter(self._may_hold(manifest))
        )
        manifest_df = spark.readStream.schema("hour long, after long, last long").json(
            f"{self._folder}/*.json"
        )
        join_condition = (self._hour == F.col("hour")) & self._arrival.between(
            F.col("after") + 1, F.col("last")
        )
        # Safe to broadcast: a manifest has at most one entry per calendar hour and has already fit in driver memory.
        stream_df = source_df.join(F.broadcast(manifest_df), join_condition).to(
            self._kind.schema
        )
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": str(is_last)}
        run_available(spark, self._job.writers(stream_df, self._location), settings)
        files.create_text(spark, self._folder, f"{name}.done", "")

    def _may_hold(self, manifest: Sequence[_ArrivalRange]) -> Column:
        """Return a file-pruning predicate that selects only files overlapping the manifest's hour range."""
        path = F.col("_metadata.file_path")
        if self._file_spans is None:
            self._file_spans = (
                self._table.groupBy(path)
                .agg(F.min(self._hour), F.max(self._hour))
                .collect()
            )
        first, last = manifest[0].hour, manifest[-1].hour
        return path.isin(
            [
                name
                for name, min_hour, max_hour in self._file_spans
                if min_hour <= last and max_hour >= first
            ]
        )
