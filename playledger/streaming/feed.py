"""Parquet file stream sources and helpers for running the queries that consume them."""

import posixpath
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from playledger.functions.clock import timestamp_ntz_lit
from playledger.runtime import is_single_process, temporary_settings
from playledger.schemas import BOOLEAN, GAME_EVENTS, SAVED_FILES, columns
from playledger.sources import files
from playledger.streaming.sinks import write_idempotent

BYTES_PER_BATCH_SETTING = "spark.playledger.stream.bytesPerBatch"
STATE_PARTITIONS_SETTING = "spark.playledger.stream.statePartitions"

_DEFAULT_BYTES_PER_BATCH = 64 << 30

# Defaults that the session config can override. RocksDB lets state grow beyond the heap, and merging session windows
# before the shuffle avoids sending all of a busy character's events to a single task.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# A query copies the session config on startup, so jobs must not start their queries concurrently.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A job's writer factory, called with a stream and a location, and whether it requires rows in arrival order."""

    writers: Callable[[DataFrame, str], Sequence[DataStreamWriter]]
    needs_order: bool = False


class Feed:
    """A source folder of ``delivery-*`` Parquet subfolders, each published atomically in ``arrival`` order."""

    schema: StructType
    arrival: str
    identity: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def stream(
        self, deliveries: Sequence[str] = ("delivery-*",), max_bytes: int | None = None
    ) -> DataFrame:
        """Stream these deliveries (default: all, including future ones). ``max_bytes`` may split one across batches."""
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        options = {"maxFileAge": "36500d"} | (
            {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        )
        reader = self.spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(f"{self.folder}/{{{','.join(deliveries)}}}")

    def delivery_folder(self, delivery_number: int) -> str:
        """Return the path of a delivery's folder."""
        return f"{self.folder}/delivery-{delivery_number:08d}"

    def deliver(self, delivery_number: int, df: DataFrame) -> None:
        """Write a delivery if it doesn't already exist."""
        write_idempotent(df, self.delivery_folder(delivery_number))


class UploadFeed(Feed):
    """A feed of saved files uploaded by players."""

    schema = SAVED_FILES
    arrival = "uploaded_at"
    identity = "file_id"


class EventFeed(Feed):
    """A feed of game events from the collector. Heartbeat rows are not events and only advance event time."""

    schema = StructType([*GAME_EVENTS, *columns(is_heartbeat=BOOLEAN)])
    arrival = "received_at"
    identity = "seq"

    def heartbeat(self, event_time: datetime) -> DataFrame:
        """Create a heartbeat row that advances the watermark as an event at ``event_time`` would."""
        return self.spark.range(1, numPartitions=1).select(
            timestamp_ntz_lit(event_time).alias("event_time"),
            timestamp_ntz_lit(event_time).alias("received_at"),
            F.lit(True).alias("is_heartbeat"),
        )


def consume_feed(feed: Feed, location: str, job: StreamJob) -> str:
    """Run the job at ``location`` on the available data in size-bounded micro-batches and return that location.

    Files within a delivery are unordered, so jobs that require ordering process a backlog in groups of whole deliveries.
    """
    spark = feed.spark
    max_bytes = int(
        feed.spark.conf.get(BYTES_PER_BATCH_SETTING, str(_DEFAULT_BYTES_PER_BATCH))
    )
    if not job.needs_order:
        run_available(spark, job.writers(feed.stream(max_bytes=max_bytes), location))
        return location

    def process_deliveries(stream: DataFrame, last_delivery: str) -> None:
        run_available(spark, job.writers(stream, location))
        if last_delivery > last_consumed:
            files.create_text(spark, f"{location}/_taken", last_delivery, "")

    last_consumed = max(
        map(
            posixpath.basename, files.glob_paths(spark, f"{location}/_taken/delivery-*")
        ),
        default="",
    )
    pending_deliveries, pending_bytes = [], 0
    for name in filter(
        last_consumed.__lt__,
        map(posixpath.basename, files.glob_paths(spark, f"{feed.folder}/delivery-*")),
    ):
        if pending_bytes >= max_bytes:
            process_deliveries(feed.stream(pending_deliveries), pending_deliveries[-1])
            pending_deliveries, pending_bytes = [], 0
        pending_deliveries.append(name)
        pending_bytes += files.size(spark, f"{feed.folder}/{name}")
    process_deliveries(feed.stream(), max(pending_deliveries, default=""))
    return location


def has_consumed_feed(spark: SparkSession, location: str) -> bool:
    """Return whether the ordered job at this location has consumed any deliveries from a feed."""
    return files.exists(spark, f"{location}/_taken")


def start(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    settings: Mapping[str, str] | None = None,
    **trigger,
) -> list[StreamingQuery]:
    """Start a job's queries with their own SQL ``settings`` and a trigger such as ``processingTime="1 minute"``."""
    with _QUERY_START_LOCK:
        defaults = {
            key: value
            for key, value in _STREAM_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        partition_settings = {
            "spark.sql.shuffle.partitions": _get_state_partitions(spark)
        }
        with temporary_settings(
            spark, {**defaults, **partition_settings, **(settings or {})}
        ):
            return [writer.trigger(**trigger).start() for writer in writers]


def _get_state_partitions(spark: SparkSession) -> str:
    """Return the state partition count, fixed by a query's first run. In local mode, one per core is enough."""
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_single_process(spark):
        default_partitions = min(
            default_partitions, spark.sparkContext.defaultParallelism
        )
    return spark.conf.get(STATE_PARTITIONS_SETTING, str(default_partitions))


def run_available(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    settings: Mapping[str, str] | None = None,
) -> None:
    """Process all data that has arrived since the last run, then stop."""
    queries = start(spark, writers, settings, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
