"""A deduplicated archive of the event stream, partitioned by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructType

from playledger.functions.clock import HOUR
from playledger.functions.events import event_epoch_seconds, is_tracked
from playledger.functions.numbers import floor_div
from playledger.operators.joins import broadcast_if_small
from playledger.runtime import checkpoint, map_concurrently
from playledger.schemas import GAME_EVENTS, TEXT, columns
from playledger.sources import files
from playledger.sources.tables import literal_table
from playledger.streaming.punctuality import drop_heartbeats
from playledger.streaming.sinks import foreach_batch_writer

TRACKED, UNTRACKED = "events", "untracked_events"

_ARCHIVED_EVENT = StructType([*GAME_EVENTS, *columns(event_date=DateType())])


def writers(feed: DataFrame, location: str) -> list[DataStreamWriter]:
    """Build the writer that deduplicates events and archives tracked and untracked ones in separate tables.

    Duplicates can arrive at any time, so a watermark can't bound the deduplication state. Instead, each batch is
    anti-joined against the archived events for the same hours, which also makes batch replays idempotent.
    """
    spark = feed.sparkSession

    def append_new_events(table: str, events: DataFrame) -> None:
        path = f"{location}/{table}"
        new_events = events.distinct().withColumn(
            "event_date", F.col("event_time").cast("date")
        )
        if partition_paths := files.glob_paths(spark, f"{path}/event_date=*"):
            new_events = new_events.join(
                _read_matching_hours(events, partition_paths), "seq", "left_anti"
            )
        new_events.hint("rebalance", "event_date").write.mode("append").partitionBy(
            "event_date"
        ).parquet(path)

    def archive_batch(events: DataFrame, _: str) -> None:
        tables = {
            TRACKED: events.filter(is_tracked()),
            UNTRACKED: events.filter(~is_tracked()),
        }
        map_concurrently(spark, append_new_events, tables)

    return [foreach_batch_writer(drop_heartbeats(feed), location, archive_batch)]


def _read_matching_hours(events: DataFrame, partition_paths: list[str]) -> DataFrame:
    """Read archived event IDs for the hours in ``events``, scanning only the matching date partitions."""
    spark = events.sparkSession
    hour = floor_div(event_epoch_seconds(), HOUR).alias("hour")
    hours = checkpoint(
        events.select(
            hour, F.col("event_time").cast("date").cast("string").alias("date")
        ).distinct()
    )
    partitions = literal_table(
        spark,
        [(path.rpartition("=")[2], path) for path in partition_paths],
        columns(date=TEXT, path=TEXT),
    )
    matching_paths = [
        row.path for row in partitions.join(hours, "date", "left_semi").collect()
    ]
    archived = (
        spark.read.schema(GAME_EVENTS).parquet(*matching_paths).select("seq", hour)
    )
    return archived.join(broadcast_if_small(hours), "hour", "left_semi")


def read_archive(spark: SparkSession, location: str, table: str = TRACKED) -> DataFrame:
    """Read the archived events with their ``event_date``. The result is empty before the first batch."""
    if not files.exists(spark, f"{location}/{table}"):
        return literal_table(spark, [], _ARCHIVED_EVENT)
    return spark.read.schema(_ARCHIVED_EVENT).parquet(f"{location}/{table}")


def summarize_archive(archived: DataFrame) -> DataFrame:
    """Summarize the archive by date and event type."""
    return archived.groupBy("event_date", "event_name").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("character_name").alias("character_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
