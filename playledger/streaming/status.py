"""Track each character's current online status, zone, level and money."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playledger.functions.events import is_event
from playledger.rules import LEVEL_UP, LOGIN, LOGOUT, MONEY, ZONE_CHANGE
from playledger.runtime import checkpoint
from playledger.schemas import BOOLEAN, INT, LONG, TEXT, TIMESTAMP_NTZ, columns
from playledger.sources.keyed import KeyedTable
from playledger.streaming.punctuality import drop_heartbeats
from playledger.streaming.sinks import foreach_batch_writer

STATUS = columns(
    character_name=TEXT,
    last_event_time=TIMESTAMP_NTZ,
    is_online=BOOLEAN,
    zone_name=TEXT,
    player_level=INT,
    money_copper=LONG,
)


def open_status(spark: SparkSession, location: str) -> KeyedTable:
    """Open the status table, which has one row per character."""
    return KeyedTable(
        spark, f"{location}/status", STATUS, ["character_name"], rolling=True
    )


def compute_current_status(events: DataFrame) -> DataFrame:
    """Return each character's latest status. Ordering by ``(event_time, seq)`` handles late and duplicate events."""

    def get_latest(value: Column, *event_types: str) -> Column:
        sort_key = F.when(
            is_event(*event_types) & value.isNotNull(), F.struct("event_time", "seq")
        )
        return F.max_by(value, sort_key)

    return events.groupBy("character_name").agg(
        F.max("event_time").alias("last_event_time"),
        F.coalesce(get_latest(is_event(LOGIN), LOGIN, LOGOUT), F.lit(False)).alias(
            "is_online"
        ),
        get_latest(F.nullif("zone_name", F.lit("")), LOGIN, ZONE_CHANGE).alias(
            "zone_name"
        ),
        get_latest(F.col("player_level"), LOGIN, LEVEL_UP).alias("player_level"),
        get_latest(F.col("money_copper"), LOGIN, MONEY).alias("money_copper"),
    )


def writers(feed: DataFrame, location: str) -> list[DataStreamWriter]:
    """Build the writer that upserts each micro-batch's updated characters into the status table."""
    table = open_status(feed.sparkSession, location)

    def upsert(updates_df: DataFrame, batch: str) -> None:
        table.merge(batch, checkpoint(updates_df))

    return [
        foreach_batch_writer(
            compute_current_status(drop_heartbeats(feed)), location, upsert
        ).outputMode("update")
    ]
