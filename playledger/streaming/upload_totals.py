"""Incrementally maintained dashboard totals. A newer upload replaces its account's previous contribution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from playledger.functions.numbers import try_cast_long, total, to_wide_decimal
from playledger.rules import DEFAULT_RULES, Rules
from playledger.runtime import checkpoint
from playledger.schemas import LONG, TEXT, TIMESTAMP_NTZ, WIDE_DECIMAL, columns
from playledger.sources.keyed import KeyedTable
from playledger.sources.saved_files import decode
from playledger.streaming.sinks import (
    foreach_batch_writer,
    read_batches,
    write_idempotent,
)
from playledger.uploads.load import (
    get_latest_upload_per_path,
    get_rejected_uploads,
    upload_sort_key,
    filter_valid_uploads,
)

TOTALS = columns(
    character_name=TEXT,
    session_count=LONG,
    total_seconds=LONG,
    total_kills=LONG,
    total_quests=LONG,
)

_EXACT_TOTALS = columns(
    character_name=TEXT, **dict.fromkeys(TOTALS.names[1:], WIDE_DECIMAL)
)
_ACCOUNT = columns(
    file_path=TEXT, uploaded_at=TIMESTAMP_NTZ, file_id=LONG, records=ArrayType(TOTALS)
)
_REJECTED = columns(file_id=LONG, file_path=TEXT, reason=TEXT, preview=TEXT)


def open_totals(spark: SparkSession, location: str) -> KeyedTable:
    """Open the totals table, which has one row per character."""
    return KeyedTable(
        spark, f"{location}/totals", _EXACT_TOTALS, ["character_name"], rolling=True
    )


def read_totals(spark: SparkSession, location: str) -> DataFrame:
    """Read the totals as 64-bit integers. A total that overflows is null until a newer upload brings it into range."""
    return (
        open_totals(spark, location)
        .read()
        .withColumns({name: try_cast_long(F.col(name)) for name in TOTALS.names[1:]})
    )


def quarantined_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the distinct malformed uploads quarantined so far."""
    return read_batches(spark, f"{location}/quarantined_files", _REJECTED).distinct()


def writers(
    feed: DataFrame, location: str, rules: Rules = DEFAULT_RULES
) -> list[DataStreamWriter]:
    """Build the writer that adds each newer upload's sessions to the totals and subtracts the previous upload's."""
    totals_table = open_totals(feed.sparkSession, location)
    accounts_table = KeyedTable(
        feed.sparkSession, f"{location}/accounts", _ACCOUNT, ["file_path"], rolling=True
    )

    def process_batch(uploads: DataFrame, batch: str) -> None:
        decoded_df = checkpoint(
            decode(uploads).withColumn("records", _compute_contributions(rules))
        )
        write_idempotent(
            get_rejected_uploads(decoded_df), f"{location}/quarantined_files/{batch}"
        )
        incoming_df = get_latest_upload_per_path(filter_valid_uploads(decoded_df))
        existing_df = accounts_table.read(matching=decoded_df).select(
            "file_path",
            upload_sort_key().alias("stored_upload"),
            F.col("records").alias("stored_records"),
        )
        is_newer = F.isnull("stored_upload") | (
            upload_sort_key() > F.col("stored_upload")
        )
        newer_uploads_df = checkpoint(
            existing_df.join(incoming_df, "file_path", "right").filter(is_newer)
        )
        # Merge totals first, so a batch replayed after a failure between the merges still sees the old account rows.
        _update_totals(totals_table, batch, newer_uploads_df)
        accounts_table.merge(batch, newer_uploads_df)

    return [foreach_batch_writer(feed, location, process_batch)]


def _compute_contributions(rules: Rules) -> Column:
    def is_eligible(record: Column) -> Column:
        return record["character_name"].isNotNull() & (
            record["session_duration"] > rules.min_session_seconds
        )

    def to_contribution(record: Column) -> Column:
        metrics = (
            record[name] for name in ("session_duration", "kills", "quests_turned_in")
        )
        return F.struct(record["character_name"], F.lit(1), *metrics).cast(TOTALS)

    return F.transform(F.filter("records", is_eligible), to_contribution)


def _update_totals(
    totals_table: KeyedTable, batch: str, newer_uploads_df: DataFrame
) -> None:
    additions_df = newer_uploads_df.select(F.inline("records"), F.lit(1).alias("sign"))
    deltas_df = additions_df.unionByName(
        newer_uploads_df.select(F.inline("stored_records"), F.lit(-1).alias("sign"))
    )
    updated_df = checkpoint(
        totals_table.read(matching=deltas_df)
        .withColumn("sign", F.lit(1))
        .unionByName(deltas_df)
        .groupBy("character_name")
        .agg(
            *(
                total(to_wide_decimal(name) * F.col("sign")).alias(name)
                for name in TOTALS.names[1:]
            )
        )
    )
    has_sessions = F.col("session_count") > 0
    totals_table.merge(
        batch, updated_df.filter(has_sessions), deletes=updated_df.filter(~has_sessions)
    )
