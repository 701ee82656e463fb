"""Merge and compare successive uploads to track each account's session history."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField, StructType

from playledger.functions.clock import format_month
from playledger.functions.maps import keep_last_per_key
from playledger.operators.joins import broadcast_if_small
from playledger.operators.timeline import previous_value, scan_by_range
from playledger.runtime import checkpoint, materialize
from playledger.schemas import DOUBLE, LONG, SESSION_RECORD, TIMESTAMP_NTZ, columns
from playledger.sources.keyed import KeyedTable
from playledger.sources.saved_files import decode
from playledger.sources.versioned import VersionedTables
from playledger.uploads.load import (
    explode_records,
    get_rejected_uploads,
    upload_sort_key,
    filter_valid_uploads,
)
from playledger.warehouse.staging import STAGING_KEY

_MAX_BROADCAST_UPLOADS = 1_000_000

_UPLOAD = columns(uploaded_at=TIMESTAMP_NTZ, file_id=LONG)
MERGED_SESSION = StructType(
    [
        *SESSION_RECORD,
        *columns(first_upload=_UPLOAD, last_upload=_UPLOAD, upload_count=LONG),
    ]
)


def open_merged_sessions_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the persistent session table, holding the latest full record per character and start time across uploads."""
    return KeyedTable(spark, location, MERGED_SESSION, STAGING_KEY)


def merge_batch(table: KeyedTable, batch: str, uploads: DataFrame) -> None:
    """Upsert the sessions from a batch of valid uploads. Batches may arrive out of order or be replayed."""
    content = F.struct(
        *(name for name in SESSION_RECORD.names if name not in STAGING_KEY)
    )
    records_df = explode_records(uploads, "uploaded_at").dropna(subset=STAGING_KEY)
    incoming_df = (
        records_df.groupBy(*STAGING_KEY, upload_sort_key().alias("last_upload"))
        .agg(F.max_by(content, "record_no").alias("content"))
        .withColumns({"first_upload": F.col("last_upload"), "upload_count": F.lit(1)})
    )
    existing_df = (
        table.read(matching=records_df)
        .withColumn("content", content)
        .select(*incoming_df.columns)
    )
    merged_df = (
        incoming_df.unionByName(existing_df)
        .groupBy(*STAGING_KEY)
        .agg(
            F.max_by("content", "last_upload").alias("content"),
            F.min("first_upload").alias("first_upload"),
            F.max("last_upload").alias("last_upload"),
            F.sum("upload_count").alias("upload_count"),
        )
    )
    table.merge(batch, merged_df.select("*", "content.*"))


def merge_uploads_by_month(
    uploads: DataFrame, location: str, quarantine: VersionedTables
) -> KeyedTable:
    """Merge unprocessed uploads into the table at ``location``, one batch per month, and return the table.

    A batch's upload manifest is written before its merge and takes effect once the merge commits, so each upload is
    decoded and merged once. Malformed files and records missing a character or start time are quarantined.
    """
    spark = uploads.sparkSession
    table = open_merged_sessions_table(uploads.sparkSession, location)
    if manifest_paths := [
        f"{location}/uploads/{batch}" for batch in table.applied_batches()
    ]:
        processed_df = spark.read.schema(_UPLOAD).parquet(*manifest_paths)
        uploads = uploads.join(
            broadcast_if_small(processed_df, _MAX_BROADCAST_UPLOADS),
            _UPLOAD.names,
            "left_anti",
        )
    decoded_df = materialize(
        decode(uploads).withColumn("month", format_month(F.col("uploaded_at"))), "month"
    )

    missing_key_df = explode_records(decoded_df).filter(
        F.isnull("character_name") | F.isnull("start_text")
    )
    rejects = {
        "malformed_uploads": get_rejected_uploads(decoded_df),
        "keyless_records": missing_key_df,
    }
    existing_rejects = quarantine.read()
    for name in rejects.keys() & existing_rejects.keys():
        rejects[name] = (
            existing_rejects[name]
            .join(decoded_df, "file_id", "left_anti")
            .unionByName(rejects[name])
        )
    quarantine.publish("merge_uploads", rejects)

    for (month,) in sorted(decoded_df.select("month").distinct().collect()):
        batch, month_df = f"{month}-{uuid.uuid4().hex[:12]}", decoded_df.filter(
            F.col("month") == month
        )
        month_df.select(*_UPLOAD.names).write.parquet(f"{location}/uploads/{batch}")
        merge_batch(table, batch, filter_valid_uploads(month_df))
    return table


def diff_consecutive_uploads(uploads: DataFrame) -> DataFrame:
    """Count each valid upload's added, removed, changed and unchanged records against its path's previous upload.

    Records are reduced to their keys and SHA-256 digests before the shuffle.
    """
    keyed_records = F.filter(
        "records",
        lambda record: record["character_name"].isNotNull()
        & record["start_text"].isNotNull(),
    )
    hashed_df = filter_valid_uploads(decode(uploads)).withColumn(
        "records", keep_last_per_key(F.transform(keyed_records, _hash_record))
    )
    lookups = {"before": previous_value(F.struct("file_id", "records"))}
    with_previous_df = scan_by_range(
        checkpoint(hashed_df), ["file_path"], ["uploaded_at", "file_id"], lookups
    )
    current = F.col("records")
    previous = F.coalesce("before.records", F.array())
    shared_key_count = F.size(F.array_intersect(current["key"], previous["key"])).cast(
        "long"
    )
    unchanged_count = F.size(
        F.array_intersect(current["digest"], previous["digest"])
    ).cast("long")
    return with_previous_df.select(
        "file_id",
        "file_path",
        F.col("before.file_id").alias("previous_file_id"),
        (F.size(current) - shared_key_count).alias("added"),
        (F.size(previous) - shared_key_count).alias("removed"),
        (shared_key_count - unchanged_count).alias("changed"),
        unchanged_count.alias("unchanged"),
    )


def _hash_record(record: Column) -> Column:
    def normalize_field(field: StructField) -> Column:
        value = record[field.name]
        if isinstance(field.dataType, MapType):
            return F.sort_array(F.map_entries(value))
        # Adding zero turns -0.0 into 0.0.
        return value + 0.0 if field.dataType == DOUBLE else value

    key = F.to_json(F.array(*(record[name] for name in STAGING_KEY)))
    content = F.to_json(
        F.struct(
            *(normalize_field(field).alias(field.name) for field in SESSION_RECORD)
        )
    )
    return F.struct(key.alias("key"), F.sha2(content, 256).alias("digest"))
