"""Load each account's latest saved file into staging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.runtime import materialize
from playledger.sources.saved_files import decode
from playledger.sources.tables import Tables
from playledger.sources.versioned import VersionedTables
from playledger.warehouse.staging import stage_records


def upload_sort_key() -> Column:
    """Return the key that orders uploads by upload time, with ``file_id`` as the tiebreaker."""
    return F.struct("uploaded_at", "file_id")


def filter_valid_uploads(decoded_df: DataFrame) -> DataFrame:
    """Return the uploads that decoded successfully, including those with no records."""
    return decoded_df.filter(F.col("reason").isNull()).select(
        "file_id", "file_path", "uploaded_at", "records"
    )


def get_rejected_uploads(decoded_df: DataFrame) -> DataFrame:
    """Return the uploads that failed to decode, with the reason and a text preview."""
    return decoded_df.filter(F.col("reason").isNotNull()).select(
        "file_id", "file_path", "reason", "preview"
    )


def require_valid_uploads(decoded_df: DataFrame) -> None:
    """Raise ``ValueError`` naming a malformed upload, if there is one."""
    rejected = get_rejected_uploads(decoded_df).first()
    if rejected is not None:
        raise ValueError(
            f"Upload {rejected.file_id} of {rejected.file_path} is malformed: {rejected.reason}"
        )


def get_latest_upload_per_path(uploads_df: DataFrame, *group_cols: Column) -> DataFrame:
    """Return the latest upload for each combination of path and ``group_cols``.

    Map-side aggregation drops older uploads before the shuffle, which limits skew from frequently uploaded paths.
    """
    latest = F.max_by(F.struct(*uploads_df.columns), upload_sort_key()).alias("newest")
    return uploads_df.groupBy("file_path", *group_cols).agg(latest).select("newest.*")


def explode_records(uploads_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode decoded uploads into one row per record, with ``file_id`` and a 1-based ``record_no`` first."""
    exploded_df = uploads_df.select(
        "file_id", *extra_cols, F.posexplode("records").alias("position", "record")
    )
    return exploded_df.select(
        "file_id", (F.col("position") + 1).alias("record_no"), *extra_cols, "record.*"
    )


def get_current_records(decoded_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the records in each path's latest valid upload, pruned to ``fields`` before the shuffle."""
    pruned = F.transform(
        "records",
        lambda record: F.struct(*(record[name].alias(name) for name in fields)),
    )
    return explode_records(
        get_latest_upload_per_path(
            filter_valid_uploads(decoded_df).withColumn("records", pruned)
        )
    )


def load(
    uploads_df: DataFrame,
    dungeons_df: DataFrame,
    staging: VersionedTables,
    strict: bool = False,
    label: str | None = None,
) -> Tables:
    """Atomically replace the five staging tables and the ``quarantined_files`` table.

    In ``strict`` mode a malformed upload fails the load before anything is written to ``staging``.
    """
    # Keep every malformed upload and each path's latest valid upload in a single pass.
    decoded_df = materialize(
        get_latest_upload_per_path(
            decode(uploads_df), F.when(F.isnotnull("reason"), F.col("file_id"))
        )
    )
    if strict:
        require_valid_uploads(decoded_df)
    tables = stage_records(explode_records(decoded_df), dungeons_df)
    return staging.publish(
        "load_staging",
        {**tables, "quarantined_files": get_rejected_uploads(decoded_df)},
        label,
    )
