"""Restartable sinks. Each stores its checkpoint alongside its output, under the job's location."""

import json
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from playledger.runtime import checkpoint, temporary_settings
from playledger.sources import files
from playledger.sources.tables import Tables, literal_table
from playledger.sources.versioned import VersionedTables


class Progress:
    """JSON progress metadata passed from each micro-batch of a query to the next."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = f"{location}/_progress"

    def before(self, batch: str) -> dict | None:
        """Return the previous batch's progress, or ``None`` for the first batch."""
        batch_id = int(batch.rpartition("-")[2])
        return (
            json.loads(
                files.read_text(
                    self._spark, f"{self._folder}/{_batch_name(batch_id - 1)}"
                )
            )
            if batch_id
            else None
        )

    def latest(self) -> dict | None:
        """Return the most recently recorded progress, if any."""
        paths = files.glob_paths(self._spark, f"{self._folder}/batch-*")
        return json.loads(files.read_text(self._spark, paths[-1])) if paths else None

    def record(self, batch: str, values: dict) -> None:
        """Save a batch's progress unless an earlier attempt already saved it."""
        if not files.exists(self._spark, f"{self._folder}/{batch}"):
            files.create_text(self._spark, self._folder, batch, json.dumps(values))


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def open_state(spark: SparkSession, location: str, table_name: str) -> VersionedTables:
    """Open the store that holds the intermediate state for ``table_name`` between micro-batches."""
    return VersionedTables(spark, f"{location}/open_{table_name}", rolling=True)


def with_provisional(
    final_df: DataFrame, provisional_df: DataFrame, location: str
) -> DataFrame:
    """Overwrite the stored provisional rows, which later events may still change, and union them with ``final_df``."""
    store = VersionedTables(final_df.sparkSession, f"{location}/provisional")
    return final_df.unionByName(
        store.publish("provisional", {"rows": provisional_df})["rows"]
    )


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the rows committed by ``append_to``. The result is empty before the first batch."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else literal_table(spark, [], schema)
    )


def append_to(stream_df: DataFrame, location: str, table_name: str) -> DataStreamWriter:
    """Append final rows to a Parquet table exactly once."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{location}/{table_name}"
    )
    return writer.option("checkpointLocation", f"{location}/_checkpoints/{table_name}")


def foreach_batch_writer(
    stream_df: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, str], None],
    name: str = "batches",
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch and its name. A batch may be replayed after a restart.

    Downstream of a stateful operator, it must evaluate the batch exactly once, even on replay, or state is not saved.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but the batch jobs in a sink rely on it.
        with temporary_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            process_batch(batch_df, _batch_name(batch_id))

    return stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", f"{location}/_checkpoints/{name}"
    )


def stateful_batch_writer(
    stream_df: DataFrame,
    location: str,
    table_name: str,
    update_state: Callable[[Tables, DataFrame], tuple[DataFrame, Tables]],
) -> DataStreamWriter:
    """Process micro-batches with ``update_state(state, batch_df)``, which returns the final rows and the next state.

    State starts empty. Final rows are appended to the table before state is committed, so an interruption loses no data.
    """
    state = open_state(stream_df.sparkSession, location, table_name)

    def process_batch(micro_batch: DataFrame, batch: str) -> None:
        batch_df = checkpoint(micro_batch)
        if not (state.has_applied(batch) or batch_df.isEmpty()):
            final_df, next_state = update_state(state.read(), batch_df)
            write_idempotent(final_df, f"{location}/{table_name}/{batch}")
            state.publish(table_name, next_state, batch)

    return foreach_batch_writer(stream_df, location, process_batch)


def write_idempotent(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Write a batch's directory atomically, skipping the write if an earlier attempt already completed it."""
    if not files.exists(df.sparkSession, folder):
        temp_path = f"{posixpath.dirname(folder)}/_drafts/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(temp_path)
        files.move(df.sparkSession, temp_path, folder)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all batch directories under ``path``. The result is empty before the first batch is written."""
    if not files.exists(spark, path):
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
