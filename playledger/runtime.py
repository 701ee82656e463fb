"""Spark session setup, shared scratch storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from playledger.sources import files

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Loops and micro-batches reuse their compiled code only if it stays cached and sessions share a class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression costs more than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("playledger").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``, or a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="playledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_work_folder(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application ends."""
    work_dir = f"{shared_folder(spark)}/playledger-{uuid.uuid4().hex}"
    files.make_temp_folder(spark, work_dir)
    return work_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back.

    Unlike ``checkpoint``, this allows column and partition pruning and gives Spark accurate size statistics.
    """
    path = f"{create_work_folder(df.sparkSession)}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized.select(*df.columns) if partition_by else materialized


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism before expensive per-row work.

    Inputs that already have enough partitions aren't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[str, T], R], items: Mapping[str, T]
) -> dict[str, R]:
    """Run ``func(name, item)`` concurrently for all items. Wait for every call before raising the first failure."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name, item)
            for name, item in items.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def at_least_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily raise the file scan and shuffle partition settings to at least ``count``."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    current_settings = {
        "spark.sql.files.minPartitionNum": spark.conf.get(
            "spark.sql.files.minPartitionNum", parallelism
        ),
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
    }
    with temporary_settings(
        spark,
        {
            key: str(count)
            for key, value in current_settings.items()
            if int(value) < count
        },
    ):
        yield
