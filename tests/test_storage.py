"""Tests for table storage: transactions, keyed merges, production refresh, backups and JDBC."""

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from playledger.runtime import temporary_settings
from playledger.schemas import INT, LONG, PRODUCTION, columns
from playledger.sources.jdbc import Database
from playledger.sources.keyed import KeyedTable
from playledger.sources.tables import literal_table, read_staging
from playledger.sources.versioned import VersionedTables
from playledger.warehouse import backup, sql
from playledger.warehouse.production import refresh
from tests.support.plans import count_scanned_rows
from tests.support.tables import assert_same_rows

KEY_VALUE_SCHEMA = columns(key=LONG, value=LONG)


def test_partial_refresh_creates_missing_tables_as_empty(spark, messy_dir, tmp_path):
    published = refresh(
        read_staging(spark, messy_dir, ["stg_zones"]),
        VersionedTables(spark, str(tmp_path)),
    )
    assert published["session_data"].schema == PRODUCTION["session_data"]
    assert published["session_data"].isEmpty()


def test_has_applied_matches_only_exact_committed_labels(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    store.publish("job", {}, "run 1/a*")
    with pytest.raises(KeyError), store.transaction("job", "failed"):
        raise KeyError
    labels = ["run 1/a*", "run 1/a", "1/a*", "*", "failed", None]
    assert [label for label in labels if store.has_applied(label)] == ["run 1/a*"]


def test_write_conflict_fails_without_overwriting_concurrent_commit(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another writer"), store.transaction(
        "slow"
    ) as transaction:
        transaction.replace("numbers", spark.range(1))
        store.publish("fast", {"numbers": spark.range(2)})
    assert store.read()["numbers"].count() == 2
    assert spark.read.parquet(*store.superseded_folders()).count() == 1


def test_keyed_table_preserves_upserts_and_deletes_across_compactions(spark, tmp_path):
    rng, expected = random.Random(4), {}
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_layers=3)
    for batch_id in range(7):
        keys = rng.sample(range(12), 6)
        upserts = {key: rng.choice([None, batch_id]) for key in keys[:4]}
        deletes_df = literal_table(
            spark, [(key, None) for key in keys[4:]], KEY_VALUE_SCHEMA
        )
        table.merge(
            str(batch_id),
            literal_table(spark, list(upserts.items()), KEY_VALUE_SCHEMA),
            deletes_df,
        )
        table.merge("0", literal_table(spark, [(99, 99)], KEY_VALUE_SCHEMA))
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in keys[4:]
        }
        assert_same_rows(table.read().collect(), expected.items())


def test_small_batches_do_not_rewrite_keyed_table_base_layer(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_layers=3, rolling=True
    )
    table.merge(
        "bulk",
        spark.range(100_000).select(
            F.col("id").alias("key"), F.xxhash64("id").alias("value")
        ),
    )
    (base_layer_dir,) = (tmp_path / "layer_0000").iterdir()
    for batch_id in range(8):
        upserts_df, deletes_df = (
            literal_table(spark, [row], KEY_VALUE_SCHEMA)
            for row in ((0, batch_id), (batch_id + 1, None))
        )
        table.merge(str(batch_id), upserts_df, deletes_df)
    assert list((tmp_path / "layer_0000").iterdir()) == [base_layer_dir]
    assert len(list(tmp_path.glob("layer_*/*"))) <= 5
    assert table.read(matching=spark.range(9).toDF("key")).collect() == [(0, 7)]


def test_multi_key_lookup_scans_only_matching_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.merge(
            "bulk",
            spark.range(200_000).select(
                F.col("id").alias("key"), (-F.col("id")).alias("value")
            ),
        )
    keys = [
        row.key
        for row in spark.read.parquet(str(min(tmp_path.rglob("*.parquet")))).collect()
    ]
    matched_df = table.read(
        matching=literal_table(spark, list(zip(keys)), columns(key=INT))
    )
    assert sorted(matched_df.collect()) == sorted((key, -key) for key in keys)
    assert count_scanned_rows(matched_df) == len(keys) < 50_000
    assert (
        table.read(matching=literal_table(spark, [], KEY_VALUE_SCHEMA)).collect() == []
    )


def test_restore_returns_schema_and_rows_of_latest_backup(
    spark, sample_dir, messy_dir, tmp_path
):
    store = VersionedTables(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        backup.restore(store)
    backup.save(read_staging(spark, sample_dir), store)
    staging = read_staging(spark, messy_dir)
    backup.save(staging, store)
    for name, restored_df in backup.restore(store).items():
        assert restored_df.schema == staging[name].schema
        assert_same_rows(restored_df.collect(), staging[name].collect())


def test_jdbc_round_trip_returns_latest_load(spark, messy_dir):
    database = Database.for_session(spark)
    sessions_df = read_staging(spark, messy_dir)["stg_sessions"]
    database.replace_table("sessions", sessions_df)
    actual_df = database.read_table(
        spark,
        "sessions",
        database.replace_table("sessions", sessions_df, "session_duration"),
    )
    assert actual_df.dtypes == sessions_df.dtypes
    assert actual_df.rdd.getNumPartitions() > 1
    expected_df = sessions_df.replace([float("nan"), float("inf")], None, "gold_earned")
    assert_same_rows(actual_df.collect(), expected_df.collect())
    partitioned_by_nullable_df = database.read_query(
        spark, "SELECT * FROM sessions", split_by="session_duration"
    )
    assert_same_rows(partitioned_by_nullable_df.collect(), expected_df.collect())
    non_finite_values = [
        row.gold_earned
        for row in database.read_table(spark, "sessions_non_finite").collect()
    ]
    assert (
        set(non_finite_values) == {"NaN", "Infinity"}
        and len(non_finite_values)
        == sessions_df.filter("abs(gold_earned) > 1e308").count()
    )


def test_jdbc_load_retries_after_duplicate_commit(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode)
        original_jdbc(writer, url, table, "append")

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database = Database.for_session(spark)
    database.replace_table("numbers", spark.range(10))
    assert database.read_table(spark, "numbers").count() == 10
