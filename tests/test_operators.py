"""Test ordered scans, exact quantiles and lookup joins against brute-force results and under key skew."""

import math
import random
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.operators.ranking import MEDIAN, exact_quantiles, top_n_per_group
from playledger.operators.timeline import (
    SLICE_ROWS_SETTING,
    SLICE_SECONDS_SETTING,
    TASK_ROWS_SETTING,
    next_value,
    min_before,
    previous_value,
    scan,
    scan_by_range,
    sum_before,
    sum_of_others,
)
from playledger.runtime import temporary_settings
from tests.support.plans import get_final_plan
from tests.support.tables import assert_same_rows


def first(values):
    return next((value for value in values if value is not None), None)


@pytest.mark.parametrize("slice_seconds", [0, 1, 7, 10**9])
@pytest.mark.parametrize("with_sums", [False, True])
def test_scan_matches_brute_force_per_key(spark, slice_seconds, with_sums):
    rng = random.Random(slice_seconds)
    keys = [None, "", "hot", "hot", "hot"]
    values = [None] * 12 + [-4, 0, 3, 9]
    rows = [
        (rng.choice(keys), rng.randrange(-60, 60), seq, rng.choice(values))
        for seq in range(500)
    ]
    rows += [("lonely", 0, 500, 1), ("blank", 0, 501, None), ("blank", 99, 502, None)]

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (repr(row[0]), *row[1:3])), lambda row: row[0]
    ):
        group = list(group)
        for index, row in enumerate(group):
            before, after = (
                [r[3] for r in part if r[3] is not None]
                for part in (group[:index], group[index + 1 :])
            )
            sums = (sum(before), sum(before + after)) if with_sums else ()
            expected.append(
                (
                    *row,
                    first(before[::-1]),
                    first(after),
                    min(before, default=None),
                    *sums,
                )
            )

    value = F.col("value")
    window_exprs = {
        "previous": previous_value(value),
        "following": next_value(value),
        "least": min_before(value),
    }
    if with_sums:
        window_exprs |= {"before": sum_before(value), "others": sum_of_others(value)}
    df = spark.createDataFrame(
        rows + rng.choices(rows, k=200), "key string, second long, seq long, value long"
    )
    with temporary_settings(
        spark, {SLICE_SECONDS_SETTING: str(slice_seconds), SLICE_ROWS_SETTING: "25"}
    ):
        assert_same_rows(
            scan(df, ["key"], ["second", "seq"], window_exprs, distinct=True).collect(),
            expected,
        )


def test_scan_distributes_single_key_across_partitions(spark):
    df = spark.range(200_000).select(
        F.lit("hot").alias("key"), (F.col("id") * 20).alias("second")
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = scan(df, ["key"], ["second"], {"earlier": sum_before(F.lit(1))})
        partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("earlier") * 20 == F.col("second"))
        )
        partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 200_000 / 5


def test_scan_splits_skewed_time_slice_by_default(spark):
    df = spark.range(300_000).select(
        F.lit("hot").alias("key"), F.expr("id div 100000").alias("second"), "id"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lagged_df = scan(
            df.union(df),
            ["key"],
            ["second", "id"],
            {"before": previous_value(F.col("id"))},
            distinct=True,
        )
        is_correct = F.coalesce("before", F.lit(-1)) == F.col("id") - 1
        partitions = (
            lagged_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count_if(is_correct))
            .collect()
        )
    assert (
        sum(size for _, size, _ in partitions)
        == sum(correct_count for *_, correct_count in partitions)
        == 300_000
    )
    assert len(partitions) == 8 and max(size for _, size, _ in partitions) < 300_000 / 4


@pytest.mark.parametrize("ordered_scan", [scan, scan_by_range])
@pytest.mark.parametrize("rows_per_core", [2000, 8000])
def test_partition_size_stays_bounded_as_row_count_grows(
    spark, ordered_scan, rows_per_core
):
    row_count = rows_per_core * spark.sparkContext.defaultParallelism
    df = spark.range(row_count).select(
        F.expr("id div 10").alias("key"), (F.col("id") % 10 * 1000).alias("second")
    )
    with temporary_settings(spark, {TASK_ROWS_SETTING: "500"}):
        numbered_df = ordered_scan(
            df, ["key"], ["second"], {"earlier": sum_before(F.lit(1))}
        )
    partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("earlier") * 1000 == F.col("second"))
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == row_count
    assert max(partition_sizes) < 750
    assert get_final_plan(numbered_df).count("Exchange hashpartitioning") == 2


def test_scan_by_range_distributes_identical_rows_across_partitions(spark):
    df = spark.range(200_000, numPartitions=64).select(
        F.lit("hot").alias("key"), F.lit(0).alias("second")
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with temporary_settings(spark, settings):
        numbered_df = scan_by_range(
            df, ["key"], ["second"], {"earlier": sum_before(F.lit(1))}
        )
        partitions = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.collect_list("earlier"))
            .collect()
        )
    assert sorted(
        row_number for _, row_numbers in partitions for row_number in row_numbers
    ) == list(range(200_000))
    assert max(len(row_numbers) for _, row_numbers in partitions) < 200_000 / 5


def test_exact_quantiles_use_nearest_rank(spark):
    rng = random.Random(2)
    groups = {
        size: [
            rng.choice([-1, 1]) * rng.choice([0, 1, 5, rng.getrandbits(62)])
            for _ in range(size)
        ]
        for size in range(1, 40)
    }
    df = spark.createDataFrame(
        [(size, v) for size, values in groups.items() for v in values],
        "size int, value long",
    )
    quantiles_df = exact_quantiles(
        df, ["size"], "value", {"median": MEDIAN, "p90": Fraction(9, 10)}
    ).drop("mean")
    expected = [
        (
            size,
            size,
            *(
                sorted(values)[math.ceil(size * quantile) - 1]
                for quantile in (MEDIAN, Fraction(9, 10))
            ),
        )
        for size, values in groups.items()
    ]
    assert_same_rows(quantiles_df.collect(), expected)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).select(
        F.expr("id div 500").alias("board"), F.expr("id div 3").alias("score")
    )
    top_df = top_n_per_group(df, ["board"], ["score"], 2, "rank", keep_ties=True)
    assert_same_rows(
        top_df.collect(), [(0, 0, 1)] * 3 + [(1, 166, 1)] + [(1, 167, 2)] * 3
    )
    assert "Partial" in get_final_plan(top_df)


def test_lookup_join_against_aggregate_uses_skew_join(spark):
    df = spark.range(300_000).select(
        F.least("id", F.lit(1000)).alias("key"), F.xxhash64("id").alias("payload")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with temporary_settings(spark, settings):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"]).agg(
            F.max("payload"), F.max("count")
        )
        assert "skew=true" in get_final_plan(joined_df)


def test_broadcasts_only_tables_within_row_limit(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = [
            get_final_plan(
                spark.range(50).join(broadcast_if_small(spark.range(n), 10), "id")
            )
            for n in (10, 11)
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]
