"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.chat import item_name
from playledger.functions.clock import format_month
from playledger.functions.events import is_event
from playledger.rules import DEFAULT_RULES, LOOT, Rules
from playledger.warehouse.played import filter_valid_start

# 2^14 registers: at most 16 KB per sketch and a standard error below 1%.
_HLL_LOG_REGISTERS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_audience_sketches(
    staged_zones: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact visit count and a HyperLogLog ``sketch`` of visitors per zone and month, excluding flyovers."""
    is_visit = F.col("character_name").isNotNull() & (
        F.col("duration_seconds") > rules.min_zone_seconds
    )
    # Hash the name because the sketch ignores empty strings, which are valid names here.
    visitor_hash = F.xxhash64("character_name")
    return (
        filter_valid_start(staged_zones.filter(is_visit))
        .groupBy("zone_name", format_month(F.col("started_at")).alias("month_label"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(visitor_hash, _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_zone_audience(sketch_df: DataFrame) -> DataFrame:
    """Estimate distinct visitors per zone, for each input month and across all of them (labelled ``all``)."""
    return (
        sketch_df.withColumn(
            "month_label", F.explode(F.array("month_label", F.lit("all")))
        )
        .groupBy("zone_name", "month_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        )
    )


def estimate_duration_quantiles(
    staged_zones: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact visit and flyover counts and approximate duration quantiles per zone."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "duration_seconds",
        [percent / 100 for percent in percentiles],
        _QUANTILE_ACCURACY,
    )
    return staged_zones.groupBy("zone_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("duration_seconds") <= rules.min_zone_seconds).alias(
            "flyover_count"
        ),
        *(
            estimates[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(percentiles)
        ),
    )


def estimate_frequent_items(
    events: DataFrame, min_support: float = 0.005, epsilon: float = 0.001
) -> DataFrame:
    """Find all items with a frequency of at least ``min_support`` in loot messages, and none below ``min_support - epsilon``.

    The error in each count is less than ``epsilon / 2`` times the total number of mentions.
    """
    mentions = (
        events.filter(is_event(LOOT))
        .select("seq", item_name(F.col("message")).alias("item"))
        .dropna()
        .distinct()
    )
    top_k = math.ceil(1 / (min_support - epsilon))
    max_items_tracked = math.ceil(10 / epsilon)
    return (
        mentions.agg(
            F.call_function(
                "approx_top_k", F.col("item"), F.lit(top_k), F.lit(max_items_tracked)
            ).alias("leaders"),
            F.count("*").alias("total_mentions"),
        )
        .select(F.inline("leaders").alias("item_name", "mentions"), "total_mentions")
        .filter(
            F.col("mentions") >= (min_support - epsilon / 2) * F.col("total_mentions")
        )
    )
