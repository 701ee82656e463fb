"""Tests that sketch estimates stay within their error bounds of the exact values."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.analytics import jobs, sketches
from playledger.rules import LOOT
from playledger.warehouse.sql import START_TIMESTAMP_EXPR
from tests.support.tables import sql_rows


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_zone_audience_is_within_error_bounds(spark, data_dir):
    exact_query = f"""
        SELECT zone_name, coalesce(month, 'all'), count(*), count(DISTINCT character_name)
        FROM (SELECT *, strftime({START_TIMESTAMP_EXPR}, '%Y-%m') AS month FROM stg_zones WHERE {START_TIMESTAMP_EXPR} IS NOT NULL)
        WHERE character_name IS NOT NULL AND duration_seconds > 180 GROUP BY zone_name, ROLLUP (month)"""
    expected = {
        (zone, month): (row_count, pytest.approx(distinct_count, rel=0.03))
        for zone, month, row_count, distinct_count in sql_rows(data_dir, exact_query)
    }
    assert {
        row[:2]: row[2:] for row in jobs.approx_zone_audience(spark, data_dir).collect()
    } == expected


def test_duration_quantiles_are_within_error_bounds(spark, data_dir):
    durations_by_zone = dict(
        sql_rows(
            data_dir,
            "SELECT zone_name, list(duration_seconds) FROM stg_zones GROUP BY 1",
        )
    )
    actual = jobs.approx_duration_quantiles(spark, data_dir).collect()
    assert len(actual) == len(durations_by_zone)
    for zone, row_count, flyover_count, *estimates in actual:
        values = np.array(durations_by_zone[zone])
        assert (row_count, flyover_count) == (len(values), (values <= 180).sum())
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert (values <= estimate).sum() >= (quantile - 0.002) * row_count - 1
            assert (values < estimate).sum() <= (quantile + 0.002) * row_count + 1


def check_frequent_items(actual, counts):
    total_mentions = sum(counts.values())
    assert {
        item for item, count in counts.items() if count >= 0.005 * total_mentions
    } <= {row.item_name for row in actual}
    for item, estimate, reported_total in actual:
        assert reported_total == total_mentions
        assert counts[item] >= 0.004 * total_mentions
        assert abs(estimate - counts[item]) <= 0.0005 * total_mentions


def test_frequent_items_are_within_error_bounds(spark, data_dir):
    exact_query = r"""
        SELECT regexp_extract(message, '(?s)\[(.*?)\]', 1) AS item, count(DISTINCT seq) FROM game_events
        WHERE event_name = 'CHAT_MSG_LOOT' AND item <> '' GROUP BY 1"""
    check_frequent_items(
        jobs.approx_frequent_items(spark, data_dir).collect(),
        dict(sql_rows(data_dir, exact_query)),
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = F.expr(
        "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END"
    )
    events_df = spark.range(400_000).select(
        F.col("id").alias("seq"),
        F.lit(LOOT).alias("event_name"),
        F.format_string("[%s]", item_expr).alias("message"),
    )
    counts = Counter(
        "in" if i % 200 == 0 else "out" if i % 260 == 1 else str(i)
        for i in range(400_000)
    )
    check_frequent_items(sketches.estimate_frequent_items(events_df).collect(), counts)
