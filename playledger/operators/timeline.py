"""Skew-tolerant window functions that avoid sending all rows of a key to one task.

A standard window sorts all rows of a key in one task, so a single hot key stalls the job. ``scan`` splits each key's
ordered rows into slices and runs in three steps:

1. Aggregate each slice to one summary row. Map-side aggregation does nearly all of this before the shuffle.
2. Run a window over each key's summaries, at most one per slice, to aggregate the preceding and following slices.
3. Add those results to each slice as leading and trailing padding rows, so that a window over the slice alone
   returns exactly the same result as a window over the entire key.

Spark would size the tasks of both windows by shuffle size, but rows take many times more space when sorted. The task
count is therefore derived from the row counts of step 1, so a larger input gets more tasks rather than larger ones.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from playledger.functions.clock import HOUR
from playledger.functions.numbers import truncating_div, total
from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.runtime import checkpoint

# Slice duration (0 selects ``scan_by_range``) and the row count above which a slice is split further.
SLICE_SECONDS_SETTING = "spark.playledger.sliceSeconds"
SLICE_ROWS_SETTING = "spark.playledger.sliceRows"

# Upper bound on the average number of rows sorted per task.
TASK_ROWS_SETTING = "spark.playledger.taskRows"

_DEFAULT_SLICE_ROWS = 100_000
_DEFAULT_TASK_ROWS = 300_000
_PARTITIONS_PER_TASK = 8

_SLICE = "_slice"
_PART = "_part"
_SIDE = "_side"
_ROWS = "_rows"
_COPY = "_copy"
_BEFORE, _INSIDE, _AFTER = -1, 0, 1


@dataclass(frozen=True)
class WindowFunction:
    """A window function over the rows that share a key, always excluding the current row."""

    value: Column
    summarise: Callable[[Column, Column], Column]
    over: Callable[[str, WindowSpec], Column]
    side: int = _BEFORE
    adds_up: bool = False


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_value(value: Column) -> WindowFunction:
    """Build a window function for the last non-null value before the current row."""
    return WindowFunction(
        value,
        lambda column, sort_key: F.max_by(column, F.when(column.isNotNull(), sort_key)),
        lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def next_value(value: Column) -> WindowFunction:
    """Build a window function for the first non-null value after the current row."""
    return WindowFunction(
        value,
        lambda column, sort_key: F.min_by(column, F.when(column.isNotNull(), sort_key)),
        lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        side=_AFTER,
    )


def min_before(value: Column) -> WindowFunction:
    """Build a window function for the minimum of all preceding values."""
    return WindowFunction(
        value,
        lambda column, _: F.min(column),
        lambda name, window: F.min(name).over(_preceding_frame(window)),
    )


def sum_before(value: Column) -> WindowFunction:
    """Build a window function for the sum of all preceding values, or 0 if there are none."""

    def sum_over(name: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(name).over(_preceding_frame(window)), F.lit(0))

    return WindowFunction(
        value, lambda column, _: F.sum(column), sum_over, adds_up=True
    )


def sum_of_others(value: Column) -> WindowFunction:
    """Build a window function for the sum of all preceding and following values, or 0 if there are none."""

    def sum_over(name: str, window: WindowSpec) -> Column:
        row_value = F.coalesce(name, F.lit(0))
        return (
            F.sum(row_value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            - row_value
        )

    return WindowFunction(
        value, lambda column, _: F.sum(column), sum_over, adds_up=True
    )


def log_scale_slices(value: Column) -> Column:
    """Bucket a leading integer sort column into under 6000 log-scale slices, each spanning 1.6% of its magnitude."""
    double_value = value.cast("double")
    return (F.signum(double_value) * F.log1p(F.abs(double_value)) * 64).cast("long")


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` rows."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    looks: Mapping[str, WindowFunction],
    distinct: bool = False,
    second: Column | None = None,
) -> DataFrame:
    """Add one column per window function in ``looks``, partitioned by ``keys`` and sorted ascending by ``order``.

    Rows are sliced by the hour of ``second``, which defaults to the first order column. The summary pass counts the
    rows per slice, and oversized slices are split into balanced range partitions. With ``distinct``, rows are
    deduplicated before evaluation; rows with the same key and order values must then be identical.
    """
    conf = rows.sparkSession.conf
    slice_seconds = int(conf.get(SLICE_SECONDS_SETTING, str(HOUR)))
    if distinct and (
        slice_seconds == 0 or any(func.adds_up for func in looks.values())
    ):
        rows, distinct = rows.distinct(), False
    if slice_seconds == 0:
        return scan_by_range(rows, keys, order, looks)

    slice_id = truncating_div(
        F.col(order[0]) if second is None else second, slice_seconds
    )
    sliced = rows.withColumns({_SLICE: slice_id, _PART: F.lit(0)})
    summaries = checkpoint(_summarize_slices(sliced, keys, order, looks))
    is_skewed = F.col(_ROWS) > int(
        conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS))
    )
    slice_stats = summaries.agg(
        F.count("*"), total(_ROWS), total(F.when(is_skewed, F.col(_ROWS)))
    )
    slice_count, row_count, skewed_row_count = slice_stats.first()
    if skewed_row_count:
        skewed_slices = broadcast_if_small(
            summaries.filter(is_skewed).select(*keys, _SLICE)
        )
        skewed_rows = lookup_join(
            sliced, skewed_slices, skewed_slices.columns, "left_semi"
        )
        num_partitions = min(
            _PARTITIONS_PER_TASK * int(conf.get("spark.sql.shuffle.partitions")),
            skewed_row_count,
        )
        partitioned = _assign_range_partitions(
            skewed_rows.distinct() if distinct else skewed_rows,
            keys,
            order,
            num_partitions,
        )
        sliced = lookup_join(
            sliced, skewed_slices, skewed_slices.columns, "left_anti"
        ).unionByName(partitioned)
        summaries = summaries.filter(~is_skewed).unionByName(
            _summarize_slices(partitioned, keys, order, looks)
        )
    return _apply_window_functions(
        sliced, summaries, keys, order, looks, distinct, slice_count, row_count
    )


def scan_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    looks: Mapping[str, WindowFunction],
    slice_id: Column,
) -> DataFrame:
    """Fully lazy variant of ``scan``. Slices must be small, and ``slice_id`` must be non-decreasing in sort order."""
    sliced = rows.withColumns({_SLICE: slice_id, _PART: F.lit(0)})
    return _apply_window_functions(
        sliced, _summarize_slices(sliced, keys, order, looks), keys, order, looks
    )


def scan_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    looks: Mapping[str, WindowFunction],
) -> DataFrame:
    """Variant of ``scan`` for data with few rows per hour or no timestamp. Slices by range, which costs a shuffle."""
    partitioned = _assign_range_partitions(
        rows.withColumn(_SLICE, F.lit(0)), keys, order
    )
    summaries = checkpoint(_summarize_slices(partitioned, keys, order, looks))
    slice_count, row_count = summaries.agg(F.count("*"), total(_ROWS)).first()
    return _apply_window_functions(
        partitioned,
        summaries,
        keys,
        order,
        looks,
        slice_count=slice_count,
        row_count=row_count,
    )


def _assign_range_partitions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *num_partitions: int
) -> DataFrame:
    """Tag each row with its range partition ID. Partitions stay balanced under skew and can split identical rows.

    The checkpoint ensures that all consumers see the same sampled range boundaries.
    """
    partitioned = rows.withColumn(_PART, F.spark_partition_id()).repartitionByRange(
        *num_partitions, *keys, *order, _PART
    )
    return checkpoint(partitioned.withColumn(_PART, F.spark_partition_id()))


def _repartition_by_key(
    rows: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by key, sized for about ``row_count`` rows and rounded up to a multiple of the core count.

    A subsequent window on the same keys reuses the shuffle.
    """
    num_tasks = compute_task_count(rows.sparkSession, row_count)
    if num_tasks <= 1 or not keys:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores * math.ceil(num_tasks / num_cores), *keys)


def _summarize_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    looks: Mapping[str, WindowFunction],
) -> DataFrame:
    aggregations = (
        func.summarise(F.col(name), F.struct(*order)).alias(name)
        for name, func in looks.items()
    )
    return (
        sliced.withColumns({name: func.value for name, func in looks.items()})
        .groupBy(*keys, _SLICE, _PART)
        .agg(F.count("*").alias(_ROWS), *aggregations)
    )


def _apply_window_functions(
    sliced: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    looks: Mapping[str, WindowFunction],
    distinct: bool = False,
    slice_count: int = 0,
    row_count: int = 0,
) -> DataFrame:
    sides = sorted({func.side for func in looks.values()})
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE, _PART)
    padding_rows = (
        _repartition_by_key(summaries.drop(_ROWS), slice_count, keys)
        .withColumns(
            {name: func.over(name, summary_window) for name, func in looks.items()}
        )
        .withColumn(_SIDE, F.explode(F.lit(sides)))
        .withColumns(
            {
                name: F.when(F.col(_SIDE) == func.side, F.col(name))
                for name, func in looks.items()
            }
        )
    )
    data_rows = sliced.withColumns(
        {name: func.value for name, func in looks.items()} | {_SIDE: F.lit(_INSIDE)}
    )
    padded = data_rows.unionByName(padding_rows, allowMissingColumns=True)
    padded = _repartition_by_key(
        padded, row_count + len(sides) * slice_count, [*keys, _SLICE, _PART]
    )

    slice_window = Window.partitionBy(*keys, _SLICE, _PART).orderBy(_SIDE, *order)
    if distinct:
        # Duplicates are adjacent within a sorted slice, so deduplication needs no extra shuffle or sort.
        is_duplicate = reduce(
            and_,
            (
                F.col(name).eqNullSafe(F.lag(name).over(slice_window))
                for name in (_SIDE, *order)
            ),
        )
        padded = padded.withColumn(_COPY, is_duplicate).filter(~F.col(_COPY))
    return (
        padded.withColumns(
            {name: func.over(name, slice_window) for name, func in looks.items()}
        )
        .filter(F.col(_SIDE) == _INSIDE)
        .drop(_SLICE, _PART, _SIDE, _COPY)
    )
