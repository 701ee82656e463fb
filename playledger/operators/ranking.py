"""Exact ranks, quantiles and top-N queries that avoid sorting an entire group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.timeline import (
    log_scale_slices,
    scan_in_slices,
    sum_before,
    sum_of_others,
)

MEDIAN = Fraction(1, 2)


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a cumulative histogram of an integer column, with one row per group and distinct value.

    ``equal`` is the value's frequency, ``at_most`` its cumulative count and ``in_all`` the group's total row count.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("equal"))
    frequency = F.col("equal")
    window_functions = {
        "below": sum_before(frequency),
        "others": sum_of_others(frequency),
    }
    return scan_in_slices(
        histogram,
        keys,
        [value_col],
        window_functions,
        log_scale_slices(F.col(value_col)),
    ).select(
        *keys,
        value_col,
        "equal",
        (F.col("below") + frequency).alias("at_most"),
        (F.col("others") + frequency).alias("in_all"),
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``row_count``, the ``mean`` of an integer column and one column per quantile.

    For n sorted values, quantile q is the first whose rank is at least q * n, so the median is the lower middle value.
    """

    def compute_quantile(probability: Fraction) -> Column:
        reaches_quantile = (
            F.col("at_most") * probability.denominator
            >= F.col("in_all") * probability.numerator
        )
        return F.min(F.when(reaches_quantile, F.col(value_col)))

    return (
        cumulative_counts(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("equal").alias("row_count"),
            (
                F.sum(F.col(value_col).cast("double") * F.col("equal")) / F.sum("equal")
            ).alias("mean"),
            *(
                compute_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    size: int,
    rank_col: str,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``size`` rows of each group, with their rank in ``rank_col``.

    Spark also applies the window group limit map-side, so only each task's top rows are shuffled.
    """
    rank = (F.rank() if keep_ties else F.row_number()).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= size)
