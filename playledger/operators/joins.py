"""Join helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table of at most ``max_rows`` rows; larger tables use a shuffle join."""
    return F.broadcast(df) if df.offset(max_rows).isEmpty() else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key, using null-safe equality.

    Adaptive query execution splits a skewed key in ``df`` only if both sides come directly from the join's own shuffle.
    Reusing an aggregated lookup table's partitioning would prevent that; null-safe join keys force a reshuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
