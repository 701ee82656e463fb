"""Frequent itemset mining over zones visited in the same session."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.rules import DEFAULT_RULES, Rules
from playledger.runtime import checkpoint
from playledger.warehouse.played import filter_explored_zones
from playledger.warehouse.staging import STAGING_KEY


def mine_frequent_zone_sets(
    staged_zones: DataFrame,
    min_baskets: int = 3,
    support_denominator: int = 1000,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find sets of two or more zones that are frequently explored in the same session.

    A set must appear in at least ``min_baskets`` sessions and have a support of at least ``1 / support_denominator``.
    """
    visits = filter_explored_zones(staged_zones, rules).dropna(subset=STAGING_KEY)
    baskets = checkpoint(
        visits.groupBy(*STAGING_KEY)
        .agg(F.collect_set("zone_name").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(min_baskets, -(-basket_count // support_denominator))

    # FPGrowth converts minSupport to a count by rounding up; subtracting 0.5 makes that count exactly min_count.
    model = FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, min_count)).fit(
        baskets
    )
    return model.freqItemsets.filter(F.size("items") >= 2).select(
        F.sort_array("items").alias("zone_names"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
        (F.col("freq") / basket_count).alias("support"),
    )
