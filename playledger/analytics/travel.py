"""Travel analytics: zone transitions, fastest routes, dungeon runs and per-zone yield."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.chat import item_name
from playledger.functions.clock import from_epoch, per_hour
from playledger.functions.events import event_epoch_seconds, is_event, is_own_drop
from playledger.functions.numbers import try_cast_long, indicator, total
from playledger.operators.graph import shortest_paths
from playledger.operators.ranking import MEDIAN, exact_quantiles, top_n_per_group
from playledger.operators.timeline import previous_value, scan, sum_before
from playledger.rules import DEFAULT_RULES, LOGIN, LOGOUT, ZONE_CHANGE, Rules
from playledger.runtime import checkpoint
from playledger.sessions import measures
from playledger.sessions.fold import (
    CHARACTER_KEY,
    EVENT_ORDER,
    combine_measures,
    get_session_readings,
    sum_amounts,
)
from playledger.warehouse.staging import filter_dungeons

ZONE_PAIR_KEYS = ["from_zone", "to_zone"]


def extract_zone_moves(events: DataFrame) -> DataFrame:
    """Return direct moves from one named zone to another, with the ``seconds`` spent in the origin zone."""
    zone_events = events.filter(is_event(LOGIN, LOGOUT, ZONE_CHANGE)).select(
        "character_name",
        event_epoch_seconds().alias("second"),
        "seq",
        is_event(ZONE_CHANGE).alias("is_change"),
        F.when(~is_event(LOGOUT), F.nullif("zone_name", F.lit(""))).alias("zone"),
    )
    return (
        scan(
            zone_events,
            CHARACTER_KEY,
            EVENT_ORDER,
            {"before": previous_value(F.struct("zone", "second"))},
            distinct=True,
        )
        .filter(F.col("is_change") & (F.col("zone") != F.col("before.zone")))
        .select(
            "character_name",
            *EVENT_ORDER,
            F.col("before.zone").alias("from_zone"),
            F.col("zone").alias("to_zone"),
            (F.col("second") - F.col("before.second")).alias("seconds"),
        )
    )


def aggregate_zone_transitions(events: DataFrame) -> DataFrame:
    """Compute move count, distinct characters, share of outbound moves and median duration per ordered zone pair."""
    moves = checkpoint(extract_zone_moves(events))
    character_counts = moves.groupBy(*ZONE_PAIR_KEYS).agg(
        F.count_distinct("character_name").alias("character_count")
    )
    return (
        exact_quantiles(moves, ZONE_PAIR_KEYS, "seconds", {"median_seconds": MEDIAN})
        .join(character_counts, ZONE_PAIR_KEYS)
        .select(
            *ZONE_PAIR_KEYS,
            F.col("row_count").alias("move_count"),
            "character_count",
            (
                F.col("row_count")
                / F.sum("row_count").over(Window.partitionBy("from_zone"))
            ).alias("move_share"),
            "median_seconds",
        )
    )


def find_fastest_routes(events: DataFrame) -> DataFrame:
    """Find all-pairs shortest paths between zones, weighting each edge by its median move duration."""
    edges = exact_quantiles(
        extract_zone_moves(events), ZONE_PAIR_KEYS, "seconds", {"cost": MEDIAN}
    ).select(*ZONE_PAIR_KEYS, "cost")
    return shortest_paths(edges.toDF("origin", "target", "cost")).toDF(
        *ZONE_PAIR_KEYS, "route_seconds", "hops"
    )


def compute_zone_yield(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate time spent, kills and money earned per named zone."""
    measure = combine_measures(
        measures.zone_stay_measure(), measures.kills(rules), measures.money_measure()
    )
    zone = measures.current_stay()["zone_name"]
    return (
        get_session_readings(events, measure)
        .filter(zone != "")
        .groupBy(zone.alias("zone_name"))
        .agg(
            *(
                try_cast_long(total(amount)).alias(name)
                for name, amount in measure.amounts.items()
            )
        )
        .select(
            "zone_name",
            F.col("stay_seconds").alias("total_seconds"),
            "kills",
            "copper_earned",
            per_hour(F.col("copper_earned"), F.col("stay_seconds")).alias(
                "copper_per_hour"
            ),
        )
    )


def rank_items_by_zone(events: DataFrame, size: int = 10) -> DataFrame:
    """Return the top items per zone by drop count, attributing each drop to the character's last reported zone."""
    zone_and_loot_events = events.filter(
        is_event(LOGIN, ZONE_CHANGE) | is_own_drop()
    ).select(
        "character_name",
        event_epoch_seconds().alias("second"),
        "seq",
        F.when(is_event(LOGIN, ZONE_CHANGE), F.coalesce("zone_name", F.lit(""))).alias(
            "announced"
        ),
        F.when(is_own_drop(), item_name(F.col("message"))).alias("item_name"),
    )
    drop_counts = (
        scan(
            zone_and_loot_events,
            CHARACTER_KEY,
            EVENT_ORDER,
            {"zone_name": previous_value(F.col("announced"))},
            distinct=True,
        )
        .filter(F.col("item_name").isNotNull() & (F.col("zone_name") != ""))
        .groupBy("zone_name", "item_name")
        .agg(
            F.count("*").alias("drop_count"),
            F.count_distinct("character_name").alias("character_count"),
        )
    )
    ranked = top_n_per_group(
        drop_counts,
        ["zone_name"],
        [F.desc("drop_count"), "item_name"],
        size,
        "item_rank",
    )
    return ranked.select(
        "zone_name", "item_rank", "item_name", "drop_count", "character_count"
    )


def extract_dungeon_runs(
    events: DataFrame, dungeons: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per continuous dungeon run in a session. Repeated zone events for the dungeon don't split it."""
    measure = combine_measures(measures.zone_stay_measure(), measures.kills(rules))
    stay = measures.current_stay()
    is_exit = F.col("is_logout") | (
        F.col("is_zone_change") & ~F.col("zone_name").eqNullSafe(F.col("dungeon_name"))
    )
    readings = get_session_readings(events, measure).withColumn(
        "dungeon_name", stay["zone_name"]
    )
    stays = checkpoint(
        filter_dungeons(readings, dungeons, "dungeon_name")
        .groupBy(
            "character_name",
            "dungeon_name",
            stay["second"].alias("entry_second"),
            stay["seq"].alias("entry_seq"),
        )
        .agg(*sum_amounts(measure), F.sum(indicator(is_exit)).alias("exits"))
    )
    partition_keys = ["character_name", "dungeon_name"]
    order_cols = ["entry_second", "entry_seq"]
    return (
        scan(
            stays,
            partition_keys,
            order_cols,
            {"earlier_runs": sum_before(F.col("exits"))},
        )
        .groupBy(*partition_keys, (F.col("earlier_runs") + 1).alias("run_no"))
        .agg(
            F.min(F.struct(*order_cols))["entry_seq"].alias("entry_seq"),
            from_epoch(F.min("entry_second")).alias("entered_at"),
            F.sum("stay_seconds").alias("run_seconds"),
            F.sum("kills").alias("kills"),
        )
        .select(
            "entry_seq", *partition_keys, "run_no", "entered_at", "run_seconds", "kills"
        )
    )
