"""Analytics jobs over the game events and staging tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from playledger.analytics import (
    anomalies,
    characters,
    economy,
    parties,
    population,
    progression,
    sketches,
    standings,
    travel,
    zone_sets,
)
from playledger.sources.layout import OutputLayout
from playledger.sources.tables import (
    read_dungeons,
    read_events,
    read_staging,
    read_table,
)
from playledger.warehouse.played import read_played_sessions


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and typical travel time for each pair of zones."""
    return travel.aggregate_zone_transitions(read_events(spark, data_dir))


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest route between each pair of zones, using observed transitions."""
    return travel.find_fastest_routes(read_events(spark, data_dir))


def zone_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kills and money earned relative to the time spent in each zone."""
    return travel.compute_zone_yield(read_events(spark, data_dir))


def top_items_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently looted items in each zone."""
    return travel.rank_items_by_zone(read_events(spark, data_dir))


def dungeon_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract individual dungeon runs with their duration and kill count."""
    return travel.extract_dungeon_runs(
        read_events(spark, data_dir), read_dungeons(spark, data_dir)
    )


def frequent_zone_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of zones frequently visited in the same session."""
    return zone_sets.mine_frequent_zone_sets(read_table(spark, data_dir, "stg_zones"))


def gold_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each character's income to quests, kills or other sources."""
    return economy.attribute_gold_sources(read_events(spark, data_dir))


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with a balance discrepancy at logout or since the previous session."""
    return economy.reconcile_gold_balances(read_events(spark, data_dir))


def economy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gold earned and spent by month and level band, with subtotals."""
    return economy.build_economy_rollup(read_played_sessions(spark, data_dir))


def level_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each character's level history with validity intervals, for point-in-time lookups."""
    history = progression.build_level_history(read_events(spark, data_dir))
    return OutputLayout(spark, output).analytics.publish(
        "level_history", {"level_history": history}
    )["level_history"]


def leveling_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the play time taken to gain each level."""
    return progression.compute_leveling_pace(read_events(spark, data_dir))


def level_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many new characters reach every tenth level, and the median days taken."""
    return progression.compute_level_milestones(read_played_sessions(spark, data_dir))


def adventure_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each character's daily totals, running totals and rolling kill rate."""
    return characters.compute_daily_progress(read_played_sessions(spark, data_dir))


def play_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each character's longest streak of play days and longest break."""
    return characters.compute_play_streaks(read_played_sessions(spark, data_dir))


def merged_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play time per character after merging duplicate and overlapping sessions."""
    return characters.compute_merged_playtime(read_played_sessions(spark, data_dir))


def idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active and idle time for each session."""
    return characters.compute_idle_time(read_events(spark, data_dir))


def character_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each character's dungeon visits, zones explored, and favourite zone and spell."""
    staging = read_staging(
        spark, data_dir, ["stg_zones", "stg_dungeons", "stg_combat_spells"]
    )
    return characters.build_character_overview(staging)


def demon_summon_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each character's summons, in total and by demon."""
    return characters.count_demon_summons(
        read_table(spark, data_dir, "stg_combat_spells")
    )


def weekly_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly top-ten leaderboards for kills, elite kills, quests and jumps."""
    return standings.build_weekly_leaderboards(read_played_sessions(spark, data_dir))


def character_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each character's percentile rank for play time, kills and quests."""
    return standings.compute_character_percentiles(
        read_played_sessions(spark, data_dir)
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 7- and 28-day active characters, new characters and play time per date."""
    return population.compute_daily_activity(read_played_sessions(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by first play week."""
    return population.compute_cohort_retention(read_played_sessions(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's peak number of concurrent sessions and when it occurred."""
    return population.compute_peak_concurrency(read_played_sessions(spark, data_dir))


def playtime_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate play time by weekday and hour for a heat map."""
    return population.compute_playtime_by_hour(read_played_sessions(spark, data_dir))


def dungeon_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dungeon visit, count other characters' visits to the same dungeon in overlapping sessions."""
    visits = read_table(spark, data_dir, "stg_dungeons")
    return population.count_overlapping_dungeon_visits(
        read_played_sessions(spark, data_dir), visits
    )


def field_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric session fields by week to expose missing or out-of-range values."""
    return anomalies.profile_field_drift(read_table(spark, data_dir, "stg_sessions"))


def session_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with an implausibly high kill rate for their level band."""
    return anomalies.find_session_outliers(read_played_sessions(spark, data_dir))


def party_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of characters who fight together."""
    return parties.find_party_components(read_events(spark, data_dir))


def party_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each character's PageRank in the party graph."""
    return parties.compute_party_pagerank(read_events(spark, data_dir))


def approx_zone_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a visitor sketch per zone and month, then estimate distinct visitors from the published sketches alone."""
    sketch_df = sketches.build_audience_sketches(
        read_table(spark, data_dir, "stg_zones")
    )
    published = OutputLayout(spark, output).analytics.publish(
        "approx_zone_audience", {"audience_summaries": sketch_df}
    )
    return sketches.estimate_zone_audience(published["audience_summaries"])


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-session time and count flyovers for each zone."""
    return sketches.estimate_duration_quantiles(
        read_table(spark, data_dir, "stg_zones")
    )


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent items in loot messages, with approximate counts."""
    return sketches.estimate_frequent_items(read_events(spark, data_dir))
