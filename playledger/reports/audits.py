"""Data quality audits for the five reports: what their filters exclude and whether their backfills are reliable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import timestamp_ntz_lit, week_start
from playledger.functions.numbers import finite_or_null, indicator, total
from playledger.reports.dashboard import exclude_dungeons, with_herb_casts
from playledger.rules import DEFAULT_RULES, Rules
from playledger.sources.tables import Tables
from playledger.warehouse.production import SESSION_KEY


def summarize_exclusions(production: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize, per character, the short sessions, untrusted gold and flyovers excluded from the reports.

    Levels gained in short sessions explain why the totals report can show a lower level than the game does. Flyovers
    are short zone visits; dungeon visits don't count, because the dungeon report includes them. Non-finite gold values
    are ignored.
    """
    duration = F.col("session_duration_seconds")
    is_short = duration.isNull() | (duration <= rules.min_session_seconds)
    is_untrusted = F.isnull("session_date_time") | (
        F.col("session_date_time") <= timestamp_ntz_lit(rules.gold_valid_after)
    )
    session_metrics = production["session_data"].select(
        "character_name",
        indicator(~is_short).alias("reported_sessions"),
        indicator(~is_short & is_untrusted).alias("zeroed_gold_sessions"),
        *(
            F.when(~is_short & is_untrusted, finite_or_null(F.col(gold_col))).alias(
                f"zeroed_{gold_col}"
            )
            for gold_col in ("gold_earned", "gold_spent")
        ),
        indicator(is_short).alias("short_sessions"),
        F.when(is_short, F.col("monster_kills")).alias("unreported_kills"),
        F.when(is_short, F.col("levels_gained")).alias("unreported_levels"),
    )
    flyover_metrics = (
        exclude_dungeons(production["session_zones"], production)
        .filter(F.col("duration_seconds") <= rules.min_zone_seconds)
        .select(
            "character_name",
            F.lit(1).alias("flyovers"),
            F.col("duration_seconds").alias("flyover_seconds"),
        )
    )
    metrics = session_metrics.unionByName(
        flyover_metrics, allowMissingColumns=True
    ).dropna(subset="character_name")
    return metrics.groupBy("character_name").agg(
        *(total(name).alias(name) for name in metrics.columns[1:])
    )


def audit_herb_counters(production: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reconcile herb counters against profession casts for reported sessions, by week.

    The reports fall back to profession casts when a client has no herb counter, which is valid only if the two agree
    in sessions that have both. Casts are keyed only by character and start time, so records sharing that key are
    aggregated into one session; ``repeated_sessions`` counts these cases. Records with no start time can't be joined
    to casts and are excluded.
    """
    counter = F.col("counter")
    casts = F.col("herb_casts")
    sessions = (
        production["session_data"]
        .dropna(subset=SESSION_KEY)
        .groupBy(*SESSION_KEY)
        .agg(
            F.when(
                F.count("herbs_gathered") == F.count("*"), F.sum("herbs_gathered")
            ).alias("counter"),
            F.count("*").alias("records"),
            F.max("session_duration_seconds").alias("longest"),
        )
        .filter(F.col("longest") > rules.min_session_seconds)
    )
    counts_match = counter == F.coalesce(casts, F.lit(0))
    return (
        with_herb_casts(sessions, production, rules)
        .groupBy(week_start(F.col("session_date_time")).alias("week_start"))
        .agg(
            F.count_if(counts_match).alias("agreeing_sessions"),
            F.count_if(~counts_match).alias("disagreeing_sessions"),
            F.count_if(counter.isNull() & casts.isNotNull()).alias(
                "backfilled_sessions"
            ),
            F.count_if(counter.isNull() & casts.isNull()).alias("unknown_sessions"),
            total(F.when(counter.isNull(), casts)).alias("backfilled_herbs"),
            F.count_if(F.col("records") > 1).alias("repeated_sessions"),
        )
    )
