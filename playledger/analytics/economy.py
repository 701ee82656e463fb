"""Gold analytics: income attribution, balance reconciliation and rollups of earnings and spending."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import timestamp_ntz_lit, format_month, per_hour
from playledger.functions.events import is_combat, is_event
from playledger.functions.numbers import (
    finite_or_null,
    level_band,
    try_cast_long,
    total,
    to_wide_decimal,
)
from playledger.operators.timeline import previous_value, scan
from playledger.rules import DEFAULT_RULES, PARTY_KILL, QUEST, Rules
from playledger.runtime import checkpoint
from playledger.sessions import measures
from playledger.sessions.fold import (
    CHARACTER_KEY,
    Measure,
    combine_measures,
    get_session_readings,
    compute_session_totals,
)


def attribute_gold_sources(events: DataFrame, max_lag_seconds: int = 15) -> DataFrame:
    """Attribute each character's income to the last ``quest`` or ``kill`` within ``max_lag_seconds``, else ``other``."""
    cause = F.col("cause")
    cause_measure = Measure(
        is_event(QUEST) | is_combat(PARTY_KILL),
        readings={
            "cause": F.when(is_event(QUEST), "quest").when(
                is_combat(PARTY_KILL), "kill"
            )
        },
        looks={
            "last_cause": previous_value(
                F.when(
                    F.col("is_login") | cause.isNotNull(), F.struct("cause", "second")
                )
            )
        },
    )
    money_measure = measures.money_measure()
    income = money_measure.amounts["copper_earned"]
    recent_cause = F.when(
        F.col("second") - F.col("last_cause.second") <= max_lag_seconds,
        F.col("last_cause.cause"),
    )
    return (
        get_session_readings(events, combine_measures(money_measure, cause_measure))
        .filter(income > 0)
        .groupBy(
            "character_name",
            F.coalesce(recent_cause, F.lit("other")).alias("income_source"),
        )
        .agg(
            F.count("*").alias("rise_count"),
            try_cast_long(F.sum(income)).alias("copper_earned"),
        )
    )


def reconcile_gold_balances(events: DataFrame) -> DataFrame:
    """Find sessions with a balance discrepancy: logout vs. tracked, or login vs. the previous session's tracked."""
    session_key = ["login_seq", "character_name"]
    tracked_balance = F.col("tracked_copper")
    sessions = checkpoint(
        compute_session_totals(events, measures.money_measure()).drop(
            "copper_earned", "copper_spent"
        )
    )
    return (
        scan(
            sessions,
            CHARACTER_KEY,
            ["login_second", "login_seq"],
            {"before": previous_value(F.struct(tracked_balance))},
        )
        .select(
            *session_key,
            F.try_subtract("logout_copper", tracked_balance).alias("logout_gap_copper"),
            F.try_subtract("login_copper", "before.tracked_copper").alias(
                "offline_gap_copper"
            ),
        )
        .filter((F.col("logout_gap_copper") != 0) | (F.col("offline_gap_copper") != 0))
    )


def build_economy_rollup(
    sessions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate gold earned and spent since the tracking fix by month and level band. Subtotals are labelled ``all``."""
    total_earned = total(finite_or_null(F.col("gold_earned")))
    dimensions = {
        "month_label": format_month(F.col("started_at")),
        "level_band": F.coalesce(
            level_band(F.col("start_level")).cast("string"), F.lit("unknown")
        ),
    }
    return (
        sessions.filter(F.col("started_at") > timestamp_ntz_lit(rules.gold_valid_after))
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            F.count("*").alias("session_count"),
            F.count_distinct("character_name").alias("character_count"),
            total_earned.alias("gold_earned"),
            total(finite_or_null(F.col("gold_spent"))).alias("gold_spent"),
            per_hour(total_earned, F.sum(to_wide_decimal("session_duration"))).alias(
                "earned_per_hour"
            ),
        )
        .fillna("all", subset=list(dimensions))
    )
