"""Build the full 19-field session record, or individual metrics for jobs that only need a subset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import format_start_time, from_epoch
from playledger.functions.events import is_tracked
from playledger.functions.maps import format_map
from playledger.functions.numbers import try_cast_long
from playledger.operators.timeline import previous_value, scan, sum_before
from playledger.rules import COPPER_PER_GOLD, DEFAULT_RULES, Rules
from playledger.runtime import checkpoint, materialize
from playledger.schemas import SESSION_RECORD
from playledger.sessions import measures
from playledger.sessions.fold import (
    CHARACTER_KEY,
    EVENT_ORDER,
    SESSION_KEY,
    Measure,
    combine_measures,
    get_session_readings,
    compute_session_totals,
)

MAP_FIELDS = (
    "zone_durations",
    "zones_visited",
    "spell_combat_count",
    "spell_profession_count",
)

_KEY = ("login_seq", "character_name")


def record_measure(rules: Rules) -> Measure:
    """Combine all measures needed for a session record."""
    return combine_measures(
        measures.progress_measure(),
        measures.kills(rules),
        measures.money_measure(),
        measures.loot_measure(rules),
        measures.jump_measure(),
        measures.zone_stay_measure(),
        measures.combat_cast_measure(rules),
        measures.profession_cast_measure(rules),
    )


def build_session_records(
    events: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one record per finished session, with ``login_seq`` as the first column."""
    enriched_events = measures.with_catalog_names(events, catalog, rules)
    return assemble_records(
        _aggregate_by_zone(enriched_events, record_measure(rules)), rules
    )


def assemble_records(zone_totals: DataFrame, rules: Rules) -> DataFrame:
    """Roll up ``record_measure`` totals per session and ``zone_name`` into session records."""
    amount_columns = [
        name for name in zone_totals.columns if name not in (*SESSION_KEY, "zone_name")
    ]
    return (
        zone_totals.groupBy(*SESSION_KEY)
        .agg(
            *(try_cast_long(F.sum(name)).alias(name) for name in amount_columns),
            _collect_zone_map(F.col("dwell_seconds")).alias("zone_durations"),
            _collect_zone_map(F.when(F.col("entries") > 0, True)).alias(
                "zones_visited"
            ),
        )
        .withColumns(
            {
                **_gold_columns(),
                "start_text": format_start_time(F.col("login_second")),
                "herb_gathering": measures.cast_total(
                    "profession", rules.profession_spells
                ),
                "spell_combat_count": measures.cast_counters(
                    "combat", rules.combat_spells
                ),
                "spell_profession_count": measures.cast_counters(
                    "profession", rules.profession_spells
                ),
            }
        )
        .select("login_seq", *SESSION_RECORD.names)
    )


def format_map_columns(records: DataFrame) -> DataFrame:
    """Format the four map columns as readable strings so they can be compared, grouped and exported."""
    return records.withColumns({name: format_map(F.col(name)) for name in MAP_FIELDS})


def sessionize(events: DataFrame) -> DataFrame:
    """Return tracked in-session events with a per-character session number and a per-session event number."""
    tracked_measure = Measure(
        is_tracked(), readings={"event_name": F.col("event_name")}
    )
    session_events = materialize(
        get_session_readings(events, tracked_measure).drop("ended_by", "is_logout")
    )

    # Number the logins first, then forward-fill each number to the other events in the session.
    logins = scan(
        session_events.filter("is_login"),
        CHARACTER_KEY,
        EVENT_ORDER,
        {"earlier_logins": sum_before(F.lit(1))},
    )
    combined_events = checkpoint(logins).unionByName(
        session_events.filter(~F.col("is_login")), allowMissingColumns=True
    )
    lookbacks = {
        "earlier_sessions": previous_value(F.col("earlier_logins")),
        "earlier_events": sum_before(F.lit(1)),
    }
    return scan(combined_events, ["login_seq"], EVENT_ORDER, lookbacks).select(
        "seq",
        "character_name",
        "event_name",
        "login_seq",
        (F.coalesce("earlier_logins", "earlier_sessions") + 1).alias("session_no"),
        (F.col("earlier_events") + 1).alias("event_no"),
        (F.col("second") - F.col("login_second")).alias("elapsed_seconds"),
    )


def compute_progress(events: DataFrame) -> DataFrame:
    """Compute start time, duration, starting level, levels gained and quests turned in per session."""
    measure = measures.progress_measure()
    return compute_session_totals(events, measure).select(
        *_KEY, from_epoch(F.col("login_second")).alias("started_at"), *measure.amounts
    )


def compute_gold_flow(events: DataFrame) -> DataFrame:
    """Compute gold earned, gold spent and net change per session.

    Net change is the logout balance minus the login balance, so it can differ from earned minus spent.
    """
    return compute_session_totals(events, measures.money_measure()).select(
        *_KEY, *(gold.alias(name) for name, gold in _gold_columns().items())
    )


def count_kills(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the player's kills and elite kills per session."""
    return compute_session_totals(events, measures.kills(rules)).drop("login_second")


def count_loot_and_crafting(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count items looted and alchemy items crafted per session."""
    return compute_session_totals(events, measures.loot_measure(rules)).drop(
        "login_second"
    )


def count_jumps(events: DataFrame) -> DataFrame:
    """Count jumps per session."""
    return compute_session_totals(events, measures.jump_measure()).drop("login_second")


def count_combat_spells(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count casts per session and tracked combat spell, omitting spells with no casts."""
    counters = measures.cast_counters("combat", rules.combat_spells)
    totals = compute_session_totals(events, measures.combat_cast_measure(rules))
    return totals.select(*_KEY, F.explode(counters).alias("spell_name", "spell_count"))


def count_herbs_gathered(
    events: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count herbs gathered per session."""
    totals = compute_session_totals(
        measures.with_catalog_names(events, catalog, rules),
        measures.profession_cast_measure(rules),
    )
    return totals.select(
        *_KEY,
        measures.cast_total("profession", rules.profession_spells).alias(
            "herb_gathering"
        ),
    )


def compute_zone_dwell(events: DataFrame) -> DataFrame:
    """Compute dwell time in seconds per session and zone, summed across visits."""
    zone_totals = _aggregate_by_zone(events, measures.zone_stay_measure()).filter(
        F.col("dwell_seconds").isNotNull()
    )
    return zone_totals.select(
        *_KEY, "zone_name", F.col("dwell_seconds").alias("duration_seconds")
    )


def get_zones_entered(events: DataFrame) -> DataFrame:
    """Return the named zones entered in each session. The login zone is included only if it is re-entered."""
    return (
        _aggregate_by_zone(events, measures.zone_stay_measure())
        .filter(F.col("entries") > 0)
        .select(*_KEY, "zone_name")
    )


def _aggregate_by_zone(events: DataFrame, measure: Measure) -> DataFrame:
    zone = measures.current_stay()["zone_name"].alias("zone_name")
    sums = (F.sum(amount).alias(name) for name, amount in measure.amounts.items())
    return get_session_readings(events, measure).groupBy(*SESSION_KEY, zone).agg(*sums)


def _collect_zone_map(value: Column) -> Column:
    entry = F.when(value.isNotNull(), F.struct("zone_name", value))
    return F.map_from_entries(F.sort_array(F.collect_list(entry)))


def _gold_columns() -> dict[str, Column]:
    return {
        "gold_earned": F.col("copper_earned") / COPPER_PER_GOLD,
        "gold_spent": F.col("copper_spent") / COPPER_PER_GOLD,
        "gold_net_change": F.try_subtract("logout_copper", "login_copper")
        / COPPER_PER_GOLD,
    }
