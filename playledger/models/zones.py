"""Next-zone prediction and zone visit forecasting."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.analytics.travel import extract_zone_moves
from playledger.functions.clock import epoch_seconds, timestamp_ntz_lit
from playledger.functions.numbers import total
from playledger.operators.joins import lookup_join
from playledger.runtime import checkpoint
from playledger.warehouse.played import filter_valid_start

# Fallback predictions for when the training data contains no moves.
_UNKNOWN_ZONES = ["Unknown zone", "Another unknown zone"]

# Candidate decay half-lives in days. The first is the default when there is too little history to select one.
_HALF_LIVES = (14, 28, 7, 3.5)


def predict_next_zone(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict the destination of each move on or after the cutoff using a Markov chain trained on earlier moves.

    For origin zones with no departures in the training data, fall back to the most frequent destination other than
    the origin.
    """
    moves = checkpoint(extract_zone_moves(events))
    is_before_cutoff = F.col("second") < epoch_seconds(timestamp_ntz_lit(cutoff))
    transition_counts = checkpoint(
        moves.filter(is_before_cutoff)
        .groupBy("from_zone", "to_zone")
        .agg(F.count("*").alias("moves"))
    )

    arrivals = transition_counts.select("to_zone", "moves").union(
        transition_counts.select("from_zone", F.lit(0))
    )
    top_destinations = (
        arrivals.groupBy("to_zone")
        .agg(F.sum("moves").alias("moves"))
        .orderBy(F.desc("moves"), "to_zone")
        .take(2)
    )
    fallback = F.array_remove(
        F.lit([row.to_zone for row in top_destinations] + _UNKNOWN_ZONES),
        F.col("from_zone"),
    )[0]
    most_likely_zone = F.min_by("to_zone", F.struct(-F.col("moves"), "to_zone"))
    predictions_by_origin = transition_counts.groupBy("from_zone").agg(
        most_likely_zone.alias("guess")
    )
    return lookup_join(
        moves.filter(~is_before_cutoff), predictions_by_origin, ["from_zone"]
    ).select(
        "seq",
        "character_name",
        "from_zone",
        "to_zone",
        F.coalesce("guess", fallback).alias("predicted_zone"),
    )


def forecast_zone_visits(
    staged_zones: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily visits from the cutoff as each zone's exponentially weighted level times a global weekday factor."""
    day, visits = F.col("day"), F.col("visits")
    daily_visits = checkpoint(
        filter_valid_start(staged_zones.filter(F.col("zone_name") != ""))
        .groupBy(
            "zone_name",
            F.datediff(F.col("started_at").cast("date"), F.lit(cutoff)).alias("day"),
        )
        .agg(F.count("*").alias("visits"))
    )
    decay = _select_best_decay(daily_visits.filter(day < 0), horizon_days)
    weighted_visits = F.sum(F.when(day < 0, visits * F.pow(F.lit(decay), -day)))
    weekday = F.pmod(day, F.lit(7))
    weekday_stats = (
        daily_visits.filter(day < 0)
        .groupBy(weekday)
        .agg(weighted_visits, F.min(day))
        .collect()
    )
    weekday_factors = _compute_weekday_factors(weekday_stats, decay)

    actual_visits = F.array(
        *(
            total(F.when(day == day_offset, visits))
            for day_offset in range(horizon_days)
        )
    )
    return (
        daily_visits.groupBy("zone_name")
        .agg(weighted_visits.alias("level"), actual_visits.alias("actual"))
        .filter(F.col("level").isNotNull())
        .select(
            "zone_name", "level", F.posexplode("actual").alias("day", "actual_visits")
        )
        .select(
            "zone_name",
            F.date_add(F.lit(cutoff), day).alias("forecast_date"),
            "actual_visits",
            (F.col("level") * F.lit(weekday_factors)[weekday]).alias("forecast_visits"),
        )
    )


def _select_best_decay(history: DataFrame, horizon_days: int) -> float:
    """Select the daily decay factor by backtesting zone visit shares on the last ``horizon_days`` of history.

    Sparse data needs a long half-life to smooth out noise; with more data, a short one tracks zone trends better.
    """
    day, visits = F.col("day"), F.col("visits")
    decays = [0.5 ** (1 / half_life) for half_life in _HALF_LIVES]
    levels = {
        f"level_{index}": F.when(
            day < -horizon_days, visits * F.pow(F.lit(decay), -day)
        )
        for index, decay in enumerate(decays)
    }
    measures = {"actual": F.when(day >= -horizon_days, visits), **levels}
    zone_totals = history.groupBy("zone_name").agg(
        *(total(measure).alias(name) for name, measure in measures.items())
    )
    grand_totals = zone_totals.agg(
        *(total(name).alias(name) for name in measures)
    ).first()
    if not all(grand_totals):
        return decays[0]
    shares = {name: F.col(name) / grand_totals[name] for name in measures}
    errors = zone_totals.agg(
        *(F.sum(F.abs(shares[name] - shares["actual"])) for name in levels)
    ).first()
    return decays[np.argmin(errors)]


def _compute_weekday_factors(
    weekday_stats: list[tuple[int, float, int]], decay: float
) -> list[float]:
    """Return each weekday's weighted mean visits divided by total weighted visits. Days with no visits count as zero."""
    weighted_visits = np.zeros(7)
    for weekday, visits, _ in weekday_stats:
        weighted_visits[weekday] = visits
    if not weighted_visits.any():
        return weighted_visits.tolist()
    day_offsets = np.arange(min(first_day for _, _, first_day in weekday_stats), 0)
    weighted_days = np.bincount(day_offsets % 7, decay**-day_offsets, minlength=7)
    default_factors = np.full(7, 1 / weighted_days.sum())
    shares = weighted_visits / weighted_visits.sum()
    return np.divide(
        shares, weighted_days, out=default_factors, where=weighted_days > 0
    ).tolist()
