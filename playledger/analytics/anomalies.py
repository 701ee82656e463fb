"""Anomaly detection on staged data: field drift profiling and session outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import HOUR, parse_start_time, week_start
from playledger.functions.numbers import (
    finite_or_null,
    level_band,
    try_cast_long,
    to_wide_decimal,
)
from playledger.operators.joins import lookup_join
from playledger.operators.ranking import MEDIAN, exact_quantiles
from playledger.runtime import materialize
from playledger.schemas import STAGING, TEXT

NUMERIC_FIELDS = tuple(
    field.name for field in STAGING["stg_sessions"] if field.dataType != TEXT
)


def profile_field_drift(staged_sessions: DataFrame) -> DataFrame:
    """Profile each numeric field by week: null, zero and negative counts, and the min and max of finite values."""

    def build_field_profile(field_name: str) -> Column:
        value = F.col(field_name)
        return F.struct(
            F.lit(field_name).alias("field_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(value == 0).alias("zero_count"),
            F.count_if(value < 0).alias("negative_count"),
            F.min(finite_or_null(value.cast("double"))).alias("min_value"),
            F.max(finite_or_null(value.cast("double"))).alias("max_value"),
        )

    week = F.coalesce(
        week_start(parse_start_time(F.col("start_text"))).cast("string"),
        F.lit("unknown"),
    )
    return (
        staged_sessions.groupBy(week.alias("week_label"))
        .agg(F.array(*map(build_field_profile, NUMERIC_FIELDS)).alias("profiles"))
        .select("week_label", F.inline("profiles"))
    )


def find_session_outliers(sessions: DataFrame, mad_threshold: int = 6) -> DataFrame:
    """Find sessions whose hourly kills exceed the level band median by over ``mad_threshold`` median absolute deviations."""

    def with_band_median(df: DataFrame, value: Column, output_col: str) -> DataFrame:
        medians = exact_quantiles(
            df.withColumn("value", value), ["level_band"], "value", {output_col: MEDIAN}
        )
        return lookup_join(
            df, materialize(medians.select("level_band", output_col)), ["level_band"]
        )

    scaled_kills = to_wide_decimal("kills") * HOUR
    duration = F.col("session_duration")
    rate = try_cast_long(
        F.when(duration > 0, (scaled_kills - F.pmod(scaled_kills, duration)) / duration)
    )
    kill_rates = sessions.select(
        "character_name",
        "started_at",
        level_band(F.col("start_level")).alias("level_band"),
        rate.alias("kill_rate"),
    ).dropna()
    deviation = F.try_subtract("kill_rate", "band_median")
    rates_with_median = with_band_median(kill_rates, F.col("kill_rate"), "band_median")
    rates_with_mad = with_band_median(
        rates_with_median,
        try_cast_long(F.abs(to_wide_decimal(deviation))),
        "band_deviation",
    )
    return rates_with_mad.filter(
        deviation > mad_threshold * to_wide_decimal("band_deviation")
    )
