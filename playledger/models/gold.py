"""Impute gold earned for sessions in the period when client-side tracking was faulty."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import timestamp_ntz_lit
from playledger.functions.numbers import finite_or_null, weighted_sum
from playledger.rules import DEFAULT_RULES, Rules

PREDICTORS = (
    "session_duration",
    "start_level",
    "levels_gained",
    "kills",
    "elite_kills",
    "quests_turned_in",
    "items_looted",
    "alchemy_creations",
    "herb_gathering",
    "jump_count",
)


def backfill_gold(
    sessions: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate gold for the faulty period (``backfill``) and for valid holdout sessions from the cutoff on (``test``).

    Earnings scale multiplicatively with level and activity, so the model is a log-log ridge regression.
    """
    started_at = F.col("started_at")
    gold = F.col("gold_earned")
    is_faulty = started_at <= timestamp_ntz_lit(rules.gold_valid_after)
    is_valid = ~is_faulty & (finite_or_null(gold) > 0)
    estimate = _fit_gold_estimator(
        sessions.filter(is_valid & (started_at < timestamp_ntz_lit(cutoff)))
    )
    return sessions.filter(
        is_faulty | (is_valid & (started_at >= timestamp_ntz_lit(cutoff)))
    ).select(
        "character_name",
        started_at,
        "session_duration",
        F.when(is_faulty, "backfill").otherwise("test").alias("row_role"),
        F.when(~is_faulty, gold).alias("actual_gold"),
        estimate.alias("estimated_gold"),
    )


def _fit_gold_estimator(train_df: DataFrame) -> Column:
    label = F.log("gold_earned")
    log_features = [
        F.log1p(F.when(F.col(name) >= 0, F.col(name))) for name in PREDICTORS
    ]
    quantile_exprs = (
        F.percentile_approx(feature, [0.002, 0.5, 0.998]) for feature in log_features
    )
    min_label, max_label, *feature_quantiles = train_df.agg(
        F.min(label), F.max(label), *quantile_exprs
    ).first()
    if min_label == max_label:
        return F.lit(0.0) if min_label is None else F.exp(F.lit(min_label))

    # Impute missing values with the median and clip outliers to the lower and upper quantiles.
    features = [
        _clamp(F.coalesce(feature, F.lit(quantiles[1])), quantiles[0], quantiles[2])
        for feature, quantiles in zip(log_features, feature_quantiles, strict=True)
        if quantiles
    ]
    examples = train_df.select(
        array_to_vector(F.array(*features)).alias("features"), label.alias("label")
    )
    model = LinearRegression(regParam=1e-3, solver="normal").fit(examples)
    return F.exp(
        _clamp(
            weighted_sum(features, model.coefficients) + model.intercept,
            min_label,
            max_label,
        )
    )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
