"""Churn prediction for recently active characters."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.numbers import total, weighted_sum
from playledger.runtime import checkpoint

RECENT_DAYS = 28
CHURN_WINDOW_DAYS = 14
NUM_TRAINING_CUTOFFS = 7


def predict_churn(
    sessions: DataFrame, cutoff: date, num_training_cutoffs: int = NUM_TRAINING_CUTOFFS
) -> DataFrame:
    """Return the churn score and actual churn label for each character active shortly before the cutoff.

    The model is trained on ``num_training_cutoffs`` earlier weekly snapshots, which caps the labelled rows per
    character. The label window of the latest training snapshot ends just before ``cutoff``.
    """
    snapshots = checkpoint(_build_snapshots(sessions, cutoff, num_training_cutoffs))
    scoring_df = snapshots.filter(F.col("days_back") == 0)
    train_df = snapshots.filter(F.col("days_back") > 0).select(
        array_to_vector(F.col("signals")).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    num_examples, num_churned = train_df.agg(F.count("*"), total("label")).first()
    if 0 < num_churned < num_examples:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(train_df)
        features = [F.col("signals")[index] for index in range(model.numFeatures)]
        score = 1 / (
            1 + F.exp(-weighted_sum(features, model.coefficients) - model.intercept)
        )
    else:
        score = F.lit((num_churned + 1) / (num_examples + 2))
    return scoring_df.select(
        "character_name", "recent_sessions", "churned", score.alias("churn_score")
    )


def _build_snapshots(
    sessions: DataFrame, cutoff: date, num_training_cutoffs: int
) -> DataFrame:
    """Build point-in-time features and churn labels per recently active character and ``days_back`` from the cutoff."""
    age_days = F.col("days_before_cut") - F.col("days_back")

    def count_sessions_within(days: int) -> Column:
        return total(F.when(age_days.between(1, days), F.col("sessions")))

    recency = F.min(F.when(age_days > 0, age_days))
    tenure = F.max(age_days)
    lifetime_sessions = total(F.when(age_days > 0, F.col("sessions")))
    estimated_missed_sessions = recency * lifetime_sessions / (tenure - recency + 7)
    features = (
        recency,
        tenure,
        lifetime_sessions,
        estimated_missed_sessions,
        *map(count_sessions_within, (7, 14, RECENT_DAYS)),
    )
    return (
        sessions.withColumn(
            "days_before_cut",
            F.datediff(F.lit(cutoff), F.col("started_at").cast("date")),
        )
        .groupBy("character_name", "days_before_cut")
        .agg(F.count("*").alias("sessions"))
        .withColumn(
            "days_back",
            F.explode(
                F.lit(
                    [
                        0,
                        *(
                            CHURN_WINDOW_DAYS + 7 * week
                            for week in range(num_training_cutoffs)
                        ),
                    ]
                )
            ),
        )
        .groupBy("character_name", "days_back")
        .agg(
            count_sessions_within(RECENT_DAYS).alias("recent_sessions"),
            (~F.bool_or(age_days.between(1 - CHURN_WINDOW_DAYS, 0))).alias("churned"),
            F.array(*map(F.log1p, features)).alias("signals"),
        )
        .filter(F.col("recent_sessions") > 0)
    )
