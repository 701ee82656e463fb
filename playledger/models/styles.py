"""Play style clustering using k-means on hourly activity rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playledger.functions.clock import per_hour
from playledger.functions.numbers import weighted_sum, to_wide_decimal
from playledger.runtime import checkpoint

RATES = {
    "kills_per_hour": "kills",
    "elite_kills_per_hour": "elite_kills",
    "quests_per_hour": "quests_turned_in",
    "herbs_per_hour": "herb_gathering",
    "crafts_per_hour": "alchemy_creations",
    "jumps_per_hour": "jump_count",
}


def cluster_play_styles(
    sessions: DataFrame, num_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Return each character's hourly rates and cluster ``style_id``. Log scaling dampens outliers from scripted play."""

    def compute_hourly_rate(counter_col: str) -> Column:
        return per_hour(
            F.sum(F.greatest(F.col(counter_col).cast("double"), F.lit(0))),
            F.sum(to_wide_decimal("session_duration")),
        )

    def compute_stats(value: Column) -> Column:
        has_variance = F.min(value) < F.max(value)
        return F.struct(
            F.avg(value).alias("mean"),
            F.when(has_variance, F.stddev_pop(value)).alias("sd"),
        )

    def standardize(value: Column, stats: Row) -> Column:
        return (value - stats.mean) / stats.sd if stats.sd else F.lit(0.0)

    rates = checkpoint(
        sessions.groupBy("character_name").agg(
            *(compute_hourly_rate(c).alias(name) for name, c in RATES.items())
        )
    )
    log_rates = [F.log1p(name) for name in RATES]
    feature_stats = rates.agg(*map(compute_stats, log_rates)).first()
    if not any(stats.sd for stats in feature_stats):
        return rates.withColumn("style_id", F.lit(0))
    features = list(map(standardize, log_rates, feature_stats))
    model = KMeans(k=num_clusters, seed=seed, tol=1e-2).fit(
        rates.select(array_to_vector(F.array(*features)).alias("features"))
    )

    # Squared distance to each centroid, omitting the feature vector's squared norm, which is the same for all of them.
    centroids = model.clusterCenters()
    distances = F.array(
        *(
            weighted_sum(features, -2 * centroid) + float(centroid @ centroid)
            for centroid in centroids
        )
    )
    return rates.withColumn(
        "style_id",
        (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
    )
