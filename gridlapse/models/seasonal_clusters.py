"""K-means clustering of counties by their monthly rates of significant outages."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    lit,
    sqrt,
    zip_with,
)

from gridlapse.config import SIGNIFICANT_SHARE
from gridlapse.functions.numbers import percent
from gridlapse.operators.frames import top_k
from gridlapse.operators.panel import is_significant
from gridlapse.runtime import map_concurrently, materialize

_MONTHS = range(1, 13)
_PROFILES_PER_TASK = 10_000

# K-means finds a local optimum, so keep the best of several random initialisations.
_STARTS = 4
_ATTEMPTS = 10
_MAX_STEPS = 200


def build_seasonal_profiles(
    county_days: DataFrame, share: float = SIGNIFICANT_SHARE
) -> DataFrame:
    """Build each county's `profile`: the percentage of significant days in each calendar month."""
    month_filters = [col("month") == month for month in _MONTHS]
    significant = is_significant(share)
    rates = [
        percent(count_if(in_month & significant), count_if(in_month))
        for in_month in month_filters
    ]
    return county_days.groupBy("fips_code").agg(array(*rates).alias("profile"))


def _assign_clusters(distinct_profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Assign a `cluster` to each distinct profile, with all `k` clusters non-empty if possible."""
    n_profiles = distinct_profiles.count()
    if n_profiles <= k:
        return top_k(distinct_profiles, k, ["profile"]).withColumn(
            "cluster", col("rank") - 1
        )
    # K-means samples initial centroids per partition, so partitioning and row order must depend
    # only on the data.
    points = materialize(
        distinct_profiles.repartition(2 + n_profiles // _PROFILES_PER_TASK, "profile")
        .sortWithinPartitions("profile")
        .withColumn("features", array_to_vector("profile"))
    )

    def fit(run_seed: int) -> KMeansModel:
        columns = {"weightCol": "counties", "predictionCol": "cluster"}
        return KMeans(k=k, seed=run_seed, maxIter=_MAX_STEPS, tol=1e-9, **columns).fit(
            points
        )

    def is_valid_fit(model: KMeansModel) -> bool:
        n_nonempty = sum(map(bool, model.summary.clusterSizes))
        return n_nonempty == k and model.summary.numIter < _MAX_STEPS

    for first_seed in range(seed, seed + _ATTEMPTS * _STARTS, _STARTS):
        models = map_concurrently(
            points.sparkSession, fit, range(first_seed, first_seed + _STARTS)
        )
        if valid_models := list(filter(is_valid_fit, models)):
            return min(
                valid_models, key=lambda m: round(m.summary.trainingCost, 6)
            ).transform(points)
    raise RuntimeError(
        f"none of {_ATTEMPTS * _STARTS} starts converged on {k} non-empty clusters"
    )


def seasonal_clusters(
    county_days: DataFrame, k: int = 4, seed: int = 42, share: float = SIGNIFICANT_SHARE
) -> DataFrame:
    """Return each county's `peak_month`, k-means `cluster` and `distance` to the centroid."""
    profiles = materialize(build_seasonal_profiles(county_days, share))
    assignments = _assign_clusters(
        profiles.groupBy("profile").agg(count("*").alias("counties")), k, seed
    )
    members = profiles.join(assignments.select("profile", "cluster"), "profile")
    centroids = members.groupBy("cluster").agg(
        array(*[avg(element_at("profile", month)) for month in _MONTHS]).alias("mean")
    )
    squared_diffs = zip_with(
        "profile", "mean", lambda rate, mean: (rate - mean) * (rate - mean)
    )
    return members.join(centroids, "cluster").select(
        "fips_code",
        array_position("profile", array_max("profile")).cast("int").alias("peak_month"),
        "cluster",
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
