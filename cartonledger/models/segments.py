"""Cluster SKUs by their weekly demand pattern: steady, rising, declining or seasonal."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from cartonledger.analytics.weeks import date_array
from cartonledger.models.common import UNLIMITED_ITERATIONS, ModelResult
from cartonledger.runtime import run_concurrently, materialize
from cartonledger.sources.tables import collect_distinct_weeks

# k-means can converge to a poor local optimum, so run it with this many seeds and keep the lowest-cost model.
_NUM_RESTARTS = 3


def demand_segments(
    orders: DataFrame, num_segments: int = 4, min_lines: int = 50
) -> ModelResult:
    """Cluster SKUs with at least ``min_lines`` order lines by their profile: the share of their lines in each week.

    ``distance`` is the Euclidean distance to the mean profile of the SKU's segment. The summary reports those mean
    profiles and the number of ``iterations`` k-means took to converge.
    """
    weekly_counts = materialize(
        orders.groupBy("sku", "week_start").agg(expr("count(*) AS lines"))
    )
    calendar = collect_distinct_weeks(weekly_counts)
    profiles = materialize(_build_sku_profiles(weekly_counts, calendar, min_lines))

    fitted_centroids, iterations = _fit_centroids(profiles, num_segments)
    distances = _distances_to_centroids(fitted_centroids)
    assignments = profiles.withColumn(
        "segment", array_position(distances, array_min(distances)).cast("int") - 1
    )
    segment_means = materialize(
        assignments.selectExpr("segment", "posexplode(profile) AS (week_no, share)")
        .groupBy("segment", get(date_array(calendar), "week_no").alias("week_start"))
        .agg(expr("count(*) AS skus"), expr("avg(share) AS mean_share"))
    )
    centroids_df = segment_means.groupBy("segment").agg(
        expr(
            "sort_array(collect_list(struct(week_start, mean_share))).mean_share AS centre"
        )
    )
    scored_df = assignments.join(broadcast(centroids_df), "segment").withColumn(
        "distance", _distance_to_centroid(col("centre"))
    )
    summary = segment_means.withColumn("iterations", lit(iterations))
    return ModelResult(scored_df.select("sku", "lines", "segment", "distance"), summary)


def _build_sku_profiles(
    weekly_counts: DataFrame, calendar: Sequence[date], min_lines: int
) -> DataFrame:
    return (
        weekly_counts.filter("sku IS NOT NULL")
        .groupBy("sku")
        .agg(
            expr("sum(lines) AS lines"),
            expr(
                "map_from_entries(collect_list(struct(week_start, lines))) AS by_week"
            ),
        )
        .filter(col("lines") >= min_lines)
        .withColumn("calendar", date_array(calendar))
        .selectExpr(
            "sku",
            "lines",
            "transform(calendar, week -> coalesce(by_week[week], 0) / lines) AS profile",
        )
    )


def _distance_to_centroid(centre: Column) -> Column:
    squared_diffs = zip_with(
        "profile", centre, lambda share, mean: F.pow(share - mean, 2)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _distances_to_centroids(centroids: list[list[float]]) -> Column:
    return transform(
        from_json(lit(str(centroids)), "array<array<double>>"), _distance_to_centroid
    )


def _fit_centroids(
    profiles: DataFrame, num_segments: int
) -> tuple[list[list[float]], int]:
    """Return the centroids of ``num_segments`` non-empty clusters and the k-means iteration count.

    Fewer centroids are returned if there are not enough distinct profiles.
    """
    distinct_profiles = [
        profile
        for (profile,) in profiles.select("profile").distinct().take(num_segments + 1)
    ]
    if len(distinct_profiles) <= num_segments:
        return sorted(distinct_profiles), 0

    features_df = profiles.select(array_to_vector("profile").alias("features"))
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=UNLIMITED_ITERATIONS, tol=1e-3)
        for seed in range(_NUM_RESTARTS)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]

    # Reinitialize each empty cluster at the profile farthest from its nearest centroid.
    while True:
        distances = _distances_to_centroids(centroids)
        min_distance = array_min(distances)
        farthest = F.max(struct(min_distance, "profile"))
        farthest_by_cluster = dict(
            profiles.groupBy(array_position(distances, min_distance))
            .agg(farthest)
            .collect()
        )
        if len(farthest_by_cluster) == num_segments:
            return sorted(centroids), best_model.summary.numIter
        centroids = [
            *(centroids[pos - 1] for pos in farthest_by_cluster),
            max(farthest_by_cluster.values())["profile"],
        ]
