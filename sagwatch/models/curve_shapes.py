"""Cluster points by their settlement curves."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sagwatch.operators.series import filter_non_null_settlement
from sagwatch.sources.scratch import checkpoint


def period_curves(readings: DataFrame, num_periods: int = 12) -> DataFrame:
    """Build each point's ``curve`` from its latest non-null value per period. Points missing a period are dropped."""
    latest_value_sql = (
        "max_by(cumulative_settlement, obs_date) FILTER (WHERE period = {})"
    )
    period_values = (
        F.expr(latest_value_sql.format(period)) for period in range(1, num_periods + 1)
    )
    return (
        filter_non_null_settlement(readings)
        .filter(F.col("period").between(1, num_periods))
        .groupBy("point_name")
        .agg(F.array_compact(F.array(*period_values)).alias("curve"))
        .filter(F.size("curve") == num_periods)
    )


def curve_shape_clusters(
    readings: DataFrame, num_clusters: int = 4, num_periods: int = 12, seed: int = 0
) -> DataFrame:
    """Cluster the curves with k-means. ``cluster_no`` ranks clusters by ascending mean in the last period."""
    assignments = _assign_clusters(
        checkpoint(period_curves(readings, num_periods)), num_clusters, seed
    )
    # There is only one row per cluster, so the unpartitioned window and the broadcast are safe.
    centroids = (
        assignments.groupBy("cluster")
        .agg(
            F.array(
                *(F.expr(f"avg(curve[{index}])") for index in range(num_periods))
            ).alias("mean")
        )
        .withColumn(
            "cluster_no",
            F.row_number().over(Window.orderBy(F.element_at("mean", -1), "mean")),
        )
    )
    residuals = F.zip_with("curve", "mean", lambda value, mean: value - mean)
    distance = F.sqrt(F.aggregate(residuals, F.lit(0.0), lambda acc, x: acc + x * x))
    with_centroids = assignments.join(F.broadcast(centroids), "cluster")
    return with_centroids.select(
        "point_name", "cluster_no", distance.alias("distance_mm")
    )


def _assign_clusters(curves: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    # MLlib fails unless there are at least two distinct curves.
    min_curve, max_curve = curves.agg(F.min("curve"), F.max("curve")).first()
    if min_curve == max_curve:
        return curves.withColumn("cluster", F.lit(0))
    # The convergence tolerance is 0.01 mm, the resolution of the readings.
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=0.01,
        featuresCol="curve",
        predictionCol="cluster",
    )
    return k_means.fit(curves).transform(curves)
