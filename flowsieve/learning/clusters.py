"""Unsupervised k-means clustering of flows by size and duration."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import applied, total
from flowsieve.functions.numbers import log_size
from flowsieve.sources.scratch import store

_FEATURE_COLUMNS = ("duration", "orig_bytes", "resp_bytes", "orig_pkts", "resp_pkts")

# Grid cell width, as a fraction of the points' overall standard deviation.
_CELL_WIDTH = 0.03


def cluster_flows(flows: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Return each flow's `cluster_id` and its `distance` from the cluster mean in log space.

    Flows are pre-aggregated into a fine grid, and k-means runs on the cell means weighted by count.
    Every flow contributes, but the cost per iteration is independent of the number of flows.
    """
    points_df = flows.select(
        "row_id", *(applied(log_size, name).alias(name) for name in _FEATURE_COLUMNS)
    )
    centroids = _fit_centroids(points_df, k, seed)
    distances = F.array(*(_squared_distance(centroid) for centroid in centroids))
    nearest_cluster = (
        F.array_position(distances, F.array_min(distances)).cast("int") - 1
    )
    assigned_df = points_df.withColumn("cluster_id", nearest_cluster)

    means_df = assigned_df.groupBy("cluster_id").agg(
        F.array(*map(F.avg, _FEATURE_COLUMNS)).alias("mean")
    )
    distance = F.sqrt(
        _squared_distance(
            [F.col("mean")[axis] for axis in range(len(_FEATURE_COLUMNS))]
        )
    )
    # Safe to broadcast: there are at most k cluster means.
    return assigned_df.join(F.broadcast(means_df), "cluster_id", "left").select(
        "row_id", "cluster_id", distance.alias("distance")
    )


def _fit_centroids(points_df: DataFrame, k: int, seed: int) -> list[list[float]]:
    (stddev,) = points_df.agg(F.sqrt(total(map(F.var_pop, _FEATURE_COLUMNS)))).first()
    if not stddev:
        return [[0.0] * len(_FEATURE_COLUMNS)]
    grid_df = points_df.groupBy(
        *(F.rint(F.col(name) / (stddev * _CELL_WIDTH)) for name in _FEATURE_COLUMNS)
    ).agg(
        F.array(*map(F.avg, _FEATURE_COLUMNS)).alias("mean"),
        F.count("*").alias("weight"),
    )
    cells = store(grid_df.select("mean", "weight"))
    if cells.n_rows <= k:
        return sorted((cell.mean for cell in cells.rows.collect()), key=sum)
    kmeans = KMeans(k=k, seed=seed, weightCol="weight", maxIter=100, tol=stddev * 1e-3)
    model = kmeans.fit(
        cells.rows.withColumn("features", array_to_vector(F.col("mean")))
    )
    return sorted((centroid.tolist() for centroid in model.clusterCenters()), key=sum)


def _squared_distance(centroid: Sequence[float | Column]) -> Column:
    deltas = (
        F.col(name) - value
        for name, value in zip(_FEATURE_COLUMNS, centroid, strict=True)
    )
    return total(delta * delta for delta in deltas)
