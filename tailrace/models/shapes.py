"""Cluster nodes by intraday price shape, independent of price level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    get,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tailrace.cleaning.prices import PRICE
from tailrace.session import checkpointed

_HOURS = range(24)
_SEEDS = range(20)


def compute_daily_shapes(prices: DataFrame) -> DataFrame:
    """Compute each node's `shape`: its 24 hourly mean prices divided by their overall mean.

    Nodes with a missing hour or a non-positive mean are dropped.
    """
    hourly_prices = prices.groupBy(
        "poc", F.hour("interval_start_nz").alias("hour")
    ).agg(avg(PRICE).alias("price"), count("*").alias("periods"))
    node_curves = hourly_prices.groupBy("poc").agg(
        F.sum("periods").alias("periods"),
        avg("price").alias("level"),
        sort_array(collect_list(struct("hour", "price")))["price"].alias("curve"),
    )
    # Round to 12 decimals so floating-point noise does not make equal shapes distinct.
    shape = transform("curve", lambda price: F.round(price / col("level"), 12))
    valid_curves = node_curves.where(
        (F.size("curve") == len(_HOURS)) & (col("level") > 0)
    )
    return valid_curves.select("poc", "periods", shape.alias("shape"))


def cluster_daily_shapes(prices: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on `compute_daily_shapes`, returning each node's cluster and centroid distance.

    Clusters are numbered from 0, ordered by their lowest node code. There are fewer than
    `num_clusters` only if there are fewer distinct shapes.
    """
    labelled = _assign_clusters(
        checkpointed(compute_daily_shapes(prices)), num_clusters
    )
    mean_shape = array(*[avg(get("shape", hour)) for hour in _HOURS])
    centroids = labelled.groupBy("label").agg(
        F.min("poc").alias("first"), mean_shape.alias("centre")
    )
    numbered = centroids.withColumn(
        "cluster", row_number().over(Window.orderBy("first")) - 1
    )

    squared_diffs = zip_with("shape", "centre", lambda value, mean: (value - mean) ** 2)
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x, sqrt)
    members = labelled.join(broadcast(numbered), "label")
    return members.select("poc", "periods", "cluster", distance.alias("distance"))


def _assign_clusters(shapes: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    num_clusters = min(num_clusters, shapes.select("shape").distinct().count())
    if num_clusters < 2:
        return shapes.withColumn("label", lit(0))
    points = shapes.withColumn("features", array_to_vector(col("shape")))
    kmeans = KMeans(
        predictionCol="label",
        k=num_clusters,
        initSteps=num_clusters,
        tol=1e-9,
        maxIter=500,
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points)
    raise RuntimeError(
        f"k-means left a cluster empty from each of {len(_SEEDS)} starts"
    )
