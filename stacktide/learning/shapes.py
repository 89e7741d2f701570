"""Cluster tools by the shape of their weekly time series, such as rising, declining or spiking."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    datediff,
    expr,
    floor,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from stacktide.functions.dates import is_in_date_range
from stacktide.functions.scores import WEEK_DAYS
from stacktide.operators.momentum import explode_tools
from stacktide.session import checkpointed


def compute_trend_shapes(
    signals: DataFrame, as_of: date, num_weeks: int = 12, min_mentions: int = 30
) -> DataFrame:
    """Return each tool's total `mentions` and weekly shares (`shape`) for `num_weeks` ending on `as_of`."""
    start_date = as_of - timedelta(num_weeks * WEEK_DAYS - 1)
    shares = [expr(f"count_if(week = {week}) / count(*)") for week in range(num_weeks)]
    return (
        explode_tools(signals.filter(is_in_date_range(start_date, as_of)))
        .withColumn(
            "week", floor(datediff("scraped_date", lit(start_date)) / WEEK_DAYS)
        )
        .groupBy("tool")
        .agg(count("*").alias("mentions"), array(*shares).alias("shape"))
        .filter(col("mentions") >= min_mentions)
    )


def cluster_shapes(shapes: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add each shape's k-means `cluster` and its Euclidean `distance` to the cluster centroid."""
    points = checkpointed(shapes.withColumn("features", array_to_vector("shape")))
    if points.isEmpty():
        return shapes.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    k_means = KMeans(
        k=num_clusters, predictionCol="cluster", maxIter=50, tol=1e-3, seed=0
    )
    assignments = k_means.fit(points).transform(points)
    centroids = (
        assignments.select("cluster", posexplode("shape").alias("week", "share"))
        .groupBy("cluster", "week")
        .agg(avg("share").alias("share"))
        .groupBy("cluster")
        .agg(sort_array(collect_list(struct("week", "share")))["share"].alias("mean"))
    )
    squared_diffs = zip_with("shape", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    with_centroids = assignments.join(broadcast(centroids), "cluster")
    return with_centroids.select(*shapes.columns, "cluster", distance.alias("distance"))
