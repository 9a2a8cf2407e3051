"""Behavioural segmentation of visitors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count_if,
    lit,
    log1p,
    struct,
    transform,
    zip_with,
)

from tillstream.curated.events import filter_identified
from tillstream.session import materialise, materialise_with_count

_COUNTED_KINDS = {
    "lists": "list",
    "views": "view",
    "searches": "search",
    "carts": "cart",
    "checkouts": "checkout",
}


def segment_visitors(
    events: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster users with k-means on ``log(1 + count)`` of their list, view, search, cart and checkout events.

    Many users have identical counts, so the model is fitted on the distinct points, weighted by user count.
    """
    count_exprs = (
        count_if(col("kind") == kind).alias(name)
        for name, kind in _COUNTED_KINDS.items()
    )
    users = materialise(filter_identified(events).groupBy("user_id").agg(*count_exprs))
    points, point_count = materialise_with_count(users.groupBy(*_COUNTED_KINDS).count())
    if min(num_segments, point_count) < 2:
        return users.withColumn("segment", lit(0))
    features = array(*map(log1p, _COUNTED_KINDS))
    kmeans = KMeans(
        k=min(num_segments, point_count),
        solver="row",
        weightCol="count",
        seed=seed,
        tol=1e-2,
    )
    centroids = kmeans.fit(
        points.withColumn("features", array_to_vector(features))
    ).clusterCenters()
    return users.withColumn(
        "segment", _nearest_centroid(features, array(*map(lit, centroids)))
    )


def _nearest_centroid(point: Column, centroids: Column) -> Column:
    def squared_distance_with_index(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
        return struct(
            aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x),
            index.alias("number"),
        )

    return array_min(transform(centroids, squared_distance_with_index))["number"]
