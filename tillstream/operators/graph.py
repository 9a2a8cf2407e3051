"""Connected components and PageRank as DataFrame joins, salted to avoid skew from high-degree nodes."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tillstream.operators.frames import union_by_name
from tillstream.operators.skew import salted_join
from tillstream.session import materialise, materialise_with_count

_STEPS_PER_CHECKPOINT = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(source, target)`` links; a component's ID is its minimum node.

    The minimum node itself and isolated nodes are omitted. Alternating the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), shortens paths
    geometrically and never increases the number of edges.
    """
    oriented_edges = links.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("lower"),
    )
    edges, edge_count = materialise_with_count(
        oriented_edges.where("node != lower").distinct()
    )
    while edge_count and not _is_star_forest(edges):
        edges, edge_count = materialise_with_count(
            _small_star(_large_star(edges, edge_count), edge_count)
        )
    return edges.select("node", col("lower").alias("component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return salted_join(edges, min_neighbours, "lower", "left", edge_count).select(
        "node", coalesce("least", "lower").alias("lower")
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = salted_join(edges, _min_neighbours(edges), "node", "inner", edge_count)
    child_node = when(col("lower") == col("least"), col("node")).otherwise(col("lower"))
    return joined.select(
        child_node.alias("node"), col("least").alias("lower")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edge."""
    endpoints = edges.select(posexplode(array("lower", "node")).alias("points", "end"))
    return (
        endpoints.groupBy("end")
        .agg(((F.max("points") == 1) & (count("*") > 1)).alias("open"))
        .where("open")
        .isEmpty()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` after ``iterations`` from uniform scores, on distinct ``(source, target, weight)`` edges.

    Dangling nodes redistribute their score to all nodes, which normally requires a global sum between
    iterations. However, uniformly redistributed mass propagates like the initial distribution, so the
    scores are a weighted sum of that distribution's random walks of 0, 1, 2, ... steps. Each walk needs
    one shuffle and no global sum, and the weights are derived from the walks' total masses at the end.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = salted_join(edges, out_weights, "source").select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("total")).alias("share"),
    )
    transitions, edge_count = materialise_with_count(transitions)
    # Drop nulls up front so that Catalyst adds no null filters and each step can reuse the earlier shuffles.
    transitions = transitions.dropna().hint("merge")
    walk = nodes.select("node", lit(1.0).alias("mass"))
    walks = [walk.withColumn("steps", lit(0))]
    for batch in batched(range(1, iterations + 1), _STEPS_PER_CHECKPOINT):
        batch_walks = []
        for walk_length in batch:
            contributions = salted_join(transitions, walk, "node", "inner", edge_count)
            walk = contributions.groupBy(col("target").alias("node")).agg(
                F.sum(expr("mass * share")).alias("mass")
            )
            batch_walks.append(walk.withColumn("steps", lit(walk_length)))
        walks.append(materialise(union_by_name(batch_walks)))
        walk = walks[-1].where(col("steps") == batch[-1]).drop("steps")
    all_walks = union_by_name(walks)
    weights = _walk_weights(
        dict(all_walks.groupBy("steps").sum("mass").collect()), iterations
    )
    return all_walks.groupBy("node").agg(
        F.sum(col("mass") * get(lit(weights), "steps")).alias("score")
    )


def _walk_weights(mass_by_length: dict[int, float], iterations: int) -> list[float]:
    """Compute each walk length's weight; every iteration redistributes lost mass uniformly so that scores sum to 1."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass_by_length.get(length, 0.0)
            for length, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / mass_by_length.get(0, 1.0))
    return weights
