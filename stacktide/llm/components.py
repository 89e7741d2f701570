"""Connected components for mostly star-shaped graphs, such as those linking duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull

from stacktide.operators.joins import find_hot_keys, salted_join
from stacktide.session import Transform


def find_component_roots(links: DataFrame, stage: Transform) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Root nodes are omitted.

    `links` is an edge list with two id columns. In each iteration, a node keeps only its smallest
    neighbour, reconnects its other smaller neighbours to it, and then points to that neighbour's
    own smallest neighbour. This pointer jumping halves the length of chains.
    """
    pairs = links.toDF("one", "other").filter("one != other")
    edges = stage(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while True:
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
        pointer_jumps = min_neighbours.selectExpr(
            "least AS node", "node AS mover", "true AS jumps"
        )
        lookups = edges.selectExpr("node", "root AS mover", "false AS jumps").union(
            pointer_jumps
        )
        hot_keys = find_hot_keys(
            edges.selectExpr("explode(array(node, root)) AS node"), ["node"]
        )
        edges = stage(
            salted_join(lookups, min_neighbours, ["node"], ["mover"], hot=hot_keys)
            .filter("jumps OR mover != least")
            .groupBy(
                col("mover").alias("node"), coalesce("least", "node").alias("root")
            )
            .agg(bool_or(isnotnull("least")).alias("changed"))
        )
        if edges.filter("changed").isEmpty():
            return edges.drop("changed")
