"""Iterative algorithms on an undirected graph, given as one row `(node, other, weight)` per edge.

State is checkpointed to shared storage every few iterations to limit recomputation after executor loss.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stacktide.operators.joins import find_hot_keys, salted_join
from stacktide.session import checkpointed, materialize

EDGES_PER_SLICE = 10_000
CHECKPOINT_INTERVAL = 5
MAX_ITERATIONS = 200
MOVABLE_NODE_PERCENT = 70


class MessagePassingGraph:
    """Adjacency lists for message passing. Lists of high-degree nodes are sliced to limit skew.

    `links` must contain each edge in both directions, and each self-loop once with twice its weight.
    """

    def __init__(self, links: DataFrame, slice_links: int = EDGES_PER_SLICE):
        self.links = materialize(links, "links")
        nodes_df = self.links.groupBy("node").agg(
            F.count("*").alias("degree"),
            F.sum("weight").alias("strength"),
            F.sum(expr("IF(node = other, weight, 0)")).alias("loop"),
            ceil(F.count("*") / slice_links).alias("slices"),
        )
        self.nodes = checkpointed(nodes_df)
        strengths_df = self.nodes.selectExpr("node AS other", "strength")
        self.hubs = find_hot_keys(self.nodes, ["node"], "degree")
        dst_hubs_df = self.hubs.withColumnRenamed("node", "other")
        outgoing_df = salted_join(
            self.links.filter("node != other"),
            strengths_df,
            ["other"],
            ["node"],
            hot=dst_hubs_df,
        )
        slice_counts_df = self.nodes.select("node", "slices")
        sliced_df = salted_join(
            outgoing_df, slice_counts_df, ["node"], ["other"], hot=self.hubs
        ).selectExpr(
            "node",
            "pmod(xxhash64(other), slices) AS slice",
            "other",
            "weight",
            "strength",
        )
        self_edges_df = self.nodes.selectExpr(
            "node", "0", "node AS other", "NULL", "strength"
        )
        targets = collect_list(struct("other", "weight", "strength")).alias("targets")
        self._lists = materialize(
            sliced_df.union(self_edges_df).groupBy("node", "slice").agg(targets),
            "adjacency",
        )

    def send(self, state_df: DataFrame) -> DataFrame:
        """Send each node's state to its neighbours, returning one row per message with the edge `weight`.

        `node` and `own_strength` refer to the receiver. Each node also receives its own state with a
        null weight, which avoids joining the state back in.
        """
        state_columns = [column for column in state_df.columns if column != "node"]
        return (
            state_df.selectExpr("*", "explode(sequence(0, slices - 1)) AS slice")
            .join(self._lists, ["node", "slice"])
            .selectExpr(
                "inline(targets) AS (node, weight, own_strength)", *state_columns
            )
        )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    slice_links: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Compute each node's `degree` and weighted PageRank `rank`, within the relative error `tolerance`.

    An undirected graph's transition matrix has real eigenvalues, so Chebyshev acceleration
    applies and converges in under a third of the iterations of the plain power method.
    """
    graph = MessagePassingGraph(_symmetrize_edges(edges), slice_links)
    node_count, total_strength = graph.nodes.agg(
        F.count("*"), F.sum("strength")
    ).first()
    restart_prob = (1 - damping) / max(node_count, 1)
    initial_rank = restart_prob + damping * col("strength") / total_strength
    state_df = graph.nodes.withColumns(
        {"rank": initial_rank, "next": initial_rank, "boost": lit(1.0)}
    )
    # Keep the Chebyshev weight (`boost`) in the state so every iteration reuses the same generated code.
    boost = _self_value("boost")
    power_update = restart_prob + damping * F.sum(
        col("next") * col("weight") / col("strength")
    )
    next_state = [
        *[
            _self_value(column).alias(column)
            for column in ("degree", "strength", "slices")
        ],
        _self_value("next").alias("rank"),
        F.abs(power_update - _self_value("next")).alias("residual"),
        (boost * power_update + (1 - boost) * _self_value("rank")).alias("next"),
        (1 / (1 - damping**2 * when(boost == 1, 0.5).otherwise(boost / 4))).alias(
            "boost"
        ),
    ]
    for iteration in range(1, MAX_ITERATIONS + 1):
        state_df = graph.send(state_df).groupBy("node").agg(*next_state)
        if iteration % CHECKPOINT_INTERVAL == 0:
            state_df = checkpointed(state_df)
            if _compute_rank_error_bound(
                state_df, damping, restart_prob
            ) <= tolerance / (1 + tolerance):
                return state_df.select("node", "degree", "rank")
    raise ArithmeticError(
        f"PageRank missed a tolerance of {tolerance} after {MAX_ITERATIONS} steps"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the ID (`group`) of its connected component.

    Uses randomized contraction: each iteration merges every node into the first node of its
    neighbourhood under a new pseudo-random order. That removes a constant fraction of the nodes, so
    even long chains take O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    links = materialize(_symmetrize_edges(edges).drop("weight"), "links")
    mappings = []
    for seed in count():
        src_key, dst_key = [
            struct(
                xxhash64(lit(seed), endpoint).alias("turn"), col(endpoint).alias("name")
            )
            for endpoint in ("node", "other")
        ]
        representative = F.min(least(src_key, dst_key))["name"].alias("group")
        nodes_df = checkpointed(
            links.groupBy("node").agg(representative, F.count("*").alias("degree"))
        )
        mappings.append(nodes_df.drop("degree"))
        contracted_df = _relabel_edges(
            links, mappings[-1], find_hot_keys(nodes_df, ["node"], "degree")
        )
        links = materialize(contracted_df.filter("node != other").distinct(), "links")
        if links.isEmpty():
            return _resolve_final_groups(mappings)


def communities(
    edges: DataFrame,
    sweeps: int = 4,
    min_gain: float = 0.01,
    slice_links: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Label each node with the ID (`group`) of its community, using a parallel Louvain method.

    At each level, nodes move to the neighbouring community with the highest modularity gain, and each
    community is then contracted into one node. A level that doesn't improve modularity is discarded,
    and the algorithm stops when no further merging could add `min_gain`.

    Moving all nodes at once would make neighbours oscillate between communities. To prevent this, the
    first sweep only lets a node join one with higher strength (weighted degree), and later sweeps
    only move a pseudo-random sample of the nodes.
    """
    graph = MessagePassingGraph(_symmetrize_edges(edges), slice_links)
    total_strength = graph.nodes.agg(F.sum("strength")).first()[0]
    mappings = [graph.nodes.selectExpr("node", "node AS group")]
    modularity, max_gain = _compute_modularity(graph, total_strength)
    seeds = count()
    while max_gain >= min_gain:
        state_df = graph.nodes.selectExpr("node", "strength", "slices", "node AS group")
        can_move = expr("volume > strength OR (volume = strength AND option < node)")
        for _ in range(sweeps):
            state_df = materialize(
                _reassign_communities(graph, state_df, total_strength, can_move),
                "communities",
            )
            can_move = expr(
                f"pmod(xxhash64({next(seeds)}, node), 100) < {MOVABLE_NODE_PERCENT}"
            )
        mapping_df = state_df.select("node", "group")
        grouped_links = _relabel_edges(graph.links, mapping_df, graph.hubs).groupBy(
            "node", "other"
        )
        graph = MessagePassingGraph(
            grouped_links.agg(F.sum("weight").alias("weight")), slice_links
        )
        new_modularity, max_gain = _compute_modularity(graph, total_strength)
        if new_modularity <= modularity:
            break
        modularity = new_modularity
        mappings.append(mapping_df)
    # If modularity is negative, fall back to a single community, which has modularity 0.
    return (
        _resolve_final_groups(mappings)
        if modularity >= 0
        else mappings[0].withColumn("group", lit(""))
    )


def _self_value(column: str) -> Column:
    """Return an aggregate that extracts a node's own value of `column` from its received messages."""
    return F.max(when(isnull("weight"), col(column)))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", "weight"
    )


def _compute_rank_error_bound(
    state_df: DataFrame, damping: float, restart_prob: float
) -> float:
    """Return an upper bound on the relative error of every rank.

    Ranks are the restart probabilities propagated through the graph, and their errors are the
    residuals propagated in the same way. Residuals can therefore be bounded relative to either the
    restart probability or the node strengths, which propagation only scales by 1 / (1 - damping).
    """
    restart_bound = F.max("residual") / restart_prob
    strength_bound = expr("max(residual / strength) * max(strength / abs(rank))") / (
        1 - damping
    )
    return state_df.agg(zeroifnull(least(restart_bound, strength_bound))).first()[0]


def _reassign_communities(
    graph: MessagePassingGraph,
    state_df: DataFrame,
    total_strength: int,
    can_move: Column,
) -> DataFrame:
    """Assign each node to the highest-gain community among its own and those allowed by `can_move`."""
    volumes_df = state_df.groupBy("group").agg(F.sum("strength").alias("volume"))
    candidates_df = (
        graph.send(salted_join(state_df, volumes_df, ["group"], ["node"]))
        .selectExpr(
            "node",
            "own_strength AS strength",
            "group AS option",
            "volume",
            "weight",
            "slices",
        )
        .groupBy("node", "strength", "option", "volume")
        .agg(
            zeroifnull(F.sum("weight")).alias("tie"),
            bool_or(isnull("weight")).alias("stays"),
            _self_value("slices").alias("slices"),
        )
    )
    is_current = col("stays")
    volume_without_node = col("volume") - when(is_current, col("strength")).otherwise(0)
    gain = col("tie") - col("strength") / total_strength * volume_without_node
    return (
        candidates_df.filter(is_current | can_move)
        .groupBy("node", "strength")
        .agg(
            F.max("slices").alias("slices"),
            F.max(struct(gain, is_current, "option"))["option"].alias("group"),
        )
    )


def _compute_modularity(
    graph: MessagePassingGraph, total_strength: int
) -> tuple[float, float]:
    """Return the modularity with singleton communities and an upper bound on the gain from merging."""
    expected_share = (col("strength") / total_strength) * (
        col("own_strength") / total_strength
    )
    node_modularity = when(
        isnull("weight"), col("loop") / total_strength - expected_share
    )
    merge_gain = greatest(col("weight") / total_strength - expected_share, lit(0.0))
    modularity, max_gain = (
        graph.send(graph.nodes).agg(F.sum(node_modularity), F.sum(merge_gain)).first()
    )
    return modularity or 0.0, max_gain or 0.0


def _relabel_edges(
    links: DataFrame, mapping_df: DataFrame, hubs_df: DataFrame
) -> DataFrame:
    """Replace both endpoints of each edge with their groups. `hubs_df` holds the hot keys for both joins."""
    src_mapped_df = salted_join(
        links, mapping_df.toDF("node", "near"), ["node"], ["other"], "inner", hubs_df
    )
    dst_hubs_df = hubs_df.withColumnRenamed("node", "other")
    mapped_df = salted_join(
        src_mapped_df,
        mapping_df.toDF("other", "far"),
        ["other"],
        ["node"],
        "inner",
        dst_hubs_df,
    )
    return mapped_df.drop("node", "other").withColumnsRenamed(
        {"near": "node", "far": "other"}
    )


def _resolve_final_groups(mappings: list[DataFrame]) -> DataFrame:
    """Compose successive node-to-group mappings. A group missing from the next mapping is final."""
    resolved_df = mappings[-1]
    for mapping_df in reversed(mappings[:-1]):
        joined_df = salted_join(
            mapping_df, resolved_df.toDF("group", "final"), ["group"], ["node"]
        )
        resolved_df = joined_df.select(
            "node", coalesce("final", "group").alias("group")
        )
    return materialize(resolved_df, "groups")
