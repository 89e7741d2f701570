"""Batch approximate nearest neighbour search using greedy beam search over a neighbour graph."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from stacktide.functions.binding import evaluate_once
from stacktide.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_indices,
    slice_by_size,
)
from stacktide.llm.neighbour_graph import (
    DEGREE,
    NeighbourGraph,
    explode_entry_buckets,
    prepare_vectors,
)
from stacktide.operators.joins import find_hot_keys, salted_join
from stacktide.operators.ranking import get_top_n_per_group
from stacktide.session import Transform, materialize, staging

BEAM_WIDTH = 200
# A beam must fit in one row. Queries that need a wider beam fall back to an exact scan.
MAX_BEAM_WIDTH = 6400
# Includes a margin for sampling error, so that recall across all queries stays above 0.9.
MIN_RECALL = 0.95
RECALL_QUERIES = 500
SCAN_QUERIES = 2000
# Target size of a query group (the `party` column). Each group fetches a node only once per hop.
PARTY_QUERIES = 2000
# A query group's visits are split into tiles of at most roughly this many vector components and links.
TILE_NUMBERS = 3_000_000
# Broadcast threshold: hops with at most this many visits broadcast their node ids to avoid shuffling the whole graph.
FEW_VISITS = 50_000
# Limits how many query vector copies a Python worker creates at once.
SPLIT_VISITS = 10_000


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = BEAM_WIDTH,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Find each query's approximate `k` nearest neighbours.

    Returns `query_id`, 1-based `rank`, `vec_id` and Euclidean `distance`, exact in double precision.

    Each query starts from the entry nodes of its buckets and keeps a beam of the nearest nodes
    seen. Each hop visits the neighbours of nodes newly added to the beam. The search stops when a
    hop leaves the top of the beam unchanged.

    Larger graphs need wider beams, so `beam_width` and the convergence window are doubled until a
    sample of the queries reaches `min_recall`. The remaining queries then use that width. If no
    width is sufficient, all queries fall back to a brute-force scan, which is exact but slow. The
    same fallback applies to any query with fewer than `k` results from the graph.

    `queries` must have `vec_id` and `embedding`. Ties are broken by smaller id, and self-matches
    are excluded. Queries dropped by `prepare_vectors`, or whose dimension differs from the
    graph's, return no rows.
    """
    with staging(queries.sparkSession, "graph-search") as stage:
        valid_queries = stage(prepare_vectors(queries).filter(_fits(graph)))
        sample = stage(_sample_queries(valid_queries, RECALL_QUERIES))
        remaining_queries = valid_queries.join(
            broadcast(sample.select("vec_id")), "vec_id", "anti"
        )
        ground_truth = stage(_exact_knn_block(graph, sample, k))
        node_vec_ids = stage(_get_node_vector_ids(graph, k))
        for width in _iter_beam_widths(graph, max(beam_width, 2 * (k + 1))):
            results = _run_beam_search(graph, node_vec_ids, sample, k, width, stage)
            if _compute_recall(results, ground_truth) >= min_recall:
                if not remaining_queries.isEmpty():
                    results = results.union(
                        _run_beam_search(
                            graph, node_vec_ids, remaining_queries, k, width, stage
                        )
                    )
                break
        else:
            results = ground_truth
        complete_ids = results.filter(col("rank") == k).select("query_id")
        incomplete_queries = stage(
            valid_queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
        )
        exact_results = map(stage, _iter_exact_knn_blocks(graph, incomplete_queries, k))
        return materialize(
            reduce(
                DataFrame.union,
                exact_results,
                results.join(complete_ids, "query_id", "semi"),
            ),
            "neighbours",
        )


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int = 10,
    sample_size: int = RECALL_QUERIES,
) -> float:
    """Compute recall@k of `results` against a brute-force search for up to `sample_size` queries."""
    sample = _sample_queries(prepare_vectors(queries).filter(_fits(graph)), sample_size)
    return _compute_recall(results, _exact_knn_block(graph, sample, k))


def _fits(graph: NeighbourGraph) -> Column:
    return size("vector") == graph.hyperplanes.dimensions


def _sample_queries(queries: DataFrame, sample_size: int) -> DataFrame:
    return queries.orderBy(xxhash64("vec_id")).limit(sample_size)


def _compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    join_keys = ["query_id", "vec_id"]
    hits, total = (
        ground_truth.select(join_keys)
        .join(results, join_keys, "left")
        .agg(count("rank"), count("*"))
        .first()
    )
    return hits / total if total else 1.0


def _iter_beam_widths(graph: NeighbourGraph, width: int) -> Iterator[int]:
    """Yield `width`, then double it up to `MAX_BEAM_WIDTH` while a beam's links don't outnumber the graph's nodes."""
    yield width
    num_nodes, avg_degree = graph.nodes.agg(
        count("*"), avg(array_size("links"))
    ).first()
    while (width := 2 * width) <= min(MAX_BEAM_WIDTH, num_nodes / (avg_degree or 1)):
        yield width


def _iter_exact_knn_blocks(
    graph: NeighbourGraph, queries: DataFrame, k: int
) -> Iterator[DataFrame]:
    """Yield exact k-NN results for any number of queries, in blocks of about `SCAN_QUERIES`."""
    num_blocks = math.ceil(queries.count() / SCAN_QUERIES)
    for block in range(num_blocks):
        yield _exact_knn_block(
            graph, queries.filter(pmod(xxhash64("vec_id"), lit(num_blocks)) == block), k
        )


def _exact_knn_block(graph: NeighbourGraph, queries: DataFrame, k: int) -> DataFrame:
    """Compute exact k-NN by brute force. `queries` must be small enough to send to every task."""
    dimensions = graph.hyperplanes.dimensions
    block = queries.toArrow()
    query_ids = block["vec_id"].to_numpy()
    query_vectors = flatten_lists(block["vector"].combine_chunks())[0]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = flatten_lists(batch["vector"])[0].reshape(-1, dimensions)
            diffs = np.empty_like(vectors)
            for query_id, query in zip(
                query_ids, query_vectors.reshape(-1, dimensions)
            ):
                np.subtract(vectors, query, out=diffs)
                distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
                kth = min(k, len(ids) - 1)
                candidates = np.flatnonzero(
                    distances <= np.partition(distances, kth)[kth]
                )
                top_indices = candidates[
                    np.lexsort((ids[candidates], distances[candidates]))[: k + 1]
                ]
                columns = [
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    distances[top_indices],
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "distance"])

    nearest = graph.rows.filter(_fits(graph)).mapInArrow(
        scan, "query_id bigint, vec_id bigint, distance double"
    )
    return _rank_top_k(nearest.filter("vec_id != query_id"), k)


def _get_node_vector_ids(graph: NeighbourGraph, k: int) -> DataFrame:
    """Map each `node` to the k + 1 smallest `vec_id` values sharing its vector. Others can't be in any top k."""
    # Sorting by digest first avoids nearly all full-vector comparisons.
    rows, nodes = (
        df.withColumn("digest", xxhash64("vector")) for df in (graph.rows, graph.nodes)
    )
    join_keys = ["digest", "vector"]
    return (
        get_top_n_per_group(rows, join_keys, ["vec_id"], k + 1)
        .join(nodes, join_keys)
        .select("node", "vec_id")
    )


def _run_beam_search(
    graph: NeighbourGraph,
    node_vec_ids: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int,
    stage_result: Transform,
) -> DataFrame:
    """Run beam search at a fixed width. Only the result, staged by `stage_result`, persists after the call."""
    convergence_window = max(2 * (k + 1), beam_width // 8)
    with staging(queries.sparkSession, "graph-walk") as stage:
        entry_buckets = stage(
            queries.select("*", explode_entry_buckets(graph.hyperplanes.buckets()))
        )
        active = stage(
            salted_join(entry_buckets, graph.entries, ["bucket"], ["vec_id"])
            .groupBy(col("vec_id").alias("query_id"), col("vector").alias("wanted"))
            .agg(
                collect_set(
                    coalesce("node", graph.entries.agg(F.min("node")).scalar())
                ).alias("pending")
            )
            .selectExpr(
                "*",
                "pending AS seen",
                "CAST(array() AS array<struct<distance: double, node: bigint>>) beam",
            )
        )
        converged = active.limit(0)
        while (
            counts := active.selectExpr(
                "count(*) AS queries", "sum(size(pending)) AS visits"
            ).first()
        ).visits:
            visited = _visit_pending_nodes(
                graph, active, beam_width, counts.queries, counts.visits
            )
            updated = stage(
                _advance_beam(active, visited, beam_width, convergence_window)
            )
            active, converged = updated.filter("size(pending) > 0"), converged.union(
                updated.filter("size(pending) = 0")
            )
        nearest_nodes = converged.select("query_id", inline(F.slice("beam", 1, k + 1)))
        candidates = salted_join(
            nearest_nodes,
            node_vec_ids,
            ["node"],
            ["query_id"],
            "inner",
            strategy="merge",
        )
        return stage_result(_rank_top_k(candidates.filter("vec_id != query_id"), k))


def _visit_pending_nodes(
    graph: NeighbourGraph,
    active: DataFrame,
    beam_width: int,
    num_queries: int,
    num_visits: int,
) -> DataFrame:
    """Return the `distance` and `links` of each `pending` node close enough to enter its query's beam.

    Queries and nodes are cogrouped into tiles keyed by query group (`party`) and node `block`, so a
    vector is shuffled once per tile rather than once per visit. More queries or visits increase the
    number of tiles rather than their size, even if all queries visit the same node.
    """
    dimensions = graph.hyperplanes.dimensions
    num_groups = math.ceil(num_queries / PARTY_QUERIES)
    num_blocks = math.ceil(
        num_visits / num_groups * (dimensions + DEGREE) / TILE_NUMBERS
    )

    def assign_block(node: Column) -> Column:
        return pmod(xxhash64(node), lit(num_blocks))

    def compute_distances(requests: pa.Table, nodes: pa.Table) -> pa.Table:
        pending, offsets = flatten_lists(requests["pending"].combine_chunks())
        node_indices = lookup_indices(pa.array(pending), nodes["node"].combine_chunks())
        query_indices, node_indices = (
            offsets_to_segment_ids(offsets)[node_indices >= 0],
            node_indices[node_indices >= 0],
        )
        query_vectors = flatten_lists(requests["wanted"].combine_chunks())[0].reshape(
            -1, dimensions
        )
        node_vectors = flatten_lists(nodes["vector"].combine_chunks())[0].reshape(
            -1, dimensions
        )
        distances = np.sqrt(
            sum(
                (a[query_indices] - b[node_indices]) ** 2
                for a, b in zip(query_vectors.T, node_vectors.T)
            )
        )
        within_bound = distances <= requests["bound"].to_numpy()[query_indices]
        candidates = nodes.select(["node", "links"]).take(node_indices[within_bound])
        columns = [
            requests["query_id"].take(query_indices[within_bound]),
            distances[within_bound],
            *candidates.columns,
        ]
        return pa.table(columns, ["query_id", "distance", "node", "links"])

    query_group = pmod(xxhash64("query_id"), lit(num_groups)).alias("party")
    bound = coalesce(get("beam", beam_width - 1)["distance"], lit(math.inf)).alias(
        "bound"
    )
    queries = active.select(query_group, "query_id", "wanted", bound, "pending")
    pending_nodes = queries.select("party", explode("pending").alias("node")).distinct()
    nodes = (
        graph.nodes.join(broadcast(pending_nodes), "node", "semi")
        if num_visits <= FEW_VISITS
        else graph.nodes
    )
    # Each node appears at most once per query group, so hot key detection is unnecessary.
    empty_hot_keys = find_hot_keys(pending_nodes.limit(0), ["node"])
    # Force a sort-merge join: Spark would estimate `pending_nodes` from the small query input and broadcast it.
    fetched_nodes = salted_join(
        pending_nodes,
        nodes,
        ["node"],
        ["party"],
        "inner",
        empty_hot_keys,
        strategy="merge",
    )
    tiles = fetched_nodes.withColumn("block", assign_block(col("node"))).groupBy(
        "party", "block"
    )
    requests = _group_pending_by_block(
        queries.withColumn("blocks", transform("pending", assign_block)), num_blocks
    )
    schema = "query_id bigint, distance double, node bigint, links array<bigint>"
    return (
        requests.groupBy("party", "block")
        .cogroup(tiles)
        .applyInArrow(compute_distances, schema)
    )


def _group_pending_by_block(queries: DataFrame, num_blocks: int) -> DataFrame:
    """Split each query's `pending` nodes into one row per `block`, using the parallel `blocks` array."""
    passthrough_cols = ["party", "query_id", "wanted", "bound"]

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in slice_by_size(
                batch["pending"].value_lengths().to_numpy(), SPLIT_VISITS
            ):
                pending, offsets = flatten_lists(batch["pending"][span])
                group_keys = (
                    offsets_to_segment_ids(offsets) * num_blocks
                    + flatten_lists(batch["blocks"][span])[0]
                )
                unique_keys, sizes = np.unique(group_keys, return_counts=True)
                query_indices, block_ids = np.divmod(unique_keys, num_blocks)
                query_rows = batch[span].select(passthrough_cols).take(query_indices)
                node_lists = to_list_array(
                    pending[np.argsort(group_keys)], lengths_to_offsets(sizes)
                )
                yield pa.record_batch(
                    [*query_rows.columns, block_ids, node_lists],
                    [*passthrough_cols, "block", "pending"],
                )

    schema = "party bigint, query_id bigint, wanted array<double>, bound double, block bigint, pending array<bigint>"
    return queries.mapInArrow(split_by_block, schema)


def _advance_beam(
    active: DataFrame, visited: DataFrame, beam_width: int, convergence_window: int
) -> DataFrame:
    """Merge `visited` nodes into each query's `beam` and queue their unseen neighbours unless it has converged."""
    nearest = F.slice(
        sort_array(collect_list(struct("distance", "node", "links"))), 1, beam_width
    )
    candidates = visited.groupBy("query_id").agg(nearest.alias("new"))
    new_entries = (
        "coalesce(transform(new, one -> struct(one.distance, one.node)), array())"
    )
    next_nodes = "flatten(filter(new, one -> one.distance <= last AND one.links IS NOT NULL).links)"
    has_improved = (
        f"arrays_overlap(slice(beam.node, 1, {convergence_window}), new.node)"
    )
    return (
        active.join(candidates, "query_id", "left")
        .withColumn(
            "beam",
            expr(f"slice(sort_array(concat(beam, {new_entries})), 1, {beam_width})"),
        )
        .withColumn("last", evaluate_once(array_max("beam.distance")))
        .withColumn(
            "pending",
            expr(f"IF({has_improved}, array_except({next_nodes}, seen), array())"),
        )
        .withColumn("seen", concat("seen", "pending"))
        .select(*active.columns)
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_k = get_top_n_per_group(candidates, ["query_id"], ["distance", "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "distance")
