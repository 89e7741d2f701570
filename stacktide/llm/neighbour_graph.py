"""Approximate k-nearest-neighbour graph construction using NN-descent.

NN-descent assumes that a neighbour of a neighbour is likely also a neighbour (Dong, Charikar and Li,
"Efficient k-nearest neighbor graph construction for generic similarity measures", 2011). Each
iteration compares every node's neighbours pairwise and keeps the nearest candidates seen so far.
Neighbour lists are initialised from random-hyperplane locality-sensitive hashing (LSH) buckets.
Identical vectors are deduplicated into one node, and every comparison group is bounded in size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from stacktide.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    rebatch_by_group,
)
from stacktide.operators.joins import salted_join
from stacktide.operators.ranking import get_top_n_per_group
from stacktide.session import Transform, materialize, staging

DEGREE = 28
NUM_HASH_TABLES = 16
NODES_PER_BUCKET = 256
# Sample size for fitting the hyperplanes. All vectors are indexed, not just the sample.
SAMPLE_VECTORS = 1000


@dataclass(frozen=True)
class Hyperplanes:
    """LSH hyperplanes that split the data at the median: `normals` (table, plane, dimension) and `offsets`."""

    normals: np.ndarray
    offsets: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.normals.shape[2]

    def buckets(self) -> Column:
        """Return the bucket keys of the `vector` column, one per hash table."""
        num_tables, num_planes, dimensions = self.normals.shape

        @arrow_udf("array<bigint>")
        def compute_bucket_keys(vectors: pa.Array) -> pa.Array:
            points = flatten_lists(vectors)[0].reshape(len(vectors), dimensions)
            hash_bits = np.tensordot(points, self.normals, (1, 2)) > self.offsets
            keys = hash_bits @ (1 << np.arange(num_planes)) * num_tables + np.arange(
                num_tables
            )
            return to_list_array(keys.ravel(), num_tables * np.arange(len(vectors) + 1))

        return compute_bucket_keys("vector")


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph index.

    `rows` holds each `vec_id` and `vector`, `nodes` holds the `node` id and `links` of each distinct
    vector, and `entries` holds one entry node per `bucket`.
    """

    rows: DataFrame
    nodes: DataFrame
    entries: DataFrame
    hyperplanes: Hyperplanes


def build_graph(
    vectors: DataFrame,
    degree: int = DEGREE,
    min_update_rate: float = 0.25,
    max_steps: int = 12,
    seed: int = 0,
) -> NeighbourGraph:
    """Link each valid vector to its approximate `degree` nearest neighbours and its closest reverse neighbours.

    Each bucket or neighbourhood can contribute up to `degree` candidates per node. With a lower
    cap, a small cluster of near-duplicates would only get each other as candidates.

    Iteration stops once a step replaces no more than `min_update_rate` of the edges; the search
    compensates for the remaining error. Vectors that don't have the most common dimension are
    excluded from the graph. An empty input produces an empty graph.
    """
    rows = materialize(prepare_vectors(vectors), "vectors")
    with staging(vectors.sparkSession, "neighbour-graph") as stage:
        distinct_vectors = stage(
            rows.groupBy("vector").agg(F.min("vec_id").alias("node"))
        )
        dimension_counts = distinct_vectors.groupBy(
            size("vector").alias("length")
        ).count()
        dimensions, num_nodes = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        points = distinct_vectors.filter(size("vector") == dimensions)
        hyperplanes = _fit_hyperplanes(points, num_nodes, dimensions, seed)
        bucketed = stage(points.withColumn("buckets", hyperplanes.buckets()))
        knn_df = stage(
            _merge_candidates(
                _generate_candidates(_build_initial_groups(bucketed, stage), degree),
                degree,
            )
        )
        for _ in range(max_steps):
            candidates = _generate_candidates(
                _build_neighbourhoods(knn_df, points, degree), degree
            )
            current = knn_df.selectExpr(
                "node",
                "near.node AS others",
                "near.square AS squares",
                "near.node AS before",
            )
            knn_df = stage(_merge_candidates(candidates.union(current), degree))
            if not knn_df.agg(
                F.sum("gained") > min_update_rate * F.sum(size("near"))
            ).first()[0]:
                break
        reverse_edges = _cap_in_degree(knn_df, degree).selectExpr(
            "other AS node", "node AS other"
        )
        edges_by_node = reverse_edges.union(
            knn_df.select("node", explode("near.node"))
        ).groupBy("node")
        nodes = points.join(
            edges_by_node.agg(collect_set("other").alias("links")), "node", "left"
        )
        entries = (
            bucketed.select(explode_entry_buckets(col("buckets")), "node")
            .groupBy("bucket")
            .min("node")
        )
        return NeighbourGraph(
            rows,
            materialize(nodes, "graph"),
            materialize(entries.toDF("bucket", "node"), "graph-entries"),
            hyperplanes,
        )


def is_valid_vector(vector_col: str) -> Column:
    """Check that all components of a vector are finite and at least one is non-zero."""
    all_finite = forall(
        vector_col, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return all_finite & exists(vector_col, lambda value: value != 0)


def prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector`, the `embedding` cast to double precision.

    Rows with a null id or an invalid vector are dropped. Duplicate ids keep the vector that sorts first.
    """
    valid_df = vectors.filter(is_valid_vector("embedding") & isnotnull("vec_id"))
    typed_df = valid_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return typed_df.groupBy("vec_id").agg(F.min("embedding").alias("vector"))


def explode_entry_buckets(buckets: Column) -> Column:
    """Explode `buckets` into `bucket` rows, adding an exact-match bucket keyed by the vector's hash."""
    return explode(array_append(buckets, xxhash64("vector"))).alias("bucket")


def _fit_hyperplanes(
    points: DataFrame, num_nodes: int, dimensions: int, seed: int
) -> Hyperplanes:
    num_planes = math.ceil(math.log2(max(num_nodes / NODES_PER_BUCKET, 1)))
    normals = np.random.default_rng(seed).normal(
        size=(NUM_HASH_TABLES, num_planes, dimensions)
    )
    sample = (
        points.orderBy(xxhash64("node"))
        .limit(SAMPLE_VECTORS)
        .toArrow()["vector"]
        .combine_chunks()
    )
    projections = normals @ flatten_lists(sample)[0].reshape(-1, dimensions).T
    return Hyperplanes(
        normals,
        (
            np.median(projections, axis=2)
            if num_planes
            else np.zeros((NUM_HASH_TABLES, 0))
        ),
    )


def _build_initial_groups(bucketed: DataFrame, stage: Transform) -> DataFrame:
    """Assign each node to one group per LSH bucket, salting oversized buckets into several groups."""
    members = bucketed.select("node", _compact_vector(), "buckets").withColumn(
        "bucket", explode("buckets")
    )
    salt_counts = members.groupBy("bucket").agg(
        ceil(count("*") / (2 * NODES_PER_BUCKET)).alias("parts")
    )
    # Staging lets Spark see how few buckets are oversized, so it can join without shuffling the vectors.
    oversized_buckets = stage(salt_counts.filter("parts > 1"))
    salt = pmod(xxhash64("bucket", "node"), coalesce("parts", lit(1)))
    group_key = xxhash64("bucket", salt).alias("group")
    joined = salted_join(members, oversized_buckets, ["bucket"], ["node"])
    return joined.select(
        group_key, "node", "vector", lit(math.inf).cast("float").alias("limit")
    )


def _build_neighbourhoods(
    knn_df: DataFrame, points: DataFrame, degree: int
) -> DataFrame:
    """Assign each node to its own group and its neighbours' groups, with a squared-distance `limit` for candidates."""
    bidirectional_edges = _cap_in_degree(knn_df, degree).selectExpr(
        "stack(2, node, other, other, node)", "NULL"
    )
    self_edges = knn_df.select(
        "node",
        col("node").alias("group"),
        get("near", degree - 1)["square"].alias("limit"),
    )
    return (
        self_edges.union(bidirectional_edges)
        .groupBy("node")
        .agg(collect_set("group").alias("groups"), F.max("limit").alias("limit"))
        .fillna(math.inf, "limit")
        .join(points.select("node", _compact_vector()), "node")
        .select(explode("groups").alias("group"), "node", "vector", "limit")
    )


def _cap_in_degree(knn_df: DataFrame, degree: int) -> DataFrame:
    """Return the edges from `node` to `other`, keeping each target's `2 * degree` shortest incoming edges."""
    edges = knn_df.selectExpr("node", "inline(near) AS (square, other)")
    return get_top_n_per_group(edges, ["other"], ["square", "node"], 2 * degree)


def _generate_candidates(members: DataFrame, k: int) -> DataFrame:
    """Find each node's `k` nearest neighbours per group, keeping those with a squared distance below its `limit`."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group_offsets in rebatch_by_group(batches, "group"):
            nodes = batch["node"]
            points = flatten_lists(batch["vector"])[0].reshape(len(nodes), -1)
            indices = np.zeros((len(nodes), k), np.int64)
            sq_dists = np.full((len(nodes), k), np.inf, "f4")
            for start, end in pairwise(group_offsets.tolist()):
                local_indices, local_sq_dists = _knn_within_group(points[start:end], k)
                indices[start:end, : local_indices.shape[1]] = start + local_indices
                sq_dists[start:end, : local_indices.shape[1]] = local_sq_dists
            is_closer = sq_dists < batch["limit"].to_numpy()[:, None]
            offsets = lengths_to_offsets(is_closer.sum(axis=1))
            columns = [
                nodes,
                to_list_array(nodes.take(indices[is_closer]), offsets),
                to_list_array(sq_dists[is_closer], offsets),
            ]
            yield pa.record_batch(columns, ["node", "others", "squares"]).filter(
                is_closer.any(axis=1)
            )

    sorted_df = members.repartition("group").sortWithinPartitions("group", "node")
    candidates = sorted_df.mapInArrow(
        find_candidates, "node bigint, others array<bigint>, squares array<float>"
    )
    # Use an empty array instead of null: Spark is slow to convert long runs of null lists to Arrow.
    return candidates.withColumn("before", array().cast("array<bigint>"))


def _knn_within_group(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's k-NN indices and squared distances. Centring preserves precision in tight clusters."""
    # In float32, rounding would give near-duplicates neighbour distances that no candidate could improve on.
    centred = points.astype("f8") - points[0]
    sq_dists = centred @ centred.T
    sq_norms = sq_dists.diagonal().copy()
    sq_dists = sq_norms[:, None] + sq_norms - 2 * sq_dists
    np.fill_diagonal(sq_dists, np.inf)
    indices = np.argpartition(sq_dists, min(k, len(points) - 1), axis=1)[:, :k]
    return indices, sq_dists[np.arange(len(points))[:, None], indices]


def _merge_candidates(candidates: DataFrame, degree: int) -> DataFrame:
    """Keep each node's `degree` nearest distinct candidates, counting those absent from `before` as `gained`."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group_offsets in rebatch_by_group(batches, "node"):
            (candidate_ids, offsets), (sq_dists, _) = flatten_lists(
                batch["others"]
            ), flatten_lists(batch["squares"])
            top_k_per_node = [
                start
                + _top_k_distinct_indices(
                    candidate_ids[start:end], sq_dists[start:end], degree
                )
                for start, end in pairwise(offsets[group_offsets].tolist())
            ]
            indices = np.concatenate(top_k_per_node)
            neighbours = pa.StructArray.from_arrays(
                [sq_dists[indices], candidate_ids[indices]], ["square", "node"]
            )
            previous_ids, previous_offsets = flatten_lists(batch["before"])
            yield pa.record_batch(
                {
                    "node": batch["node"].take(group_offsets[:-1]),
                    "near": to_list_array(
                        neighbours,
                        lengths_to_offsets([len(top_k) for top_k in top_k_per_node]),
                    ),
                    "before": to_list_array(
                        previous_ids, previous_offsets[group_offsets]
                    ),
                }
            )

    sorted_df = candidates.repartition("node").sortWithinPartitions("node")
    schema = "node bigint, near array<struct<square: float, node: bigint>>, before array<bigint>"
    num_updates = size(array_except("near.node", "before")).alias("gained")
    return sorted_df.mapInArrow(merge_batches, schema).select(
        "node", "near", num_updates
    )


def _top_k_distinct_indices(
    candidate_ids: np.ndarray, sq_dists: np.ndarray, k: int
) -> np.ndarray:
    """Return the index of the closest entry for each of the `k` nearest distinct ids, breaking ties by lowest id."""
    order = np.lexsort((candidate_ids, sq_dists))
    first_indices = np.unique(candidate_ids[order], return_index=True)[1]
    return order[np.sort(first_indices)[:k]]


def _compact_vector() -> Column:
    return col("vector").cast("array<float>")
