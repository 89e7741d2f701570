"""Exact k-NN search over binary codes by incremental multi-index hashing, using only Spark expressions.

Codes are split into m segments, each of which keys a hash table. Two codes within Hamming distance
`m * r + j` differ by at most r bits in one of the first j + 1 segments, or by fewer than r in a later
one. The tables are probed at increasing radii, and a query stops once the searched range covers its
k-th verified distance (Norouzi, Punjani and Fleet, "Fast exact search in Hamming space", 2014).
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    expr,
    forall,
    isnotnull,
    lit,
    size,
)

from stacktide.operators.joins import find_hot_keys, salted_join
from stacktide.operators.ranking import get_top_n_per_group
from stacktide.session import materialize, staging

WORD_BITS = 64
MIN_SEGMENT_BITS = 4
MAX_SEGMENT_BITS = 32
# Probes must be shuffled while candidates are verified locally, so larger buckets are cheaper overall.
ROWS_PER_VALUE = 8


def sign_code(vector_col: str) -> Column:
    """Binarise a vector by sign: bit `i % 64` of word `i // 64` is set if component `i` is positive."""
    bit_expr = f"shiftleft(CAST(coalesce(get({vector_col}, first + place) > 0, false) AS BIGINT), place)"
    word_expr = f"aggregate(sequence(0, {WORD_BITS - 1}), 0L, (word, place) -> word | {bit_expr})"
    return expr(
        f"transform(sequence(0, greatest(size({vector_col}) - 1, 0), {WORD_BITS}), first -> {word_expr})"
    )


def nearest_codes(
    codes: DataFrame, queries: DataFrame, num_bits: int, k: int = 10
) -> DataFrame:
    """Return each query's `k` nearest rows in `codes` as `query_id`, 1-based `rank`, `vec_id` and `distance`.

    Both inputs must have `vec_id` and `code`, an array of 64-bit words holding `num_bits` bits. Ties
    are broken by smaller id, and self-matches are excluded. If there are fewer than `k` candidates,
    all are returned. Rows are dropped if the id is null, or if the code is null, contains a null or
    has the wrong length. Rows are deduplicated by id, keeping the smallest code. Other columns are
    ignored.
    """
    if num_bits < 1 or k < 1:
        raise ValueError("bits and k must be positive")
    num_words = math.ceil(num_bits / WORD_BITS)
    distance = expr(
        " + ".join(
            f"bit_count(code[{word}] ^ wanted[{word}])" for word in range(num_words)
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    with staging(codes.sparkSession, "hamming-search") as stage:
        # Among rows with identical codes, only the first k + 1 can appear in any result.
        rows = stage(
            get_top_n_per_group(
                _prepare_codes(codes, num_words), ["code"], ["vec_id"], k + 1
            ).drop("place")
        )
        segments = _plan_segments(num_bits, rows.count())
        index = rows.select("*", _explode_segments("code", segments)).drop("width")
        hot_keys = stage(find_hot_keys(index, ["segment", "value"]))
        valid_queries = _prepare_codes(queries, num_words).toDF("query_id", "wanted")
        active = stage(valid_queries.withColumn("bound", lit(num_words * WORD_BITS)))
        top_k = None
        for radius in range(max(width for _, _, width in segments) + 1):
            min_distance = len(segments) * radius
            probes = active.select("*", _explode_segments("wanted", segments)).filter(
                f"{min_distance} + segment <= bound"
            )
            # Force a sort-merge join: Spark would estimate the probes from the small query input and broadcast them.
            matches = (
                salted_join(
                    index,
                    _expand_probes(probes, radius),
                    ["segment", "value"],
                    ["vec_id"],
                    "inner",
                    hot_keys,
                    "merge",
                )
                .filter((distance <= col("bound")) & (col("vec_id") != col("query_id")))
                .select("query_id", "vec_id", distance.alias("distance"))
            )
            candidates = matches if top_k is None else matches.union(top_k.drop("rank"))
            # Duplicate matches from different hash tables share a rank. Each task emits only its local top k.
            ranked = candidates.withColumn("rank", dense_rank().over(rank_window))
            top_k = stage(ranked.filter(col("rank") <= k).distinct())
            active = stage(
                active.join(top_k.filter(col("rank") == k), "query_id", "left")
                .select(
                    "query_id", "wanted", coalesce("distance", "bound").alias("bound")
                )
                .filter(col("bound") >= min_distance + len(segments))
            )
            if active.isEmpty():
                break
        return materialize(
            top_k.select("query_id", "rank", "vec_id", "distance"), "nearest-codes"
        )


def _prepare_codes(codes: DataFrame, num_words: int) -> DataFrame:
    is_valid = (
        (size("code") == num_words) & forall("code", isnotnull) & isnotnull("vec_id")
    )
    valid_codes = codes.filter(is_valid).select(
        col("vec_id").cast("long"), col("code").cast("array<bigint>")
    )
    return valid_codes.groupBy("vec_id").agg(F.min("code").alias("code"))


def _plan_segments(num_bits: int, num_rows: int) -> list[tuple[int, int, int]]:
    """Return each segment's (word index, start bit, width), targeting `ROWS_PER_VALUE` rows per bucket."""
    target_width = min(
        max(math.log2(num_rows / ROWS_PER_VALUE + 1), MIN_SEGMENT_BITS),
        MAX_SEGMENT_BITS,
    )
    segments = []
    for word, start_bit in enumerate(range(0, num_bits, WORD_BITS)):
        width = min(num_bits - start_bit, WORD_BITS)
        num_segments = max(round(width / target_width), 1)
        bounds = [width * i // num_segments for i in range(num_segments + 1)]
        segments += [(word, start, end - start) for start, end in pairwise(bounds)]
    return segments


def _explode_segments(code_col: str, segments: list[tuple[int, int, int]]) -> Column:
    """Explode a code into one row per `segment`, with its `value` and `width`."""
    row_exprs = [
        f"{segment_id}, shiftrightunsigned({code_col}[{word}], {start_bit}) & {(1 << width) - 1}L, {width}"
        for segment_id, (word, start_bit, width) in enumerate(segments)
    ]
    return expr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (segment, value, width)"
    )


def _expand_probes(probes: DataFrame, radius: int) -> DataFrame:
    """Expand each probe to every `value` exactly `radius` bits away, flipping higher bits first."""
    probes = probes.repartition(
        int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "query_id"
    )
    passthrough_cols = ["query_id", "wanted", "bound", "segment"]
    for min_bit in reversed(range(radius)):
        probes = (
            probes.filter(col("width") > min_bit)
            .selectExpr(
                *passthrough_cols,
                "value",
                f"explode(sequence({min_bit}, width - 1)) AS bit",
            )
            .selectExpr(
                *passthrough_cols, "value ^ shiftleft(1L, bit) AS value", "bit AS width"
            )
        )
    return probes.drop("width")
