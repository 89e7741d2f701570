"""Exact Jaccard self-join on word shingles, using parity sketches and prefix filtering.

The sketches of two similar sets differ in at most `slack` cells. By the pigeonhole principle, any
`slack + 1` cells of one sketch, taken in a global order, include a cell of the other. The join has
three steps:

1. Count cell frequencies across the corpus. A text with more than `slack` unique cells cannot match
   any other, so a single aggregation prunes most texts.
2. Deduplicate identical shingle sets and join the representatives on their rarest cells only, so
   that shared boilerplate does not generate candidate pairs.
3. Verify each bucket in tiles of bounded size. For connected components, a tile returns only
   spanning links, so the cost of a near-duplicate cluster is roughly linear rather than quadratic.
   Sets left outside a large cluster are then compared with its members once, however many buckets
   they share. Only this last pass is multiplicative: remaining sets times cluster size.

The only approximation is that shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from stacktide.llm.arrays import (
    to_list_array,
    to_text_array,
    flatten_bytes,
    offsets_to_segment_ids,
    to_python_list,
    rebatch_by_text_bytes,
    slice_texts_by_bytes,
)
from stacktide.llm.components import find_component_roots
from stacktide.llm.parity_sketches import Link, SimilarityConfig, Tile
from stacktide.llm.splitting import sanitize_text
from stacktide.operators.joins import find_hot_keys, salted_join
from stacktide.operators.ranking import get_top_n_per_group
from stacktide.session import Transform, measured_broadcasts, materialize, staging

NEAR_COPY = SimilarityConfig()
TILE_LOAD = 1 << 19
# Fixed load per text, added to its shingle count. This limits the number of short texts in a tile.
TEXT_LOAD = 1 << 12
# When all slice pairs are compared, fuller tiles replicate each set less without adding comparisons.
REMAINING_TEXT_LOAD = 1 << 7
LINK = pa.struct(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)


def jaccard_components(
    docs: DataFrame, config: SimilarityConfig = NEAR_COPY, tile_load: int = TILE_LOAD
) -> DataFrame:
    """Assign each document to a connected component of the similarity graph.

    Returns one row per input row with `doc_id`, `n_shingles` and `component_id`, the smallest id in
    the component.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with too few words becomes a
    single shingle. Null or blank texts have no shingles and no links. Rows with a null id have no
    links and a null component. Rows that share an id are treated as one document with the links of
    all their texts. Other columns are ignored. `tile_load` limits the number of shingles a task
    verifies at once and does not affect the result.
    """
    with measured_broadcasts(docs.sparkSession), staging(
        docs.sparkSession, "jaccard"
    ) as stage:
        screened, sets, members = _candidates(docs, config, tile_load, stage)

        def find_spanning_links(tiles: DataFrame) -> DataFrame:
            return _verified(tiles, sets, config, Tile.spanning_links).drop("jaccard")

        links = stage(find_spanning_links(_assign_overlapping_tiles(members)))
        roots = find_component_roots(
            links.union(_map_exact_duplicates(screened, sets)), stage
        )
        remaining_tiles = stage(_remaining_tiles(members, roots, tile_load, stage))
        if not remaining_tiles.isEmpty():
            roots = find_component_roots(
                roots.union(find_spanning_links(remaining_tiles)), stage
            )
        sizes = screened.select("doc_id", "n_shingles")
        with_roots = salted_join(
            sizes, roots.toDF("doc_id", "root"), ["doc_id"], ["n_shingles"]
        )
        return materialize(
            with_roots.select(*sizes.columns, _component_root().alias("component_id")),
            "components",
        )


def jaccard_links(
    docs: DataFrame, config: SimilarityConfig = NEAR_COPY, tile_load: int = TILE_LOAD
) -> DataFrame:
    """Return similar pairs as `doc_id`, `other_id` and `jaccard`, where `doc_id < other_id`.

    Documents with identical shingle sets are represented by their smallest id, which links to each
    of the others with similarity 1. Every similar pair of representatives is also returned, so the
    output is quadratic in the size of a near-duplicate cluster; `jaccard_components` avoids this.
    Edge cases such as nulls and duplicate ids are handled as in that function.
    """
    with measured_broadcasts(docs.sparkSession), staging(
        docs.sparkSession, "jaccard"
    ) as stage:
        screened, sets, members = _candidates(docs, config, tile_load, stage)
        similar_pairs = _verified(
            _assign_all_pair_tiles(members), sets, config, Tile.all_links
        )
        links = similar_pairs.union(
            _map_exact_duplicates(screened, sets).withColumn("jaccard", lit(1.0))
        ).filter("doc_id != other_id")
        return materialize(
            links.groupBy("doc_id", "other_id").agg(F.max("jaccard").alias("jaccard")),
            "links",
        )


def drop_near_copies(
    docs: DataFrame, config: SimilarityConfig = NEAR_COPY
) -> DataFrame:
    """Deduplicate each component to one row with its smallest id. Keep all columns and all null-id rows."""
    duplicates = jaccard_components(docs, config).filter("doc_id != component_id")
    rows = docs.dropna(subset="doc_id").select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("tie"),
        struct("*").alias("row"),
    )
    deduped = get_top_n_per_group(rows, ["doc_id"], ["tie"], 1).join(
        duplicates.hint("merge"), "doc_id", "left_anti"
    )
    return deduped.select("row.*").union(docs.filter(isnull("doc_id")))


def _candidates(
    docs: DataFrame, config: SimilarityConfig, tile_load: int, stage: Transform
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all screened rows, the distinct candidate shingle sets, and their bucket assignments."""
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    screened = stage(
        _filter_candidates(
            texts, stage(_count_unique_prefix_cells(texts, config)), config
        )
    )
    representatives = get_top_n_per_group(
        screened.dropna(subset="fingerprint"), ["fingerprint"], ["doc_id"], 1
    )
    sets = stage(representatives.withColumn("set_id", monotonically_increasing_id()))
    return (
        screened,
        sets,
        stage(
            _with_slice_counts(stage(_assign_buckets(sets, config, stage)), tile_load)
        ),
    )


def _map_exact_duplicates(screened: DataFrame, sets: DataFrame) -> DataFrame:
    """Pair each shingle set's representative id with every document id that has that set."""
    fingerprints = screened.select("fingerprint", "doc_id").dropna()
    representatives = sets.selectExpr("fingerprint", "doc_id AS original")
    return salted_join(
        fingerprints, representatives, ["fingerprint"], ["doc_id"]
    ).select("original", "doc_id")


def _count_unique_prefix_cells(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count the prefix cells unique to each document, separately for its `even` and `odd` bands.

    The first n cells shared by two similar sets lie within the first `slack + n` of each, so later
    cells need not be shuffled. Duplicate ids are excluded because their rows' counts would be summed.
    """

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            signatures = config.signatures(*config.shingle_sets(batch["text"]))
            sketch_ids = offsets_to_segment_ids(signatures.offsets)
            prefix_ends = (
                signatures.offsets[:-1]
                + signatures.slack
                + (1 << signatures.band) // 32
                + 16
            )
            in_prefix = np.arange(len(sketch_ids)) < prefix_ends[sketch_ids]
            doc_ids = batch["doc_id"].take(signatures.owner[sketch_ids[in_prefix]])
            yield pa.record_batch(
                {"doc_id": doc_ids, "signature": signatures.values[in_prefix]}
            )

    texts_with_id = texts.dropna(subset="doc_id")
    return (
        texts_with_id.mapInArrow(extract_prefixes, "doc_id bigint, signature bigint")
        .groupBy("signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(
            expr("count_if(signature & 1 = 0) AS even"),
            expr("count_if(signature & 1 = 1) AS odd"),
        )
        .join(
            texts_with_id.groupBy("doc_id").count().filter("count > 1"),
            "doc_id",
            "left_anti",
        )
    )


def _filter_candidates(
    texts: DataFrame, unique_counts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `n_shingles` for every text, with `shingles` and `fingerprint` set only for candidates."""

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            shingles, offsets = config.shingle_sets(batch["text"])
            signatures = config.signatures(shingles, offsets)
            n_unique_cells = np.stack([batch["even"], batch["odd"]])[
                signatures.band & 1, signatures.owner
            ]
            pruned = np.ones(len(batch), bool)
            pruned[signatures.owner[n_unique_cells <= signatures.slack]] = False
            pruned |= batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            sets = to_text_array(shingles, 8 * offsets, pa.binary()).take(
                pa.array(np.arange(len(batch)), mask=pruned)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "shingles": sets,
                }
            )

    # Force a sort-merge join: the counts grow with the corpus, but compress so well that Spark
    # would underestimate their size and broadcast them.
    joined = salted_join(
        texts, unique_counts, ["doc_id"], ["text"], strategy="merge"
    ).fillna(0, ["even", "odd"])
    screened = joined.mapInArrow(
        screen_batches, "doc_id bigint, n_shingles bigint, shingles binary"
    )
    return screened.withColumn("fingerprint", unhex(md5("shingles")))


def _assign_buckets(
    sets: DataFrame, config: SimilarityConfig, stage: Transform
) -> DataFrame:
    """Return one row per set and verification `bucket`. Any two similar sets share a bucket.

    Each cell maps to the bucket keyed by the smallest `set_id` containing it. Each set skips up to
    `spare` of its most frequent cells.
    """

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in slice_texts_by_bytes(batch["shingles"]):
                data, offsets = flatten_bytes(batch["shingles"][span])
                signatures = config.signatures(data.view(np.uint64), offsets // 8)
                columns = {
                    "set_id": batch["set_id"][span].take(signatures.owner),
                    "odd": signatures.band & 1,
                    "spare": np.diff(signatures.offsets) - signatures.slack - 1,
                    "signatures": to_list_array(signatures.values, signatures.offsets),
                }
                yield pa.record_batch(columns)

    schema = "set_id bigint, odd bigint, spare bigint, signatures array<bigint>"
    sketches = stage(
        sets.select("set_id", "shingles").mapInArrow(build_sketches, schema)
    )
    cells = sketches.select("set_id", explode("signatures").alias("signature"))
    cell_counts = cells.groupBy("signature").agg(
        count("*").alias("holders"), F.min("set_id").alias("bucket")
    )
    shared = stage(cell_counts.filter("holders > 1"))
    frequency_window = Window.partitionBy("set_id", "odd").orderBy(
        desc("holders"), "bucket"
    )
    return (
        salted_join(
            cells,
            shared,
            ["signature"],
            ["set_id"],
            "inner",
            find_hot_keys(shared, ["signature"], "holders"),
        )
        .groupBy("set_id", expr("signature & 1 AS odd"), "holders", "bucket")
        .count()
        .join(sketches.drop("signatures"), ["set_id", "odd"])
        .withColumn("passed", F.sum("count").over(frequency_window))
        .filter("passed > spare")
        .join(
            sets.select(
                "set_id", "doc_id", (col("n_shingles") + TEXT_LOAD).alias("load")
            ),
            "set_id",
        )
        .select("bucket", "set_id", "doc_id", "load")
        .distinct()
    )


def _with_slice_counts(members: DataFrame, tile_load: int) -> DataFrame:
    """Drop single-member buckets and add the number of `slices` each remaining bucket needs."""
    slice_counts = (
        _count_bucket_slices(members, tile_load).filter("size > 1").drop("size")
    )
    return salted_join(members, slice_counts, ["bucket"], ["set_id"], "inner")


def _assign_all_pair_tiles(members: DataFrame) -> DataFrame:
    """Create one tile for each pair of slices in a bucket, including each slice paired with itself."""
    return members.withColumns(
        {"slice": _slice("slices"), "partner": _explode_range("slices")}
    ).selectExpr(
        "bucket",
        "least(slice, partner) * slices + greatest(slice, partner) AS tile",
        "set_id",
        "doc_id AS group",
        "slice <= partner AS seeks",
        "slice >= partner AS offers",
    )


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash each set to up to two tiles so that links chain across tiles. A small bucket is one tile."""
    tile = explode(array_distinct(array(_slice("slices", 1), _slice("slices", 2))))
    return members.select(
        "bucket", tile.alias("tile"), "set_id", col("doc_id").alias("group")
    ).withColumns({"seeks": lit(True), "offers": lit(True)})


def _remaining_tiles(
    members: DataFrame, roots: DataFrame, tile_load: int, stage: Transform
) -> DataFrame:
    """Build tiles that compare sets outside a large bucket's main component with all sets in the bucket."""
    with_roots = salted_join(
        members.filter("slices > 1"),
        roots.toDF("doc_id", "root"),
        ["doc_id"],
        ["set_id"],
    )
    load = col("load") - TEXT_LOAD + REMAINING_TEXT_LOAD
    large_buckets = stage(
        with_roots.select(
            "bucket", "set_id", load.alias("load"), _component_root().alias("group")
        )
    )
    main_components = (
        large_buckets.groupBy("bucket", "group")
        .agg(struct(F.sum("load"), "group").alias("part"))
        .groupBy("bucket")
        .agg(F.max("part")["group"].alias("main"), count("*").alias("groups"))
        .filter("groups > 1")
        .drop("groups")
    )
    merged = stage(
        _merge_buckets(
            stage(
                salted_join(
                    large_buckets, main_components, ["bucket"], ["set_id"], "inner"
                )
            )
        )
    )
    slice_counts = _count_bucket_slices(merged, tile_load)
    strip_counts = _count_bucket_slices(
        merged.filter("group != main"), tile_load
    ).selectExpr("bucket", "slices AS strips")
    rows = salted_join(
        merged,
        slice_counts.join(strip_counts, "bucket"),
        ["bucket"],
        ["set_id"],
        "inner",
    )
    build_side = rows.withColumns(
        {
            "slice": _slice("slices"),
            "strip": _explode_range("strips"),
            "seeks": lit(False),
        }
    )
    probe_side = rows.withColumns(
        {
            "slice": _explode_range("slices"),
            "strip": _slice("strips"),
            "seeks": lit(True),
        }
    )
    return build_side.union(probe_side.filter("group != main")).selectExpr(
        "bucket",
        "strip * slices + slice AS tile",
        "set_id",
        "group",
        "seeks",
        "NOT seeks AS offers",
    )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets with the same `main` component when doing so reduces the number of comparisons.

    Near-duplicates of one text share dozens of buckets and would otherwise be compared in each.
    """
    pair_count = expr("count(*) * count_if(group != main) AS pairs")
    merged_pair_counts = (
        members.drop("bucket").distinct().groupBy("main").agg(pair_count)
    )
    merge_targets = (
        members.groupBy("main", "bucket")
        .agg(pair_count)
        .groupBy("main")
        .agg(F.sum("pairs").alias("apart"), F.min("bucket").alias("pool"))
        .join(merged_pair_counts, "main")
        .filter("pairs < apart")
        .select("main", "pool")
    )
    joined = salted_join(members, merge_targets, ["main"], ["set_id"])
    return (
        joined.withColumn("bucket", coalesce("pool", "bucket")).drop("pool").distinct()
    )


def _verified(
    tiles: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
    find_links: Callable[[Tile], Iterator[Link]],
) -> DataFrame:
    """Group shingle sets by tile and return the links that `find_links` verifies in each."""
    role_columns = ("group", "seeks", "offers")

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, links = batch["members"].values, []
            columns = [
                members.field(name).to_numpy(zero_copy_only=False)
                for name in role_columns
            ]
            for start, end in pairwise(batch["members"].offsets.to_pylist()):
                packed = to_python_list(members.field("shingles")[start:end])
                shingles = [np.frombuffer(data, np.uint64) for data in packed]
                links += find_links(
                    Tile(config, shingles, *[column[start:end] for column in columns])
                )
            yield pa.RecordBatch.from_struct_array(pa.array(links, LINK))

    return (
        salted_join(
            tiles,
            sets.select("set_id", "shingles"),
            ["set_id"],
            ["bucket", "tile"],
            "inner",
        )
        .repartition("bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(collect_list(struct(*role_columns, "shingles")).alias("members"))
        .mapInArrow(verify_tiles, "doc_id bigint, other_id bigint, jaccard double")
    )


def _count_bucket_slices(members: DataFrame, tile_load: int) -> DataFrame:
    """Return each bucket's `size` and the number of `slices` needed for the given members."""
    n_slices = least(ceil(F.sum("load") / tile_load), ceil(count("*") / 2))
    return members.groupBy("bucket").agg(
        count("*").alias("size"), n_slices.alias("slices")
    )


def _slice(count_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "bucket", "set_id"), count_col)


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _component_root() -> Column:
    return coalesce("root", "doc_id")
