"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stacktide import session
from stacktide.llm import jaccard_join, parity_sketches, queries
from stacktide.llm.components import find_component_roots
from stacktide.llm.jaccard_join import (
    drop_near_copies,
    jaccard_components,
    jaccard_links,
)
from stacktide.llm.parity_sketches import SimilarityConfig
from stacktide.llm.queries_sql import NEAR_COPY_GROUPS
from stacktide.session import staging
from tests.llm.samples import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, run_sql, sample_dir, collect_sorted_tuples


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def are_similar(left: set, right: set, threshold_pct: int = 75) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_pct * (
        len(left) + len(right) - len(left & right)
    )


def brute_force_components(rows: list[tuple]) -> list[dict]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    component_by_doc = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if None not in (left_id, right_id) and are_similar(left_set, right_set):
            min_root, max_root = sorted(
                (component_by_doc[left_id], component_by_doc[right_id])
            )
            component_by_doc = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_by_doc.items()
            }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_set),
            "component_id": component_by_doc[doc_id],
        }
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(0, len(words), 6)] = rng.choice("xy")
    return " ".join(words)


@settings(max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 20)), min_size=2, max_size=12),
    st.sampled_from([50, 75, 90, 100]),
    st.sampled_from([1, parity_sketches.EXTRA_CELLS]),
)
def test_signature_mismatches_of_similar_sets_are_within_slack(
    excluded_sets, threshold_pct, extra_cells
):
    sets = [set(range(21)) - excluded for excluded in excluded_sets]
    config = SimilarityConfig(threshold_pct, shingle_words=1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(parity_sketches, "EXTRA_CELLS", extra_cells)
        signatures = config.signatures(
            *config.shingle_sets(pa.array([" ".join(map(str, s)) for s in sets]))
        )
    sketches = {
        (set_index, band): (set(signatures.values[start:end]), slack)
        for set_index, band, slack, (start, end) in zip(
            signatures.owner,
            signatures.band,
            signatures.slack,
            pairwise(signatures.offsets),
        )
    }
    for i, j in combinations(range(len(sets)), 2):
        if are_similar(sets[i], sets[j], threshold_pct):
            band = (max(len(sets[i]), len(sets[j])) - 1).bit_length()
            (left, left_slack), (right, right_slack) = (
                sketches[i, band],
                sketches[j, band],
            )
            assert (
                left & right
                and len(left - right) <= left_slack
                and len(right - left) <= right_slack
            )


def test_components_handle_edge_cases_chains_and_threshold_boundary(spark):
    words = prose(1, 400).split()
    at_threshold = [" ".join(words[:34]), " ".join(words[:44])]
    below_threshold = [" ".join(words[100:133]), " ".join(words[100:143])]
    chain = [" ".join(words[200 + start : 280 + start]) for start in range(0, 100, 10)]
    short_texts = [
        "Twice\tOVER",
        "twice over twice",
        "É",
        "é",
        "a a a a a",
        "A a a a a a a a",
        "one",
        "two",
        "no id",
    ]
    long_near_duplicate = apply_random_edits(prose(0, 40_000), 50, random.Random(0))
    rows = make_edge_case_rows() + list(
        enumerate(
            [
                *at_threshold,
                *below_threshold,
                *chain,
                *short_texts,
                long_near_duplicate,
                "",
                None,
            ],
            100,
        )
    )
    assert_same_rows(
        jaccard_components(documents(spark, rows)), brute_force_components(rows)
    )


def test_components_handle_large_groups_and_boilerplate_with_small_tiles(
    spark, as_if_large
):
    rng = random.Random(2)
    texts = [
        apply_random_edits(prose(2, 90), rng.randint(1, 6), rng) for _ in range(250)
    ] + [prose(3, 20)] * 150
    texts += [
        f"{prose(4, 50)} {prose(seed, rng.randint(5, 25))}" for seed in range(10, 90)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        jaccard_components(documents(spark, rows), tile_load=15_000),
        brute_force_components(rows),
    )


def test_near_misses_are_compared_with_large_group_only_once(spark, monkeypatch):
    rng = random.Random(5)
    original_remaining_tiles = jaccard_join._remaining_tiles
    tile_assignments = []

    def make_edited_text(num_edits: int) -> str:
        words = prose(8, 300).split()
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = rng.choice("xyz")
        return " ".join(words)

    def spy_remaining_tiles(*args):
        tiles_df = original_remaining_tiles(*args)
        tile_assignments.extend(
            collect_sorted_tuples(tiles_df, "bucket", "tile", "seeks")
        )
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_remaining_tiles", spy_remaining_tiles)
    rows = [(doc_id, make_edited_text(rng.randint(1, 14))) for doc_id in range(300)]
    assert_same_rows(
        jaccard_components(documents(spark, rows), tile_load=40_000),
        brute_force_components(rows),
    )
    side_sizes = Counter(tile_assignments)
    num_pairs = sum(
        size * side_sizes[bucket, tile, False]
        for (bucket, tile, is_probe), size in side_sizes.items()
        if is_probe
    )
    assert 0 < num_pairs < len(rows) ** 2


def test_merges_buckets_only_when_it_reduces_candidate_pairs(spark):
    high_overlap = [
        (bucket, set_id, 0, set_id) for bucket in (1, 2) for set_id in (0, 1, 2)
    ]
    low_overlap = [
        (bucket, set_id, 10, set_id)
        for bucket in (3, 4)
        for set_id in (10, 10 * bucket, 11 * bucket)
    ]
    members_df = spark.createDataFrame(
        high_overlap + low_overlap, "bucket int, set_id int, main int, group int"
    )
    assert (
        collect_sorted_tuples(
            jaccard_join._merge_buckets(members_df), *members_df.columns
        )
        == high_overlap[:3] + low_overlap
    )


def test_finds_all_links_between_distinct_sets(spark):
    rng = random.Random(4)
    rows = list(
        enumerate(
            [
                apply_random_edits(prose(5, 40), rng.randint(0, 5), rng)
                for _ in range(80)
            ]
            + [None, "", "a", "A"]
        )
    )
    first_id_by_set, expected = {}, []
    for doc_id, text in rows:
        if (
            text
            and (
                first_id := first_id_by_set.setdefault(
                    frozenset(shingles(text, 3)), doc_id
                )
            )
            != doc_id
        ):
            expected.append((first_id, doc_id, 1.0))
    for left, right in combinations(first_id_by_set, 2):
        if are_similar(left, right, 60):
            expected.append(
                (
                    first_id_by_set[left],
                    first_id_by_set[right],
                    len(left & right) / len(left | right),
                )
            )
    assert collect_sorted_tuples(
        jaccard_links(documents(spark, rows), SimilarityConfig(60, 3), tile_load=40_000)
    ) == sorted(expected)


def test_only_hot_keys_are_broadcast_without_size_check(spark, monkeypatch):
    original_write = session._written
    broadcast_sources = []

    def record_broadcasts(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        broadcast_sources.extend(re.findall(r"BroadcastExchange.*\n\W*(.*\n.*)", plan))
        return df

    monkeypatch.setattr(
        session,
        "_written",
        lambda df, path: original_write(record_broadcasts(df), path),
    )
    conf_before = spark.conf.getAll
    docs_df = documents(
        spark, [(1, prose(6, 60)), (2, prose(6, 61)), (3, prose(7, 60))]
    )
    assert collect_sorted_tuples(
        record_broadcasts(drop_near_copies(docs_df)), "doc_id"
    ) == [(1,), (3,)]
    hot_key_pattern = re.compile(
        r"TakeOrderedAndProject.*_slices|Filter \(isnotnull\(_slices"
    )
    assert (
        broadcast_sources
        and [
            source for source in broadcast_sources if not hot_key_pattern.search(source)
        ]
        == []
    )
    assert spark.conf.getAll == conf_before


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_finds_component_roots_in_shuffled_chain(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [*pairwise(chain), (50, 51), (51, 50), (60, 60)], "a bigint, b bigint"
    )
    with staging(spark, "test") as stage:
        assert collect_sorted_tuples(find_component_roots(edges_df, stage)) == [
            *[(node, 0) for node in range(1, 40)],
            (51, 50),
        ]


def test_query_matches_reference_sql(spark):
    input_dir = sample_dir("sf0.001")
    sql = NEAR_COPY_GROUPS.replace(
        "FROM documents", f"FROM '{input_dir}/documents.parquet'"
    )
    assert_same_rows(
        queries.near_copy_groups(spark, input_dir), run_sql(sql, input_dir)
    )
