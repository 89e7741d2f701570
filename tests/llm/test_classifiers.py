"""Tests for the quality and toxicity classifiers on held-out labels. The junk text and insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stacktide.llm import queries
from stacktide.llm.fitting import sample_labelled_docs, minimise
from stacktide.llm.quality import fit_quality
from stacktide.llm.tables import read_table
from stacktide.llm.toxicity import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    fit_toxicity,
)
from tests.llm.samples import documents, labels, make_edge_case_rows, prose
from tests.support import collect_dicts, read_rows, sample_dir, collect_sorted_tuples

WORDS = "the a of river stone carries light under every old bridge while small boats wait for morning".split()


def good_line(rng: random.Random) -> str:
    return " ".join(rng.sample(WORDS, rng.randint(6, 14))).capitalize() + "."


def junk_line(rng: random.Random) -> str:
    return " ".join(
        f"{word.upper()}$$$" for word in rng.sample(WORDS, rng.randint(6, 14))
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_optimiser_finds_rosenbrock_minimum():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * x - 2 - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert minimise(rosenbrock, np.array([-1.0, 2.0]), 200, 1e-12) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_sample_respects_limit_and_skips_invalid_or_conflicting_labels(spark):
    docs_df = documents(spark, [(n, "text") for n in (1, 1, 2, 3, 4, 5, 6, None)])
    labels_df = labels(
        spark,
        "toxic",
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (5, 0), (None, 1)],
    )
    assert collect_sorted_tuples(
        sample_labelled_docs(docs_df, labels_df, "toxic", 10), "doc_id", "label"
    ) == [(1, 1), (5, 0)]
    assert sample_labelled_docs(docs_df, labels_df, "toxic", 1).count() == 1


def test_quality_score_is_length_weighted_mean_of_line_scores(spark):
    rng = random.Random(1)
    rows = [
        (n, "\n".join((good_line if n % 3 else junk_line)(rng) for _ in range(4)))
        for n in range(150)
    ]
    model = fit_quality(
        documents(spark, rows),
        labels(spark, "quality", [(n, int(n % 3 > 0)) for n, _ in rows]),
    )
    lines = [
        *[good_line(rng) for _ in range(3)],
        " ",
        *[junk_line(rng) for _ in range(3)],
    ]
    doc_score, line_scores = (
        documents(spark, [(1, "\n".join(lines))])
        .select(model.score(), model.line_scores())
        .first()
    )
    assert [(index, round(score)) for index, score in line_scores] == [
        (0, 1),
        (1, 1),
        (2, 1),
        (4, 0),
        (5, 0),
        (6, 0),
    ]
    assert doc_score == pytest.approx(
        sum(score * len(lines[index]) for index, score in line_scores)
        / (len("".join(lines)) - 1)
    )
    text_with_junk_suffix = "\n".join(lines[:3] * 1000 + lines[4:] * 3000)
    assert model.scores(pa.array([text_with_junk_suffix, "", " \n"])) == pytest.approx(
        [0.17, 0, 0], abs=0.1
    )


def test_model_trained_on_few_labels_accepts_high_quality_single_line_texts(spark):
    model = queries.quality_model(spark, sample_dir("sf0.01"))
    input_dir = sample_dir("sf0.1")
    high_quality_ids = {
        row["doc_id"] for row in read_rows(input_dir, "labels") if row["quality"]
    }
    texts = [
        row["text"]
        for row in read_rows(input_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    single_line_texts = [text for text in texts if "\n" not in text]
    assert (
        len(single_line_texts) > 100
        and np.mean(
            model.scores(pa.array(single_line_texts)) >= queries.QUALITY_THRESHOLD
        )
        > 0.97
    )


def test_counterfactuals_swap_identity_terms_within_group():
    counterfactuals = list(
        generate_counterfactuals(
            "No group here. Two Women, women-only!", [("men", "women", "girls")]
        )
    )
    assert counterfactuals == [
        (" two women, women-only", [" two girls, girls-only", " two men, men-only"])
    ]


def test_swap_penalty_removes_identity_false_positives_and_still_detects_insults(spark):
    insults = ("dolt", "oaf", "numbskull")
    toxic_texts = [
        f"{prose(n, 9)}. That gay {insults[n % 3]} again." for n in range(60)
    ]
    clean_texts = [f"{prose(n, 9)}. That neighbour again." for n in range(60, 300)]
    docs_df = documents(spark, enumerate(toxic_texts + clean_texts))
    labels_df = labels(
        spark, "toxic", [(n, int(n < len(toxic_texts))) for n in range(300)]
    )
    neutral_texts = pa.array(
        [f"My {term} friend came by." for term in IDENTITY_TERMS[2]]
    )
    assert (
        fit_toxicity(docs_df, labels_df, swap_penalty=0).scores(neutral_texts).max()
        > 0.9
    )
    model = fit_toxicity(docs_df, labels_df)
    assert model.scores(neutral_texts).max() < 0.05
    assert (
        model.scores(pa.array(["A straight «OAF»!", f"{prose(1, 50_000)} dolt"])).min()
        > 0.9
    )


@pytest.mark.parametrize(
    "fit, label", [(fit_quality, "quality"), (fit_toxicity, "toxic")]
)
def test_scores_edge_case_rows_regardless_of_available_labels(spark, fit, label):
    docs_df = documents(spark, make_edge_case_rows())
    for label_rows in ([], [(3, 1)], [(0, 0), (1, 1), (4, 0), (50, 1), (-5, 0)]):
        model = fit(docs_df, labels(spark, label, label_rows))
        scores = [score for (score,) in docs_df.select(model.score()).collect()]
        assert len(scores) == len(make_edge_case_rows()) and all(
            0 <= score <= 1 for score in scores
        )
        assert scores[0] == scores[1] == scores[2] and scores[-5] == pytest.approx(
            scores[-6]
        )
    empty_df = documents(spark, [])
    assert (
        empty_df.select(fit(empty_df, labels(spark, label, [(1, 1)])).score()).collect()
        == []
    )


@pytest.mark.parametrize(
    "query, label, threshold",
    [(queries.quality_scores, "quality", 0.7), (queries.toxicity_scores, "toxic", 0.3)],
)
def test_query_has_high_per_class_recall_on_held_out_documents(
    spark, query, label, threshold
):
    input_dir = sample_dir("sf0.1")
    rows = collect_dicts(query(spark, input_dir))
    assert len(rows) == read_table(spark, input_dir, "documents").count()
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(row["predicted"] == (row["score"] >= threshold) for row in rows)
    # Some junk documents are labelled toxic although none of their original words remain, so
    # evaluate toxicity on high-quality documents only.
    eval_labels = [
        row
        for row in read_rows(input_dir, "labels")
        if label == "quality" or row["quality"]
    ]
    ground_truth = {
        row["doc_id"]: row[label] for row in eval_labels if is_held_out(row["doc_id"])
    }
    for value in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == value
                    for row in rows
                    if ground_truth.get(row["doc_id"]) == value
                ]
            )
            > 0.95
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    input_dir = sample_dir("sf0.001")
    read_table(spark, input_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label_exprs = [
        f"IF(crc32(string(doc_id)) % 4 = 2, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    ]
    read_table(spark, input_dir, "labels").selectExpr(
        "doc_id", *flipped_label_exprs
    ).write.parquet(str(tmp_path / "labels.parquet"))
    for fit in (queries.quality_model, queries.toxicity_model):
        assert np.array_equal(
            fit(spark, input_dir).weights, fit(spark, str(tmp_path)).weights
        )
