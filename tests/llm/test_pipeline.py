"""Tests for the corpus pipeline, validating each stage against the previous stage's output."""

from collections import Counter

import corpus_pipeline
from stacktide.llm.tables import read_table
from stacktide.session import materialize
from tests.llm.samples import documents, library_encoding, make_edge_case_rows
from tests.llm.test_jaccard_join import brute_force_components
from tests.support import assert_same_rows, collect_dicts, read_rows, sample_dir


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def words(rows: list[dict]) -> int:
    return sum(len(row["text"].encode().split()) for row in rows)


def test_each_stage_produces_expected_output(spark):
    data_dir = sample_dir("sf0.01")
    corpus = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(data_dir, "documents")[:400]
    ]
    edge_cases = [
        (doc_id and doc_id + 10_000, text) for doc_id, text in make_edge_case_rows()[1:]
    ]
    docs = documents(spark, corpus + corpus[:20] + edge_cases)
    outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), name)
        outputs[name] = collect_dicts(docs)

    labels = [
        row
        for row in read_rows(data_dir, "labels")
        if row["doc_id"] in {row[0] for row in corpus}
    ]
    quality_ids = ids(outputs["quality"])
    non_toxic_ids = ids(outputs["toxicity"])
    assert sum(
        row["quality"] != (row["doc_id"] in quality_ids) for row in labels
    ) <= 0.02 * len(labels)
    assert sum(
        row["toxic"] == (row["doc_id"] in non_toxic_ids)
        for row in labels
        if row["doc_id"] in quality_ids
    ) <= 0.05 * len(labels)
    components = brute_force_components(
        [(row["doc_id"], row["text"]) for row in outputs["toxicity"]]
    )
    assert ids(outputs["near_duplicates"]) == Counter(
        {row["component_id"] for row in components}
    )
    assert ids(outputs["mixing"]).keys() < ids(outputs["near_duplicates"]).keys()
    assert set(ids(outputs["mixing"]).values()) == {1, 2}
    assert (
        abs(words(outputs["mixing"]) / words(outputs["near_duplicates"]) - 1.5) < 0.15
    )
    encoded = [
        (row["doc_id"], library_encoding().encode_ordinary(row["text"]))
        for row in outputs["mixing"]
    ]
    assert_same_rows(
        docs,
        [
            {"doc_id": doc_id, "ids": tokens, "n_tokens": len(tokens)}
            for doc_id, tokens in encoded
        ],
    )


def test_empty_tables_produce_empty_output(spark, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir("sf0.001"), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "ids", "n_tokens"] and result.isEmpty()
