"""Tests comparing prefix token counts with the reference tokenizer's encoding of each prefix."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stacktide.llm import queries
from stacktide.llm.tables import resolve_tokenizer_path
from stacktide.llm.token_counts import (
    PrefixCounter,
    token_count,
    tokens_in_prefix,
    truncate_to_budget,
    with_prefix_counts,
)
from tests.llm.samples import (
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    library_tokenizer,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, collect_dicts, read_rows, sample_dir

TOKENIZER = queries.COUNTING_TOKENIZER


def count(text: str | None) -> int:
    return len(
        library_tokenizer(TOKENIZER).encode(text or "", add_special_tokens=False)
    )


def count_prefix_tokens(text: str) -> list[int]:
    return [count(text[: end + 1]) for end in range(len(text))]


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(resolve_tokenizer_path(TOKENIZER).read_text(encoding="utf-8"))


@settings(max_examples=400)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_prefix_counts_match_reference_tokenizer(counter, texts):
    assert counter.of_texts(pa.array(texts)).to_pylist() == [
        count_prefix_tokens(text) for text in texts
    ]


def test_counts_and_truncation_handle_edge_cases(spark):
    counts_df = with_prefix_counts(
        documents(spark, make_edge_case_rows()), resolve_tokenizer_path(TOKENIZER)
    )
    counts = col("prefix_counts")
    derived_columns = {
        "all": token_count(counts),
        "none": tokens_in_prefix(counts, 0),
        "nine": tokens_in_prefix(counts, 9),
        "cut": truncate_to_budget(col("text"), counts, 3),
    }
    rows = collect_dicts(counts_df.withColumns(derived_columns))
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        text = row["text"] or ""
        assert len(row["prefix_counts"]) == len(text) and row["word"] == "extra"
        assert row["prefix_counts"][:200] == count_prefix_tokens(text[:200])
        assert (row["all"], row["none"], row["nine"]) == (
            count(text),
            0,
            count(text[:9]),
        )
        assert (row["cut"] or "") == max(
            (text[:end] for end in range(200) if count(text[:end]) <= 3), key=len
        )
    assert (
        with_prefix_counts(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER)
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_counts(
            documents(spark, []), resolve_tokenizer_path(queries.FILE_TOKENIZER)
        )


def test_query_counts_tokens_in_sample_corpus(spark):
    data_dir, expected = sample_dir("sf0.001"), []
    for row in read_rows(data_dir, "documents"):
        sizes = {"n_bytes": len(row["text"].encode()), "n_tokens": count(row["text"])}
        expected.append(
            {"doc_id": row["doc_id"], **sizes, "over_limit": sizes["n_tokens"] > 512}
        )
    assert_same_rows(queries.token_counts(spark, data_dir), expected)
