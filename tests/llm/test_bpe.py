"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stacktide.llm import bpe, queries
from stacktide.llm.splitting import PRE_TOKEN, pre_tokens
from stacktide.llm.tables import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    library_encoding,
    make_edge_case_rows,
)
from tests.support import (
    assert_same_rows,
    make_df,
    read_rows,
    sample_dir,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(resolve_tokenizer_path(queries.ENCODING_RANKS))


@settings(max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_batch_pre_tokenization_matches_regex(texts):
    result = pre_tokens(pa.array(["ignored", *texts])[1:])
    tokens = result.distinct.take(result.codes).to_pylist()
    assert [tokens[start:end] for start, end in pairwise(result.offsets)] == [
        *map(PRE_TOKEN.findall, texts)
    ]


@settings(max_examples=300)
@given(st.text("aeinrstüß", min_size=1, max_size=60))
def test_merges_match_tiktoken(ranks, word):
    assert bpe.merge(word.encode(), ranks) == library_encoding().encode_ordinary(word)


@pytest.mark.parametrize(
    "name, common_words",
    [(queries.ENCODING_RANKS, 0), ("byte_bpe_multi_50k.tiktoken", 300)],
)
def test_edge_case_rows_round_trip_regardless_of_broadcast_size(
    spark, name, common_words
):
    ranks = bpe.load_ranks(resolve_tokenizer_path(name))
    encoded_df = bpe.encode(
        documents(spark, make_edge_case_rows()), ranks, common_words
    )
    expected = [
        {
            "doc_id": doc_id,
            "ids": library_encoding(name).encode_ordinary(text),
            "decoded": text.encode(),
        }
        for doc_id, raw_text in make_edge_case_rows()
        for text in [raw_text or ""]
    ]
    assert_same_rows(
        bpe.decode(encoded_df, bpe.build_token_table(spark, ranks)), expected
    )


def test_decode_skips_unknown_ids_and_preserves_partial_utf8(spark, ranks):
    id_lists = [None, [], [ranks[b"a"], None, -1, 10**6, ranks[b"\xc3"]]]
    df = make_df(
        spark,
        "ids array<bigint>, decoded int",
        [{"ids": ids, "decoded": 1} for ids in id_lists],
    )
    assert collect_sorted_tuples(
        bpe.decode(df, bpe.build_token_table(spark, ranks)), "decoded"
    ) == [(b"",), (b"",), (b"a\xc3",)]


def test_empty_table(spark, ranks):
    assert (
        bpe.decode(
            bpe.encode(documents(spark, []), ranks), bpe.build_token_table(spark, ranks)
        ).collect()
        == []
    )


def test_query_round_trips_sample_corpus(spark):
    input_dir, expected = sample_dir("sf0.001"), []
    for row in read_rows(input_dir, "documents"):
        ids = library_encoding().encode_ordinary(row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, input_dir)) == sorted(
        expected
    )
