"""Tests for forward-backward against path enumeration, and for the language model against unigram counts."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from stacktide.llm import queries
from stacktide.llm.arrays import lengths_to_offsets
from stacktide.llm.chains import PackedSequences
from stacktide.llm.language_model import (
    END,
    FIRST_WORD,
    RARE,
    score_texts,
    train_language_model,
)
from tests.llm.samples import documents, make_edge_case_rows, prose
from tests.support import collect_dicts, read_rows, sample_dir, collect_sorted_tuples


def tokens(text: str | None) -> list:
    return [word.decode() for word in (text or "").encode().lower().split()] + [None]


def reference_token_stats(text: str | None, counts: Counter) -> tuple:
    total = counts.total()
    base_score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1))
        for token in tokens(text)
    )
    return (
        len(tokens(text)),
        sum(token in counts for token in tokens(text)),
        total,
        base_score,
    )


def reference_score(text: str | None, model, counts: Counter) -> float:
    """Compute the log10 likelihood with the log-space forward algorithm, one token at a time."""
    symbol_ids = {
        word: FIRST_WORD + index for index, word in enumerate(model.common.to_pylist())
    } | {None: END}
    rare_total = (
        sum(count + 1 for word, count in counts.items() if word not in symbol_ids) + 1
    )
    log_prior, log_transitions, log_emissions = map(np.log, model.parameters)
    for token in tokens(text):
        log_rare_prob = (
            0 if token in symbol_ids else math.log((counts[token] + 1) / rare_total)
        )
        log_alpha = (
            log_prior + log_emissions[symbol_ids.get(token, RARE)] + log_rare_prob
        )
        log_prior = np.logaddexp.reduce(log_alpha[:, None] + log_transitions)
    return np.logaddexp.reduce(log_alpha) / math.log(10)


def test_posterior_matches_brute_force_path_enumeration():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets([2, 0, 5, 1, 5, 3])
    initial = rng.random(3)
    transitions = rng.random((3, 3))
    emissions = rng.random((offsets[-1], 3))
    state_posteriors = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    log_likelihood = 0
    for positions in (
        np.arange(*bounds) for bounds in pairwise(offsets) if bounds[0] < bounds[1]
    ):
        paths = list(product(range(3), repeat=len(positions)))
        weights = [
            initial[p[0]]
            * transitions[p[:-1], p[1:]].prod()
            * emissions[positions, p].prod()
            for p in paths
        ]
        log_likelihood += math.log(sum(weights))
        for path, weight in zip(paths, weights / np.sum(weights)):
            state_posteriors[positions, path] += weight
            for transition in pairwise(path):
                transition_counts[transition] += weight
    sequences = PackedSequences(offsets)
    posterior = sequences.posterior(initial, transitions, emissions[sequences.order])
    assert np.allclose(
        posterior.states, state_posteriors[sequences.order]
    ) and np.allclose(posterior.moves, transition_counts)
    assert np.allclose(
        posterior.starts, state_posteriors[np.unique(offsets[:-1])].sum(axis=0)
    )
    assert posterior.log_total == pytest.approx(log_likelihood)


def test_edge_case_scores_match_reference_likelihood(spark):
    train_rows = make_edge_case_rows()[3:]
    model = train_language_model(
        documents(spark, train_rows), states=3, warm_up_steps=2, common_words=50
    )
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    rows = [*make_edge_case_rows(), (99, f"never SEEN {prose(7, 30)}")]
    expected = [
        (reference_score(text, model, counts), *reference_token_stats(text, counts))
        for _, text in rows
    ]
    columns = ["score", "n_tokens", "n_known", "train_tokens", "base_score"]
    assert np.allclose(
        collect_sorted_tuples(score_texts(documents(spark, rows), model), *columns),
        sorted(expected),
        rtol=1e-9,
    )
    assert np.allclose(model.parameters.emissions.sum(axis=0), 1)


def test_monolingual_text_scores_higher_than_mixed_language_text(spark):
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.choices("abcde" if n % 2 else "vwxyz", k=500)))
        for n in range(600)
    ]
    model = train_language_model(documents(spark, rows), states=2)
    scored_df = score_texts(
        documents(spark, [(1, "a b c d e a b c d e"), (2, "a v b w c x d y e z")]),
        model,
    )
    (_, monolingual_score), (_, mixed_score) = collect_sorted_tuples(
        scored_df, "doc_id", "score"
    )
    assert monolingual_score > mixed_score + 2


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []), warm_up_steps=1, passes=1)
    assert score_texts(documents(spark, []), model).collect() == []
    assert collect_sorted_tuples(
        score_texts(documents(spark, [(1, "a b")]), model).drop("score")
    ) == [(1, 3, 0, 0, 0.0)]


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark):
    input_dir = sample_dir("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in read_rows(input_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    rows = collect_dicts(queries.language_model_scores(spark, input_dir))
    held_out_rows = [row for row in rows if row["held_out"]]
    assert (
        len(rows) == len(texts)
        and {row["doc_id"] for row in held_out_rows} == held_out_ids
    )
    for row in held_out_rows:
        actual = row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]
        assert actual == pytest.approx(
            reference_token_stats(texts[row["doc_id"]], counts), rel=1e-9
        )
    log_likelihood_gain = sum(row["score"] - row["base_score"] for row in held_out_rows)
    assert log_likelihood_gain / sum(row["n_tokens"] for row in held_out_rows) > 0.2
