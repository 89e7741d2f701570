"""Word-level hidden Markov language model, trained with Baum-Welch on the full corpus.

Each text is tokenized into words, with A-Z lowercased, followed by an end token. Hidden states emit
the end token, one of the most frequent words, or a shared symbol for all other words. That symbol's
probability is divided among rare words by their exact counts with add-one smoothing, treating all
unseen words as a single word with count 0. This bounds the size of the parameters sent to tasks,
while the word count table grows with the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from stacktide.llm.arrays import (
    to_list_array,
    to_text_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_indices,
    rebatch_by_text_bytes,
    slice_texts_by_bytes,
)
from stacktide.llm.chains import PackedSequences
from stacktide.llm.splitting import DictEncodedPieces, sanitize_text, words
from stacktide.llm.vocabulary import get_most_frequent_words, count_pieces
from stacktide.session import materialize, staging

END, RARE, FIRST_WORD = range(3)
# Largest vocabulary that fits in 16 bits alongside the END and RARE symbols.
MAX_COMMON_WORDS = (1 << 16) - FIRST_WORD
WINDOW_TOKENS = 256
BATCH_TOKENS = 1 << 18
# Total pseudocount for smoothing each state's emissions toward the corpus unigram distribution.
PRIOR_TOKENS = 10_000
SELF_TRANSITION_PROB = 0.99
# Fraction of the accumulated counts retained at each warm-up step.
COUNT_DECAY = 0.3


class HmmParameters(NamedTuple):
    """Initial state, transition (from, to) and emission (symbol, state) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM with its word frequencies (`counts`) and symbol frequencies (`symbol_uses`)."""

    parameters: HmmParameters
    common: pa.Array
    symbol_uses: np.ndarray
    counts: DataFrame
    distinct_words: int


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    warm_up_steps: int = 5,
    passes: int = 2,
    common_words: int = MAX_COMMON_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on all tokens in the `text` column. A null text contributes only an end token.

    The warm-up makes one pass over the corpus in `warm_up_steps` mini-batches, updating after each,
    which separates the states at a fraction of the cost. It is followed by `passes` full Baum-Welch
    iterations. Long texts are split into consecutive windows for training. Empty input produces a
    model with no known tokens.
    """
    if not 0 <= common_words <= MAX_COMMON_WORDS:
        raise ValueError(f"common_words must be from 0 to {MAX_COMMON_WORDS}")
    texts = docs.select(sanitize_text())
    with staging(docs.sparkSession, "language-model") as stage:
        word_counts = materialize(count_pieces(texts, words), "word-counts")
        distinct_words, total_words = word_counts.agg(
            count("*"), zeroifnull(F.sum("uses"))
        ).first()
        vocab, freqs = [
            column.combine_chunks()
            for column in get_most_frequent_words(word_counts, common_words).columns
        ]
        symbol_counts = np.append(
            [texts.count(), total_words - freqs.to_numpy().sum()], freqs
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches):
                symbols, offsets = _encode_symbols(words(batch["text"]), vocab)
                yield pa.record_batch(
                    {"symbols": to_text_array(symbols, 2 * offsets, pa.binary())}
                )

        sequences = stage(texts.mapInArrow(encode_batches, "symbols binary"))
        unigram = (symbol_counts + 1) / (symbol_counts + 1).sum()
        parameters, running_counts = _init_parameters(unigram, states, seed), 0
        for step in range(warm_up_steps):
            mini_batch = sequences.filter(
                pmod(xxhash64("symbols"), lit(warm_up_steps)) == step
            )
            running_counts = COUNT_DECAY * running_counts + compute_expected_counts(
                mini_batch, parameters
            )
            parameters = (
                estimate_parameters(running_counts, unigram)
                if running_counts.any()
                else parameters
            )
        for _ in range(passes):
            parameters = estimate_parameters(
                compute_expected_counts(sequences, parameters), unigram
            )
    return LanguageModel(parameters, vocab, symbol_counts, word_counts, distinct_words)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row.

    `score` is the exact log10 probability of the full text, marginalized over all state sequences.
    `base_score` is the log10 probability under a unigram baseline with add-one smoothing. Null texts
    are treated as empty, ids may be null or duplicated, and other columns are ignored.
    """
    parameters = model.parameters
    vocab = model.common
    symbol_counts = model.symbol_uses
    common_log_counts = np.log10(symbol_counts + 1) * (
        np.arange(len(symbol_counts)) != RARE
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(
            batch.sort_by("length") for batch in batches
        ):
            tokens = words(batch["text"])
            symbols, offsets = _encode_symbols(tokens, vocab)
            packed = PackedSequences(offsets)
            is_rare = symbols[symbols != END] == RARE
            symbols = symbols[packed.order]
            _, scales = packed.forward(
                parameters.start,
                parameters.moves,
                parameters.emissions.take(symbols, 0),
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "symbol_score": packed.sums(np.log10(scales)),
                "common_logs": packed.sums(common_log_counts[symbols]),
                "rare": to_list_array(
                    tokens.distinct.take(tokens.codes[is_rare]),
                    lengths_to_offsets(is_rare)[tokens.offsets],
                ),
            }
            yield pa.record_batch(columns)

    texts = docs.select(
        col("doc_id").cast("long"),
        sanitize_text(),
        octet_length("text").alias("length"),
    )
    schema = "doc_id bigint, n_tokens bigint, symbol_score double, common_logs double, rare array<string>"
    train_tokens = int(symbol_counts.sum())
    has_end_token = int(symbol_counts[END] > 0)
    base_log_norm = float(
        np.log10(train_tokens + model.distinct_words + has_end_token + 1)
    )
    rare_log_norm = float(
        np.log10(symbol_counts[RARE] + model.distinct_words - len(vocab) + 1)
    )
    with staging(docs.sparkSession, "text-scores") as stage:
        extra_columns = {"row": monotonically_increasing_id(), "n_rare": size("rare")}
        partial_scores = stage(
            texts.mapInArrow(score_batches, schema).withColumns(extra_columns)
        )
        rare_word_stats = (
            partial_scores.select("row", explode("rare").alias("word"))
            .join(model.counts.hint("merge"), "word")
            .groupBy("row")
            .agg(count("*").alias("found"), F.sum(log10(col("uses") + 1)).alias("logs"))
        )
        n_tokens = col("n_tokens")
        n_rare = col("n_rare")
        rare_log_sum = zeroifnull("logs")
        scored = partial_scores.join(rare_word_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (n_tokens - 1 + has_end_token - n_rare + zeroifnull("found")).alias(
                "n_known"
            ),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (col("common_logs") + rare_log_sum - n_tokens * base_log_norm).alias(
                "base_score"
            ),
            (col("symbol_score") + rare_log_sum - n_rare * rare_log_norm).alias(
                "score"
            ),
        )
        return materialize(scored, "text-scores")


def compute_expected_counts(
    sequences: DataFrame, parameters: HmmParameters
) -> np.ndarray:
    """Compute expected emission, transition and initial state counts (the Baum-Welch E-step).

    The result has one column per state. It has one row per symbol, then one per source state, then
    one of initial counts. Each task aggregates its own partition, and Spark sums the partial counts.
    """
    n_symbols, states = parameters.emissions.shape
    shape = (n_symbols + states + 1, states)
    state_cols = [f"state{state}" for state in range(states)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for span in slice_texts_by_bytes(batch["symbols"], 2 * BATCH_TOKENS):
                data, offsets = flatten_bytes(batch["symbols"][span])
                packed = PackedSequences(_window_offsets(offsets // 2))
                symbols = data.view(np.uint16)[packed.order].astype(np.intp)
                posterior = packed.posterior(
                    parameters.start,
                    parameters.moves,
                    parameters.emissions.take(symbols, 0),
                )
                emission_counts = [
                    np.bincount(symbols, state_probs, n_symbols)
                    for state_probs in posterior.states.T
                ]
                counts += np.vstack(
                    [np.transpose(emission_counts), posterior.moves, posterior.starts]
                )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["row", *state_cols]
        )

    partials = sequences.mapInArrow(
        count_partition,
        ", ".join(["row bigint", *[f"{name} double" for name in state_cols]]),
    )
    row_indices, *sums = partials.groupBy("row").sum(*state_cols).toArrow().columns
    counts = np.zeros(shape)
    counts[row_indices.to_numpy()] = np.transpose(
        [column.to_numpy() for column in sums]
    )
    return counts


def estimate_parameters(counts: np.ndarray, unigram: np.ndarray) -> HmmParameters:
    """Estimate smoothed parameters from the output of `compute_expected_counts` (the M-step)."""
    emission_counts = counts[: len(unigram)] + PRIOR_TOKENS * unigram[:, None]
    transitions = counts[len(unigram) :] + 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return HmmParameters(
        transitions[-1], transitions[:-1], emission_counts / emission_counts.sum(axis=0)
    )


def _init_parameters(unigram: np.ndarray, states: int, seed: int) -> HmmParameters:
    """Initialize sticky states with random emissions so that each quickly specializes in one kind of text."""
    emissions = unigram[:, None] * np.random.default_rng(seed).gamma(
        2, size=(len(unigram), states)
    )
    transitions = (
        SELF_TRANSITION_PROB * np.eye(states) + (1 - SELF_TRANSITION_PROB) / states
    )
    return HmmParameters(
        np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
    )


def _encode_symbols(
    tokens: DictEncodedPieces, vocab: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text as symbol ids followed by `END`, returning flat values and offsets."""
    vocab_indices = lookup_indices(tokens.distinct, vocab)
    symbols = np.where(vocab_indices < 0, RARE, vocab_indices + FIRST_WORD).astype(
        np.uint16
    )[tokens.codes]
    return np.insert(symbols, tokens.offsets[1:], END), tokens.offsets + np.arange(
        len(tokens.offsets)
    )


def _window_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split each text into windows of at most `WINDOW_TOKENS` tokens."""
    first_window = lengths_to_offsets(-(-np.diff(offsets) // WINDOW_TOKENS))
    text_ids = offsets_to_segment_ids(first_window)
    return np.append(
        offsets[text_ids]
        + (np.arange(len(text_ids)) - first_window[text_ids]) * WINDOW_TOKENS,
        offsets[-1],
    )
