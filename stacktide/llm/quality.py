"""Document quality scoring with a linear-chain conditional random field (CRF).

Each line is labelled good or bad from its own surface features and those of the previous and next
lines. A document's score is the length-weighted mean of its lines' marginal probabilities of being
good. The features need no vocabulary, so they work for any whitespace-delimited language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from stacktide.llm.arrays import (
    to_list_array,
    to_text_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    rebatch_by_text_bytes,
    slice_texts_by_bytes,
)
from stacktide.llm.chains import PackedSequences, Posterior
from stacktide.llm.fitting import sample_labelled_docs, logistic, minimise, score_column
from stacktide.llm.splitting import sanitize_text, words

MAX_DOCUMENTS = 5000
MAX_LINES = 16
# Training sequences cycle through these lengths. Short ones train the CRF to label lines without context.
CHAIN_LINES = (1, 1, 1, 1, 2, 2, 4, 8)
STEPS = 60
NUM_BINS = 12
NUM_FEATURES = 15
# Character classes by byte. Non-ASCII bytes count as lowercase, and any other unlisted byte as SIGN.
CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    whitespace,
    ".?!",
    ",;:'\"()-",
)
SMALL, CAPITAL, DIGIT, SPACE, STOP, PAUSE, SIGN = range(7)
BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                char_class
                for char_class, chars in enumerate(CHAR_CLASSES)
                if chr(byte) in chars
            ),
            SIGN,
        )
        for byte in range(128)
    ]
    + [SMALL] * 128,
    np.uint8,
)


class LineFeatures(NamedTuple):
    """Binned features, byte lengths, line numbers and per-text offsets for a batch's non-blank lines."""

    levels: np.ndarray
    sizes: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """CRF log-weights: transitions between bad (0) and good (1) in `moves`, and emissions for good in `weights`.

    `weights` is indexed by context position (previous, current, next line), feature and bin. An
    extra padding bin represents a missing neighbour.
    """

    weights: np.ndarray
    moves: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return each text's quality score from 0 to 1. Null or blank texts have no good lines and score 0."""
        return score_column(self.scores, text_col)

    def line_scores(self, text_col: str = "text") -> Column:
        """Return each non-blank line's zero-based number (`line`) and probability of being good (`good`)."""

        @arrow_udf("array<struct<line: bigint, good: double>>")
        def score_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for lines in (
                    extract_line_features(texts[span])
                    for span in slice_texts_by_bytes(texts)
                ):
                    scored = pa.StructArray.from_arrays(
                        [lines.numbers, self.marginals(lines)], ["line", "good"]
                    )
                    yield to_list_array(scored, lines.offsets)

        return score_lines(sanitize_text(text_col))

    def scores(self, texts: pa.Array) -> np.ndarray:
        lines = extract_line_features(texts)
        text_ids = offsets_to_segment_ids(lines.offsets)
        weighted_sums = np.bincount(
            text_ids, self.marginals(lines) * lines.sizes, len(texts)
        )
        return weighted_sums / np.maximum(
            np.bincount(text_ids, lines.sizes, len(texts)), 1.0
        )

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        sequences = PackedSequences(lines.offsets)
        good_probs = np.empty(len(lines.sizes))
        logits = self.leaning(context_weight_indices(lines.levels, lines.offsets))
        good_probs[sequences.order] = self.posterior(
            sequences, logits[sequences.order]
        ).states[:, 1]
        return good_probs.clip(0, 1)

    def leaning(self, weight_indices: np.ndarray) -> np.ndarray:
        """Return each line's emission logit for the good label, the sum of its feature weights."""
        return sum(self.weights.ravel()[indices] for indices in weight_indices)

    def posterior(self, sequences: PackedSequences, logits: np.ndarray) -> Posterior:
        emissions = logistic(np.stack([-logits, logits], axis=1))
        return sequences.posterior(np.ones(2), np.exp(self.moves), emissions)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = MAX_DOCUMENTS,
    max_lines: int = MAX_LINES,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit the CRF to `labels`, whose `label` column is 1 for a good `doc_id` and 0 for a bad one.

    Training samples at most `max_documents` documents and takes a window of at most `max_lines`
    lines from each, at a hash-based offset. Lines inherit their document's label. The windows are
    concatenated and split into sequences of varying length, so the CRF sees transitions between
    good and bad text as well as isolated lines. Null and conflicting labels are ignored. With no
    labels, every line has a probability of 0.5.
    """

    def sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            lines = extract_line_features(batch["text"])
            line_counts = np.diff(lines.offsets)
            window_sizes = np.minimum(line_counts, max_lines)
            starts = lines.offsets[:-1] + batch["draw"].to_numpy() % (
                line_counts - window_sizes + 1
            )
            indices = np.repeat(
                starts - lengths_to_offsets(window_sizes)[:-1], window_sizes
            ) + np.arange(window_sizes.sum())
            windows = to_text_array(
                lines.levels[indices].ravel(),
                NUM_FEATURES * lengths_to_offsets(window_sizes),
                pa.binary(),
            )
            yield pa.record_batch(
                {"draw": batch["draw"], "label": batch["label"], "run": windows}
            )

    sample = sample_labelled_docs(docs, labels, label, max_documents).withColumn(
        "draw", xxhash64("text", "label")
    )
    windows = (
        sample.mapInArrow(sample_windows, "draw bigint, label int, run binary")
        .toArrow()
        .sort_by("draw")
    )
    feature_bins, offsets = flatten_bytes(windows["run"].combine_chunks())
    line_labels = np.repeat(
        windows["label"].to_numpy(), np.diff(offsets) // NUM_FEATURES
    )
    return fit_line_model(feature_bins.reshape(-1, NUM_FEATURES), line_labels, penalty)


def fit_line_model(
    feature_bins: np.ndarray, labels: np.ndarray, penalty: float
) -> QualityModel:
    """Maximise the conditional log-likelihood of `labels` with L2 regularisation.

    The fitted and regularised parameters are the differences between adjacent bins, so a bin that
    is missing from the sample behaves like its neighbours.
    """
    offsets = np.unique(
        lengths_to_offsets(np.resize(CHAIN_LINES, len(labels))).clip(max=len(labels))
    )
    sequences = PackedSequences(offsets)
    shape = (3, NUM_FEATURES, NUM_BINS + 1)
    same_sequence = np.diff(offsets_to_segment_ids(offsets)) == 0
    transition_counts = np.bincount(
        (2 * labels[:-1] + labels[1:])[same_sequence], minlength=4
    )
    weight_indices, labels = (
        context_weight_indices(feature_bins, offsets)[:, sequences.order].astype(
            np.intp, order="C"
        ),
        labels[sequences.order],
    )
    # The parameter for bin 0 is the feature's intercept, and the padding bin has an independent weight.
    basis = np.tril(np.ones((NUM_BINS + 1, NUM_BINS + 1))) - 0.5
    basis[NUM_BINS] = basis[:, NUM_BINS] = np.arange(NUM_BINS + 1) == NUM_BINS

    def build_model(params: np.ndarray) -> QualityModel:
        return QualityModel(
            params[4:].reshape(shape) @ basis.T, params[:4].reshape(2, 2)
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        logits = model.leaning(weight_indices)
        posterior = model.posterior(sequences, logits)
        loss = (
            posterior.log_total
            + np.logaddexp(0, logits).sum()
            - logits @ labels
            - params[:4] @ transition_counts
        )
        residuals = posterior.states[:, 1] - labels
        bin_grad = sum(
            np.bincount(indices, residuals, model.weights.size)
            for indices in weight_indices
        ).reshape(shape)
        gradient = np.concatenate(
            [posterior.moves.ravel() - transition_counts, (bin_grad @ basis).ravel()]
        )
        return loss + penalty * params @ params / 2, gradient + penalty * params

    return build_model(minimise(objective, np.zeros(4 + np.prod(shape)), STEPS))


def extract_line_features(texts: pa.Array) -> LineFeatures:
    line_lists = pc.split_pattern(texts.cast(pa.string()), "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    offsets = line_lists.offsets.to_numpy()
    sizes = pc.binary_length(lines).to_numpy()
    non_blank = sizes > 0
    line_numbers = np.arange(len(lines)) - np.repeat(offsets[:-1], np.diff(offsets))
    lines = lines.filter(non_blank)
    return LineFeatures(
        _compute_binned_features(lines),
        sizes[non_blank],
        line_numbers[non_blank],
        lengths_to_offsets(non_blank)[offsets],
    )


def context_weight_indices(feature_bins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each line's index into the flattened weights, for every context position and feature."""
    prev_bins = np.roll(feature_bins, 1, axis=0)
    next_bins = np.roll(feature_bins, -1, axis=0)
    non_empty = np.diff(offsets) > 0
    prev_bins[offsets[:-1][non_empty]] = next_bins[offsets[1:][non_empty] - 1] = (
        NUM_BINS
    )
    feature_offsets = np.arange(3 * NUM_FEATURES, dtype=np.int16) * (NUM_BINS + 1)
    return (
        np.concatenate([prev_bins.T, feature_bins.T, next_bins.T])
        + feature_offsets[:, None]
    )


def _compute_binned_features(lines: pa.Array) -> np.ndarray:
    """Compute each line's features, scaled to [0, 1] and discretised into `NUM_BINS` bins."""
    data, offsets = flatten_bytes(lines)
    char_classes = BYTE_TO_CHAR_CLASS[data]
    sizes = np.diff(offsets)
    tokens = words(lines)
    word_counts = np.diff(tokens.offsets)
    line_ids = offsets_to_segment_ids(tokens.offsets)
    codes = tokens.codes.astype(np.int64)
    has_prev_word = np.diff(line_ids, prepend=-1) == 0

    def byte_fraction(char_class: int) -> np.ndarray:
        return (
            np.diff(
                np.searchsorted(np.flatnonzero(char_classes == char_class), offsets)
            )
            / sizes
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_ids[mask], minlength=len(lines)) / word_counts

    def duplicate_fraction(keys: np.ndarray) -> np.ndarray:
        return word_fraction(
            np.diff(np.sort(line_ids << 32 | keys & 0xFFFFFFFF), prepend=-1) == 0
        )

    features = [
        *[
            np.sqrt(byte_fraction(char_class))
            for char_class in (CAPITAL, DIGIT, STOP, PAUSE, SIGN)
        ],
        byte_fraction(SPACE) * 2,
        np.log2(word_counts) / 10,
        np.log2(sizes / word_counts) / 6,
        word_fraction((pc.utf8_length(tokens.distinct).to_numpy() <= 3)[codes]),
        word_fraction(
            pc.utf8_is_alpha(tokens.distinct).to_numpy(zero_copy_only=False)[codes]
        ),
        word_fraction(has_prev_word & (codes == np.roll(codes, 1))),
        duplicate_fraction(codes),
        duplicate_fraction(
            codes + (np.roll(codes, 1) + 1) * has_prev_word * 0x9E3779B1
        ),
        char_classes[offsets[:-1]] == CAPITAL,
        char_classes[offsets[1:] - 1] == STOP,
    ]
    return np.stack(
        [
            np.minimum(values * NUM_BINS, NUM_BINS - 1).astype(np.uint8)
            for values in features
        ],
        axis=1,
    )
