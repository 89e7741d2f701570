"""A toxicity classifier with a fairness penalty on sensitivity to identity terms.

The model is a logistic regression over features of the full text: words, and word prefixes that
generalize to other inflections. Only features with strong evidence get a weight, and weights are
non-negative, so surrounding an insult with benign text can't lower the score.

Training uses counterfactual logit pairing: identity terms in the labelled sentences are swapped, and
the squared logit difference is added to the loss (Garg et al., "Counterfactual fairness in text
classification through robustness", 2019).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline, log, sqrt

from stacktide.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_indices,
    to_python_list,
    rebatch_by_text_bytes,
)
from stacktide.llm.fitting import sample_labelled_docs, logistic, minimise, score_column
from stacktide.llm.splitting import DictEncodedPieces, words
from stacktide.session import staging

IdentityTerms = Sequence[Sequence[str]]

# Lowercase identity terms. Terms in the same tuple are interchangeable in counterfactuals.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
        "turkish",
    ),
    ("citizens", "foreigners", "immigrants", "locals", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)
MAX_DOCUMENTS = 30_000
MAX_FEATURES = 5000
MAX_SWAPS = 50_000
STEM_LENGTHS = (4, 5, 6, 7)
# Occurrences of a feature in one text are capped at this count.
MAX_TERM_FREQUENCY = 3
# A feature's evidence is its log lift in toxic versus clean documents, minus this many standard errors.
CONFIDENCE_Z = 2.5
MIN_EVIDENCE = 0.3
STEPS = 300
SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
# Matches a sentence, capped at 300 characters plus the rest of the last word.
SENTENCE = regex.compile(r"[^.!?\n]{1,300}\w{0,50}")


@dataclass(frozen=True)
class ToxicityModel:
    """Features (`cues`) and their non-negative weights. A feature ending in `*` matches longer words by prefix."""

    cues: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text_col: str = "text") -> Column:
        """Return each full text's toxicity probability. Texts with no features, including nulls, score lowest."""
        return score_column(self.scores, text_col)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return logistic(
            self.bias
            + SparseBinaryMatrix(extract_feature_indices(texts, self.cues)).times(
                self.weights
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    identity_terms: IdentityTerms = IDENTITY_TERMS,
    swap_penalty: float = 2.0,
    shrinkage: float = 2.0,
    max_documents: int = MAX_DOCUMENTS,
) -> ToxicityModel:
    """Fit the model to `labels`, whose `label` column is 1 for a toxic `doc_id` and 0 otherwise.

    The training sample is bounded by `max_documents`. Spark counts its features, and the optimizer
    uses the top `MAX_FEATURES` by evidence and at most `MAX_SWAPS` distinct counterfactual pairs. Null
    and conflicting labels are ignored; with no toxic examples, every text scores 0. `swap_penalty`
    scales each sentence's mean squared logit difference, and `shrinkage` the L2 regularization.
    """
    with staging(docs.sparkSession, "toxicity") as stage:
        sample = stage(sample_labelled_docs(docs, labels, label, max_documents))
        num_toxic, num_clean = sample.agg(
            expr("count_if(label = 1)"), expr("count_if(label = 0)")
        ).first()
        if not num_toxic:
            return ToxicityModel(pa.array([], pa.string()), np.zeros(0), -np.inf)
        feature_stats = _select_toxic_features(sample, num_toxic, num_clean)
        features = feature_stats["cue"].combine_chunks()

        def featurize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches):
                feature_cols = {
                    "cues": extract_feature_indices(batch["text"], features),
                    "swaps": _build_counterfactual_pairs(
                        batch["text"], identity_terms, features
                    ),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "label": batch["label"], **feature_cols}
                )

        pair_type = "struct<before: array<int>, after: array<int>, weight: double>"
        schema = f"doc_id bigint, label int, cues array<int>, swaps array<{pair_type}>"
        featurized = stage(sample.mapInArrow(featurize_partition, schema))
        examples = featurized.drop("swaps").toArrow().sort_by("doc_id")
        counterfactual_pairs = (
            featurized.select(inline("swaps"))
            .filter("before != after")
            .groupBy("before", "after")
            .agg(F.round(F.sum("weight"), 6).alias("weight"))
            .orderBy(desc("weight"), "before", "after")
            .limit(MAX_SWAPS)
            .toArrow()
        )
    return _fit_weights(
        feature_stats, examples, counterfactual_pairs, swap_penalty, shrinkage
    )


def generate_counterfactuals(
    text: str, identity_terms: IdentityTerms
) -> Iterator[tuple[str, list[str]]]:
    """Yield each lowercased sentence of `text` that contains identity terms, with its counterfactual variants."""
    term_lookup = {
        term: (group, index)
        for group in identity_terms
        for index, term in enumerate(group)
    }

    def swap_term(word: str, shift: int) -> str:
        group, index = term_lookup.get(word, ((word,), 0))
        return group[(index + shift) % len(group)]

    for sentence in SENTENCE.findall(text.lower()):
        max_group_size = max(
            (
                len(term_lookup[word][0])
                for word in WORD.findall(sentence)
                if word in term_lookup
            ),
            default=0,
        )
        if max_group_size > 1:
            yield sentence, [
                WORD.sub(lambda match: swap_term(match[0], shift), sentence)
                for shift in range(1, max_group_size)
            ]


def extract_feature_indices(texts: pa.Array, features: pa.Array) -> pa.ListArray:
    """Return the indices of the `features` in each text, repeated per occurrence up to `MAX_TERM_FREQUENCY`."""
    pieces, forms = _extract_word_forms(texts)
    indices = lookup_indices(forms.flatten(), features)
    in_vocab = indices >= 0
    return _sets(
        pieces,
        to_list_array(
            indices[in_vocab], lengths_to_offsets(in_vocab)[forms.offsets.to_numpy()]
        ),
        MAX_TERM_FREQUENCY,
    )


class SparseBinaryMatrix:
    """A sparse matrix of ones, built from a list of column indices per row."""

    def __init__(self, column_indices: pa.ListArray):
        self._columns, offsets = flatten_lists(column_indices)
        self._rows = offsets_to_segment_ids(offsets)
        self._height = len(column_indices)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, weights[self._columns], self._height)

    def transposed_times(self, values: np.ndarray, num_cols: int) -> np.ndarray:
        return np.bincount(self._columns, values[self._rows], num_cols)


def _extract_word_forms(texts: pa.Array) -> tuple[DictEncodedPieces, pa.ListArray]:
    """Split texts on whitespace, returning the pieces and each distinct piece's word and prefix features."""
    pieces = words(texts)
    lowercased = pc.utf8_lower(pc.ascii_trim(pieces.distinct, ".,"))
    is_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    space_separated = pc.replace_substring_regex(
        lowercased.filter(is_non_alnum), SEPARATORS, " "
    )
    tokens_per_piece = pc.ascii_split_whitespace(
        pc.replace_with_mask(lowercased, is_non_alnum, space_separated)
    )
    tokens = tokens_per_piece.flatten()
    stems = [
        pc.utf8_replace_slice(tokens, length, 1 << 31, "*") for length in STEM_LENGTHS
    ]
    is_long_enough = pc.utf8_length(tokens).to_numpy()[:, None] > np.array(
        [0, *STEM_LENGTHS]
    )
    token_indices, form_indices = np.nonzero(is_long_enough)
    forms = pa.concat_arrays([tokens, *stems]).take(
        form_indices * len(tokens) + token_indices
    )
    return pieces, to_list_array(
        forms,
        lengths_to_offsets(is_long_enough.sum(axis=1))[
            tokens_per_piece.offsets.to_numpy()
        ],
    )


def _sets(
    pieces: DictEncodedPieces, indices_per_piece: pa.ListArray, max_repeats: int = 1
) -> pa.ListArray:
    """Expand indices per distinct piece into a sorted list per text, keeping at most `max_repeats` of each."""
    values, offsets = pieces.expand(indices_per_piece)
    packed_keys = np.sort(offsets_to_segment_ids(offsets) << 32 | values)
    keep_mask = np.ones(len(packed_keys), bool)
    keep_mask[max_repeats:] = packed_keys[max_repeats:] != packed_keys[:-max_repeats]
    return to_list_array(
        packed_keys[keep_mask].astype(np.int32), lengths_to_offsets(keep_mask)[offsets]
    )


def _select_toxic_features(
    sample: DataFrame, num_toxic: int, num_clean: int
) -> pa.Table:
    """Return the features (`cue`) significantly more frequent in toxic documents, with their `evidence`."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            pieces, forms = _extract_word_forms(batch["text"])
            encoded = forms.flatten().dictionary_encode()
            feature_indices, offsets = flatten_lists(
                _sets(pieces, to_list_array(encoded.indices, forms.offsets.to_numpy()))
            )
            labels = np.repeat(batch["label"].to_numpy(), np.diff(offsets))
            counts = np.bincount(
                2 * feature_indices + labels, minlength=2 * len(encoded.dictionary)
            )
            yield pa.record_batch(
                {"cue": encoded.dictionary, "clean": counts[::2], "toxic": counts[1::2]}
            )

    lift = (col("toxic") / num_toxic) / ((col("clean") + 1) / (num_clean + 1))
    std_error = sqrt(1 / col("toxic") + 1 / (col("clean") + 1))
    return (
        sample.mapInArrow(count_features, "cue string, clean bigint, toxic bigint")
        .groupBy("cue")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter("toxic > 0")
        .select("cue", (log(lift) - CONFIDENCE_Z * std_error).alias("evidence"))
        .filter(col("evidence") > MIN_EVIDENCE)
        .orderBy(desc("evidence"), "cue")
        .limit(MAX_FEATURES)
        .toArrow()
    )


def _build_counterfactual_pairs(
    texts: pa.Array, identity_terms: IdentityTerms, features: pa.Array
) -> pa.ListArray:
    """Return each text's counterfactual pairs: sentence features `before` and `after` a swap, and a `weight`."""
    terms = pa.array([term for group in identity_terms for term in group], pa.string())
    pair_counts, before, after, weights = np.zeros(len(texts), np.int64), [], [], []
    rows_with_terms = np.flatnonzero(
        pc.list_value_length(extract_feature_indices(texts, terms))
    )
    for row_index, text in zip(
        rows_with_terms, to_python_list(texts.take(rows_with_terms))
    ):
        for sentence, variants in generate_counterfactuals(text, identity_terms):
            before += [sentence] * len(variants)
            after += variants
            weights += [1 / len(variants)] * len(variants)
            pair_counts[row_index] += len(variants)
    fields = [
        *(
            extract_feature_indices(pa.array(sentences, pa.string()), features)
            for sentences in (before, after)
        ),
        np.array(weights),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["before", "after", "weight"]),
        lengths_to_offsets(pair_counts),
    )


def _fit_weights(
    feature_stats: pa.Table,
    examples: pa.Table,
    counterfactual_pairs: pa.Table,
    swap_penalty: float,
    shrinkage: float,
) -> ToxicityModel:
    """Fit weights, parameterized as squares to stay non-negative. Low-evidence features are regularized most."""
    feature_matrix = SparseBinaryMatrix(examples["cues"].combine_chunks())
    before, after = [
        SparseBinaryMatrix(counterfactual_pairs[side].combine_chunks())
        for side in ("before", "after")
    ]
    labels = examples["label"].to_numpy()
    pair_weights = swap_penalty * counterfactual_pairs["weight"].to_numpy()
    scales = feature_stats["evidence"].to_numpy() ** 2
    num_features = len(feature_stats)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, squared_params = params[0], params[1:] ** 2
        weights = scales * squared_params
        logits = bias + feature_matrix.times(weights)
        logit_diffs = after.times(weights) - before.times(weights)
        penalty = (
            pair_weights @ logit_diffs**2
            + shrinkage * squared_params @ squared_params / 2
        )
        residuals = logistic(logits) - labels
        pair_grad = 2 * pair_weights * logit_diffs
        feature_grad = after.transposed_times(
            pair_grad, num_features
        ) - before.transposed_times(pair_grad, num_features)
        feature_grad = (
            scales
            * (feature_grad + feature_matrix.transposed_times(residuals, num_features))
            + shrinkage * squared_params
        )
        gradient = np.append(residuals.sum(), 2 * params[1:] * feature_grad)
        return np.logaddexp(0, logits).sum() - logits @ labels + penalty, gradient

    params = minimise(compute_loss_and_gradient, np.full(1 + num_features, 0.3), STEPS)
    return ToxicityModel(
        feature_stats["cue"].combine_chunks(),
        scales * params[1:] ** 2,
        float(params[0]),
    )
