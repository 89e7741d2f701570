"""The scaled forward-backward algorithm, vectorised over a batch of sequences."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from stacktide.llm.arrays import lengths_to_offsets, offsets_to_segment_ids


class Posterior(NamedTuple):
    """Per-element state marginals, expected start and transition counts, and the log partition function."""

    states: np.ndarray
    starts: np.ndarray
    moves: np.ndarray
    log_total: float


class PackedSequences:
    """Variable-length sequences packed in time-major order, so each time step is one array operation.

    `order` holds the element indices sorted by time step, then by descending sequence length.
    Emissions and results have one row per element in this order.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        seq_ids = offsets_to_segment_ids(offsets)
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        self.order = np.empty(len(seq_ids), np.int64)
        self.order[
            step_offsets[np.arange(len(seq_ids)) - offsets[seq_ids]] + rank[seq_ids]
        ] = np.arange(len(seq_ids))
        self._bounds = step_offsets.tolist()
        self._owner = seq_ids[self.order]
        self._count = len(lengths)
        self._started = np.count_nonzero(lengths)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-element values by sequence."""
        return np.bincount(self._owner, values, self._count).astype(float)

    def forward(
        self, initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return filtered state probabilities and scaling factors, whose product is a sequence's total weight."""
        filtered = np.empty_like(emissions)
        scales = np.empty(len(emissions))
        ones = np.ones(len(initial))
        predicted = initial[None]
        for start, end in pairwise(self._bounds):
            joint = predicted[: end - start] * emissions[start:end]
            scales[start:end] = scale = joint @ ones
            predicted = (
                np.divide(joint, scale[:, None], out=filtered[start:end]) @ transitions
            )
        return filtered, scales

    def posterior(
        self, initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
    ) -> Posterior:
        states, scales = self.forward(initial, transitions, emissions)
        pair_weights = np.zeros_like(transitions)
        weighted_beta = np.empty((0, len(initial)))
        for end, start in pairwise(reversed(self._bounds)):
            alpha = states[start : start + len(weighted_beta)]
            pair_weights += alpha.T @ weighted_beta
            beta = weighted_beta @ transitions.T
            alpha *= beta
            weighted_beta = emissions[start:end] / scales[start:end, None]
            weighted_beta[: len(beta)] *= beta
        return Posterior(
            states,
            states[: self._started].sum(axis=0),
            pair_weights * transitions,
            np.log(scales).sum(),
        )
