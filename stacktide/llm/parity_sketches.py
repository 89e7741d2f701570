"""Batch computation of shingle sets and their parity sketches.

A sketch is an array of cells, with each shingle XORed into the cell selected by its hash. Shingles
common to two sets cancel out when their sketches are compared, so the Hamming distance (the number
of differing cells) is a lower bound on the size of the sets' symmetric difference.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from stacktide.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_python_list,
    segment_sums,
)
from stacktide.llm.splitting import words

Link = tuple[int, int, float | None]

# The multipliers of the SplitMix64 finaliser.
MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Extra cells reduce collisions between the shingles of short texts.
EXTRA_CELLS = 256
BITS_PER_SHINGLE = 8


class Signatures(NamedTuple):
    """Join keys for sets, by size band. The keys of sketch `i` are `values[offsets[i]:offsets[i + 1]]`.

    `owner[i]` is the index of the sketch's set, and `slack[i]` is its maximum Hamming distance to
    the sketch of any similar set in band `band[i]`. A signature's lowest bit matches its band's.
    """

    owner: np.ndarray
    band: np.ndarray
    slack: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity settings: the threshold (`percent`) and the words per shingle (`shingle_words`)."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self):
        if not (50 <= self.percent <= 100 and self.shingle_words > 0):
            raise ValueError(
                "percent must be from 50 to 100, and shingle_words positive"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order, as values and offsets."""
        tokens = words(texts)
        vocab = to_python_list(tokens.distinct.cast(pa.binary()))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )[tokens.codes]
        lengths = np.diff(tokens.offsets)
        remaining = np.repeat(tokens.offsets[1:], lengths) - np.arange(len(hashes))
        shingles = np.zeros_like(hashes)
        for shift in range(self.shingle_words):
            shingles = (shingles ^ shingles >> 29) * MIXERS[0] + np.roll(
                hashes, -shift
            ) * (remaining > shift)
        is_complete = remaining >= np.repeat(
            np.minimum(lengths, self.shingle_words), lengths
        )
        shingles = _mix_hash(shingles[is_complete])
        offsets = lengths_to_offsets(is_complete)[tokens.offsets]
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = _is_run_start(shingles, offsets)
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> Signatures:
        """Compute one signature per non-empty cell of each set's sketches, in cell order.

        A band covers set sizes up to 2 ** band, and pairs are joined in the larger set's band. Each
        set therefore gets a sketch for its own band, plus one for the next if it could match a set
        there. These sketches use 64-bit cells, wide enough to avoid collisions between unrelated sets.
        """
        sizes = np.diff(offsets)
        max_match_sizes = sizes * 100 // self.percent
        base_bands = np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)
        needs_next_band = max_match_sizes > 1 << base_bands
        set_ids = np.concatenate(
            [np.flatnonzero(sizes), np.flatnonzero(needs_next_band)]
        )
        bands = np.concatenate([base_bands[sizes > 0], base_bands[needs_next_band] + 1])
        max_distances = self.most_difference(
            sizes[set_ids], np.minimum(max_match_sizes[set_ids], 1 << bands)
        )
        shingles = np.concatenate(
            [shingles, shingles[np.repeat(needs_next_band, sizes)]]
        )
        sizes = sizes[set_ids]
        cells = (shingles >> 32) * np.repeat(
            ((1 << bands) // 2 + EXTRA_CELLS).astype(np.uint64), sizes
        ) >> 32
        is_cell_start = _is_run_start(cells, lengths_to_offsets(sizes))
        num_occupied = segment_sums(is_cell_start, lengths_to_offsets(sizes))
        parities = np.bitwise_xor.reduceat(
            shingles, np.flatnonzero(is_cell_start)
        ) + _mix_hash(cells[is_cell_start])
        # Similar sets can match on empty cells alone, but only if neither has more occupied cells than
        # its maximum distance. Add a shared sentinel signature so that these sets still join.
        is_sparse = num_occupied <= max_distances
        parities = np.insert(parities, np.cumsum(num_occupied)[is_sparse], 0)
        signature_bands = np.repeat(bands.astype(np.uint64), num_occupied + is_sparse)
        values = (
            _mix_hash(parities + signature_bands) << 1 | signature_bands & 1
        ).view(np.int64)
        return Signatures(
            set_ids,
            bands,
            max_distances,
            values,
            lengths_to_offsets(num_occupied + is_sparse),
        )

    def most_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes meet the similarity threshold."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


class Tile:
    """A bounded block of sets, comparing the probe side (`seeks`) with the build side (`is_build_side`).

    Sketches with 1-bit cells prune most pairs before the exact shingle comparison. Each link holds
    the two sets' group ids, smaller id first.
    """

    def __init__(
        self,
        similarity: SimilarityConfig,
        sets: list[np.ndarray],
        group_ids: np.ndarray,
        seeks: np.ndarray,
        is_build_side: np.ndarray,
    ):
        self._similarity = similarity
        self._sets = sets
        self._groups = group_ids
        self._offer = is_build_side
        self._seekers = np.flatnonzero(seeks)
        self._sizes = np.array([len(shingles) for shingles in sets])
        width = self._sizes.max() * BITS_PER_SHINGLE // 64 + 1
        bits = (np.concatenate(sets) % np.uint64(width * 64)).astype(np.int64)
        sketches = np.zeros(len(sets) * width, np.int64)
        np.bitwise_xor.at(
            sketches,
            offsets_to_segment_ids(lengths_to_offsets(self._sizes)) * width
            + bits // 64,
            1 << bits % 64,
        )
        self._sketches = sketches.view(np.uint64).reshape(len(sets), width)

    def all_links(self) -> Iterator[Link]:
        """Yield every similar pair with its Jaccard index."""
        pending = self._offer.copy()
        for probe in self._seekers:
            pending[probe] = False
            for other in self._candidates(probe, pending):
                if jaccard := self._verified(probe, other):
                    yield *sorted(self._groups[[probe, other]].tolist()), jaccard

    def spanning_links(self) -> Iterator[Link]:
        """Link each group to the smallest id in its connected component, skipping already connected pairs."""
        component_ids = self._groups.copy()
        for probe in self._seekers:
            for other in self._candidates(
                probe, self._offer & (component_ids != component_ids[probe])
            ):
                low, high = sorted((component_ids[probe], component_ids[other]))
                if low != high and self._verified(probe, other):
                    component_ids[component_ids == high] = low
        return (
            (low, high, None)
            for low, high in set(zip(component_ids.tolist(), self._groups.tolist()))
            if low != high
        )

    def _candidates(self, probe: int, among: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(among)
        distances = np.bitwise_count(
            self._sketches[indices] ^ self._sketches[probe]
        ).sum(axis=1)
        return indices[
            distances
            <= self._similarity.most_difference(
                self._sizes[probe], self._sizes[indices]
            )
        ]

    def _verified(self, probe: int, other: int) -> float | None:
        """Return the exact Jaccard index of two sets, or None if it is below the threshold."""
        intersection = len(
            np.intersect1d(self._sets[probe], self._sets[other], assume_unique=True)
        )
        union = self._sizes[probe] + self._sizes[other] - intersection
        return (
            intersection / union
            if 100 * intersection >= self._similarity.percent * union
            else None
        )


def _is_run_start(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the values that start a list or differ from the previous value."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    return is_start[:-1]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * MIXERS[0]
    values = (values ^ values >> 27) * MIXERS[1]
    return values ^ values >> 31
