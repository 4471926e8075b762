"""MinHash signatures, Bayesian pruning of candidate pairs and their exact verification, within one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordertide.llm.batches import sizes_to_offsets, sorted_distinct
from ordertide.llm.words import TokenizedTexts, ngram_hashes

_MATRIX_COLUMNS = 2048
_DENSE_PAIRS_PER_SET = 4


@dataclass(frozen=True)
class MinHashConfig:
    """What counts as similar, and how pairs are looked for.

    Texts are candidates if they agree in all ``band_rows`` MinHash values of one of ``bands`` bands.
    Their values are then compared ``step`` at a time, and a pair is dropped once its probability of
    reaching ``threshold`` is below ``tolerance`` (Satuluri and Parthasarathy, "Bayesian locality
    sensitive hashing for fast similarity search", 2012). The defaults miss a pair that lies exactly
    on the threshold less than once in 100,000 times. A lower threshold needs shorter bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    step: int = 32
    tolerance: float = 1e-7

    def shingle_sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The sorted 64-bit hashes of each text's shingles. A text too short for one is a shingle itself."""
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, self.shingle_words)
        return [
            (
                sorted_distinct(shingles[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else ngram_hashes(hashes[start:end], end - start)
            )
            for start, end in pairwise(words.offsets.tolist())
        ]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """One row of MinHash values, cut to 16 bits, per set. An empty set has zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        starts = sizes_to_offsets(sizes[sizes > 0])[:-1]
        values = (np.concatenate(sets) >> 32).astype(np.uint32)
        multipliers = (
            np.random.PCG64(0).random_raw(self.bands * self.band_rows).astype(np.uint32)
            | 1
        )
        permuted = np.empty_like(values)
        least = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in multipliers
        ]
        signatures = np.zeros((len(sets), len(multipliers)), np.uint16)
        signatures[sizes > 0] = np.transpose(least)
        return signatures

    def least_matches(self, compared: int) -> int:
        """The fewest equal values among ``compared`` with which a pair stays a candidate.

        Under a uniform prior, P(similarity >= t | m of n equal) = P(Binomial(n + 1, t) <= m).
        """
        trials, chance = compared + 1, self.threshold
        terms = (
            comb(trials, m) * chance**m * (1 - chance) ** (trials - m)
            for m in range(compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(terms))

    def promising(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of rows that survive every round of comparison."""
        matches = np.zeros(len(left), np.int64)
        for start in range(0, signatures.shape[1], self.step):
            values = np.ascontiguousarray(signatures[:, start : start + self.step])
            matches += np.count_nonzero(
                values.take(left, 0) == values.take(right, 0), axis=1
            )
            alive = matches >= self.least_matches(start + values.shape[1])
            left = left[alive]
            right = right[alive]
            matches = matches[alive]
        return left, right

    def first_met(
        self,
        signatures: np.ndarray,
        bands: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The pairs that agree in their own band and in no earlier one, so that each is handled once."""
        every_run = ngram_hashes(signatures.ravel().astype(np.uint64), self.band_rows)
        band_keys = every_run[:: self.band_rows].reshape(-1, self.bands).T
        is_first = np.zeros(len(left), bool)
        open_pairs = np.arange(len(left))
        for band, keys in enumerate(band_keys):
            agree = keys[left[open_pairs]] == keys[right[open_pairs]]
            met = open_pairs[agree]
            open_pairs = open_pairs[~agree]
            is_first[met] = bands[left[met]] == band
        return left[is_first], right[is_first]

    def are_similar(
        self, sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Whether the exact Jaccard similarity of each pair of sets reaches the threshold."""
        if len(left) > _DENSE_PAIRS_PER_SET * len(sets):
            common = _overlap_matrix(sets)[left, right]
        else:
            common = np.array(
                [
                    len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    for a, b in zip(left, right)
                ]
            )
        sizes = np.array([len(shingles) for shingles in sets])
        return common / (sizes[left] + sizes[right] - common) >= self.threshold


def _overlap_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """The size of each intersection of two different sets, from products of their incidence matrix."""
    owners = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, columns, holders = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = holders > 1
    owners = owners[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        inside = (start <= columns) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros((len(sets), columns[inside].max() - start + 1), np.float32)
        incidence[owners[inside], columns[inside] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
