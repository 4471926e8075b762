"""A BM25 inverted index that finds every entry above a score threshold using block-max WAND.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011. Blocks cover the
same entry ranges in every posting list, so block upper bounds can be summed for many queries at
once. Cursors then traverse only the blocks whose summed upper bound reaches the threshold.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd

from ordertide.llm.batches import expand_ranges, run_bounds, sorted_distinct

_BOUNDS_BATCH_SIZE = 1 << 15
# Floating-point sums depend on summation order; the tolerance keeps rounding from dropping a match.
_ROUNDING_TOLERANCE = 1e-9


class Bm25Index:
    """A BM25 index over arrays of term hashes. Scores are normalized by each entry's score against itself.

    ``scale`` sets a per-entry threshold. It takes the entry id and the score contribution of each term
    position, and returns a positive multiplier for the search threshold.
    """

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 8,
        scale: Callable[[int, np.ndarray], float] = lambda entry_id, contributions: 1.0,
    ):
        lengths = np.array([len(entry) for entry in entries])
        vocabulary, terms = np.unique(np.concatenate(entries), return_inverse=True)
        entry_ids = np.repeat(np.arange(len(entries)), lengths)
        postings, posting_indices, term_freq = np.unique(
            terms * len(entries) + entry_ids, return_inverse=True, return_counts=True
        )
        terms, self._entries = np.divmod(postings, len(entries))

        doc_freq = np.bincount(terms)[terms]
        idf = np.log1p((len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        weights = (
            idf
            * term_freq
            * (k1 + 1)
            / (term_freq + k1 * (1 - b + b * lengths[self._entries] / lengths.mean()))
        )
        normalized_weights = (
            weights / np.bincount(self._entries, weights)[self._entries]
        )
        contributions_by_entry = np.split(
            (normalized_weights / term_freq)[posting_indices], np.cumsum(lengths)[:-1]
        )
        self._scales = np.array(
            [
                scale(entry_id, contributions)
                for entry_id, contributions in enumerate(contributions_by_entry)
            ]
        )
        self._impacts = normalized_weights / self._scales[self._entries]

        self._vocabulary = pd.Index(vocabulary)
        self._range_count = len(entries) // block_size + 1
        self._block_starts = run_bounds(
            terms * self._range_count + self._entries // block_size
        )
        first_postings = self._block_starts[:-1]
        self._block_range = self._entries[first_postings] // block_size
        self._block_max = np.maximum.reduceat(self._impacts, first_postings)
        self._term_blocks = run_bounds(terms[first_postings])

    def term_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each hash, or -1 if it is not in the index."""
        return self._vocabulary.get_indexer(hashes)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each ``(query, entry, score)`` that reaches ``threshold``; query ``queries[i]`` has term ``terms[i]``."""
        threshold -= _ROUNDING_TOLERANCE
        term_count = len(self._vocabulary)
        queries, terms = np.divmod(
            sorted_distinct(queries * term_count + terms), term_count
        )
        for start, end in pairwise(
            run_bounds(queries // max(1, _BOUNDS_BATCH_SIZE // self._range_count))
        ):
            query_indices, blocks = expand_ranges(
                self._term_blocks[terms[start:end]],
                self._term_blocks[terms[start:end] + 1],
            )
            group_keys = (queries[start:end] - queries[start])[
                query_indices
            ] * self._range_count + self._block_range[blocks]
            candidates = np.flatnonzero(
                (np.bincount(group_keys, self._block_max[blocks]) >= threshold)[
                    group_keys
                ]
            )
            candidates = candidates[np.argsort(group_keys[candidates], kind="stable")]
            for group_start, group_end in pairwise(run_bounds(group_keys[candidates])):
                query_id = int(queries[start + query_indices[candidates[group_start]]])
                cursors = [
                    self._cursor(block)
                    for block in blocks[candidates[group_start:group_end]].tolist()
                ]
                for entry_id, score in _wand_search(cursors, threshold):
                    yield query_id, entry_id, score * self._scales.item(entry_id)

    def _cursor(self, block: int) -> _PostingCursor:
        postings = slice(self._block_starts[block], self._block_starts[block + 1])
        return _PostingCursor(
            self._entries[postings].tolist(),
            self._impacts[postings].tolist(),
            self._block_max.item(block),
        )


@dataclass
class _PostingCursor:
    entries: list[int]
    impacts: list[float]
    bound: float
    place: int = 0

    @property
    def entry(self) -> int:
        return self.entries[self.place]

    def seek(self, entry_id: int) -> bool:
        """Advance to the first posting at or after ``entry_id`` and return whether one exists."""
        self.place = bisect_left(self.entries, entry_id, self.place)
        return self.place < len(self.entries)


def _wand_search(
    cursors: list[_PostingCursor], threshold: float
) -> Iterator[tuple[int, float]]:
    """Yield each ``(entry, score)`` that reaches ``threshold``.

    The pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
    """
    while True:
        cursors.sort(key=lambda cursor: cursor.entry)
        pivot_index = bisect_left(
            list(accumulate(cursor.bound for cursor in cursors)), threshold
        )
        if pivot_index == len(cursors):
            return
        pivot = cursors[pivot_index].entry
        if cursors[0].entry == pivot:
            score = sum(
                cursor.impacts[cursor.place]
                for cursor in cursors
                if cursor.entry == pivot
            )
            if score >= threshold:
                yield pivot, score
            pivot += 1
        cursors = [cursor for cursor in cursors if cursor.seek(pivot)]
