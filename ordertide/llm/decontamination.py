"""Detect benchmark test items that have leaked into training documents.

Questions, answers and whole items are indexed by word bigrams, and each document passage, with its
surrounding context, is a BM25 query. Candidates are verified by their question and answer overlap with
that context. The index is sent to the executors, so searching does not require shuffling the documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, octet_length, pmod, struct

from ordertide.llm.batches import sizes_to_offsets, per_text
from ordertide.llm.bm25 import Bm25Index
from ordertide.llm.frames import join_on_text_key, spread, text_key, unpack_row
from ordertide.llm.words import TokenizedTexts, folded, ngram_hashes
from ordertide.operators.keyed import aggregate
from ordertide.workspace import stage

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
            "passage_start": pa.int64(),
        }
    )
)
_ANSWER_MARKER_PATTERN = re.compile(r"\banswer\s*:|\n\s*A:", re.IGNORECASE)
_SENTENCE_BREAK_PATTERN = re.compile(r"[.?!]\s+(?=\w)")


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for retrieving and verifying benchmark items. Matching ignores case and punctuation.

    Passages are ``2 * stride`` words long and start every ``stride`` words. An item is compared with a
    passage extended by the item's length on each side. Retrieval uses BM25 over n-grams of ``term_words``
    words, with the minimum possible score of a leak as the threshold, so it has no false negatives.

    An item word overlaps if it is in an n-gram of ``run_words`` words that also occurs in the document.
    The question, answer or whole item has leaked if at least a fraction ``min_overlap`` of its words, and
    at least ``min_words``, overlap. Items shorter than ``min_words`` must overlap completely. An item has
    also leaked if the document contains ``long_run_words`` of its words consecutively, regardless of its length.
    """

    term_words: int = 2
    stride: int = 64
    run_words: int = 3
    min_overlap: float = 0.5
    min_words: int = 10
    long_run_words: int = 13


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``leaks``: each leaked item's id, score and overlaps, and the word offset of its best passage.

    ``items`` must have an ``item_id`` and either ``question`` and ``answer``, or a ``text`` whose answer follows
    "Answer:" or defaults to the last sentence. Null and blank texts never match, nor do items with
    fewer than ``term_words`` words. Items are deduplicated; duplicate documents each get their leaks.

    Each index holds about ``index_bytes`` of item text. Larger benchmarks are split into shards, each
    of which requires a pass over the documents.
    """
    text_cols = (
        ["question", "answer"]
        if {"question", "answer"} <= set(items.columns)
        else ["text"]
    )
    items = items.select(
        "item_id", *(coalesce(name, lit("")).alias(name) for name in text_cols)
    )
    item_bytes = items.agg(F.sum(octet_length(concat(*text_cols)))).first()[0]
    num_shards = ceil((item_bytes or 1) / index_bytes)
    first_shard, *other_shards = (
        items.where(pmod(F.hash(*text_cols), num_shards) == shard).distinct()
        for shard in range(num_shards)
    )

    leaks_df = spread(docs).withColumn("leaks", _detect_leaks(first_shard, config))
    if not other_shards:
        return leaks_df
    other_leaks_df = None
    for shard in other_shards:
        matches_df = docs.select(
            text_key().alias("text_key"), _detect_leaks(shard, config).alias("leaks")
        )
        matches_df = stage(matches_df.where("size(leaks) > 0").distinct())
        other_leaks_df = (
            other_leaks_df.union(matches_df) if other_leaks_df else matches_df
        )
    joined_df = join_on_text_key(
        leaks_df,
        stage(
            aggregate(
                other_leaks_df, ["text_key"], further="flatten(collect_list(leaks))"
            )
        ),
    )
    return unpack_row(
        joined_df.selectExpr(
            "row", "array_sort(row.leaks || coalesce(further, array())) AS leaks"
        ),
        "leaks",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``with_leaks`` finds no leaks."""
    packed_df = docs.select(struct("*").alias("own"), "text")
    return with_leaks(packed_df, items, config).where("size(leaks) = 0").select("own.*")


def split_question_answer(item: str) -> tuple[str, str]:
    """Split an item's text at its last answer marker, falling back to its last sentence break."""
    separators = list(_ANSWER_MARKER_PATTERN.finditer(item)) or list(
        _SENTENCE_BREAK_PATTERN.finditer(item)
    )
    return (
        (item[: separators[-1].start()], item[separators[-1].end() :])
        if separators
        else (item, "")
    )


def _detect_leaks(items: DataFrame, config: LeakSearchConfig) -> Column:
    rows = sorted(
        items.collect(),
        key=lambda row: (row.item_id is not None, row.item_id or 0, row[1:]),
    )
    texts = (
        (
            (*split_question_answer(row.text), row.text)
            if "text" in row
            else (*row[1:], "")
        )
        for row in rows
    )
    parts = [part for item_parts in texts for part in item_parts]
    words = TokenizedTexts.of(folded(pa.array(parts, pa.string())))
    hashes = np.split(words.hashes(), words.offsets[1:-1])
    benchmark_items = [
        _BenchmarkItem(
            row.item_id,
            question,
            answer,
            full_text if len(full_text) > len(question) + len(answer) else None,
        )
        for row, question, answer, full_text in zip(
            rows, hashes[::3], hashes[1::3], hashes[2::3]
        )
        if len(question) + len(answer) >= config.term_words
    ]
    return per_text(_LeakFinder(benchmark_items, config), _LEAKS_TYPE)


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    question: np.ndarray
    answer: np.ndarray
    # Word hashes including the answer marker, if there is one. A leaked copy may keep or omit the marker.
    marked: np.ndarray | None

    @cached_property
    def words(self) -> np.ndarray:
        return np.concatenate([self.question, self.answer])


@dataclass(frozen=True)
class _IndexEntry:
    """An indexed question, answer or whole item.

    A leak matches at least ``needed`` of its ``terms``, or ``in_a_row`` consecutive terms.
    """

    item: int
    terms: np.ndarray
    needed: int
    in_a_row: int

    def least_score(self, contributions: np.ndarray) -> float:
        run_scores = np.convolve(contributions, np.ones(self.in_a_row), "valid")
        return min(np.sort(contributions)[: self.needed].sum(), run_scores.min())


class _Retriever:
    """Retrieves candidate items of up to ``window_size`` words, using terms of ``ngram_size`` words.

    Each query represents the passages that start in one window of ``window_size`` words. It also includes
    the previous window and the next two, covering all the words used to verify those passages.
    """

    def __init__(
        self, entries: Sequence[_IndexEntry], ngram_size: int, window_size: int
    ):
        self._width, self._reach = ngram_size, window_size
        self._item_of = [entry.item for entry in entries]
        terms = [entry.terms for entry in entries]
        self._index = Bm25Index(
            terms,
            scale=lambda number, contributions: entries[number].least_score(
                contributions
            ),
        )

    def __call__(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[int, range, int, float]]:
        """Yield ``(doc_index, window, item_index, score)`` for every entry that reaches its minimum score."""
        terms = self._index.term_ids(ngram_hashes(hashes, self._width))
        positions = np.flatnonzero(terms >= 0)
        doc_indices = words.text_at(positions)
        within_doc = positions + self._width <= words.offsets[doc_indices + 1]
        positions = positions[within_doc]
        doc_indices = doc_indices[within_doc]

        word_counts = words.counts
        query_offsets = sizes_to_offsets(-(-word_counts // self._reach))
        window_ids = (
            query_offsets[doc_indices]
            + (positions - words.offsets[doc_indices]) // self._reach
        )
        queries = np.clip(
            window_ids + np.arange(-2, 2)[:, None],
            query_offsets[doc_indices],
            query_offsets[doc_indices + 1] - 1,
        )
        for query_id, entry_id, score in self._index.search(
            queries.ravel(), np.tile(terms[positions], len(queries)), 1.0
        ):
            doc_index = query_offsets.searchsorted(query_id, side="right") - 1
            start = (query_id - query_offsets[doc_index]) * self._reach
            yield doc_index, range(
                start, min(start + self._reach, word_counts[doc_index])
            ), self._item_of[entry_id], score


class _LeakFinder:
    def __init__(self, items: Sequence[_BenchmarkItem], config: LeakSearchConfig):
        self._items, self._search = items, config
        entries = defaultdict(list)
        for item_index, item in enumerate(items):
            window_size = (
                config.stride
                << (ceil(len(item.words) / config.stride) - 1).bit_length()
            )
            for ngram_size, entry in self._entries(item_index, item):
                entries[ngram_size, window_size].append(entry)
        self._retrievers = [
            _Retriever(group, ngram_size, window_size)
            for (ngram_size, window_size), group in entries.items()
        ]

    def __call__(self, texts: pa.StringArray) -> pa.Array:
        words = TokenizedTexts.of(folded(texts))
        hashes = words.hashes()
        candidates: dict[tuple[int, int], dict[int, float]] = defaultdict(dict)
        for retriever in self._retrievers:
            for doc_index, window, item_index, score in retriever(words, hashes):
                scores = candidates[doc_index, item_index]
                for start in window[:: self._search.stride]:
                    scores[start] = max(scores.get(start, 0.0), min(score, 1.0))

        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (doc_index, item_index), scores in sorted(candidates.items()):
            doc_hashes = hashes[words.offsets[doc_index] : words.offsets[doc_index + 1]]
            if leak := self._best_leak(self._items[item_index], doc_hashes, scores):
                leaks[doc_index].append(leak)
        return pa.array(leaks, _LEAKS_TYPE)

    def _entries(
        self, number: int, item: _BenchmarkItem
    ) -> Iterator[tuple[int, _IndexEntry]]:
        """Yield ``(ngram_size, entry)`` for each part of the item that can leak.

        The minimum term count assumes non-adjacent matching runs, which produce the fewest terms.
        """
        config = self._search
        max_ngram_size = min(config.term_words, config.run_words, config.long_run_words)
        parts = [part for part in (item.question, item.answer) if len(part)]
        for entry_parts in [parts, *([part] for part in parts if len(parts) > 1)]:
            words = np.concatenate(entry_parts)
            required_words = self._words_needed(item, len(words))
            # A part shorter than run_words can overlap without matching a term. If that alone is a leak, index unigrams.
            words_in_runs = required_words - sum(
                len(part) for part in entry_parts if len(part) < config.run_words
            )
            ngram_size = max_ngram_size if words_in_runs > 0 else 1
            min_terms = (
                ceil(
                    words_in_runs
                    * (config.run_words - ngram_size + 1)
                    / config.run_words
                )
                if ngram_size > 1
                else required_words
            )
            if required_words <= len(words):
                yield ngram_size, _IndexEntry(
                    number,
                    ngram_hashes(words, ngram_size),
                    min_terms,
                    config.long_run_words - ngram_size + 1,
                )
        if item.marked is not None and len(item.marked) >= config.long_run_words:
            marked_terms = ngram_hashes(item.marked, max_ngram_size)
            yield max_ngram_size, _IndexEntry(
                number,
                marked_terms,
                len(marked_terms),
                config.long_run_words - max_ngram_size + 1,
            )

    def _words_needed(self, item: _BenchmarkItem, size: int) -> int:
        """Return the minimum number of overlapping words for a part of ``size`` words to count as leaked."""
        return max(
            min(self._search.min_words, len(item.words)),
            ceil(self._search.min_overlap * size),
            1,
        )

    def _best_leak(
        self, item: _BenchmarkItem, doc_hashes: np.ndarray, scores: dict[int, float]
    ) -> tuple | None:
        """Return the leak with the highest overlap, breaking ties by in-passage term overlap, then earliest start."""
        config = self._search
        verified = {
            start: overlaps
            for start in sorted(scores)
            if (overlaps := self._verify(item, doc_hashes, start))
        }
        if not verified:
            return None

        def rank_passage(start: int) -> tuple[float, int]:
            passage = doc_hashes[start : start + 2 * config.stride]
            return sum(verified[start]), _count_overlapping_words(
                item.words, passage, config.term_words
            )

        best_start = max(verified, key=rank_passage)
        return item.item_id, scores[best_start], *verified[best_start], best_start

    def _verify(
        self, item: _BenchmarkItem, doc_hashes: np.ndarray, start: int
    ) -> tuple[float, float] | None:
        """Return the question and answer overlap ratios around a passage, or None if there is no leak."""
        config = self._search
        sizes = len(item.question), len(item.answer)
        context = doc_hashes[
            max(start - sum(sizes), 0) : start + 2 * config.stride + sum(sizes)
        ]
        overlap_counts = [
            _count_overlapping_words(part, context, config.run_words)
            for part in (item.question, item.answer)
        ]
        counts_and_sizes = [
            *zip(overlap_counts, sizes),
            (sum(overlap_counts), sum(sizes)),
        ]
        if any(
            count >= self._words_needed(item, size) for count, size in counts_and_sizes
        ) or self._has_long_run(item, context):
            return overlap_counts[0] / max(sizes[0], 1), overlap_counts[1] / max(
                sizes[1], 1
            )
        return None

    def _has_long_run(self, item: _BenchmarkItem, context: np.ndarray) -> bool:
        ngram_size = self._search.long_run_words
        variants = (
            words
            for words in (item.words, item.marked)
            if words is not None and len(words) >= ngram_size
        )
        return any(
            _count_overlapping_words(words, context, ngram_size) for words in variants
        )


def _count_overlapping_words(
    part: np.ndarray, context: np.ndarray, run_words: int
) -> int:
    ngram_size = min(run_words, len(part))
    if not ngram_size:
        return 0
    context_ngrams = set(ngram_hashes(context, ngram_size).tolist())
    is_match = [
        ngram in context_ngrams for ngram in ngram_hashes(part, ngram_size).tolist()
    ]
    return np.count_nonzero(np.convolve(is_match, np.ones(ngram_size)))
