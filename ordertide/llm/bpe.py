"""Byte-level BPE tokenization that applies ranked merges to distinct words with Spark higher-order functions.

Frequent words in the corpus are encoded once and their ids are broadcast. The remaining distinct
words of each text are encoded within its row, so encoding does not require a shuffle.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    get,
    lit,
    regexp_extract_all,
    transform,
)

from ordertide.functions.arrays import let
from ordertide.llm.batches import per_text
from ordertide.llm.frames import (
    compute_frequency_threshold,
    json_literal,
    pack_row,
    spread,
    text,
    unpack_row,
)
from ordertide.operators.keyed import aggregate
from ordertide.operators.skew import estimate_size_bytes
from ordertide.workspace import stage

# The pre-tokenization pattern of the public GPT-2 vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The SQL merge is quadratic in word length. Longer words are merged in Python with a heap.
_MAX_SQL_WORD_CHARS = 256
# The SQL merge offsets token ids by this value so that they compare greater than every rank.
_TOKEN_ID_LIMIT = 1 << 21
# Spark map lookups are linear scans, so the rank map is split into this many small buckets.
_RANK_BUCKETS = 1 << 13
_SAMPLE_BYTES = 128 << 20
_KNOWN_WORDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
# A text is reassembled as runs[0], the word novel[picks[0]], runs[1], the word novel[picks[1]] and so on.
_SPLIT_TEXT_TYPE = pa.struct(
    {
        "runs": pa.list_(pa.list_(pa.int32())),
        "picks": pa.list_(pa.int32()),
        "novel": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), with the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        if max(self.ranks.values()) >= _TOKEN_ID_LIMIT:
            raise ValueError(f"ranks must be below {_TOKEN_ID_LIMIT}")

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """The rank of each mergeable pair of token ids.

        A token's bytes merge in the same order in any context, so only one pair can produce it.
        """
        pairs = {
            tuple(merge_bytes(token, self.ranks, until=2)): rank
            for token, rank in self.ranks.items()
        }
        return {pair: rank for pair, rank in pairs.items() if len(pair) == 2}


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, max_broadcast_words: int = 800_000
) -> DataFrame:
    """Add ``token_ids``, the encoded text without special tokens. Null or empty text gives an empty array.

    The lowest-ranked pair merges first, with ties going to the leftmost. Up to ``max_broadcast_words``
    frequent words are pre-encoded and broadcast, which affects only performance. Rows are encoded
    independently, so duplicate rows get the same ids.
    """
    lookup_broadcast = _broadcast_known_words(docs, vocabulary, max_broadcast_words)
    # Arrow would otherwise retain the table's memory for the lifetime of the job.
    pa.default_memory_pool().release_unused()
    pretokenized = per_text(
        partial(_pretokenize, vocabulary.pattern, lookup_broadcast), _SPLIT_TEXT_TYPE
    )
    interleave_sql = "flatten(zip_with(split.runs, split.picks, (run, pick) -> if(pick IS NULL, run, run || folded[pick])))"
    token_ids_sql = let(
        f"transform(split.novel, novel -> {_bpe_merge_sql('novel')})",
        "folded",
        interleave_sql,
    )
    packed_df = pack_row(spread(docs), split=pretokenized).withColumns(
        _build_vocabulary_literals(vocabulary)
    )
    return unpack_row(
        packed_df.selectExpr("row", f"{token_ids_sql} AS token_ids"), "token_ids"
    )


def decoded(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode ``token_ids`` to bytes. Out-of-vocabulary ids are skipped, and null input returns null."""
    return _concat_token_bytes(
        token_ids, {rank: token for token, rank in vocabulary.ranks.items()}
    )


def pack_little_endian(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Serialize ``token_ids`` as little-endian uint32 values, the format that training data loaders read."""
    return _concat_token_bytes(
        token_ids,
        {rank: rank.to_bytes(4, "little") for rank in vocabulary.ranks.values()},
    )


def merge_bytes(word: bytes, ranks: Mapping[bytes, int], until: int = 1) -> list[int]:
    """Encode ``word`` in O(n log n), matching the SQL merge. Stop early once ``until`` tokens remain."""
    token_count = len(word)
    end_by_start: list[int | None] = list(range(1, len(word) + 1))
    start_by_end = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(mid: int) -> None:
        if (
            0 < mid < len(word)
            and (rank := ranks.get(word[start_by_end[mid] : end_by_start[mid]]))
            is not None
        ):
            heapq.heappush(heap, (rank, start_by_end[mid], mid, end_by_start[mid]))

    for mid in range(len(word)):
        push_pair(mid)
    while heap and token_count > until:
        _, start, mid, end = heapq.heappop(heap)
        if end_by_start[start] == mid and end_by_start[mid] == end:
            end_by_start[start], end_by_start[mid], start_by_end[end] = end, None, start
            token_count -= 1
            push_pair(start)
            push_pair(end)
    return [ranks[word[start:end]] for start, end in enumerate(end_by_start) if end]


def _bpe_merge_sql(word: str) -> str:
    """Build SQL that BPE-encodes the string ``word``. Requires the columns from ``_build_vocabulary_literals``.

    The state array interleaves the current tokens with the merge rank (or null) of each adjacent pair.
    Its first minimum is the next merge, after which only the two neighboring ranks need recomputing.
    """

    def rank_sql(left: str, right: str) -> str:
        return f"ranks[(shiftleft({left}, 5) ^ {right}) & {_RANK_BUCKETS - 1}][{left} * {_TOKEN_ID_LIMIT}L + {right}]"

    def bind(value: str, name: str, body: str) -> str:
        return f"aggregate(array(), {value}, (same, never) -> same, {name} -> {body})"

    initial_state = bind(
        f"transform(split(decode(binary({word}), 'ISO-8859-1'), ''), byte -> byte_tokens[ascii(byte)])",
        "tokens",
        f"flatten(transform(tokens, (token, at) -> array(token, {rank_sql('token', 'get(tokens, at + 1)')})))",
    )
    replacement = f"array({rank_sql('state[at - 4]', 'token')}, token, {rank_sql('token', 'get(state, at + 2)')})"
    merged_state = bind(
        f"int(array_position(state, token - {_TOKEN_ID_LIMIT}))",
        "at",
        f"flatten(array(slice(state, 1, at - 3), {replacement}, slice(state, at + 3, size(state))))",
    )
    merge_step = bind(
        f"array_min(state) ^ {_TOKEN_ID_LIMIT}",
        "token",
        f"if(token < {_TOKEN_ID_LIMIT}, state, {merged_state})",
    )
    merge_loop = f"""aggregate(
        sequence(2, octet_length({word})),
        array(NULL, NULL) || {initial_state},
        (state, turn) -> {merge_step},
        state -> transform(array_compact(state), token -> token - {_TOKEN_ID_LIMIT}))"""
    return bind("rank_map", "ranks", merge_loop)


def _build_vocabulary_literals(vocabulary: Vocabulary) -> dict[str, Column]:
    """Build the lookup columns ``byte_tokens`` (indexed by byte) and ``rank_map`` (by bucket, then token pair)."""
    buckets: list[dict[int, int]] = [{} for _ in range(_RANK_BUCKETS)]
    for (left, right), rank in vocabulary.merges.items():
        buckets[(left << 5 ^ right) % _RANK_BUCKETS][
            (left + _TOKEN_ID_LIMIT) * _TOKEN_ID_LIMIT + right + _TOKEN_ID_LIMIT
        ] = rank
    return {
        "byte_tokens": json_literal(
            [vocabulary.ranks[bytes([byte])] + _TOKEN_ID_LIMIT for byte in range(256)],
            "array<int>",
        ),
        "rank_map": json_literal(buckets, "array<map<string, int>>").cast(
            "array<map<bigint, int>>"
        ),
    }


def _concat_token_bytes(token_ids: Column, bytes_by_id: Mapping[int, bytes]) -> Column:
    base64_tokens = [
        base64.b64encode(bytes_by_id.get(rank, b"")).decode()
        for rank in range(max(bytes_by_id) + 1)
    ]
    lookup = json_literal(base64_tokens, "array<binary>")
    token_bytes = transform(token_ids, lambda token_id: get(lookup, token_id))
    # array_join only accepts string arrays, but it preserves the raw bytes.
    return array_join(token_bytes.cast("array<string>"), "").cast("binary")


def _broadcast_known_words(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int
) -> Broadcast:
    known_words = pa.concat_tables(
        [
            _build_single_token_table(vocabulary),
            _encode_frequent_words(docs, vocabulary, max_words),
        ]
    )
    return docs.sparkSession.sparkContext.broadcast((known_words, vocabulary.ranks))


def _encode_frequent_words(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int
) -> pa.Table:
    """Return ``(word, ids)`` for the most frequent words in a sample of ``docs``."""
    sample_df = spread(docs).sample(
        min(1.0, _SAMPLE_BYTES / max(estimate_size_bytes(docs), 1)), seed=0
    )
    words_df = sample_df.select(
        explode(regexp_extract_all(text(), lit(vocabulary.pattern), 0)).alias("word")
    )
    counts_df = stage(
        aggregate(
            words_df.where(f"length(word) <= {_MAX_SQL_WORD_CHARS}"),
            ["word"],
            seen="count(*)",
        )
    )
    frequent_df = spread(counts_df).where(
        col("seen") >= compute_frequency_threshold(counts_df, max_words)
    )
    encoded_df = frequent_df.withColumns(
        _build_vocabulary_literals(vocabulary)
    ).selectExpr("word", f"{_bpe_merge_sql('word')} AS ids")
    return encoded_df.toArrow().cast(_KNOWN_WORDS_SCHEMA)


def _build_single_token_table(vocabulary: Vocabulary) -> pa.Table:
    """Map each word that is itself a token to that token's id, even if the merges would not produce it."""
    words = {token.decode(errors="ignore") for token in vocabulary.ranks}
    return _build_word_table(
        {
            word: [rank]
            for word in words
            if (rank := vocabulary.ranks.get(word.encode())) is not None
        }
    )


def _build_word_table(ids_by_word: Mapping[str, list[int]]) -> pa.Table:
    return pa.table(
        [list(ids_by_word), list(ids_by_word.values())], schema=_KNOWN_WORDS_SCHEMA
    )


def _pretokenize(pattern: str, shared: Broadcast, texts: pa.StringArray) -> pa.Array:
    """Split texts into words and look up the token ids for each run of known words."""
    known_words, ranks = shared.value
    words_by_text = pa.array(
        map(regex.compile(pattern).findall, texts.to_pylist()), pa.list_(pa.string())
    )
    words = words_by_text.flatten().dictionary_encode()
    text_offsets = words_by_text.offsets.to_numpy()
    distinct_words = words.dictionary
    long_words = distinct_words.filter(
        pc.greater(pc.utf8_length(distinct_words), _MAX_SQL_WORD_CHARS)
    ).to_pylist()
    long_word_table = _build_word_table(
        {word: merge_bytes(word.encode(), ranks) for word in long_words}
    )
    lookup = pa.concat_tables(
        [
            known_words.filter(pc.is_in(known_words["word"], distinct_words)),
            long_word_table,
        ]
    )
    ids = (
        lookup["ids"]
        .combine_chunks()
        .take(pc.index_in(distinct_words, lookup["word"]).take(words.indices))
    )

    unknown_positions = pc.indices_nonzero(ids.is_null()).to_numpy().astype(np.int64)
    unknown_offsets = np.searchsorted(unknown_positions, text_offsets)
    runs = pa.ListArray.from_arrays(
        ids.offsets.take(np.sort(np.concatenate([unknown_positions, text_offsets]))),
        ids.values,
    )
    unknown_words = distinct_words.take(
        words.indices.take(unknown_positions)
    ).to_pylist()
    word_indices = []
    distinct_unknown = []
    for start, end in pairwise(unknown_offsets.tolist()):
        index_by_word: dict[str, int] = {}
        word_indices.append(
            [
                index_by_word.setdefault(word, len(index_by_word))
                for word in unknown_words[start:end]
            ]
        )
        distinct_unknown.append(list(index_by_word))
    columns = [
        pa.ListArray.from_arrays(
            unknown_offsets + np.arange(len(unknown_offsets)), runs
        ),
        pa.array(word_indices, pa.list_(pa.int32())),
        pa.array(distinct_unknown, pa.list_(pa.string())),
    ]
    return pa.StructArray.from_arrays(columns, fields=_SPLIT_TEXT_TYPE.fields)
