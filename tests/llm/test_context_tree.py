import zlib
from collections import Counter, defaultdict
from math import lgamma, log, log10, pi

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ordertide.llm import plans
from ordertide.llm.context_tree import score_documents
from tests.llm.corpus import (
    ascii_lower,
    documents,
    generate_words,
    with_edge_case_rows,
    split_words,
)


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def count_bits_by_context(text, depth):
    """Count occurrences of each bit value by context and bit prefix within the current byte."""
    encoded = b"\n" * depth + " ".join(split_words(ascii_lower(text))).encode() + b"\n"
    bit_counts = Counter()
    for ngram, count in Counter(
        encoded[i - depth : i + 1] for i in range(depth, len(encoded))
    ).items():
        bits = f"{ngram[-1]:08b}"
        for bit_idx in range(8):
            bit_counts[ngram[:-1], bits[:bit_idx], int(bits[bit_idx])] += count
    return bit_counts


def log_weighted(counts, depth):
    """Compute the log probability with the standard context tree weighting (CTW) recursion.

    ``counts`` holds the bit counts for each full-depth context.
    """
    zeros, ones = (
        sum(count for (_, bit), count in counts.items() if bit == value)
        for value in (0, 1)
    )
    log_kt = (
        lgamma(zeros + 0.5) + lgamma(ones + 0.5) - lgamma(zeros + ones + 1) - log(pi)
    )
    if not depth:
        return log_kt
    children = defaultdict(dict)
    for (context, bit), count in counts.items():
        children[context[-1]][context[:-1], bit] = count
    return np.logaddexp(
        log_kt, sum(log_weighted(child, depth - 1) for child in children.values())
    ) - log(2)


def brute_force_score(text, train_bit_counts, depth):
    """Return the log10 probability of ``text``, scoring each bit as P(training bits + bit) / P(training bits)."""
    trees = defaultdict(Counter)
    for (context, prefix, bit), count in train_bit_counts.items():
        trees[prefix][context, bit] += count
    return sum(
        count
        * (
            log_weighted(trees[prefix] + Counter([(context, bit)]), depth)
            - log_weighted(trees[prefix], depth)
        )
        for (context, prefix, bit), count in count_bits_by_context(text, depth).items()
    ) / log(10)


def assert_word_model(row, text, counts, total):
    tokens = tokenize(text)
    assert (row.n_tokens, row.n_known, row.train_tokens) == (
        len(tokens),
        sum(t in counts for t in tokens),
        total,
    )
    assert row.base_score == pytest.approx(
        sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
    )


def test_provided_documents_match_unigram_model_and_held_out_text_compresses(
    spark, given_tables, given_rows
):
    texts = {row["doc_id"]: row["text"] for row in given_rows("documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if doc_id not in held_out_ids
        for token in tokenize(text)
    )
    scored_rows = plans.language_model_scores(spark, given_tables).collect()
    total = counts.total()
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        assert row.held_out == (row.doc_id in held_out_ids)
        assert_word_model(row, texts[row.doc_id], counts, total)
    assert np.median([row.bits_per_byte for row in scored_rows if row.held_out]) < 2.5


@pytest.mark.parametrize("depth, shared_keys", [(0, 1_000), (3, 10)])
def test_scores_match_reference_ctw(spark, as_if_large, depth, shared_keys):
    texts = [" ".join(generate_words(seed, 30, vocabulary=20)) for seed in range(8)] + [
        "ab " * 700_000,
        "never SEEN before",
    ]
    rows = with_edge_case_rows(texts)
    docs = documents(spark, rows, ["held_out", "key", "score", "row_no"])
    scored_rows = score_documents(
        docs, col("doc_id") % 4 == 1, depth, shared_keys
    ).collect()
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 4 != 1]
    bit_counts = sum(
        (count_bits_by_context(text, depth) for text in train_texts), Counter()
    )
    counts = Counter(token for text in train_texts for token in tokenize(text))
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        text = dict(rows)[row.doc_id]
        assert_word_model(row, text, counts, counts.total())
        assert row.score == pytest.approx(
            brute_force_score(text, bit_counts, depth), rel=1e-7, abs=1e-8 * row.n_bytes
        )


def test_untrained_model_scores_eight_bits_per_byte_and_empty_input_returns_no_rows(
    spark,
):
    docs = documents(spark, [(1, "two words")])
    (row,) = score_documents(docs, lit(True), depth=1).collect()
    assert (row.n_bytes, row.bits_per_byte, row.n_known, row.base_score) == (
        10,
        pytest.approx(8),
        0,
        0,
    )
    assert score_documents(docs.limit(0), lit(False), depth=1).collect() == []
