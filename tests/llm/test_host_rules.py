import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from ordertide.llm import plans
from ordertide.llm.host_rules import BetaPrior, evaluate_documents
from tests.llm.corpus import (
    documents,
    generate_words,
    table,
    with_edge_case_rows,
    split_words,
)
from tests.support.compare import assert_rows

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_metrics_match_reference_and_high_quality_documents_are_kept(
    spark, given_tables, given_rows
):
    rows_by_id = {
        row.doc_id: row
        for row in plans.host_quality_verdicts(spark, given_tables).collect()
    }
    for document in given_rows("documents"):
        row, expected = rows_by_id[document["doc_id"]], compute_text_metrics(
            document["text"]
        )
        assert tuple(row[name] for name in METRIC_COLUMNS) == expected
        assert row.base_failed == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
        assert not (row.base_failed and row.kept)
    high_quality_rows = [
        rows_by_id[label["doc_id"]]
        for label in given_rows("labels")
        if label["quality"]
    ]
    assert sum(row.kept or row.base_failed for row in high_quality_rows) >= 0.99 * len(
        high_quality_rows
    )


def test_metrics_match_reference_for_edge_cases_and_long_texts(spark):
    texts = [
        "a b c d e f g h x a b c d e f g h",
        *(" ".join(["a"] * size) for size in (7, 8, 9)),
        *(" ".join(generate_words(seed, 120, vocabulary=2)) for seed in range(20)),
        "x\n \nx\nx\r\n \n<b>#*$%&|",
        " ".join(generate_words(1, 150_000) + generate_words(1, 50_000)),
    ]
    rows = with_edge_case_rows(texts)
    result = evaluate_documents(
        documents(spark, rows, ["host", "words", "kept"]), col("host")
    )
    assert_rows(
        result.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *compute_text_metrics(text)) for doc_id, text in rows],
    )


def test_rejects_large_low_quality_host_but_not_small_sample_host(spark, as_if_large):
    host_counts = {f"good{n}": (n % 4, 20) for n in range(40)} | {
        "spam": (180, 20),
        "unlucky": (2, 1),
        None: (30, 1),
    }
    valid_text = " ".join(generate_words(1, 30))
    rows = [
        (host, text)
        for host, (n_failed, n_passed) in host_counts.items()
        for text in ["short"] * n_failed + [valid_text] * n_passed
    ]
    docs = table(
        spark,
        "doc_id bigint, site string, text string",
        [(n, *row) for n, row in enumerate(rows)],
    )
    result = evaluate_documents(docs, col("site")).collect()
    assert {row.host for row in result if row.host_failed} == {"spam"}
    expected_counts = {
        host: n_passed for host, (_, n_passed) in host_counts.items() if host != "spam"
    }
    assert Counter(row.host for row in result if row.kept) == expected_counts
    rates = {row.host: row.host_failure_rate for row in result}
    assert (
        rates[None] is None
        and rates["good0"] < rates["unlucky"] < 0.5 < 0.85 < rates["spam"] < 0.9
    )


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 200) for _ in range(5_000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes
    ]
    prior = BetaPrior.fit(table(spark, "n_docs bigint, n_failed bigint", host_counts))
    assert (prior.alpha, prior.beta) == pytest.approx((2, 8), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(documents(spark, []), lit("host")).collect() == []
