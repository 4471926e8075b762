import random
import re
from collections import Counter
from math import log

import numpy as np
import pytest

from ordertide.llm import decontamination, plans
from ordertide.llm.batches import per_text
from ordertide.llm.bm25 import Bm25Index
from ordertide.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    split_question_answer,
    with_leaks,
)
from tests.llm.corpus import documents, generate_words, table, with_edge_case_rows
from tests.support.compare import assert_rows

# The benchmark items are synthetic.
QUESTION = (
    "Which river flows through the old harbour town of Vellmar before it meets the sea?"
)
ANSWER = "The Orrin"
LONG_ITEM = " ".join(generate_words(1, 300))
ITEMS = [
    (1, f"{QUESTION}\nAnswer: {ANSWER}"),
    (2, LONG_ITEM),
    (2, LONG_ITEM),
    (3, None),
    (4, ""),
    (5, "one"),
]


def embedded(passage, before=100, after=100):
    return " ".join(
        [*generate_words(before, before), passage, *generate_words(after + 7, after)]
    )


@pytest.mark.parametrize(
    "threshold, block_size", [(0.15, 1), (0.3, 8), (0.6, 64), (1.0, 8)]
)
def test_block_max_wand_matches_exhaustive_scoring(threshold, block_size):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 30)).astype(np.uint64) for _ in range(150)]
    queries = [
        *entries[:20],
        *(rng.zipf(1.3, 40).astype(np.uint64) for _ in range(300)),
    ]
    doc_freq = Counter(term for entry in entries for term in set(entry.tolist()))
    avg_len = sum(map(len, entries)) / len(entries)
    expected = {}
    for entry_id, entry in enumerate(entries):
        weights = {
            term: log(1 + (150.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * tf
            / (tf + 0.3 + 0.9 * len(entry) / avg_len)
            for term, tf in Counter(entry.tolist()).items()
        }
        for query_id, query in enumerate(queries):
            score = sum(weights.get(term, 0) for term in set(query.tolist())) / sum(
                weights.values()
            )
            if score >= threshold - 1e-9:
                expected[query_id, entry_id] = score

    index = Bm25Index(entries, block_size=block_size)
    query_ids = np.repeat(np.arange(len(queries)), list(map(len, queries)))
    terms = index.term_ids(np.concatenate(queries))
    hits = list(index.search(query_ids[terms >= 0], terms[terms >= 0], threshold))
    assert len(hits) == len(expected) >= 20
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


def test_sample_contamination_flags_match_13_gram_overlap(
    spark, given_tables, given_rows
):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[n : n + 13]) for n in range(len(words) - 12)}

    item_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in given_rows("benchmark"))
    )
    expected = [
        (row["doc_id"], not item_ngrams.isdisjoint(extract_ngrams(row["text"])))
        for row in given_rows("documents")
    ]
    assert any(flag for _, flag in expected)
    assert_rows(
        plans.benchmark_contamination(spark, given_tables).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 1_000])
def test_detects_exact_edited_and_partial_items_at_any_offset(spark, index_bytes):
    long_words = LONG_ITEM.split()
    cases = [
        (embedded(f"{QUESTION} {ANSWER}"), [1]),
        (embedded(QUESTION.upper().replace(" ", " — ")), [1]),
        *((embedded(QUESTION, offset), [1]) for offset in range(50, 70, 3)),
        (embedded(QUESTION, 300_000, 0), [1]),
        (
            embedded(
                " ".join(
                    "x" if n % 8 == 7 else word for n, word in enumerate(long_words)
                )
            ),
            [2],
        ),
        (embedded(f"{' '.join(long_words[:200])} {QUESTION}"), [1, 2]),
        (embedded(" ".join(long_words[:40])), [2]),
        (embedded(" ".join(sorted(QUESTION.split()))), []),
        (embedded(ANSWER), []),
        ("Which river flows through the old harbour", []),
        ("town of Vellmar before it meets the sea", []),
    ]
    rows = with_edge_case_rows(text for text, _ in cases)
    items = table(spark, "item_id bigint, text string", ITEMS)
    result = with_leaks(
        documents(spark, rows, ["leaks", "further"]), items, index_bytes=index_bytes
    )
    assert_rows(
        result.select("doc_id", "leaks.item_id"),
        [(n, dict(cases).get(text, [])) for n, text in rows],
    )


def test_reports_question_and_answer_overlap_separately(spark):
    items = table(
        spark,
        "item_id bigint, question string, answer string",
        [(1, QUESTION, ANSWER), (None, None, None)],
    )
    result = with_leaks(
        documents(spark, enumerate([f"Q: {QUESTION} A: {ANSWER}.", QUESTION])), items
    )
    overlaps = result.select("doc_id", "leaks.question_overlap", "leaks.answer_overlap")
    assert_rows(overlaps, [(0, [1.0], [1.0]), (1, [1.0], [0.0])])


def test_detects_short_question_or_answer_without_rest_of_item(spark):
    short, long = (
        [" ".join(generate_words(seed + size, size)) for seed in (0, 1)]
        for size in (12, 48)
    )
    rows = [(0, short[0], long[0]), (1, long[1], short[1])]
    items = table(spark, "item_id bigint, question string, answer string", rows)
    result = with_leaks(documents(spark, enumerate(map(embedded, short))), items)
    overlaps = result.select(
        "doc_id", "leaks.item_id", "leaks.question_overlap", "leaks.answer_overlap"
    )
    assert_rows(overlaps, [(0, [0], [1.0], [0.0]), (1, [1], [0.0], [1.0])])


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(term_words=3, stride=16, run_words=4, min_overlap=0.3),
    ],
)
def test_retrieval_matches_exhaustive_verification(spark, monkeypatch, search):
    rng = random.Random(0)
    sizes = [
        (1, 1),
        (2, 2),
        (9, 1),
        (0, 20),
        (12, 48),
        (48, 10),
        (20, 20),
        (11, 150),
        (90, 200),
    ]
    qa_pairs = [
        (generate_words(2 * n, q_len, 300), generate_words(2 * n + 1, a_len, 300))
        for n, (q_len, a_len) in enumerate(sizes)
    ]
    qa_pairs.append((["w1", "w2"] * 8, generate_words(99, 40, 5)))
    texts = []
    for n in range(300):
        question, answer = rng.choice(qa_pairs)
        source_words = rng.choice([question, answer, question + answer])
        chunk_size = rng.choice([1, 3, 4, 5, 13])
        words, copy_prob = generate_words(
            1_000 + n, rng.randrange(150), 300
        ), rng.choice([0.2, 0.6, 1])
        for start in range(0, len(source_words), chunk_size):
            words += source_words[start : start + chunk_size] * (
                rng.random() < copy_prob
            )
            words += generate_words(n + start + 2_000, rng.choice([1, 2, 60]), 300)
        texts.append(" ".join(words))
    rows = [(n, *map(" ".join, pair)) for n, pair in enumerate(qa_pairs)]
    items = table(spark, "item_id bigint, question string, answer string", rows)

    def collect_leaks():
        result = with_leaks(documents(spark, enumerate(texts)), items, search)
        return result.select(
            "doc_id", "leaks.item_id", "leaks.question_overlap", "leaks.answer_overlap"
        ).collect()

    def exhaustive_per_text(finder, return_type):
        item_indices = range(len(finder._items))

        def retrieve_all(words, _):
            return (
                (doc, range(size), n, 1.0)
                for doc, size in enumerate(words.counts)
                for n in item_indices
            )

        finder._retrievers = [retrieve_all]
        return per_text(finder, return_type)

    retrieved = collect_leaks()
    monkeypatch.setattr(decontamination, "per_text", exhaustive_per_text)
    assert 50 < sum(bool(row.item_id) for row in retrieved) < 250
    assert_rows(retrieved, collect_leaks())


def test_detects_any_13_gram_of_long_item(spark):
    question = generate_words(2, 150)
    answer = generate_words(3, 150)
    items = table(
        spark,
        "item_id bigint, text string",
        [(1, " ".join([*question, "Answer:", *answer]))],
    )
    variants = [question + answer, [*question, "Answer:", *answer]]
    ngrams = [
        words[n : n + size]
        for words in variants
        for size in (12, 13)
        for n in range(len(words) - size + 1)
    ]
    docs = documents(
        spark,
        [
            (n, embedded(" ".join(ngram), 10 + n % 130))
            for n, ngram in enumerate(ngrams)
        ],
    )
    expected = [(n, [1] if len(ngram) == 13 else []) for n, ngram in enumerate(ngrams)]
    assert_rows(with_leaks(docs, items).select("doc_id", "leaks.item_id"), expected)


def test_splits_item_at_answer_marker_or_last_sentence():
    assert split_question_answer("Why? Say. ANSWER: So. Yes") == (
        "Why? Say. ",
        " So. Yes",
    )
    assert split_question_answer("First. Second? Third.") == ("First. Second", "Third.")
    assert split_question_answer("Only one.") == ("Only one.", "")


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_input(spark):
    docs = documents(spark, [(0, QUESTION), (1, None), (2, "clean")], ["leaks", "own"])
    items = table(spark, "item_id bigint, text string", ITEMS)
    assert_rows(drop_contaminated(docs, items), docs.where("doc_id > 0"))
    assert_rows(drop_contaminated(docs, items.limit(0)), docs)
    assert drop_contaminated(docs.limit(0), items).collect() == []
