import re
from dataclasses import replace
from itertools import product

import pytest

from ordertide.llm import plans
from ordertide.llm.licenses import Rule, default_rules, with_licenses
from tests.llm.corpus import ascii_lower, documents, with_edge_case_rows
from tests.support.compare import assert_rows

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
LICENSE_STATEMENTS = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC-BY-NC-SA, and the photos CC BY": ["cc-by-nc-sa", "cc-by"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "GPLv2 or later": ["gpl-2.0-or-later"],
    "# the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the"
    " License, or\n# (at your option) any later version.": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Apache License v1.0": ["apache-1.0"],
    "Artistic License v1.0": ["artistic-1.0"],
    "CreativeML OpenRAIL-M, BigScience Open RAIL-M": ["openrail", "openrail"],
    "Released under the MIT License.": ["mit", "mit"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Copyright (c) 2020 Nobody. ALL RIGHTS\nRESERVED": ["copyright", "reserved"],
    "Tous droits réservés.": ["reserved"],
    "This is not licensed under the GNU General Public License.": [],
    "Ein Händler mit Lizenz; her driver's license; the general public; sent as cc. Bye": [],
}


def compute_baseline_metrics(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    ngrams = (
        (n, tuple(words[n : n + size]))
        for size in (2, 3)
        for n in range(len(words) - size + 1)
    )
    matches = [(start, PHRASES[ngram]) for start, ngram in ngrams if ngram in PHRASES]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("which", ["given", "odd"])
def test_reports_all_baseline_phrases(spark, given_tables, given_rows, tmp_path, which):
    input_dir, rows = given_tables, [
        (row["doc_id"], row["text"]) for row in given_rows("documents")
    ]
    if which == "odd":
        texts = [
            *LICENSE_STATEMENTS,
            "cc cc by by cc_by",
            "cc by écc by",
            "x " * 1_500_000 + "cc by " * 5_000,
        ]
        input_dir, rows = str(tmp_path), with_edge_case_rows(texts)
        documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    result = plans.license_labels(spark, input_dir).collect()
    assert_rows(
        [row[:6] for row in result],
        [(doc_id, *compute_baseline_metrics(text)) for doc_id, text in rows],
    )
    for row in result:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_most_specific_rule_takes_precedence(spark):
    result = with_licenses(
        documents(
            spark, enumerate(LICENSE_STATEMENTS), ["detections", "n_words", "fields"]
        )
    ).collect()
    assert {
        row.text: [d.label for d in row.detections if not d.suppressed]
        for row in result
    } == LICENSE_STATEMENTS


def test_rule_resolution_handles_priority_containment_ties_and_keywords(spark):
    def make_rule(label, pattern, priority, keyword="a"):
        return Rule(label, (keyword,), pattern, "test", priority, 1.0)

    rules = [
        make_rule("long", "a b c", 1),
        make_rule("tied", "a b c", 1),
        make_rule("inside", "b", 1),
        make_rule("crossing", "c d", 1),
        make_rule("outranked", "d e f", 0),
        make_rule("freed", "f g", -1),
        make_rule("gated", "g", 9, keyword="absent"),
    ]
    (row,) = with_licenses(documents(spark, [(0, "a b c d e f g")]), rules).collect()
    assert [
        detection[:3] for detection in row.detections if not detection.suppressed
    ] == [
        (0, 3, "long"),
        (2, 4, "crossing"),
        (5, 7, "freed"),
    ]
    assert with_licenses(documents(spark, [])).collect() == []


def test_every_rule_pattern_compiles_and_contains_its_keywords():
    rules = default_rules()
    assert len(rules) > 200
    for rule in rules:
        assert not re.compile(rule.pattern).fullmatch("")
        assert all(keyword in rule.pattern for keyword in rule.keywords), rule


def expand_pattern(nodes):
    """Return example matches for every alternative of a parsed regex, using the bounds of ranges and quantifiers."""

    def expand_node(opcode, value):
        match opcode.name:
            case "LITERAL":
                return {chr(value)}
            case "NOT_LITERAL":
                return {"x"}
            case "RANGE":
                return set(map(chr, value))
            case "IN":
                return {text for node in value for text in expand_node(*node)}
            case "BRANCH":
                return {text for branch in value[1] for text in expand_pattern(branch)}
            case "MAX_REPEAT":
                return {
                    text * min(repeats, 20)
                    for repeats in value[:2]
                    for text in expand_pattern(value[2])
                }
        raise ValueError(opcode)

    return set(map("".join, product(*(expand_node(*node) for node in nodes))))


def test_keyword_prefilter_does_not_change_results(spark):
    rules = default_rules()
    examples = [
        (rule, text)
        for rule in rules
        for text in sorted(expand_pattern(re._parser.parse(rule.pattern)))
    ]
    assert [
        (rule.label, text)
        for rule, text in examples
        if not set(rule.keywords) <= set(text.split())
    ] == []
    docs = documents(spark, enumerate(text for _, text in examples))
    unfiltered_rules = [replace(rule, keywords=()) for rule in rules]
    assert sorted(with_licenses(docs).collect()) == sorted(
        with_licenses(docs, unfiltered_rules).collect()
    )
