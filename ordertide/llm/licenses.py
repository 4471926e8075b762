"""Detects license statements using prioritized regex rules, in a single pass without a shuffle.

Rules match normalized text: A-Z is lowercased, the text is split on non-alphanumeric ASCII characters,
and the words are joined by single spaces. A rule runs only on texts that contain all its keywords.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordertide.llm import license_rules
from ordertide.llm.batches import per_text
from ordertide.llm.frames import spread, with_struct_fields
from ordertide.llm.words import TokenizedTexts, replace_ascii_punctuation

_DETECTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "label": pa.string(),
            "kind": pa.string(),
            "confidence": pa.float64(),
            "suppressed": pa.bool_(),
        }
    )
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "detections": _DETECTIONS_TYPE})


@dataclass(frozen=True)
class Rule:
    """A detection rule whose ``pattern`` matches whole words. Unlabeled rules only suppress overlapping matches."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    kind: str
    priority: int
    confidence: float


def default_rules() -> list[Rule]:
    """Parse the rule tables in ``license_rules``. Kinds listed earlier get higher priority."""
    rules = []
    for rank, (kind, confidence, table) in enumerate(license_rules.RULE_KINDS):
        for line in filter(None, table.splitlines()):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = re.sub(
                r"<([a-z0-9_]+)>",
                lambda match: f"(?:{license_rules.PATTERN_FRAGMENTS[match[1]]})",
                pattern,
            )
            label = None if label == "-" else label
            rules.append(
                Rule(
                    label, tuple(keywords.split("+")), pattern, kind, -rank, confidence
                )
            )
    return rules


def with_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``n_words`` and ``detections``: ``(start, end, label, kind, confidence, suppressed)`` sorted by start.

    Spans are zero-based, end-exclusive word offsets. A detection is suppressed if it overlaps an
    unsuppressed match of higher priority, or is contained in one of equal priority. If span and priority
    are both equal, the earlier rule takes precedence. A null or empty text has no words and no
    detections. Duplicate rows get identical results.
    """
    return with_struct_fields(
        spread(docs),
        per_text(
            _Scanner(default_rules() if rules is None else rules), _SCAN_RESULT_TYPE
        ),
    )


class _Match(NamedTuple):
    start: int
    end: int
    rule: Rule


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
        self._keywords = pa.array(keywords, pa.string())
        self._gates = [
            [keywords.index(keyword) for keyword in rule.keywords] for rule in rules
        ]

    def __call__(self, texts: pa.StringArray) -> pa.Array:
        normalized = replace_ascii_punctuation(pc.ascii_lower(texts))
        words = TokenizedTexts.of(normalized)
        positions, keyword_ids = words.places_of(self._keywords)
        has_keyword = np.zeros((len(self._keywords), len(texts)), bool)
        has_keyword[keyword_ids, words.text_at(positions)] = True
        candidate_rules = defaultdict(list)
        for rule, required_keyword_ids in zip(self._rules, self._gates):
            for text_index in np.flatnonzero(
                has_keyword[required_keyword_ids].all(axis=0)
            ).tolist():
                candidate_rules[text_index].append(rule)

        detections = [[] for _ in range(len(texts))]
        for text_index, rules in candidate_rules.items():
            padded_text = b" ".join(
                [b"", *normalized[text_index].as_buffer().to_pybytes().split(), b""]
            ).decode()
            detections[text_index] = _resolve_overlaps(
                match for rule in rules for match in _find_matches(rule, padded_text)
            )
        return pa.StructArray.from_arrays(
            [words.counts, pa.array(detections, _DETECTIONS_TYPE)],
            fields=_SCAN_RESULT_TYPE.fields,
        )


def _find_matches(rule: Rule, padded_text: str) -> Iterator[_Match]:
    word_offset = char_offset = 0
    for match in re.finditer(f" (?:{rule.pattern})(?= )", padded_text):
        word_offset += padded_text.count(" ", char_offset, match.start())
        char_offset = match.start()
        yield _Match(word_offset, word_offset + match[0].count(" "), rule)


def _resolve_overlaps(matches: Iterable[_Match]) -> list[tuple]:
    """Return the labeled matches as detections sorted by start, flagging those that are suppressed.

    Matches are processed by descending priority, then descending length, so each is checked after
    any match that could suppress it.
    """
    accepted_by_position: dict[int, list[_Match]] = defaultdict(list)
    detections = []
    for match in sorted(
        matches, key=lambda match: (-match.rule.priority, match.start - match.end)
    ):
        start, end, rule = match
        suppressed = any(
            other.rule.priority > rule.priority
            or (other.start <= start and end <= other.end)
            for position in range(start, end)
            for other in accepted_by_position[position]
        )
        if not suppressed:
            for position in range(start, end):
                accepted_by_position[position].append(match)
        if rule.label:
            detections.append(
                (start, end, rule.label, rule.kind, rule.confidence, suppressed)
            )
    return sorted(detections)
