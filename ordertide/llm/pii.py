"""Detect and redact PII using built-in Spark functions, row by row and without a shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and nearby context words
raise or lower their scores. The patterns are possessive and only match from the start of a run of their
characters, so they take linear time and constant stack depth on any input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ordertide.functions.arrays import let, running
from ordertide.llm.frames import pack_row, spread, text, unpack_row

_EMPTY_SPANS_SQL = (
    "cast(array() AS array<struct<kind: string, start: int, end: int, score: double>>)"
)
_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_CONTEXT_WEIGHT = 0.3
_NEGATIVE_CONTEXT_WORDS = (
    "version|build|order|invoice|serial|isbn|sku|tracking|checksum"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` only runs on texts that pass ``gate``, a cheap SQL prefilter that may reference ``text``
    and ``n_digits``. ``valid`` is a SQL predicate on the match, which is bound to ``found``. ``score`` is
    the base score of a valid match; it is raised by nearby ``context`` words and lowered by nearby words
    such as "version". If ``certain`` is set, valid matches are reported regardless of score.
    """

    kind: str
    pattern: str
    gate: str
    valid: str
    score: float
    context: str
    certain: bool = False


def _bind_digits(condition: str) -> str:
    return let("regexp_replace(found, '[^0-9]', '')", "digits", condition)


def _luhn_check_sql(min_digits: int, max_digits: int) -> str:
    digit = "ascii(substring(digits, -place, 1)) - 48"
    term = f"if(place % 2 = 1, {digit}, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{digit}])"
    checksum = (
        f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {term})"
    )
    return _bind_digits(
        f"if(length(digits) >= {min_digits} AND length(digits) <= {max_digits}, {checksum} % 10 = 0, false)"
    )


def _mod_97_check_sql() -> str:
    characters = "split(substring(code, 5) || substring(code, 1, 4), '')"
    step = "if(c <= '9', rest * 10 + ascii(c) - 48, rest * 100 + ascii(c) - 55) % 97"
    return let(
        "replace(found, ' ')",
        "code",
        f"aggregate({characters}, 0, (rest, c) -> {step}) = 1",
    )


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|BH|DE|GB|GE|IE|ME|RS",
    23: "AE|GI|IL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|CY|HU|LB|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}"
    for size, codes in _IBAN_COUNTRIES.items()
)
_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HEX_GROUP_PATTERN = "[0-9A-Fa-f]{1,4}"
_CARD_GROUPS_PATTERN = "(?:[0-9]{4}[ -]?){3}[0-9]{4}"
_CARD_CONTEXT_WORDS = (
    "card|visa|mastercard|amex|diners|credit|debit|payment|karte|carte|tarjeta"
)
_PHONE_CONTEXT_WORDS = "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        gate="contains(text, '@')",
        valid="true",
        score=0.9,
        context="e-?mail|mail|contact|write|courriel|correo",
        certain=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        gate="n_digits >= 4",
        valid=rf"found RLIKE r'^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}$'",
        score=0.6,
        context="ip|ipv4|address|host|server|client|login",
        certain=True,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        gate="n_digits >= 16",
        valid=_luhn_check_sql(16, 19),
        score=0.7,
        context=_CARD_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        gate="n_digits >= 8 AND contains(text, '+')",
        valid=_bind_digits("length(digits) >= 8 AND length(digits) <= 15"),
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
        certain=True,
    ),
    # The next two catch numbers that the patterns above merge with an adjacent number, such as an expiry date.
    Recognizer(
        kind="card_in_run",
        pattern=rf"(?=[0-9])(?:(?<![\w.-]){_CARD_GROUPS_PATTERN}(?= [0-9])|(?<=[0-9] )[0-9]{{16}}(?!\w))",
        gate="n_digits > 16",
        valid=_luhn_check_sql(16, 16),
        score=0.6,
        context=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="phone_in_run",
        pattern=r"\+[0-9]{1,3} ?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[.-][0-9]{4}(?=(?:[ ().-]*+[0-9]){5})",
        gate="n_digits > 15 AND contains(text, '+')",
        valid="true",
        score=0.6,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="iban",
        pattern=rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN})\b",
        gate="n_digits >= 8",
        valid=_mod_97_check_sql(),
        score=0.8,
        context="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        kind="short_card",
        pattern=r"3(?<![\w+.-]3)(?<![0-9] 3)[04678](?:[ -]?[0-9])++\b",
        gate="n_digits >= 14",
        valid=_luhn_check_sql(14, 15),
        score=0.4,
        context=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        gate="n_digits >= 9 AND contains(text, '-')",
        valid="NOT found RLIKE '^(000|666|9)|-00-|0000$'",
        score=0.4,
        context="ssn|social security|taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?=[(0-9])(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        gate="n_digits >= 10",
        valid=_bind_digits("digits RLIKE '^[2-9]..[2-9]'"),
        score=0.4,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ipv6",
        pattern=rf"(?<![\w:]){_HEX_GROUP_PATTERN}(?:::?{_HEX_GROUP_PATTERN}){{2,7}}+(?![\w:])",
        gate="n_digits >= 1 AND contains(text, ':')",
        valid=f"regexp_count(found, '::') = if(regexp_count(found, '{_HEX_GROUP_PATTERN}') = 8, 0, 1)",
        score=0.6,
        context="ip|ipv6|address|host|server|client|login",
    ),
)


def with_pii_spans(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, score)`` ordered by recognizer, then by start offset.

    Offsets are zero-based code point positions, with an exclusive end. Matches of one kind are leftmost
    and non-overlapping, and a match that fails validation is not retried in a shorter form. Spans of
    different kinds may overlap. Null or empty text has no spans, and duplicate rows get identical spans.
    """
    return unpack_row(_detect_pii(docs, recognizers, min_score), "spans")


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span found by ``with_pii_spans`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Texts without spans, including nulls,
    and all other columns are left unchanged.
    """

    def build_substring_sql(start: str, end: str) -> str:
        """Slice fixed-width UTF-32 to avoid scanning from the start. The added BOM preserves a leading U+FEFF."""
        return f"decode(X'0000FEFF' || substring(wide, 4 * {start} + 1, 4 * ({end} - {start})), 'UTF-32')"

    previous_end = "coalesce(get(reach, place - 1), 0)"
    segment = f"if(span.start < {previous_end}, '', {build_substring_sql(previous_end, 'span.start')} || '[' || upper(span.kind) || ']')"
    redacted = f"array_join(transform(ordered, (span, place) -> {segment}), '')"
    redacted = (
        f"{redacted} || {build_substring_sql('element_at(reach, -1)', 'length(text)')}"
    )
    redacted = let(running("ordered.end", "greatest({0}, {1})"), "reach", redacted)
    redacted = let(
        "sort_array(transform(spans, s -> struct(s.start, s.end, s.kind)))",
        "ordered",
        redacted,
    )
    redacted = expr(
        f"""if(size(spans) = 0, row.text, {let("encode(text, 'UTF-32')", "wide", redacted)})"""
    )
    return unpack_row(
        _detect_pii(docs, recognizers, min_score).select(
            col("row").withField("text", redacted).alias("row")
        )
    )


def _detect_pii(
    docs: DataFrame, recognizers: Sequence[Recognizer], min_score: float
) -> DataFrame:
    """Return ``(row, text, spans)``. ``explode`` stops the optimizer from recomputing ``spans`` for each reference."""
    spans = f"concat({', '.join(_spans_sql(recognizer, min_score) for recognizer in recognizers)})"
    detection_sql = let(
        "length(array_join(regexp_extract_all(text, '[0-9][0-9]*', 0), ''))",
        "n_digits",
        spans,
    )
    return pack_row(spread(docs), text=text()).selectExpr(
        "*", f"explode(array({detection_sql})) AS spans"
    )


def _spans_sql(recognizer: Recognizer, min_score: float) -> str:
    """Build the SQL for one recognizer's spans. Offsets are the running sum of alternating gap and match lengths."""

    def build_context_match_sql(words: str) -> str:
        return rf"int(context RLIKE r'(?iU)\b(?:{words})\b')"

    context = f"substring(gaps[at], -{_CONTEXT_BEFORE}) || ' ' || substring(gaps[at + 1], 1, {_CONTEXT_AFTER})"
    context_score = let(
        context,
        "context",
        f"{build_context_match_sql(recognizer.context)} - {build_context_match_sql(_NEGATIVE_CONTEXT_WORDS)}",
    )
    score = f"least(round({recognizer.score}D + {_CONTEXT_WEIGHT}D * {context_score}, 6), 1D)"
    span = f"struct('{recognizer.kind}' AS kind, ends[at] - length(found) AS start, ends[at] AS end, {score} AS score)"
    validated_spans = (
        f"transform(matches, (found, at) -> if({recognizer.valid}, {span}, NULL))"
    )
    filtered_spans = f"filter({validated_spans}, span -> span.score >= {-1 if recognizer.certain else min_score})"

    end_offsets = running(
        "transform(matches, (found, at) -> length(gaps[at]) + length(found))",
        "{0} + {1}",
    )
    spans_with_offsets = let(
        f"split(text, r'{recognizer.pattern}')",
        "gaps",
        let(end_offsets, "ends", filtered_spans),
    )
    matches = f"regexp_extract_all(text, r'{recognizer.pattern}', 0)"
    detection_sql = let(
        matches,
        "matches",
        f"if(size(matches) = 0, {_EMPTY_SPANS_SQL}, {spans_with_offsets})",
    )
    return f"if({recognizer.gate}, {detection_sql}, {_EMPTY_SPANS_SQL})"
