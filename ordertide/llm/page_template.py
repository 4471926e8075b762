"""Separate a page's article from template boilerplate by comparing it with another page from the same site."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import dropwhile

import numpy as np
import xxhash

from ordertide.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Element, Line, Outline


def find_shared_lines(page: Outline, partner: Outline) -> set[Line]:
    """Return the lines of ``page`` in a longest common subsequence with the lines of ``partner``."""
    common_texts = {line.text for line in page.lines} & {
        line.text for line in partner.lines
    }
    text_ids = {text: text_id for text_id, text in enumerate(common_texts)}
    page_lines = [line for line in page.lines if line.text in common_texts]
    partner_text_ids = [
        text_ids[line.text] for line in partner.lines if line.text in common_texts
    ]
    return {
        page_lines[index]
        for index in longest_common_subsequence(
            [text_ids[line.text] for line in page_lines], partner_text_ids
        )
    }


def longest_common_subsequence(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Return the indices in ``a`` of a longest common subsequence, using Hirschberg's linear-space algorithm."""
    min_len = min(len(a), len(b))
    prefix_len = next((i for i in range(min_len) if a[i] != b[i]), min_len)
    suffix_len = next(
        (i for i in range(min_len - prefix_len) if a[~i] != b[~i]), min_len - prefix_len
    )
    outer_indices = [*range(prefix_len)], [*range(len(a) - suffix_len, len(a))]
    a, b = a[prefix_len : len(a) - suffix_len], b[prefix_len : len(b) - suffix_len]
    if len(a) <= 1 or not b:
        inner_indices = [0] if a and a[0] in b else []
    else:
        mid = len(a) // 2
        split = int(
            np.argmax(
                _lcs_prefix_lengths(a[:mid], b)
                + _lcs_prefix_lengths(a[mid:][::-1], b[::-1])[::-1]
            )
        )
        inner_indices = longest_common_subsequence(a[:mid], b[:split]) + [
            mid + i for i in longest_common_subsequence(a[mid:], b[split:])
        ]
    return (
        outer_indices[0]
        + [prefix_len + index for index in inner_indices]
        + outer_indices[1]
    )


def is_same_article(page: Outline, partner: Outline) -> bool:
    """Return whether the partner has the page's title and longest line, so diffing would remove the article."""
    longest_text = max((line.text for line in page.lines), key=len, default=None)
    return page.title == partner.title and any(
        line.text == longest_text for line in partner.lines
    )


def article_hashes(page: Outline) -> tuple[int | None, list[int]]:
    """Return title-seeded hashes of the page's longest line (``None`` if it has no lines) and of each distinct line.

    ``is_same_article`` is true when a page's longest-line hash is among its partner's line hashes.
    """
    title_hash = xxhash.xxh3_64_intdigest(page.title.encode())
    line_hashes = {
        line.text: xxhash.xxh3_64_intdigest(line.text.encode(), title_hash) - (1 << 63)
        for line in page.lines
    }
    return line_hashes.get(max(line_hashes, key=len, default=None)), list(
        line_hashes.values()
    )


def extract_article_lines(page: Outline, shared_lines: set[Line]) -> list[Line]:
    """Return the page's lines without ``shared_lines``, applying two corrections based on its markup.

    Ads, menus and comments vary between pages, so unshared lines are still dropped if they are marked up
    as boilerplate, lie outside the article, or come after the point where the template resumes. Articles
    can also quote the same sentences, so a shared line is kept if it is styled like the surrounding prose.
    """
    is_boilerplate, enclosing_articles = _classify_regions(page)
    lines = [line for line in page.lines if not is_boilerplate[line.element.number]]
    unshared_lines = {
        line for line in lines if line not in shared_lines and not line.is_link
    }
    if not lines:
        return []

    containers = _find_containers(page)
    char_counts: dict[Element, list[int]] = defaultdict(lambda: [0, 0])
    for line in [
        line for line in lines if enclosing_articles[line.element.number]
    ] or lines:
        char_counts[containers[line.element.number]][line not in unshared_lines] += len(
            line.text
        )
    body = max(char_counts, key=char_counts.get)
    headlines = [
        line for line in lines if line.element.tag == "h1" and line in unshared_lines
    ]
    headline = next(
        (line for line in reversed(headlines) if line.element.number <= body.last), None
    )
    semantic_root = enclosing_articles[body.number]
    root = semantic_root or _find_article_root(page, body, headline)
    body_styles = {
        line.element.look for line in unshared_lines if body.holds(line.element)
    }

    def is_prose(line: Line) -> bool:
        element = line.element
        container = containers[line.element.number]
        if line.is_link and element.tag not in {"p", *HEADING_TAGS}:
            return False
        if (
            semantic_root
            and semantic_root.role != "main"
            and element.tag in {"td", *PROSE_TAGS}
            and not element.style
        ):
            return container is body or not container.style
        return body.number > 0 and container is body and element.look in body_styles

    trailing_lines = _lines_after_body(
        [line for line in lines if root.holds(line.element)],
        body,
        containers,
        unshared_lines,
    )
    trailing_boilerplate = dropwhile(
        lambda line: line not in shared_lines
        or (is_prose(line) and line.element.tag not in HEADING_TAGS),
        trailing_lines,
    )
    article_lines = {
        line
        for line in lines
        if root.holds(line.element) and (line in unshared_lines or is_prose(line))
    } - set(trailing_boilerplate)
    return [line for line in lines if line is headline or line in article_lines]


def _lines_after_body(
    lines: list[Line],
    body: Element,
    containers: list[Element],
    unshared_lines: set[Line],
) -> list[Line]:
    """Return the lines after the last one that matches the dominant style of the body's unshared text."""
    chars_by_style: Counter[tuple] = Counter()
    for line in lines:
        if (
            line in unshared_lines
            and containers[line.element.number] is body
            and line.element.tag not in HEADING_TAGS
        ):
            chars_by_style[line.element.look] += len(line.text)
    dominant_style = (
        max(chars_by_style, key=chars_by_style.get, default=None),
        body.look,
    )
    matching_indices = (
        i
        for i, line in enumerate(lines)
        if (line.element.look, containers[line.element.number].look) == dominant_style
    )
    return lines[max(matching_indices, default=len(lines)) + 1 :]


def _lcs_prefix_lengths(a: Sequence[int], b: Sequence[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``a`` with each prefix of ``b``."""
    b_items = np.array(b)
    lengths = np.zeros(len(b) + 1, np.int32)
    for item in a:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (b_items == item))
        )
    return lengths


def _classify_regions(page: Outline) -> tuple[list[bool], list[Element | None]]:
    """Return, for each element, whether it is boilerplate and its innermost enclosing article or main element.

    Regardless of its name, an element is not boilerplate if it contains the main element, an article with
    a headline, or a headline and most of the text. Headings in an article's header count as article content.
    """
    char_counts = np.zeros(len(page.elements) + 1, np.int64)
    for line in page.lines:
        char_counts[line.element.number + 1] += len(line.text)
    cumulative_chars = np.cumsum(char_counts)
    cumulative_headlines = np.cumsum(
        [False, *(element.tag == "h1" for element in page.elements)]
    )

    def sum_subtree(prefix_sums: np.ndarray, element: Element) -> int:
        return prefix_sums[element.last + 1] - prefix_sums[element.number]

    def is_main(element: Element) -> bool:
        return element.role == "main" or (
            element.tag == "article" and sum_subtree(cumulative_headlines, element) > 0
        )

    cumulative_mains = np.cumsum([False, *map(is_main, page.elements)])

    def wraps_main_content(element: Element) -> bool:
        has_most_text = (
            2 * sum_subtree(cumulative_chars, element) > cumulative_chars[-1]
            and element.role != "header"
        )
        return sum_subtree(cumulative_mains, element) > 0 or (
            sum_subtree(cumulative_headlines, element) > 0 and has_most_text
        )

    boilerplate_kinds: list[str | None] = [None]
    enclosing_articles: list[Element | None] = [None]
    for element in page.elements[1:]:
        kind, article = (
            boilerplate_kinds[element.parent],
            enclosing_articles[element.parent],
        )
        if (
            kind != "chrome"
            and element.role in ("chrome", "header")
            and not wraps_main_content(element)
        ):
            kind = element.role if article else "chrome"
        boilerplate_kinds.append(
            None if kind == "header" and element.tag in HEADING_TAGS else kind
        )
        enclosing_articles.append(
            element
            if element.role in ("article", "main") or element.tag == "article"
            else article
        )
    return [kind is not None for kind in boilerplate_kinds], enclosing_articles


def _find_containers(page: Outline) -> list[Element]:
    """Return each element's nearest layout container: itself or the closest ancestor that is not a text block."""
    containers = [page.elements[0]]
    for element in page.elements[1:]:
        is_block = element.tag in PROSE_TAGS or (
            element.last == element.number and element.role is None
        )
        containers.append(containers[element.parent] if is_block else element)
    return containers


def _find_article_root(page: Outline, body: Element, headline: Line | None) -> Element:
    """Return the lowest common ancestor of the body and headline, or the page root if there is no headline."""
    root = body if headline else page.elements[0]
    while headline and not root.holds(headline.element):
        root = page.elements[root.parent]
    return root
