import html
import random
import re
from functools import cache
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ordertide.llm import plans
from ordertide.llm.html_lines import outline
from ordertide.llm.page_differencing import extract_main_text
from ordertide.llm.page_template import (
    extract_article_lines,
    longest_common_subsequence,
    is_same_article,
)
from tests.llm.corpus import generate_words, table
from tests.support.compare import assert_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic site templates. The first three have no markup that distinguishes boilerplate from article content.
TEMPLATES = {
    "flat": "<p>Welcome to our site<p>Sign in today{body}<p>Imprint and terms",
    "cells": "<table><tr><td>Shop<td>About us<tr><td>{body}<td>Opening hours</table><div>Made with care</div>",
    "soup": """<div class=a>Offer {n}</div><div class=b>{body}<h3>What readers say</h3><div class=c>I am {n}</div>
        <div class=d><p>Also read {n}</div></div>""",
    "marked": """<header><h1>Site</h1></header><div class="page has-sidebar"><main><article>{body}
        <div class=x7>Tell your friends</div><section id="comments"><article><p>Nice {n}!</article></section>
        </article><aside>Story {n}</aside></main><form><p>Your name {n}</form></div>
        <footer>Served in {n} ms</footer>""",
    "named": """<div id=topNav><a href=/>Home {n}</a></div><div class=c1>Hot deal {n}</div><div class=c2>{body}
        <ul><li><a href=/n>Next {n}</a></ul></div><div class=c3><p>Reader {n} agrees</div>
        <div class="cookie-notice">Visit {n} is tracked</div>""",
}


def article(article_id):
    blocks = [
        f"Title {article_id}",
        *(" ".join(generate_words(10 * article_id + i, 20)) for i in range(3)),
    ]
    return f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    ), "\n\n".join(blocks)


def site(template, page_ids):
    render = TEMPLATES[template].format
    return [
        (n, f"https://{template}.example/news/{n}", render(body=article(n)[0], n=n))
        for n in page_ids
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, given_tables, given_rows):
    expected = []
    for page in given_rows("pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("<p>|<h1>", article_html)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(
        plans.page_main_text(spark, given_tables).select(
            "page_id", "url", "text", "n_chars"
        ),
        expected,
    )


def test_removes_boilerplate_regardless_of_partitioning(spark):
    rows = [
        page
        for n, template in enumerate(TEMPLATES)
        for page in site(template, range(100 * n, 100 * n + 60))
    ]
    pages = table(spark, PAGE_SCHEMA, rows + rows[::7])
    baseline = extract_main_text(pages, slices=1).collect()
    assert_rows(
        [(row.page_id, row.text) for row in baseline],
        [(n, article(n)[1]) for n, *_ in rows + rows[::7]],
    )
    assert_rows(extract_main_text(pages, slices=9), baseline)


def test_partner_is_nearest_distinct_article_on_same_host(spark):
    def make_page(page_id, url, article_id=None):
        return (
            page_id,
            url,
            TEMPLATES["flat"].format(body=article(article_id or page_id or 0)[0]),
        )

    rows = [
        make_page(1, "http://a.example/blog/1"),
        make_page(2, "https://WWW.A.example/blog/2#top"),
        make_page(3, "http://a.example/shop/1"),
        make_page(4, "http://a.example/shop/1?print", article_id=3),
        make_page(5, "http://a.example/shop/2"),
        make_page(6, "http://b.example/shop/2"),
        make_page(7, None),
        make_page(None, "not a url"),
        (8, "http://c.example/1", None),
        (9, "http://c.example/2", ""),
        (
            10,
            "http://d.example/1",
            "<p>Menu" + "".join(f"<div><b>line {n}" for n in range(20_000)),
        ),
        (11, "http://d.example/2", "<p>Menu<p>A short article"),
    ]
    pages = table(spark, PAGE_SCHEMA, rows).withColumns(
        dict.fromkeys(["text", "slice", "address"], lit("mine"))
    )
    result = {row.page_id: row for row in extract_main_text(pages).collect()}
    partners = {1: 2, 2: 1, 3: 5, 4: 5, 5: 4, 10: 11, 11: 10}
    assert {page_id: row.partner_id for page_id, row in result.items()} == {
        row[0]: partners.get(row[0]) for row in rows
    }
    assert result[3].text == result[4].text == article(3)[1]
    assert article(6)[1] in result[6].text and article(7)[1] in result[7].text
    assert result[8].text == result[9].text == ""
    assert result[10].text == "\n\n".join(f"line {n}" for n in range(20_000))
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("copies, slices", [(5, 1), (300, 9)])
def test_removes_boilerplate_from_consecutive_duplicate_pages(spark, copies, slices):
    (_, url, page_html), other_page = site("flat", [1, 2])
    rows = [
        (100 + n, f"{url}?utm={n:03}", None if n % 7 == 6 else page_html)
        for n in range(copies)
    ]
    result = (
        extract_main_text(table(spark, PAGE_SCHEMA, [*rows, other_page]), slices)
        .where("page_id >= 100")
        .collect()
    )
    expected = [(n, article(1)[1] if markup else "") for n, _, markup in rows]
    assert_rows([(row.page_id, row.text) for row in result], expected)
    assert {row.partner_id for row in result if row.text} == {2}


@pytest.mark.parametrize("slices", [1, 40])
def test_partners_match_brute_force_search_within_host(spark, as_if_large, slices):
    rng, pages = random.Random(3), []
    for group in range(60):
        body = article(rng.randrange(3))[0]
        # is_same_article is asymmetric: a page with a long comment contains the plain article, but not vice versa.
        variants = ["", body, *(f"{body}<p>{f'remark {n} ' * 40}" for n in range(2))]
        sampled_variants = rng.sample(variants, rng.randint(1, 3))
        for _ in range(rng.choice([1, 1, 2, 5, 80])):
            pages.append(
                (
                    f"h{group // 15}.example",
                    f"/{len(pages):04}",
                    rng.choice(sampled_variants),
                )
            )
    outlines = [outline(markup) for *_, markup in pages]

    def find_partner(n):
        same_host = (
            m
            for m in [*reversed(range(n)), *range(n + 1, len(pages))]
            if pages[m][0] == pages[n][0]
        )
        candidates = (
            m
            for m in same_host
            if outlines[m].lines and not is_same_article(outlines[n], outlines[m])
        )
        return max(
            candidates,
            key=lambda m: len(commonprefix([pages[n][1], pages[m][1]])),
            default=None,
        )

    rows = [
        (n, f"http://{host}{path}", markup)
        for n, (host, path, markup) in enumerate(pages)
    ]
    rows += rows[::11]
    result = extract_main_text(table(spark, PAGE_SCHEMA, rows), slices)
    assert_rows(
        result.select("page_id", "partner_id"), [(n, find_partner(n)) for n, *_ in rows]
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;\n\t x<br>y</p><p>un<b>broken</b>",
            ["a&b <i> é x y", "unbroken"],
        ),
        (
            "<title>T</title><script>'</p>'</script><style>p{}</style><!-- <p>no --><![x]>text",
            ["text"],
        ),
        (
            "one<br> <br>two<hr>three<ul><li>four<li>five</ul>six",
            ["one", "two", "three", "four", "five", "six"],
        ),
        (
            "<p hidden>no<p style='display: none'>no<p>yes <span class=ad>buy</span><button>no</button>",
            ["yes"],
        ),
        (
            "<article><header><h1>Head</h1><p>Posted today</header><p>Body<footer>Tags</footer>",
            ["Head", "Body"],
        ),
        (
            "<form><h1>Head</h1><p>A page wrapped in one form</form>",
            ["Head", "A page wrapped in one form"],
        ),
        (
            "<p>A long welcome<div class=sidebar-left><article class=tag-social><h1>Head</h1>",
            ["Head"],
        ),
        ("<nav>only a menu</nav></div></p>", []),
    ],
)
def test_extracts_text_blocks_from_html(markup, blocks):
    assert [
        line.text for line in extract_article_lines(outline(markup), set())
    ] == blocks


@given(
    st.lists(
        st.sampled_from(
            [*"<>/![]-&#;=' xpa", *"li h1 nav main article title svg <p> </p>".split()]
        )
    )
)
def test_handles_arbitrary_markup(fragments):
    assert all(
        line.text for line in extract_article_lines(outline("".join(fragments)), set())
    )


@given(
    st.lists(st.integers(0, 3), max_size=25), st.lists(st.integers(0, 3), max_size=25)
)
def test_alignment_is_longest_common_subsequence(a, b):
    @cache
    def lcs_length(i, j):
        if i == len(a) or j == len(b):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if a[i] == b[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    indices = longest_common_subsequence(a, b)
    b_iter = iter(b)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(a[index] in b_iter for index in indices)
