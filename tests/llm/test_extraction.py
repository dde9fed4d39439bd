"""Test main text extraction on synthetic HTML layouts and on the sample pages."""

from __future__ import annotations

import html
import re

from tapeline.llm import extraction, queries
from tapeline.llm.corpus import SCHEMAS, read_corpus
from tests.llm.corpora import to_multiset, generate_text, with_conflicting_columns

FIRST, SECOND, COMMENT = (
    " ".join(generate_text(seed, 80).split()) for seed in range(3)
)
MENU = "<ul>" + "<li><a href='/x'>A rather long menu entry</a>" * 40 + "</ul>"

PAGES = [
    # Only the text distribution separates content from boilerplate in these pages.
    (
        f"""<div>{MENU}</div><div><p>We use biscuits.</p></div>
        <div><h1>Title</h1><p>Hi.</p><p>So.</p><p>Oh.</p><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>
        </div><div><p>Buy now</p><p>Call us</p></div>""",
        f"Title\nHi.\nSo.\nOh.\n{FIRST}\n{SECOND}\nEnd.",
    ),
    (
        f"<div><p>{FIRST}</p></div><div><p>Buy now</p></div><div><p>{FIRST}</p></div>",
        f"{FIRST}\n{FIRST}",
    ),
    (
        f"{MENU}<p>{FIRST}</p><p><a href=x>A source</a></p><p>Bye.</p>{MENU}",
        f"{FIRST}\nA source\nBye.",
    ),
    # Boilerplate identified by its tag or attributes is removed regardless of length.
    (
        f"""<body class='menu-open'><header><p>{COMMENT}</p></header><div class='post has-sidebar'>
        <p>Short.</p><div class=adSlot><div><p>{COMMENT}</p></div></div><p>Tail.</p></div>
        <form><p>{COMMENT}</p></form><section id='comments'><article><p>{COMMENT}</p></article>""",
        "Short.\nTail.",
    ),
    (
        f"""<div>{COMMENT}</div><article><header><h1><a href=x>Title</a></h1></header>
        <div><div><p>One</div></div><ul><li>two<li>three</ul><p hidden>no</p>
        <p style='display: none'>no<p>four<br>five<aside>{COMMENT}</aside></article>""",
        "Title\nOne\ntwo\nthree\nfour\nfive",
    ),
    (
        "<form><div class=sidebar-left><p>Log in<article><p>Wrapped.</article>",
        "Wrapped.",
    ),
    # Malformed markup and other edge cases.
    (
        """<TITLE>no</TITLE><SCRIPT>a='</p><p>no'</SCRIPT><style>p{}</style><!-- <p>no</p> -->
        <P title="a > b">in<b>line</b> 1 < 2 &amp;amp; &lt;p&gt; &#233;&#x1F600;&nbsp;\n\t x """,
        "inline 1 < 2 &amp; <p> é😀 x",
    ),
    ("</div>plain text <a href='cut off", "plain text"),
    ("<p>open<script>never closed", "open"),
    (f"<p>a&#{'9' * 5000};b &#{'0' * 5000}65;", "a�b A"),
    ("<div>" * 5000 + "deep", "deep"),
    (f"<p>{FIRST}</p>" * 3000, "\n".join([FIRST] * 3000)),
    (f"<nav>only</nav>{MENU}", ""),
    ("", ""),
    (None, ""),
]


def test_extracts_main_text_across_layouts_and_edge_cases(spark):
    rows = [(n, f"u{n}", page) for n, (page, _) in enumerate(PAGES)]
    rows += [(None, None, "<p>a"), (None, None, "<p>a")]
    actual = extraction.extract_main_text(
        with_conflicting_columns(
            spark.createDataFrame(rows, SCHEMAS["pages"])
        ).selectExpr("*", "'theirs' AS text")
    ).collect()
    assert [row.text for row in actual] == [text for _, text in PAGES] + ["a", "a"]
    assert [row[:2] for row in actual] == [row[:2] for row in rows]


def test_empty_input(spark):
    assert (
        extraction.extract_main_text(
            spark.createDataFrame([], SCHEMAS["pages"])
        ).collect()
        == []
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_corpus(spark, sample_dir, "pages").collect():
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.page_texts(spark, sample_dir)) == to_multiset(expected)
