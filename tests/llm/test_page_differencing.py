"""Tests for HTML line parsing, alignment and boilerplate removal. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import settings
from carelake.llm.html_lines import LineRole, parse_outline
from tests.building import make_df


def pages(spark, rows):
    return make_df(spark, rows, "page_id long, url string, html string")


def make_non_semantic_page(site: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from article content."""
    blocks = [
        f"Welcome to {site}",
        "Home | About",
        *paragraphs,
        f"All rights with {site}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<p>a\n <b>b</b>c &amp;&#x20;&lt;p&gt;&nbsp;d<p>e<br>f",
            ["a bc & <p> d", "e", "f"],
        ),
        (
            "1 < 2 <a title='x > y' href=z>and</a> 3<!-- <p>no -->4<?pi?>",
            ["1 < 2 and 34"],
        ),
        (
            '<title>t</title><SCRIPT>s = "</p>"</script ><style>p {}</style>a<script>cut',
            ["a"],
        ),
        ("&#xD800; &am &#" + "9" * 5000 + ";", ["\ufffd &am \ufffd"]),
        ("<nav>n</nav><aside>s</aside><form>f</form>text<footer>f</footer>", ["text"]),
        (
            "<div class='top-ad'><div>x</div>y</div><div class=shadow>text</div>",
            ["text"],
        ),
        (
            "<p class=cookieNotice>x<p>text<ul><li id=ad>x<li>item</ul>",
            ["text", "item"],
        ),
        (
            "<p hidden>x</p><p style='display: none'>x</p><p>a<svg/>b<button>x</button>",
            ["ab"],
        ),
        (
            "x<article><header><h1>H</h1>by</header><p>a<p id=comments>x</article>",
            ["H", "a"],
        ),
        (
            "<h1>H</h1>x<main>a</main><div class=comments><article>x</article></div>",
            ["H", "a"],
        ),
        (
            "<body class=ads><div class=has-sidebar><form><h1>H</h1>text<nav>x",
            ["H", "text"],
        ),
        (
            "<div><a>Home</a> | <a>About</a></div><p>See <a>this</a></p></div></b>",
            ["See this"],
        ),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parse_outline_extracts_content_lines(page, lines):
    outline = parse_outline(page)
    assert [
        line for line, role in zip(*outline[:2]) if role != LineRole.FURNITURE
    ] == lines


@pytest.mark.parametrize(
    "broken", ["<a ", "<div>", "<!--", "<a b='", "</i>", "<script>", "<"]
)
def test_malformed_html_parses_in_linear_time(broken):
    assert parse_outline("<p>text</p>" + broken * 100_000).lines[0] == "text"
