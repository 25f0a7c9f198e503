"""Tests for main text extraction on synthetic pages, and on samples against a regex reference."""

import html
import re

import pytest

from tests.llm.support import (
    create_df,
    collect_records,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import rows, get_sample_dir
from wattledger.llm import queries
from wattledger.llm.site_templates import (
    extract_main_text,
    find_site_templates,
    parse_main_text,
)

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("", ""),
        ("bare  text, 1 < 2", "bare text, 1 < 2"),
        ("<P title='a>b'>x &amp;lt;\n&#233;<B>y</B><p>z<br>w", "x &lt; éy\nz\nw"),
        (
            "<title>t</title><script>'</p><p>'</script><style>a{}</style><!-- <p>c -->d",
            "d",
        ),
        (
            "<header>h</header><nav>n</nav>kept<aside>a</aside><form>f</form><footer>z",
            "kept",
        ),
        (
            "<div class='cookieNotice'><div>c</div>d</div><p class='has-sidebar shadow'>kept",
            "kept",
        ),
        ("<p>a <span class=ad>b<span>c</span>d</span> <a href=x>e</a></p>", "a e"),
        ("<ul><li><a href=/>Home</a><li><a href=b>About</a></ul><p>kept", "kept"),
        (
            "<p>out<article><header><h1>T</h1></header>b<div id=comments>c</div></article>",
            "T\nb",
        ),
        ("<main>m</main><section class=comments><article>c</article></section>", "m"),
        (
            "<form><p>search</p><main><table><tr><td>a<td>b</table></main></form>",
            "a\nb",
        ),
        (
            "<div class=sidebar-layout>s<article><header><h1>T</h1></header>b</article>s",
            "T\nb",
        ),
        (
            "<p hidden>h</p><p style='display: none'>s</p></div></i>kept<a href='",
            "kept",
        ),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=lambda value: value[:30],
)
def test_parses_main_text_without_template(markup, expected):
    assert parse_main_text(markup) == expected


def test_deeply_nested_and_malformed_pages_parse_in_linear_time():
    assert parse_main_text("<div>x" * 30_000) == "\n".join("x" * 30_000)
    assert parse_main_text("kept" + "<a b=" * 200_000) == "kept"


def make_site_pages(host: str, count: int, body: str) -> list[tuple[str, str]]:
    return [(f"https://{host}/{n}", body.format(n=n)) for n in range(count)]


@pytest.mark.parametrize("broadcast_limit", ["10mb", "-1"])
def test_removes_only_subtrees_repeated_on_many_pages_of_a_host(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    plain_html = (
        "<div id=x{n}><p>Welcome</p><p>to <i>us</i></p></div><p>Story {n} <b>of</b></p>"
    )
    article_html = "<article><p>Story {n}</p><p>Sign up</p></article>"
    groups = [
        (
            make_site_pages("a.test", 6, plain_html)
            + make_site_pages("A.TEST", 1, plain_html),
            "Story {n} of",
        ),
        (make_site_pages("few.test", 3, plain_html), "Welcome\nto us\nStory {n} of"),
        (
            make_site_pages("copies.test", 1, plain_html) * 9,
            "Welcome\nto us\nStory {n} of",
        ),
        (make_site_pages("all.test", 9, article_html), "Story {n}"),
        (make_site_pages("half.test", 9, article_html), "Story {n}\nSign up"),
        (make_site_pages("half.test", 9, "<article>Other {n}</article>"), "Other {n}"),
        ([("https://a.test/0", None), ("https://a.test/0", "")], ""),
    ]
    cases = [
        (url, body, text.format(n=url[-1]))
        for pages, text in groups
        for url, body in pages
    ]
    cases += [
        (None, plain_html.format(n=n), f"Welcome\nto us\nStory {n} of")
        for n in range(9)
    ]
    pages = create_df(
        spark, PAGES_SCHEMA, [(n, url, body) for n, (url, body, _) in enumerate(cases)]
    )
    pages = add_conflicting_columns(pages, "host", "text", "subtrees")
    actual = rows(
        extract_main_text(pages, find_site_templates(pages)), "page_id", "text", "host"
    )
    assert actual == [(n, text, "extra") for n, (_, _, text) in enumerate(cases)]


def test_report_contains_full_article_text(spark):
    expected = []
    for page in read_sample_table("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(queries.page_texts(spark, get_sample_dir("sf0.01"))) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    pages = create_df(spark, PAGES_SCHEMA, [])
    assert collect_records(extract_main_text(pages, find_site_templates(pages))) == []
