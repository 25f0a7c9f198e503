"""Tests for static rules on edge-case URLs and learned templates on unseen URLs."""

from tests.llm.support import create_df, collect_records, add_conflicting_columns
from tests.support import assert_same_rows, rows
from wattledger.llm import queries
from wattledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    learn_template_tree,
)

LABELED_URLS_SCHEMA = "url string, bad boolean"


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/x" * 50_000
    cases = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.org/es/1", "", "", None, ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("http://EXAMPLE.org/es/#x", "example.org", "/es/", "example.org/es/", BLOCK),
        (
            "x://É.example.org/en/15?a",
            "É.example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org/ES/\n", "example.org", "/ES/\n", "org/", ALLOW),
        (
            "http://a.com/de/http://b.org/",
            "a.com",
            "/de/http://b.org/",
            "com/de/",
            BLOCK,
        ),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, ALLOW),
        (f"://com/fr{deep_path}", "com", f"/fr{deep_path}", "com/fr/", ALLOW),
    ] * 2
    pages = add_conflicting_columns(
        create_df(spark, LABELED_URLS_SCHEMA, [(c[0], None) for c in cases]),
        "host",
        "shape",
    )
    classified_df = classify_urls(
        pages, learn_template_tree(pages, max_depth=2), queries.URL_RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_templates_generalise_merge_and_require_minimum_support(spark, as_if_large):
    def make_labeled_urls(
        pattern: str, count: int, bad_every: int | None
    ) -> list[tuple]:
        urls = [
            "http://" + pattern.format(n=n, slug="s" + "x" * n)
            for n in range(1, count + 1)
        ]
        return [
            (url, bad_every and n % bad_every == 0) for n, url in enumerate(urls, 1)
        ]

    examples = make_labeled_urls("a.test/news/{n}.html", 60, 20) + make_labeled_urls(
        "a.test/tag/{slug}", 30, 1
    )
    examples += make_labeled_urls("a.test/about/{n}", 9, None) + make_labeled_urls(
        "a.test/once/{n}", 1, 1
    )
    examples += [
        row
        for lang in ("en", "fr", "de")
        for row in make_labeled_urls(f"b.test/{lang}/{{n}}", 5, 1)
    ]
    examples += make_labeled_urls("c.test/tag/{slug}", 30, 2)
    tree = learn_template_tree(create_df(spark, LABELED_URLS_SCHEMA, examples))
    expected = [
        ("a.test/about/77", "a.test/about/{n}", ALLOW),
        ("a.test/news/999.html", "a.test/news/{n}.html", ALLOW),
        ("a.test/once/2", "a.test/*/*", ALLOW),
        ("a.test/tag/deeper/down", "a.test/tag/*/*", ALLOW),
        ("a.test/tag/unseen", "a.test/tag/*", BLOCK),
        ("a.test/tag/wanted", "a.test/tag/*", ALLOW),
        ("b.test/fr/999", "b.test/{alike}/{n}", BLOCK),
        ("c.test/tag/unseen", "c.test/tag/*", ALLOW),
        ("new.test/tag/unseen", "new.test/*/*", ALLOW),
    ]
    holdout_df = create_df(
        spark, "name string, url string", [(e[0], f"https://{e[0]}") for e in expected]
    )
    classified_df = classify_urls(
        holdout_df, tree, [UrlRule(ALLOW, "a.test", "/tag/wanted")]
    )
    assert rows(classified_df, "name", "template", "verdict") == expected


def test_empty_input_returns_no_rows(spark):
    pages = create_df(spark, LABELED_URLS_SCHEMA, [])
    assert collect_records(classify_urls(pages, learn_template_tree(pages))) == []
