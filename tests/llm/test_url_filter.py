"""Tests for URL filter rules and aliases. All sites are fictitious."""

from kilocast.llm.url_filter import extract_aliases, classify_urls
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns

RULES = [
    ("allow", "org", "/"),
    ("block", "Example.org", "/es/"),
    ("block", "bad.test", ""),
    ("block", "bad.test", ""),
    ("block", "tie.test", "/x"),
    ("allow", "tie.test", "/x"),
    ("block", None, "/"),
]


def make_canonical_link_html(target: str) -> str:
    return f"<html><head><LINK href='{target}' rel=canonical></head>"


def test_rules_take_precedence_and_blocks_propagate_to_unmatched_aliases(spark):
    cases = [
        ("https://A.Example.ORG/es/1?q#f", None, "example.org/es/", "block", "rule"),
        ("https://example.org/ES/1", "", "org/", "allow", "rule"),
        ("https://notexample.org/es/", "", "org/", "allow", "rule"),
        ("https://example.org?/es/", "", None, "allow", "default"),
        ("http://tie.test/xy", "", "tie.test/x", "allow", "rule"),
        (
            "example.org/es/",
            make_canonical_link_html("http://bad.test/"),
            None,
            "allow",
            "default",
        ),
        (None, make_canonical_link_html("http://bad.test/"), None, "allow", "default"),
        (
            "http://one.test/a",
            make_canonical_link_html("//bad.test/gone"),
            None,
            "block",
            "alias",
        ),
        ("http://one.test/a", None, None, "block", "alias"),
        ("https://www.one.test/a/?utm_source=x#top", "", None, "block", "alias"),
        ("http://one.test/a?page=2", "", None, "allow", "default"),
        (
            "http://one.test/b/c",
            '<meta content="0; URL=../a" http-equiv="Refresh">',
            None,
            "block",
            "alias",
        ),
        ("http://short.test/1", "", None, "block", "alias"),
        (
            "http://good.org/mirror",
            make_canonical_link_html("http://one.test/a"),
            "org/",
            "allow",
            "rule",
        ),
        (
            "http://two.test/",
            f"<!-- {make_canonical_link_html('http://bad.test/')} -->",
            None,
            "allow",
            "default",
        ),
        (
            "http://two.test/b",
            "<link " * 50_000 + make_canonical_link_html("http://[broken"),
            None,
            "allow",
            "default",
        ),
        (
            f"http://{'a.' * 20_000}bad.test/{'b' * 50_000}",
            "",
            "bad.test",
            "block",
            "rule",
        ),
    ]
    pages_df = make_df(
        spark,
        [(i, *case) for i, case in enumerate(cases)],
        "page_id long, url string, html string",
    )
    redirects = [
        ("http://short.test/1", "http://short.test/2"),
        ("http://short.test/2", "http://one.test/b/c"),
    ]
    aliases_df = extract_aliases(pages_df).union(
        make_df(spark, [*redirects, (None, "x")], "url string, target string")
    )
    rules_df = make_df(spark, RULES, "action string, host string, path string")

    classified = sorted(
        classify_urls(
            with_conflicting_columns(pages_df, "rule", "host", "verdict", "page"),
            rules_df,
            aliases_df,
        ).collect()
    )
    assert [(row.rule, row.verdict, row.reason) for row in classified] == [
        case[2:] for case in cases
    ]
    url_parts = [(classified[i].host, classified[i].path) for i in (0, 3, 5, 6)]
    assert url_parts == [
        ("a.example.org", "/es/1"),
        ("example.org", ""),
        ("", ""),
        ("", ""),
    ]
    assert {(row.page, row.key) for row in classified} == {("page", "key")}


def test_extract_aliases_resolves_against_base_tag_and_ignores_scripts(spark):
    html = f"<base href='/x/'><script>'{make_canonical_link_html('no')}'</script>{make_canonical_link_html('y?a=1&amp;b=2')}"
    pages_df = make_df(spark, [("http://one.test/p", html)], "url string, html string")
    assert collect_sorted_tuples(extract_aliases(pages_df)) == [
        ("http://one.test/p", "http://one.test/x/y?a=1&b=2")
    ]
