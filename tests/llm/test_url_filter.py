"""Tests for URL filter rules, aliases and their precedence. All URLs are fictitious."""

from collections import Counter

from shelfmate.llm.url_filter import (
    ALIASES_SCHEMA,
    RULES_SCHEMA,
    extract_aliases,
    apply_url_rules,
)
from shelfmate.llm.urls import canonical_url, url_host, url_path
from tests.helpers import rows, table
from tests.llm.helpers import make_df_with_conflicting_columns

SAMPLE_RULES = [
    ("org", "/", "allow"),
    ("Bad.org", "/", "block"),
    ("bad.org", "/fine", "allow"),
    ("a.test", "/long", "block"),
    ("sub.a.test", "/", "allow"),
    ("both.test", None, "block"),
    ("both.test", None, "allow"),
    (None, "/", "block"),
    ("net", "/", None),
]


def run_url_filter(spark, urls, aliases=(), rules=SAMPLE_RULES):
    pages_df = make_df_with_conflicting_columns(
        spark, [(1, url) for url in urls], "page_id bigint, url string"
    )
    return apply_url_rules(
        pages_df,
        table(spark, rules, RULES_SCHEMA),
        table(spark, aliases, ALIASES_SCHEMA),
    )


def test_parses_host_path_and_canonical_url(spark):
    cases = {
        "HTTP://Ä.Test:80/A?b=2&utm_x=1&a#f": (
            "Ä.test:80",
            "/A",
            "http://Ä.test/A?a&b=2",
        ),
        "https://a.test:443?gclid=1": ("a.test:443", "", "https://a.test/"),
        "https://a.test:80#/x": ("a.test:80", "", "https://a.test:80/"),
        "x?y=http://b.test/p\n://q": (
            "b.test",
            "/p\n://q",
            "x?y=http://b.test/p\n://q",
        ),
        "a.test/path": ("", "", "a.test/path"),
        None: ("", "", None),
    }
    urls_df = table(spark, [(url,) for url in cases], "url string")
    parsed_df = urls_df.select(
        "url", url_host("url"), url_path("url"), canonical_url("url")
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == cases


def test_longest_matching_rule_takes_precedence(session):
    cases = [
        ("http://x.org/a", "org/", "allow"),
        ("http://www.BAD.org/a", "bad.org/", "block"),
        ("http://www.BAD.org/a", "bad.org/", "block"),
        ("http://notbad.org/a", "org/", "allow"),
        ("http://bad.org/finer?x", "bad.org/fine", "allow"),
        ("http://bad.org?/", None, "allow"),
        ("http://a.test/long", "a.test/long", "block"),
        ("http://sub.a.test/long", "sub.a.test/", "allow"),
        ("http://both.test", "both.test", "allow"),
        ("http://" + "a." * 20_000 + "bad.org/", "bad.org/", "block"),
        ("http://x.net/", None, "allow"),
        ("bad.org/", None, "allow"),
        ("", None, "allow"),
        (None, None, "allow"),
    ]
    result_df = run_url_filter(session, [url for url, *_ in cases])
    assert rows(result_df.select("url", "rule", "verdict")) == Counter(cases)


def test_block_propagates_to_aliases_unless_explicitly_allowed(session):
    source = "http://bad.org/x"
    chain = [f"http://hop.test/{n * 7 % 41}" for n in range(41)]
    short_urls = [f"http://short.test/{n}" for n in range(60)]
    aliases = [
        *zip(chain, chain[1:]),
        (chain[-1], source),
        *((url, chain[9]) for url in short_urls),
    ]
    aliases += [
        (source, "http://x.org/kept"),
        ("http://x.org/kept", "http://beyond.test/"),
    ]
    aliases += [
        ("http://c.test/", "http://d.test/"),
        ("http://d.test/", "http://c.test/"),
    ]
    aliases += [
        (None, source),
        ("http://c.test/", None),
        ("", source),
        ("http://c.test/", ""),
    ]
    blocked = [
        chain[0],
        "HTTP://hop.test:80/7?utm_source=a#top",
        "http://beyond.test",
        *short_urls,
    ]
    allowed = [
        "http://x.org/kept",
        "http://c.test/",
        "http://hop.test/7?page=2",
        "",
        None,
    ]
    result_df = run_url_filter(session, blocked + allowed, aliases)
    assert rows(result_df.select("url", "verdict", "blocked_alias")) == Counter(
        [
            *((url, "block", source) for url in blocked),
            *((url, "allow", None) for url in allowed),
        ]
    )


def test_handles_empty_pages_and_rules(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert (
        run_url_filter(spark, ["http://bad.org/"], rules=[]).first().verdict == "allow"
    )


def test_extracts_aliases_from_canonical_links_and_meta_refresh(spark):
    page_url = "http://a.test/dir/page"
    html_samples = [
        "<LINK href='../x?a=1&amp;b=2' REL='Canonical'><link rel=canonical href=/second>",
        '<base href="http://b.test/"><meta http-equiv="Refresh" content="0; URL=\'new\'">',
        '<!-- <link rel="canonical" href="/no"> --><meta http-equiv=refresh content=30>',
        '<link rel="canonical" href="http://[broken">',
        None,
    ]
    records = [*((page_url, html) for html in html_samples), (None, html_samples[0])]
    pages_df = table(spark, records, "url string, html string")
    assert rows(extract_aliases(pages_df)) == Counter(
        [
            (page_url, "http://a.test/x?a=1&b=2"),
            (page_url, "http://b.test/new"),
            (page_url, None),
        ]
    )


def test_extract_aliases_handles_long_pages_conflicting_columns_and_empty_input(spark):
    page = (
        "http://a.test/",
        "<meta name=x>" * 100_000 + "<link rel=canonical href=/end>",
    )
    aliases, empty_result = (
        rows(
            extract_aliases(
                make_df_with_conflicting_columns(
                    spark, records, "url string, html string"
                )
            )
        )
        for records in ([page] * 2, [])
    )
    assert aliases == {("http://a.test/", "http://a.test/end"): 2} and not empty_result
