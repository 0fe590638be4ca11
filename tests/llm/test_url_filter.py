"""Test URL filtering with token-indexed pattern rules."""

from pyspark.sql import functions as F

from quakehouse.llm.queries import SITE_POLICY
from quakehouse.llm.url_filter import (
    RULES_SCHEMA,
    filter_urls,
    host_word_rules,
    build_rule_index,
    build_site_rules,
)
from quakehouse.operators.frames import create_local_df

PAGES_SCHEMA = "page_id LONG, url STRING"


def make_block_rules(spark, *patterns: str):
    return create_local_df(
        spark,
        [(pattern, pattern, "address", "block", 0) for pattern in patterns],
        RULES_SCHEMA,
    )


def test_filters_sites_subdomains_and_edge_case_urls(spark):
    long_path = "/de/" + "x/" * 50_000
    cases = [
        (
            "https://M.Example.ORG/en/12?a#b",
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (
            "http://É.net/b.com/de/?u=http://c.com/de/",
            "É.net",
            "/b.com/de/",
            None,
            "allow",
        ),
        ("http://casino-x.net/", "casino-x.net", "/", "casino", "block"),
        ("http://casino-x.com/fr/", "casino-x.com", "/fr/", "com/fr/", "allow"),
        ("http://roads.net/casino/", "roads.net", "/casino/", None, "allow"),
        (f"http://com{long_path}", "com", long_path, "com/de/", "block"),
        *[(url, "", "", None, "allow") for url in (None, "", "example.org/es/")],
    ]
    pages = create_local_df(
        spark, [(None, case[0]) for case in cases * 2], PAGES_SCHEMA
    )
    pages = pages.withColumns(
        {name: F.lit(1) for name in ("host", "key", "rule", "token")}
    )
    rules = build_site_rules(spark, SITE_POLICY).union(host_word_rules(spark))
    rows = filter_urls(pages, rules).select("host", "path", "rule", "verdict").collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(
        repr(case[1:]) for case in cases * 2
    )


def test_matches_wildcards_anchors_and_rules_without_a_complete_token(spark):
    rules = make_block_rules(
        spark, "/banner/*.gif|", "|cdn.", "track", "^id=(1)^", None
    )
    cases = {
        "http://a.net/banner/x/y.gif": "/banner/*.gif|",
        "http://a.net/banner/y.gif?v": None,
        "http://a.net/banner/ygif": None,
        "http://cdn.a.net/": "|cdn.",
        "http://x.cdn.a.net/": None,
        "http://a.net/soundtracks": "track",
        "http://a.net/?id=(1)": "^id=(1)^",
        "http://a.net/?uid=(1)": None,
    }
    result = filter_urls(
        create_local_df(spark, enumerate(cases), PAGES_SCHEMA), rules
    ).orderBy("page_id")
    assert [row.rule for row in result.collect()] == list(cases.values())


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    token_counts = {"example": 90, "org": 30, "en": 50}
    counts_df = create_local_df(spark, token_counts.items(), "token STRING, count LONG")
    index = build_rule_index(
        make_block_rules(spark, "||example.org/en/1", "||example.org/zz/", "ad*s"),
        counts_df,
    )
    assert {row.rule: row.token for row in index.collect()} == {
        "||example.org/en/1": "org",
        "||example.org/zz/": "zz",
        "ad*s": "",
    }


def test_site_rules_handle_mixed_case_and_missing_paths(spark):
    rules = build_site_rules(
        spark, [("block", "example.org"), ("block", "Example.NET/Shop")]
    )
    cases = {
        "http://example.org": "example.org",
        "http://www.example.org/a?b": "example.org",
        "http://example.organic.test/": None,
        "http://example.org.test/": None,
        "http://example.net/Shop/1": "Example.NET/Shop",
        "http://example.net/shop/1": None,
    }
    result = filter_urls(
        create_local_df(spark, enumerate(cases), PAGES_SCHEMA), rules
    ).orderBy("page_id")
    assert [row.rule for row in result.collect()] == list(cases.values())
