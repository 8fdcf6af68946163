"""URL filter tests. All URLs are synthetic, and no network requests are made."""

import pytest

from aislewise.errors import InvalidDataError
from aislewise.llm.url_filter import extract_url_aliases, apply_url_rules
from tests.support import collect_sorted_rows, table

RULES_SCHEMA = "verdict string, host string, path string"
LINKS_SCHEMA = "url string, target string"
RULES = [
    ("allow", "com", "/"),
    ("block", "Example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "bad.test", None),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
]


def test_longest_matching_rule_determines_verdict(spark):
    cases = [
        (
            "http://A.EXAMPLE.com/en/X?q=/#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://É.test/x://bad.test/\n", "É.test", "/x://bad.test/\n", None, "allow"),
        ("://bad.test", "bad.test", "", "bad.test", "block"),
        ("://bad.test", "bad.test", "", "bad.test", "block"),
        (
            "http://tie.test/" + "a" * 100_000,
            "tie.test",
            "/" + "a" * 100_000,
            "tie.test/",
            "allow",
        ),
        ("bad.test/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(url, "mine", "mine", "mine") for url, *_ in cases]
    pages_df = table(spark, rows, "url string, rule string, host string, alias string")
    result_df = apply_url_rules(
        pages_df, table(spark, RULES, RULES_SCHEMA), table(spark, [], LINKS_SCHEMA)
    )
    assert collect_sorted_rows(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sorted(cases, key=lambda case: str(case[0]))
    assert set(collect_sorted_rows(result_df, "alias", "blocked_alias")) == {
        ("mine", None)
    }


@pytest.mark.parametrize("allow_covers_aliases", [False, True])
def test_block_propagates_to_aliases_unless_allowlisted(
    spark, as_if_huge, allow_covers_aliases
):
    short_urls = [f"http://short.test/{index}" for index in range(7)]
    links = [
        *zip(short_urls[:3], short_urls[1:4]),
        (short_urls[3], short_urls[0]),
        (short_urls[2], "http://bad.test/a"),
        (None, short_urls[6]),
    ]
    links += [
        ("http://good.com/", short_urls[4]),
        (short_urls[4], "http://bad.test/b"),
        (short_urls[5], short_urls[6]),
    ]
    pages_df = table(spark, list(zip(["http://good.com/", *short_urls])), "url string")
    result_df = apply_url_rules(
        pages_df,
        table(spark, RULES, RULES_SCHEMA),
        table(spark, links, LINKS_SCHEMA),
        allow_covers_aliases,
    )
    expected_on_conflict = (
        ("allow", None) if allow_covers_aliases else ("block", "http://bad.test/b")
    )
    expected = [
        ("allow", None),
        *[("block", "http://bad.test/a")] * 4,
        expected_on_conflict,
        *[("allow", None)] * 2,
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df, "url", "verdict", "blocked_alias")
    ] == expected


def test_alias_urls_are_normalized_before_blocking(spark):
    links = [
        ("HTTP://Short.test/a#top", "http://hop.test/"),
        ("http://HOP.test/#x", "http://bad.test/"),
    ]
    verdicts = {
        "http://SHORT.test/a#end": "block",
        "http://short.test/A": "allow",
        "http://short.test/a?b": "allow",
    }
    pages_df = table(spark, list(zip(verdicts)), "url string")
    result_df = apply_url_rules(
        pages_df, table(spark, RULES, RULES_SCHEMA), table(spark, links, LINKS_SCHEMA)
    )
    assert dict(collect_sorted_rows(result_df, "url", "verdict")) == verdicts


def test_canonical_links_and_meta_refreshes_resolve_to_absolute_urls(spark):
    cases = {
        '<link rel="canonical" href="http://b.test/x?a=1&amp;b=2">': "http://b.test/x?a=1&b=2",
        "<LINK href='/top' REL=canonical>": "https://a.test/top",
        '<link rel=canonical href="//c.test/">': "https://c.test/",
        '<meta content="0; URL=next.html" http-equiv="Refresh">': "https://a.test/dir/next.html",
        '<link rel="stylesheet" href="/s.css"><!-- <link rel="canonical" href="/old"> -->': None,
        '<link rel=canonical href="../en/./x?up=../">': "https://a.test/en/x?up=../",
        '<link rel=canonical href="../../../.well-known/b/..">': "https://a.test/.well-known/",
        None: None,
    }
    pages_df = table(
        spark,
        [("https://a.test/dir/page?x=/", html) for html in cases],
        "url string, html string",
    )
    assert collect_sorted_rows(extract_url_aliases(pages_df), "target") == sorted(
        zip(filter(None, cases.values()))
    )


def test_empty_input_returns_no_rows_and_invalid_rule_raises(spark):
    empty_df = table(spark, [], LINKS_SCHEMA)
    assert apply_url_rules(empty_df, table(spark, [], RULES_SCHEMA), empty_df).isEmpty()
    with pytest.raises(InvalidDataError):
        apply_url_rules(
            empty_df, table(spark, [("deny", "a.test", "/")], RULES_SCHEMA), empty_df
        )
