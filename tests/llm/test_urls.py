"""Tests for trie and join URL matching against a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from casebook.llm.urls import MAX_BROADCAST_BYTES, build_rule_table, with_verdicts
from casebook.sources.tables import create_literal_df
from tests.helpers import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

PARAMETRIZE_MATCH_STRATEGY = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, -1], ids=["trie", "join"]
)


def apply_url_rules(spark, urls, allow=(), block=(), **options):
    pages = with_conflicting_columns(
        create_literal_df(spark, [[url] for url in urls], "url string")
    )
    result = with_verdicts(pages, build_rule_table(spark, allow, block), **options)
    assert result.columns == [*pages.columns, "host", "path", "rule", "verdict"]
    return result.filter("match = 'mine'").select(
        "url", "host", "path", "rule", "verdict"
    )


@PARAMETRIZE_MATCH_STRATEGY
def test_parses_urls_and_assigns_expected_verdicts(spark, limit):
    expected = [
        (
            "HTTP://A.Example.NET/en/x?y/#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=a://b.net/", "example.net", "", None, "allow"),
        ("http://É.internet/\nx", "É.internet", "/\nx", None, "allow"),
        ("http://both.test", "both.test", "", "both.test", "block"),
        ("http://both.test", "both.test", "", "both.test", "block"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = {
        "allow": ["Example.net/en/", "both.test", None],
        "block": ["net/", "both.test", ""],
    }
    urls = [row[0] for row in expected]
    assert_rows_equal(
        apply_url_rules(spark, urls, **rules, max_broadcast_bytes=limit), expected
    )
    assert apply_url_rules(spark, [], **rules, max_broadcast_bytes=limit).isEmpty()


@PARAMETRIZE_MATCH_STRATEGY
def test_longest_matching_rule_takes_precedence(spark_at_scale, limit):
    rng = Random(5)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "cccc"], k=rng.randint(1, 4)))
        path = "".join(rng.choices(["/", "/", "a", "b"], k=rng.randrange(6)))
        return host, rng.choice(["", f"/{path}", f"/{path}"])

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    expected = []
    for host, path in [generate_host_and_path() for _ in range(600)] + [
        ("a." * 300 + "b", "/a" * 5000)
    ]:
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        best_match = max(matches, default=(None, "block"))[-2:]
        expected.append((f"x://{host}{path}", host, path, *best_match))
    rule_lists = (
        [h + p for h, p, verdict in rules if verdict == list_type]
        for list_type in ("allow", "block")
    )
    urls = [row[0] for row in expected]
    options = {"default": "block", "max_broadcast_bytes": limit}
    assert_rows_equal(
        apply_url_rules(spark_at_scale, urls, *rule_lists, **options), expected
    )


@pytest.mark.parametrize(("bare_hosts", "verdict"), [(True, "block"), (False, "allow")])
def test_bare_hosts_strips_port_userinfo_and_trailing_dot(spark, bare_hosts, verdict):
    urls = ["http://bad.test:80/", "http://me@bad.test/", "http://bad.test./"]
    result = apply_url_rules(spark, urls, block=["bad.test"], bare_hosts=bare_hosts)
    assert {row.verdict for row in result.collect()} == {verdict}


def test_empty_rules_allow_all_and_invalid_verdict_raises(spark):
    assert apply_url_rules(spark, ["http://a.test/"]).first()[-2:] == (None, "allow")
    rules = create_literal_df(
        spark, [("a.test", "maybe")], "rule string, verdict string"
    )
    with pytest.raises(Exception, match="not allow or block"):
        with_verdicts(create_literal_df(spark, [], "url string"), rules)
