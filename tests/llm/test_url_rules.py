"""URL rules, against every rule tried on every URL. The addresses are made up for the test."""

import re
from itertools import product

from hailstone.llm.queries import URL_RULES, apply_url_rules
from hailstone.llm.url_rules import (
    build_rule_index,
    build_rule_table,
    with_url_verdicts,
)
from hailstone.plain_sql import load_sql
from tests.compare import assert_matches_sql, assert_rows_equal

RULES_SCHEMA = "host string, path string, verdict string"


def test_matches_sql_on_sample_pages(spark, sample_dir):
    assert_matches_sql(
        apply_url_rules(spark, sample_dir), load_sql("llm/url_verdicts"), sample_dir
    )


def test_handles_edge_case_urls_duplicate_rows_and_column_collisions(spark, frame):
    blocked = ("example.com/en/", "block")
    allowed = (None, "allow")
    long_path = "/en/" + "a/" * 100_000
    expected = [
        (None, "", "", *allowed),
        ("example.com/en/", "", "", *allowed),
        ("http://example.com", "example.com", "", *allowed),
        ("http://example.com?/en/", "example.com", "", *allowed),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("HTTP://É.Example.COM/en/1#x?y", "É.example.com", "/en/1", *blocked),
        ("://a\n.example.com/en/\n", "a\n.example.com", "/en/\n", *blocked),
        ("http://anexample.com/en/", "anexample.com", "/en/", "com/", "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", *allowed),
        ("http://a.org/example.com/en/", "a.org", "/example.com/en/", *allowed),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (f"http://example.com{long_path}", "example.com", long_path, *blocked),
        *[("ftp://net/es/?u=http://b.com/", "net", "/es/", "net/es/", "block")] * 2,
    ]
    rows = [(url, 1, 2, 3) for url, *_ in expected]
    input_df = frame(rows, "url string, address int, rule int, host int")
    result_df = with_url_verdicts(input_df, build_rule_table(spark, URL_RULES)).filter(
        "address = 1"
    )
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_indexed_lookup_matches_brute_force(frame):
    hosts = ["a.b", "ab.b", "*.b", "a*", "*", "a-c.b", "b"]
    paths = ["", "/", "/x", "/x/", "/*/y", "/x*y/", "/(x)+"]
    rules = [
        (*rule, ("allow", "block")[n % 2])
        for n, rule in enumerate(product(hosts, paths))
    ]
    host_paths = list(
        product(["a.b", "c.a.b", "aa.b", "a-c.b", "axb", ""], [*paths, "/xy/", "/z/y"])
    )

    def matches_rule(rule_host, rule_path, host, path):
        host_regex, path_regex = (
            re.escape(p).replace(r"\*", ".*") for p in (rule_host, rule_path)
        )
        return re.fullmatch(rf"(.*\.)?{host_regex}", host) and re.match(
            path_regex, path
        )

    def find_best_rule(host_path):
        return max(
            (len(h + p), verdict, h + p)
            for h, p, verdict in rules
            if matches_rule(h, p, *host_path)
        )

    urls = frame([(f"http://{host}{path}",) for host, path in host_paths], "url string")
    invalid_rules = [(None, "/x/y/z/long", "block"), ("c.a.b", "/z/y", None)]
    result_df = with_url_verdicts(urls, frame(rules * 2 + invalid_rules, RULES_SCHEMA))
    expected = [
        (*host_path, *find_best_rule(host_path)[1:]) for host_path in host_paths
    ]
    assert_rows_equal(result_df.select("host", "path", "verdict", "rule"), expected)


def test_indexes_rule_by_rarest_complete_token(frame):
    rules = [("shop.example.com", "/en/cart", "block"), ("*", "/ad*", "block")]
    tokens = frame(
        zip(["com"] * 5 + ["example"] * 4 + ["shop"] * 3 + ["en"]), "token string"
    )
    index = build_rule_index(frame(rules, RULES_SCHEMA), tokens).select("rule", "token")
    assert_rows_equal(index, [("shop.example.com/en/cart", "en"), ("*/ad*", "")])


def test_handles_empty_rules_or_pages(spark, frame):
    page = frame([("http://a.com/",)], "url string")
    result_df = with_url_verdicts(page, build_rule_table(spark, []), default="block")
    assert_rows_equal(result_df.drop("url"), [("a.com", "/", None, "block")])
    assert with_url_verdicts(
        page.limit(0), build_rule_table(spark, URL_RULES)
    ).isEmpty()
