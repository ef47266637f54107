"""Tests that the token index selects the same URL rule as a brute-force scan of all rules."""

import functools
import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import read_parquet_rows
from tests.support import assert_rows, get_executed_plan
from tipoff.llm import queries, url_filters
from tipoff.llm.url_filters import ALLOW, BLOCK, UrlRule, site_rule, with_url_verdict

SITE_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

# Synthetic URLs, including one with a made-up username and port.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http:///en/",
    "http://example.com",
    "http://example.com?x=/en/",
    "http://com/",
    "http://notcom/",
    "HTTP://WWW.Example.COM/en/a",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://notexample.com/en/#/x",
    "http://user@example.com:80/en/",
    "http://a.org/example.com/en/?u=http://b.net/es/",
    "http://É.net/es/\n",
    "http://a\n.net/fr/" + "x/" * 100_000,
]


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def reference_site_verdict(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        f"{domain}/{path_prefix}"
        for domain, path_prefix in (rule.split("/", 1) for rule in SITE_RULES)
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")
    ]
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, SITE_RULES.get(rule)


def test_site_rules_match_reference_on_sample_and_edge_case_urls(
    spark, ten_leagues, tmp_path
):
    urls = [
        row["url"] for row in read_parquet_rows(ten_leagues, "pages")
    ] + EDGE_CASE_URLS * 2
    pages(spark, urls).write.parquet(str(tmp_path / "pages.parquet"))
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert_rows(
        verdicts_df.selectExpr(
            "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
        ),
        [(n, *reference_site_verdict(url)) for n, url in enumerate(urls)],
    )
    assert {row.verdict for row in verdicts_df.where("rule IS NULL").collect()} == {
        ALLOW,
        BLOCK,
    }


@functools.cache
def plain_regex(pattern: str) -> re.Pattern:
    body = pattern.removeprefix("||")
    wildcards = {"*": ".*", "^": r"(\A|[^A-Za-z0-9]|\Z)"}
    regex = "".join(wildcards.get(c, re.escape(c)) for c in body.removesuffix("|"))
    domain_anchor = r"\A([^/?#]*\.)?" if pattern.startswith("||") else ""
    return re.compile(domain_anchor + regex + r"\Z" * body.endswith("|"))


def test_random_patterns_match_brute_force(spark):
    rng = random.Random(3)

    def make_random_string(symbols: str, count: int) -> str:
        return "".join(rng.choices(["a", "b", "ab", "c1", *symbols], k=count))

    def precedence_key(rule: UrlRule) -> tuple:
        return -rule.priority, -len(rule.pattern), rule.verdict == ALLOW, rule.pattern

    rules = [
        UrlRule(
            rng.choice(["", "||"])
            + make_random_string("../*^", rng.randint(4, 8))
            + rng.choice(["", "", "|"]),
            rng.choice([ALLOW, BLOCK]),
            rng.randrange(2),
        )
        for _ in range(400)
    ]
    addresses = [
        "a" + make_random_string("../?", rng.randint(1, 14)) for _ in range(3000)
    ]
    ranked_rules = sorted(rules, key=precedence_key)
    expected_rules = [
        next(
            (
                rule
                for rule in ranked_rules
                if plain_regex(rule.pattern).search(address)
            ),
            None,
        )
        for address in addresses
    ]
    assert len(set(expected_rules)) > 50
    verdicts_df = with_url_verdict(
        pages(spark, [f"x://{address}" for address in addresses]), rules
    )
    assert_rows(
        verdicts_df.select("page_id", "pattern", "verdict"),
        [
            (n, r and r.pattern, r.verdict if r else ALLOW)
            for n, r in enumerate(expected_rules)
        ],
    )


def test_rule_is_indexed_by_its_least_frequent_token(spark):
    addresses_df = spark.createDataFrame(
        [("shop.com/ads/1",), ("news.com/ads/2",)], "address string"
    )
    rules = [UrlRule("||shop.com/ads/"), UrlRule("/ads/bann"), UrlRule("track")]
    index = url_filters._build_rule_index(rules, addresses_df)
    patterns_by_token = {
        token: [pattern for *_, pattern, _ in entries]
        for token, entries in index.items()
    }
    assert patterns_by_token == {
        "shop": ["||shop.com/ads/"],
        "ads": ["/ads/bann"],
        "": ["track"],
    }


def test_handles_conflicting_columns_empty_rules_and_empty_input(spark):
    conflicting_cols = {
        name: lit(1) for name in ("host", "Verdict", "address", "token")
    }
    verdicts_df = with_url_verdict(
        pages(spark, ["http://A.org/b"]).withColumns(conflicting_cols), [], BLOCK
    )
    assert_rows(verdicts_df.select("host", "verdict", "address"), [("a.org", BLOCK, 1)])
    assert "Exchange" not in get_executed_plan(verdicts_df)
    assert with_url_verdict(pages(spark, []), [UrlRule("^x^")]).collect() == []


def test_rejects_invalid_rules_and_oversized_rule_sets(spark):
    for make_rule in (lambda: UrlRule("x", "maybe"), lambda: site_rule(BLOCK, "*.com")):
        with pytest.raises(ValueError):
            make_rule()
    with pytest.raises(ValueError, match="characters"):
        with_url_verdict(
            pages(spark, []), [UrlRule("x" * (url_filters.MAX_RULE_CHARACTERS + 1))]
        )
