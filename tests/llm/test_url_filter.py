"""Test URL filtering against a brute-force evaluation of every rule on every URL."""

import itertools
import re

import pytest

from casetrail.llm.url_filter import apply_url_rules
from tests.llm.support import add_clashing_columns
from tests.support import assert_same_rows

RULES = [
    ("test", "/", "block"),
    ("Shop.test", "/en/", "allow"),
    ("shop.test", "/en/cart", "block"),
    ("a.shop.test", "/e", "allow"),
    ("tie.test", "/", "allow"),
    ("tie.test", "/", "block"),
    ("invalid", "", "block"),
    (None, "/", "block"),
    *((f"host{n}.example", "/", "block") for n in range(400)),
]
HOSTS = [
    "",
    *"test A.SHOP.test myshop.test tie.test x.invalid Ä.test:80 host7.example".split(),
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/carts?x=/",
    "?/en/",
    "#/",
    "/en/" + "a/" * 20_000,
]
URLS = [
    None,
    "",
    "test/",
    "://",
    *(f"http://{h}{p}" for h, p in itertools.product(HOSTS, PATHS)),
]


def reference_verdict(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(h + p), len(h), verdict, h.lower() + p)
        for h, p, verdict in RULES
        if h and f".{host}".endswith(f".{h.lower()}") and path.startswith(p)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def run_url_filter(spark, rows, rules, **options):
    pages_df = add_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string")
    )
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    return apply_url_rules(pages_df, rules_df, **options)


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_applies_longest_matching_rule_despite_hash_prefix_collisions(
    spark, scattered, prefix_bytes
):
    rows = [*enumerate(URLS), (5, URLS[5]), (None, URLS[5])]
    expected = [(page_id, *reference_verdict(url)) for page_id, url in rows]
    assert_same_rows(
        run_url_filter(spark, rows, RULES, prefix_bytes=prefix_bytes), expected
    )


def test_empty_rules_use_default_verdict_and_empty_pages_return_no_rows(spark):
    result = run_url_filter(spark, [(1, "http://a.test/b")], [], default="block")
    assert_same_rows(result, [(1, "a.test", "/b", None, "block")])
    assert run_url_filter(spark, [], RULES).collect() == []
