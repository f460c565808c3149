"""Tests for URL filtering against a brute-force rule matcher. All hosts are fictitious."""

import random
import re
from collections import Counter

import pytest

from arbordex.llm import queries
from arbordex.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from tests.helpers import collect_multiset, physical_plan
from tests.llm.corpus import with_clashing_columns
from tests.sql_check import assert_matches_sql

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [
    *queries.URL_RULES,
    (BLOCK, "Example.ORG", "/ad"),
    (ALLOW, "a.example.org", "/"),
    (ALLOW, "example.org", "/ad"),
    (BLOCK, "b.example.com", None),
]
IGNORED_RULES = [
    (None, "com", "/"),
    ("maybe", "com", "/"),
    (BLOCK, None, "/"),
    (BLOCK, "co", "m/"),
]


def reference_verdict(url):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    rules = [
        (verdict, rule_host.lower(), path_prefix or "")
        for verdict, rule_host, path_prefix in RULES
    ]
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(ALLOW, None))
    return host, path, rule, verdict


@pytest.fixture(scope="module")
def urls():
    rng = random.Random(5)
    parts = [
        ["https://", "://", "http:/", "x?y=http://"],
        ["", "a.", "B.", "not", "É.", "user@", "a..b."],
        ["example.", "EXAMPLE.", ""],
        ["net", "org", "com", "net.", "net:80"],
        ["", "/", "/en", "/en/", "/EN/", "/de/x", "/fr/é", "/ads/", "//", "/\n/"],
        ["", "?q=/en/", "#/de/", "://other.net/"],
    ]
    random_urls = ["".join(map(rng.choice, parts)) for _ in range(3000)]
    return [
        *random_urls,
        None,
        "",
        "http://" + "a." * 50_000 + "example.net" + "/en" * 50_000,
    ]


@pytest.mark.parametrize("prefix_bytes", [4, 0])
def test_verdicts_match_reference_despite_hash_prefix_collisions(
    spark, urls, prefix_bytes, without_broadcasts
):
    rows = [*enumerate(urls), *1500 * [(None, "http://hot.example.net/de/")]]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "host", "digest", "page"
    )
    verdicts = apply_url_rules(
        pages, create_rules_df(spark, 2 * RULES + IGNORED_RULES), ALLOW, prefix_bytes
    )
    expected = Counter(
        (*row, "clash", "clash", *reference_verdict(row[1])) for row in rows
    )
    assert collect_multiset(verdicts) == expected
    assert not re.search("Python|Arrow|Pandas", physical_plan(verdicts))


def test_handles_empty_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://example.net/")], PAGES_SCHEMA)
    assert apply_url_rules(pages.limit(0), create_rules_df(spark, RULES)).isEmpty()
    default_verdicts = apply_url_rules(pages, create_rules_df(spark, []), default=BLOCK)
    assert collect_multiset(default_verdicts, "rule", "verdict") == {(None, BLOCK): 1}


def test_url_verdicts_match_reference_sql(spark, larger_sample_dir):
    verdicts = queries.url_verdicts(spark, larger_sample_dir)
    assert_matches_sql(verdicts, queries.URL_VERDICTS_SQL, larger_sample_dir)
