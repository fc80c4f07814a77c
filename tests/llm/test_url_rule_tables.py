"""Tests that URL rules give the same results whether passed as a DataFrame or a sequence. All URLs are synthetic."""

import random

from mapweave.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, judge_urls
from tests.support import build
from tests.support.compare import assert_same_rows, get_physical_plan

ALLOW_ALL = UrlModel(-1.0)
RULE_SCHEMA = "verdict string, host string, path string"
HOSTS = [
    "test",
    "a.test",
    "b.a.test",
    "ba.test",
    "c.b.a.test",
    "a.example",
    ".test",
    "",
]
PATHS = ["", "/", "/x", "/x/", "/x/é", "/X/", "/xy/z"]


def test_rule_table_matches_rule_sequence(spark, any_limits):
    rng = random.Random(1)
    rules = [
        (rng.choice([ALLOW, BLOCK]), rng.choice(HOSTS[:3]), rng.choice(PATHS[1:]))
        for _ in range(20)
    ]
    urls = [f"https://{host.upper()}{path}?q" for host in HOSTS for path in PATHS]
    urls += [None, "", "a.test/x", urls[9], f"https://{'a.' * 5000}test/x{'y' * 5000}"]
    rows = [(i % 50, url, "own", "own") for i, url in enumerate(urls)]
    pages_df = build.table(
        spark, rows, "page_id long, url string, rule string, domain string"
    )
    rules_with_nulls = [
        (BLOCK, "ba.test", None),
        (None, "a.example", ""),
        (BLOCK, None, ""),
    ]
    actual_df = judge_urls(
        pages_df,
        ALLOW_ALL,
        build.table(spark, 2 * rules + rules_with_nulls, RULE_SCHEMA),
    )
    expected_df = judge_urls(
        pages_df,
        ALLOW_ALL,
        [UrlRule(*rule) for rule in rules] + [UrlRule(BLOCK, "ba.test")],
    )
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert_same_rows(
        actual_df.select(expected_df.columns), map(tuple, expected_df.collect())
    )


def test_large_blocklist_with_skewed_host(spark):
    host_sql = "IF(id % 3 = 0, 'videos.test', concat('site', id, '.test'))"
    rules_df = spark.range(90_000).selectExpr(
        "'block' AS verdict", f"{host_sql} AS host", "concat('/', id, '/') AS path"
    )
    pages_df = spark.range(0, 180_000, 7).selectExpr(
        "id", f"concat('http://www.', {host_sql}, '/', id, '/a') AS url"
    )
    result_df = judge_urls(pages_df, ALLOW_ALL, rules_df)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
    assert_same_rows(
        result_df.where("verdict = 'block'").select("id"), zip(range(0, 90_000, 7))
    )


def test_empty_rule_table_falls_back_to_model(spark):
    pages_df = build.table(spark, [("https://a.test/",), (None,)], "url string")
    result_df = judge_urls(pages_df, ALLOW_ALL, build.table(spark, [], RULE_SCHEMA))
    assert_same_rows(result_df.select("rule", "verdict"), [(None, ALLOW)] * 2)
