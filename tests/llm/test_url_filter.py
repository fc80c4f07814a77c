"""Tests for URL parsing, rule matching and the classifier. All URLs and labels are synthetic."""

import random

from mapweave.llm import fit_url_model, judge_urls
from mapweave.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule
from tests.llm import corpus
from tests.support import build
from tests.support.compare import get_physical_plan, collect_rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        name, page = ("".join(rng.choices("bdfgklmnprtaeiou", k=7)) for _ in range(2))
        prefix, directory = rng.choice(
            [
                ("casino-", ""),
                ("", "cheap-pills/"),
                ("", ""),
                ("news-", ""),
                ("", "casino/"),
            ]
        )
        yield f"https://{prefix}{name}.example.com/{directory}{page}", prefix == "casino-" or "pills" in directory


def test_classifies_held_out_urls_by_host_and_path_without_python_udfs(spark):
    training_rows = [
        *make_labelled_urls(1, 200),
        (None, True),
        ("https://a.example.com/", None),
        ("no scheme", False),
    ]
    model = fit_url_model(build.table(spark, training_rows * 2, LABELLED_URL_SCHEMA))
    result_df = judge_urls(
        build.table(spark, make_labelled_urls(2, 300), LABELLED_URL_SCHEMA).repartition(
            2
        ),
        model,
    )
    assert (
        sum(
            blocked == (verdict == BLOCK)
            for blocked, verdict in collect_rows(result_df.select("blocked", "verdict"))
        )
        > 295
    )
    assert "Python" not in get_physical_plan(result_df)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rules = [UrlRule(BLOCK, "net", "/"), UrlRule(ALLOW, "example.net", "/en/")]
    rules += [UrlRule(ALLOW, "io"), UrlRule(BLOCK, "io")]
    cases = {
        "HTTP://WWW.Example.NET/en/A?x=/y#z": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "x://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "x://badexample.net/en/#a?b": ("badexample.net", "/en/", "net/", BLOCK),
        "x://net/a://b": ("net", "/a://b", "net/", BLOCK),
        "x://example.net?/en/": ("example.net", "", None, ALLOW),
        "x://planet/\n": ("planet", "/\n", None, ALLOW),
        "x://ÉCOLE.io": ("École.io", "", "io", BLOCK),
        "x://a.org/" + "long" * 50_000: ("a.org", "/" + "long" * 50_000, None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = corpus.with_conflicting_columns(
        build.table(spark, [(url, 1) for url in cases] * 2, "url string, host int")
    )
    result_df = judge_urls(pages_df, UrlModel(-1.0), rules)
    assert (
        collect_rows(result_df.select("host", "path", "rule", "verdict"))
        == list(cases.values()) * 2
    )
    corpus.assert_passed_through(result_df)


def test_single_class_or_empty_training_data(spark):
    pages_df = build.table(
        spark, [("https://a.example.org/", True)], LABELLED_URL_SCHEMA
    )
    assert judge_urls(pages_df, fit_url_model(pages_df)).first().verdict == BLOCK
    assert (
        judge_urls(pages_df, fit_url_model(pages_df.limit(0))).first().verdict == ALLOW
    )
    assert judge_urls(pages_df.limit(0), UrlModel(0.0)).isEmpty()
