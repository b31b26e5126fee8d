"""Tests for URL rules, canonicalization and the blocklist. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from aircheck.llm.queries import URL_RULES
from aircheck.llm.url_filter import canonicalize_url, classify_urls
from tests.llm.brute import get_executed_plan


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_equivalent_urls_have_same_canonical_form(spark):
    cases = {
        "http://a.example/x?p=1&q=2": "a.example/x?p=1&q=2",
        " HTTPS://me@WWW.A.Example.:443//x/?q=2&utm_source=feed&p=1#top": "a.example/x?p=1&q=2",
        "http://a.example:8080/X?ref=b": "a.example:8080/X",
        "http://a.example/?referee=b": "a.example?referee=b",
        "a.example/x": None,
        "file:///x": None,
        None: None,
    }
    assert (
        dict(
            make_urls_df(spark, cases)
            .select("url", canonicalize_url(F.col("url")))
            .collect()
        )
        == cases
    )


def test_classification_uses_longest_matching_rule_then_blocklist(spark):
    long_path = "/" + "x" * 200_000
    cases = {
        "http://A.Example.ORG/es/1?x=/": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#1": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/listed": ("example.org", "/ES/listed", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://b.com/de/": ("example.org", "", None, "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://b.com:81/de/": ("b.com:81", "/de/", None, "allow"),
        "https://É.NET/listed/": ("É.net", "/listed/", None, "block"),
        f"http://b.net{long_path}": ("b.net", long_path, None, "allow"),
        "b.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_urls_df(
        spark,
        [
            "http://example.org/ES/listed",
            "http://É.net/listed",
            "http://É.net/listed",
            "",
            None,
        ],
    )
    urls_df = make_urls_df(spark, [*cases, *cases]).withColumns(
        {"verdict": F.lit(1), "canonical": F.lit(2)}
    )
    classified_rows = classify_urls(urls_df, blocklist_df, URL_RULES).collect()
    assert len(classified_rows) == 2 * len(cases) and {
        row.canonical for row in classified_rows
    } == {2}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    } == cases


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_removes_false_positives_regardless_of_filter_size(spark, max_blocks):
    urls_df = spark.range(6000).withColumn(
        "url", F.format_string("http://a.example/%d", "id")
    )
    classified_df = classify_urls(
        urls_df, urls_df.filter("id % 3 = 0"), max_blocks=max_blocks
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        classified_df
    ) and "ShuffledHashJoin" in get_executed_plan(classified_df)
    assert sorted(classified_df.select("id", "is_listed").collect()) == [
        (row_id, row_id % 3 == 0) for row_id in range(6000)
    ]


def test_empty_inputs(spark):
    assert (
        classify_urls(
            make_urls_df(spark, []), make_urls_df(spark, ["http://a.example"])
        ).collect()
        == []
    )
    assert (
        classify_urls(
            make_urls_df(spark, ["http://a.example"]), make_urls_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
