"""Tests for URL rules and blocklists. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, count_if, format_string, when

from filinglake.llm.urls import (
    UrlRule,
    canonicalize_url,
    filter_urls,
    with_blocklist_flags,
)
from filinglake.session import create_local_df
from tests.comparing import rows_of

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.net", "/en/"),
]


def urls(spark, addresses):
    return create_local_df(spark, list(enumerate(addresses)), "n int, url string")


def test_applies_longest_matching_rule_before_blocklist(spark):
    expected = {
        "http://A.Example.NET/en/1?x=/#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/1": ("notexample.net", "/en/1", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://Éxample.org/?to=http://x.net/": ("Éxample.org", "/", None, "allow"),
        "https://m.bad.example/page/?utm_source=a": (
            "m.bad.example",
            "/page/",
            None,
            "block",
        ),
        "https://bad.example/page?id=2": ("bad.example", "/page", None, "allow"),
        "bad.example/page": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://h/" + "p" * 500_000: ("h", "/" + "p" * 500_000, None, "allow"),
    }
    blocklist_df = urls(
        spark, ["http://bad.example/page", "http://a.example.net/en/1", None, ""] * 2
    )
    result_df = filter_urls(urls(spark, expected), blocklist_df.select("url"), RULES)
    actual = rows_of(result_df.select("n", "host", "path", "rule", "verdict"))
    assert [row[1:] for row in actual] == list(expected.values())


def test_url_variants_share_one_canonical_url(spark):
    variants = [
        "http://shop.example/a?x=1&y=2",
        "https://WWW.Shop.example:443/a/?y=2&fbclid=9&x=1#top",
        "ftp://guest@shop.example./a?&x=1&y=2&utm_medium=",
    ]
    canonical_df = urls(spark, variants).select(canonicalize_url(col("url"))).distinct()
    assert rows_of(canonical_df) == [("shop.example/a?x=1&y=2",)]


@pytest.mark.parametrize(
    ("filter_bytes", "least", "most"), [(1 << 20, 0, 100), (64, 15_000, 18_000)]
)
def test_bloom_filter_false_positives_are_not_flagged_as_listed(
    spark, as_if_large, filter_bytes, least, most
):
    page_id = when(col("id") < 20_000, col("id")).otherwise(0)
    pages_df = spark.range(30_000).withColumn(
        "url", format_string("http://h.example/%d", page_id)
    )
    is_listed = page_id % 10 == 0
    flagged_df = with_blocklist_flags(
        pages_df,
        pages_df.filter(is_listed).select("url"),
        max_filter_bytes=filter_bytes,
    )
    n_correct, n_false_positives = flagged_df.agg(
        count_if(col("listed") == is_listed), count_if(col("possible_hit") & ~is_listed)
    ).first()
    assert n_correct == 30_000
    assert least <= n_false_positives <= most
