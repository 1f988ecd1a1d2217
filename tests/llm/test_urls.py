"""Tests for URL rules and the blocklist. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from barwright.llm.jobs import compute_url_verdicts
from barwright.llm.urls import (
    BlockedBloomFilter,
    UrlRule,
    canonicalize_url,
    apply_url_rules,
    flag_blocklisted,
)
from barwright.session import create_local_frame
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    add_conflicting_columns,
)


def create_pages_df(spark, urls):
    return create_local_frame(spark, enumerate(urls), "page_id bigint, url string")


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    cases = {
        "http://A.Example.COM/en/1?q=/x#f": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "ftp://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "http://ÄB.example/": ("Äb.example", "/", None, "allow"),
        "http://listed.example/a/#top": ("listed.example", "/a/", None, "block"),
        "http://example.com/listed": ("example.com", "/listed", "com/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "https://www.listed.example/a",
        "http://example.com/listed",
        None,
        "",
        "no url",
    ] * 2
    rows = sorted(
        compute_url_verdicts(
            create_pages_df(spark, cases), create_pages_df(spark, blocklist)
        ).collect()
    )
    assert [row[1:5] for row in rows] == list(cases.values())
    assert [row.page_id for row in rows if row.listed] == [8, 9]


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://me@WWW.A.example.:443//x//Y/?b=2&utm_source=z&&a=1#f?c": "a.example/x/Y?a=1&b=2",
        "http://a.example:8080/?ref=x&reference=y": "a.example:8080?reference=y",
        "http://a.example/#?a=1": "a.example",
        "http://a.example/" + "x" * 200_000: "a.example/" + "x" * 200_000,
        "http:///path": None,
    }
    rows = sorted(
        create_pages_df(spark, cases)
        .select("page_id", canonicalize_url(F.col("url")))
        .collect()
    )
    assert [url for _, url in rows] == list(cases.values())


def test_normalizes_percent_encoding_and_dot_segments(spark):
    cases = {
        "/%61d%2d1%7E?%71=%41": "/ad-1~?q=A",
        "/é 😀?q=ü": "/%C3%A9%20%F0%9F%98%80?q=%C3%BC",
        "/%c3%a9%20%f0%9f%98%80?q=%c3%bc": "/%C3%A9%20%F0%9F%98%80?q=%C3%BC",
        "/a%2fb%e9%2561?x=1%262+3": "/a%2Fb%E9%2561?x=1%262+3",
        "/100%/%zz%4?%75tm_source=x": "/100%/%zz%4",
        "/a/./b/../../c/%2e%2E/d/.": "/d",
        "/../../a//../b": "/a/b",
        "/.a/.../b..": "/.a/.../b..",
        "/a/..": "",
        "/x/.." * 20_000 + "/%61": "/a",
    }
    pages_df = create_pages_df(spark, [f"http://a.example{suffix}" for suffix in cases])
    rows = sorted(pages_df.select("page_id", canonicalize_url(F.col("url"))).collect())
    assert [url for _, url in rows] == [
        f"a.example{suffix}" for suffix in cases.values()
    ]


def test_blocklist_matches_equivalent_urls(spark):
    paths = ["/caf%C3%A9/ad", "/x/../café/%61d", "/café%2Fad"]
    pages_df = create_pages_df(spark, [f"http://a.example{path}" for path in paths])
    rows = sorted(
        compute_url_verdicts(
            pages_df, create_pages_df(spark, ["http://a.example/café/ad"])
        ).collect()
    )
    assert [(row.path, row.verdict) for row in rows] == [
        *zip(paths, ["block", "block", "allow"])
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).selectExpr("id", "CAST(id AS string) AS key")
    bloom_filter = BlockedBloomFilter(keys_df.filter("id < 2000"), "key", blocks=63)
    candidate_ids = {
        row.id
        for row in bloom_filter.probe(keys_df, "key", "maybe").filter("maybe").collect()
    }
    assert candidate_ids >= set(range(2000)) and len(candidate_ids) < 2100


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    urls = [f"http://a.example/{i}" for i in range(3000)]
    skewed_df = create_pages_df(spark, urls + urls[:1] * 1500)
    flagged_df = flag_blocklisted(
        skewed_df, create_pages_df(spark, urls[::3]), max_blocks=1
    )
    expected = [(url, i % 3 == 0) for i, url in enumerate(urls)] + [
        (urls[0], True)
    ] * 1500
    assert sorted(flagged_df.select("url", "listed").collect()) == sorted(expected)


def test_handles_tied_rules_conflicting_columns_and_empty_input(spark):
    single_page_df = create_pages_df(spark, ["http://a.example/"])
    empty_df = create_pages_df(spark, [])
    rules = [UrlRule("block", "a.example"), UrlRule("allow", "a.example")]
    conflicting_df = add_conflicting_columns(
        single_page_df.union(single_page_df)
    ).withColumns({"host": F.lit(1), "listed": F.lit(1)})
    verdicts_df = apply_url_rules(
        conflicting_df.withColumn("page_id", F.lit(None).cast("bigint")),
        single_page_df,
        rules,
    )
    result_df = verdicts_df.select("host", "listed", "verdict")
    assert result_df.collect() == [("a.example", True, "block")] * 2
    assert_conflicting_columns_preserved(verdicts_df)
    assert_no_python_udfs(verdicts_df)
    assert apply_url_rules(single_page_df, empty_df, []).first().verdict == "allow"
    assert apply_url_rules(empty_df, single_page_df, rules).collect() == []
