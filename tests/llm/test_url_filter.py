"""Test URL canonicalization, the Bloom filter, and URL filtering by rules and blocklist."""

import pytest
from pyspark.sql.functions import col, count_if, expr

from carelake.llm.bloom import BlockedBloomFilter
from carelake.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from carelake.llm.urls import canonical_url, extract_host, extract_path
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns


def make_urls_df(spark, urls):
    return make_df(spark, zip(urls), "url string")


def test_extracts_host_and_path(spark):
    expected = [
        ("HTTP://Ä.Example:80/A/b?c/d#e", "Ä.example:80", "/A/b"),
        ("http://a.example?x=http://b.example/", "a.example", ""),
        ("see\nhttp://a.example#/x", "a.example", ""),
        ("file:///etc", "", "/etc"),
        ("a.example/x", "", ""),
        (None, "", ""),
    ]
    input_df = make_urls_df(spark, [url for url, *_ in expected])
    assert_same_rows(
        input_df.select("url", extract_host("url"), extract_path("url")), expected
    )


def test_canonicalizes_urls(spark):
    # The user name and password are dummy test credentials.
    expected = {
        "HTTPS://user:word@A.Example.:443": "a.example/",
        "http://a.example:8080//x/./y/../Z/#top": "a.example:8080/x/Z",
        "http://a.example/../%7euser/%c3%a9%2f%zz%": "a.example/~user/%C3%A9%2F%zz%",
        "http://a.example/?b=2&utm_source=x&&a=%41&GCLID=1": "a.example/?a=A&b=2",
        "http://a.example/x?utm_medium=y": "a.example/x",
        "a.example/x": None,
        None: None,
    }
    assert (
        dict(collect_rows(make_urls_df(spark, expected), "url", canonical_url("url")))
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(120_000).selectExpr(
        "id < 20000 AS member", "concat('k', id) AS key"
    )
    bloom = BlockedBloomFilter.of(keys_df.filter("member"), "key")

    hits_by_membership = dict(
        collect_rows(
            bloom.test(keys_df, "key", "hit").groupBy("member").agg(count_if("hit"))
        )
    )

    assert hits_by_membership[True] == 20_000 and 0 < hits_by_membership[False] < 300
    assert BlockedBloomFilter.of(keys_df, "key", max_bytes=640).rows.count() == 10


@pytest.mark.parametrize("broadcast_bytes", [0, 2**24])
def test_join_removes_false_positives_of_saturated_bloom_filter(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("carelake.operators.skew.BROADCAST_BYTES", broadcast_bytes)
    numbers_df = spark.range(9000).selectExpr("IF(id < 6000, id, 0) AS number")
    input_df = numbers_df.withColumn("url", expr("concat('http://a.example/', number)"))
    blocklist_df = spark.range(0, 6000, 3).selectExpr(
        "concat('https://A.example/', id, '/#x') AS url"
    )

    result_df = filter_urls(
        with_conflicting_columns(input_df), blocklist_df, max_filter_bytes=64
    )

    assert_same_rows(
        result_df.groupBy(expr("number % 3 = 0"), "listed", "verdict").count(),
        [(True, True, BLOCK, 5000), (False, False, ALLOW, 4000)],
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    rules = [
        Rule(ALLOW, "example", "/"),
        Rule(BLOCK, "a.example", "/en/"),
        Rule(ALLOW, "www.a.example", "/en/"),
        Rule(ALLOW, "to.a.example", "/"),
    ]
    expected = [
        ("http://a.example/en/1", "a.example/en/", BLOCK),
        ("http://deep.WWW.a.example/en/", "www.a.example/en/", ALLOW),
        ("http://to.a.example/en/", "a.example/en/", BLOCK),
        ("http://nota.example/en/", "example/", ALLOW),
        ("http://a.example/EN/listed", "example/", ALLOW),
        ("http://a.example", None, ALLOW),
        ("http://b.test/listed", None, BLOCK),
    ]
    input_df = make_urls_df(spark, [url for url, *_ in expected])
    result_df = filter_urls(
        input_df, input_df.filter(col("url").endswith("listed")), rules
    )
    assert_same_rows(result_df.select("url", "rule", "verdict"), expected)


def test_handles_edge_cases_and_empty_input(spark):
    long_url = "http://a.example/" + "segment/" * 100_000
    blocklist_df = make_urls_df(spark, [None, "", "no host", long_url, long_url])
    rows = [(url, ALLOW) for url in (None, "", "no host", long_url + "y")] + [
        (long_url, BLOCK)
    ] * 2
    conflicting_columns = (
        "host",
        "path",
        "canonical_url",
        "listed",
        "rule",
        "verdict",
        "block",
        "words",
    )
    input_df = with_conflicting_columns(
        make_urls_df(spark, [url for url, _ in rows]), *conflicting_columns
    )

    assert_same_rows(filter_urls(input_df, blocklist_df).select("url", "verdict"), rows)
    assert filter_urls(input_df, make_urls_df(spark, [])).filter(
        "NOT listed"
    ).count() == len(rows)
    assert filter_urls(make_urls_df(spark, []), blocklist_df).collect() == []


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="maybe"):
        Rule("maybe", "a.example")
