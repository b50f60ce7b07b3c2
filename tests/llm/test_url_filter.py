import pytest

from pageloom.llm.url_filter import UrlRule, canonicalize_url, classify_urls
from pageloom.storage import create_local_df
from tests.llm.corpus import collect_multiset, with_conflicting_columns

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "org", "/fr/"),
]


def make_urls_df(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url STRING")


def test_canonicalizes_urls(spark):
    expected = {
        " HTTPS://me@WWW.Example.COM.:443/a/./b/../%7Ec//?z=1&utm_source=x&a=%2f#top": "example.com/a/~c?a=%2F&z=1",
        "http://example.com": "example.com",
        "example.com/": "example.com",
        "http://example.com:8080/../A%zz%": "example.com:8080/A%zz%",
        "http://example.com?next=http://example.org/": "example.com?next=http://example.org/",
        "": "",
        None: None,
    }
    urls_df = make_urls_df(spark, expected)
    assert (
        dict(urls_df.select("url", canonicalize_url(urls_df.url)).collect()) == expected
    )


def test_longest_matching_rule_takes_precedence_with_blocklist_fallback(spark):
    long_path = "/" + "x" * 200_000
    expected = [
        (
            "https://A.Example.NET/en/1?q",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            True,
            "allow",
        ),
        (
            "https://badexample.net/en/1",
            "badexample.net",
            "/en/1",
            "net/",
            False,
            "block",
        ),
        ("https://example.net", "example.net", "", None, False, "allow"),
        ("https://example.net:80/x", "example.net:80", "/x", None, False, "allow"),
        ("https://Ü.org/FR/#/fr/", "Ü.org", "/FR/", None, False, "allow"),
        (
            "https://www.example.com/bad/#x",
            "www.example.com",
            "/bad/",
            None,
            True,
            "block",
        ),
        (
            "https://www.example.com/bad/#x",
            "www.example.com",
            "/bad/",
            None,
            True,
            "block",
        ),
        (
            f"https://example.com{long_path}",
            "example.com",
            long_path,
            None,
            False,
            "allow",
        ),
        ("example.com/bad", "", "", None, False, "allow"),
        ("", "", "", None, False, "allow"),
        (None, "", "", None, False, "allow"),
    ]
    blocklist_df = make_urls_df(
        spark,
        ["example.com/bad", "http://example.com/bad", "a.example.net/en/1?q", "", None],
    )
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [row[0] for row in expected])
    )
    classified_df = classify_urls(
        pages_df.withColumn("Verdict", pages_df.url), blocklist_df, RULES
    )
    assert classified_df.columns == [
        *pages_df.columns,
        "host",
        "path",
        "rule",
        "listed",
        "verdict",
    ]
    assert sorted(
        collect_multiset(classified_df, "url", *classified_df.columns[-5:]).elements(),
        key=str,
    ) == sorted(expected, key=str)


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_result_is_exact_with_saturated_filter(spark, max_filter_bytes):
    pages_df = spark.range(6000).selectExpr(
        "id", "concat('https://example.com/', id) AS url"
    )
    classified_df = classify_urls(
        pages_df,
        pages_df.filter("id % 3 = 0").select("url"),
        max_filter_bytes=max_filter_bytes,
    )
    assert collect_multiset(classified_df.selectExpr("id % 3 = 0", "verdict")) == {
        (True, "block"): 2000,
        (False, "allow"): 4000,
    }


def test_empty_tables(spark):
    assert collect_multiset(
        classify_urls(
            make_urls_df(spark, ["http://example.com/"]), make_urls_df(spark, [])
        ),
        "verdict",
    ) == {("allow",): 1}
    assert (
        classify_urls(
            make_urls_df(spark, []), make_urls_df(spark, ["example.com"]), RULES
        ).count()
        == 0
    )
