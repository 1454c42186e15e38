"""Tests for URL filter rules and the path template tree using synthetic URLs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quoteloom.llm import queries
from quoteloom.llm.url_filters import UrlRule, filter_urls, is_junk_page
from quoteloom.llm.url_templates import TreeSettings
from tests.compare import collect_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    get_executed_plan,
    prose,
    add_conflicting_columns,
    words,
)
from tests.samples import create_df

PAGE_SCHEMA = "page_id bigint, url string, spam boolean"


def test_longest_matching_rule_applies_to_host_and_subdomains(spark):
    long_path = "/en" + "/x" * 50_000
    cases = [
        (
            "a://WWW.Example.com/en/?/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/#x",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        ("ftp://net/es/a://b", "net", "/es/a://b", "net/es/", "block"),
        ("http://É.net:80/fr/\n", "É.net:80", "/fr/\n", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(i, case[0], None) for i, case in enumerate(cases)] + [
        (None, None, None)
    ] * 2
    pages_df = add_conflicting_columns(
        create_df(spark, rows, PAGE_SCHEMA), "host", "template", "shape", "verdict"
    )
    verdicts_df = filter_urls(
        pages_df, F.col("spam"), queries.URL_RULES, TreeSettings(max_depth=2)
    )
    assert (
        collect_sorted_by_id(verdicts_df, "url", "host", "path", "rule", "verdict")
        == cases + cases[-1:] * 2
    )


def test_templates_generalise_merge_and_block_spam_paths(spark):
    labelled_paths = [(f"/tag/{word}/feed", True) for word in sorted(set(words(1, 30)))]
    labelled_paths += [
        (f"/{segment}/{i}.html", i == 0)
        for segment in ("blog", "news")
        for i in range(40)
    ]
    labelled_paths += [
        (f"/{segment}/{i}", True) for segment in ("ads", "promo") for i in range(5)
    ]
    labelled_paths += [
        ("/once", True),
        *((f"/mixed/{i}", i % 2 == 0) for i in range(20)),
    ]
    expected = {
        "a.org/tag/unseen/feed": ("/{ads..tag}/*/feed", "block"),
        "a.org/ads/3f2a9c1e-77aa-4bcd": ("/{ads..tag}/*", "block"),
        "a.org/news/777.html": ("/{blog..news}/*.html", "allow"),
        "a.org/mixed/99/": ("/mixed/*", "allow"),
        "a.org/once": ("/once", "allow"),
        "b.org/tag/unseen/feed": ("/tag/unseen/feed", "allow"),
    }
    rows = [(f"http://{url}", None) for url in expected]
    rows += [(f"http://a.org{path}", is_spam) for path, is_spam in labelled_paths]
    pages_df = create_df(spark, [(i, *row) for i, row in enumerate(rows)], PAGE_SCHEMA)
    actual = collect_sorted_by_id(
        filter_urls(pages_df, F.col("spam")), "template", "verdict", "purity"
    )
    assert dict(zip(expected, (row[:2] for row in actual))) == expected
    overall_spam_rate = sum(is_spam for _, is_spam in labelled_paths) / len(
        labelled_paths
    )
    assert actual[1][2] == pytest.approx((10 + 2 * overall_spam_rate) / 12)


def test_classifies_all_sample_pages_without_rescanning_html(spark, corpus_dir):
    result_df = queries.url_verdicts(spark, corpus_dir)
    assert "html" not in get_executed_plan(
        result_df
    ) and "Python" not in get_executed_plan(result_df)
    assert collect_sorted_by_id(result_df, "page_id") == list(range(250))


def test_flags_low_text_and_symbol_heavy_pages_as_junk(spark):
    pages = [
        f"<p>{prose(1)}</p>",
        f"<script>{prose(1)}</script><p>Hi",
        "<p>win$$$ " * 99,
        None,
    ]
    pages_df = create_df(spark, [(html,) for html in pages], "html string")
    result_df = pages_df.select(is_junk_page(F.col("html")))
    assert collect_rows(result_df) == [(False,), (True,), (True,), (None,)]


def test_empty_input_returns_no_verdicts_and_invalid_rule_verdict_raises(spark):
    pages_df = create_df(spark, [], PAGE_SCHEMA)
    assert filter_urls(pages_df, F.col("spam")).isEmpty()
    with pytest.raises(ValueError):
        filter_urls(pages_df, F.col("spam"), [UrlRule("deny", "org")])
