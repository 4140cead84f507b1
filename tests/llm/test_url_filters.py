"""Tests for URL rules and the learned template tree. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df, collect_sorted_rows
from tillmark.llm.queries import URL_RULES
from tillmark.llm.url_filters import Rule, looks_like_junk, with_url_verdicts

PAGE_SCHEMA = "url string, spam boolean"


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.com/en/a?x=/1#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/en/b", "example.com", "/en/b", "example.com/en/", "block"),
        ("http://example.com/en/b", "example.com", "/en/b", "example.com/en/", "block"),
        ("http://example.com/EN/b", "example.com", "/EN/b", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        (
            "ftp://É.example.NET/fr/1\n2",
            "É.example.net",
            "/fr/1\n2",
            "net/fr/",
            "block",
        ),
        (
            "http://example.org" + "/a" * 20_000,
            "example.org",
            "/a" * 20_000,
            None,
            "allow",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, [(row[0], None) for row in expected])
    ).withColumn("Verdict", lit(1))
    verdicts_df = with_url_verdicts(pages, col("spam"), URL_RULES, depth=2)
    assert_rows(verdicts_df.select("url", "host", "path", "rule", "verdict"), expected)
    assert {
        (junk, round(purity, 9))
        for junk, purity in collect_sorted_rows(verdicts_df, "junk", "junk_purity")
    } == {("mine", 0.1)}


def test_templates_generalise_merge_and_reject_by_purity(spark, many_tasks):
    shop_url = "https://shop.example.org"
    labelled = [(f"{shop_url}/tag/{'x' * n}/{n}", True) for n in range(1, 41)]
    labelled += [
        (f"{shop_url}/docs/{topic}/{n}.html", n == 0)
        for topic in ("api", "guide", "faq")
        for n in range(20)
    ]
    labelled += [("https://new.example.org/tag/x/1", True)]
    labelled += [
        (f"https://blog.example.org/tag/{'x' * n}/{n}", False) for n in range(1, 11)
    ]
    expected = {
        f"{shop_url}/tag/unseen/777": ("/tag/*/{n}", "block"),
        f"{shop_url}/tag/excepted/1": ("/tag/*/{n}", "allow"),
        f"{shop_url}/docs/news/5.html": ("/docs/*/{n}.html", "allow"),
        "https://blog.example.org/tag/unseen/3": ("/tag/*/{n}", "allow"),
        "https://new.example.org/tag/x/2": ("/*/*/*", "allow"),
    }
    pages = make_df(spark, PAGE_SCHEMA, labelled + [(url, None) for url in expected])
    verdicts_df = with_url_verdicts(
        pages, col("spam"), [Rule("allow", "shop.example.org", "/tag/excepted/")]
    )
    rows_by_url = {row.url: row for row in verdicts_df.filter("spam IS NULL").collect()}
    assert {
        url: (row.template, row.verdict) for url, row in rows_by_url.items()
    } == expected
    host_purity = (43 + 4 * 0.1) / (100 + 4)
    assert rows_by_url[f"{shop_url}/tag/unseen/777"].junk_purity == pytest.approx(
        (40 + 4 * host_purity) / (40 + 4)
    )


def test_templates_distinguish_branches_at_any_depth(spark):
    prefix, deep_subpath = "/a" * 7, "/b" * 300
    branches = {
        f"{prefix}/ads": True,
        f"{prefix}/site{deep_subpath}/ads": True,
        f"{prefix}/site{deep_subpath}/docs": False,
    }
    rows = [
        (f"https://example.org{path}/x/{n}", spam, path)
        for path, spam in branches.items()
        for n in range(30)
    ]
    verdicts_df = with_url_verdicts(
        make_df(spark, PAGE_SCHEMA, [row[:2] for row in rows]), col("spam")
    )
    expected = [
        (url, f"{path}/**", "block" if spam else "allow") for url, spam, path in rows
    ]
    assert_rows(verdicts_df.select("url", "template", "verdict"), expected)


def test_weak_label_uses_only_visible_text(spark):
    words = "word " * 30
    pages = [
        (
            f"<!DOCTYPE html><p>{words}</p><script>a || !b || !c || !d</script><!-- !!!!!!! -->",
            False,
        ),
        (f"<p>few words</p><STYLE>{words}</style>", True),
        ("<p>" + "BUY!! " * 30, True),
        ("", True),
        (None, None),
    ]
    labelled_df = make_df(spark, "html string, junk boolean", pages).withColumn(
        "junk", looks_like_junk(col("html"))
    )
    assert_rows(labelled_df, pages)
