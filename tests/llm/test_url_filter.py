"""All sites and pages in these tests are synthetic."""

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from martkeeper.llm import duckdb_sql, queries, url_filter, urls
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, table, write_parquet

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def rules(spark):
    return spark.sql(queries.URL_RULES)


def make_canonical_link(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, rules, tmp_path):
    cases = {
        "HTTPS://A.Example.NET/en/X?q=/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://bare.net?x=/": ("bare.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
        "a://example.com/de/b://org/fr/": (
            "example.com",
            "/de/b://org/fr/",
            "example.com/de/",
            "block",
        ),
        f"http://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(n, url, None) for n, url in enumerate(cases)]
    pages_df = with_conflicting_columns(table(spark, PAGES_SCHEMA, rows * 2))
    verdicts_df = url_filter.filter_urls(pages_df, rules).drop("alias_rule")
    assert_rows_equal(
        verdicts_df, [(n, *expected) for n, expected in enumerate(cases.values())] * 2
    )
    assert url_filter.filter_urls(pages_df.limit(0), rules.limit(0)).isEmpty()

    write_parquet(tmp_path / "pages.parquet", PAGES_SCHEMA, rows * 2)
    assert_matches_sql(verdicts_df, duckdb_sql.URL_RULE_VERDICTS, str(tmp_path))


def test_ties_resolve_to_allow_and_invalid_rules_are_ignored(spark):
    rule_rows = [
        ("A.test", "/x", "block"),
        ("a.test", "/x", "allow"),
        ("test", "/xyz", "block"),
        (None, "/", "block"),
    ]
    rule_rows += [
        ("a.test", None, "block"),
        ("a.test", "/xyz", "maybe"),
        ("", "", "block"),
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, [(1, "http://a.test/xyz", None), (2, None, None)]
    )
    result_df = url_filter.with_matching_rule(
        pages_df, table(spark, "host string, path string, action string", rule_rows)
    )
    assert collect_by_id(result_df, "rule", "action") == [
        ("a.test/x", "allow"),
        (None, None),
    ]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, rules, many_partitions
):
    cases = [
        ("http://a.test/1", make_canonical_link("https://uncrawled.net/"), "block"),
        ("https://A.test:443/1?utm_source=x#top", None, "block"),
        ("http://a.test/1?page=2", None, "allow"),
        (
            "http://a.test/d/2",
            "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='../1'\">",
            "block",
        ),
        ("http://example.net/en/", make_canonical_link("//a.test/d/2"), "allow"),
        (
            "http://b.test/",
            "<p>filler" * 100_000 + make_canonical_link("http://example.net/en/"),
            "block",
        ),
        (
            "http://c.test/",
            f"<!-- {make_canonical_link('http://x.net/')} --><script>{make_canonical_link('http://x.net/')}",
            "allow",
        ),
        (
            "http://c.test/a",
            make_canonical_link("b")
            + '<link rel="not-canonical" href="http://x.net/">',
            "allow",
        ),
        ("http://c.test/b", make_canonical_link("a"), "allow"),
        ("http://example.com/de/", make_canonical_link("http://hub.test/"), "block"),
        (None, make_canonical_link("http://x.net/"), "allow"),
        ("http://hop.test/0", None, "block"),
        *(
            (f"http://spoke.test/{n}", make_canonical_link("http://hub.test"), "block")
            for n in range(200)
        ),
    ]
    redirect_rows = [
        (f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(20)
    ]
    redirect_rows += [("http://hop.test/20", "http://y.net/"), (None, "")]
    redirects_df = table(spark, "source string, target string", redirect_rows)
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    results = collect_by_id(
        url_filter.filter_urls(pages_df, rules, redirects_df), "verdict", "alias_rule"
    )
    assert [verdict for verdict, _ in results] == [verdict for *_, verdict in cases]
    assert (results[0][1], results[9][1], results[-1][1]) == (
        "net/",
        None,
        "example.com/de/",
    )


def test_resolve_url_matches_urljoin(spark):
    base_url = "http://a.test/b/c/d?q"
    references = (
        "g ./g/ /g //h.test/g ?y ../g?x=/../y ../.. ../../../g . g/./h/../i ..g".split()
    )
    references_df = table(
        spark,
        "n int, reference string",
        enumerate([*references, "", "#top", "mailto:x"]),
    )
    resolved_urls = collect_by_id(
        references_df.withColumn(
            "url", urls.resolve_url(F.lit(base_url), F.col("reference"))
        ),
        "url",
    )
    assert resolved_urls == [
        *(urljoin(base_url, reference) for reference in references),
        None,
        None,
        None,
    ]


def test_query_matches_duckdb_on_sample_data_without_aliases(spark, sample):
    assert_matches_sql(
        queries.url_verdicts(spark, sample).drop("alias_rule"),
        duckdb_sql.URL_RULE_VERDICTS,
        sample,
    )
