"""Tests for URL rules, page alias extraction and block propagation across aliases. All URLs are synthetic."""

from urllib.parse import urljoin

from pyspark.sql.functions import col

from cardworth.llm import jobs, jobs_sql, urls
from cardworth.llm.url_filters import (
    apply_url_rules,
    extract_page_aliases,
    create_rules_df,
)
from cardworth.runtime import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.helpers import (
    collect_by_key,
    get_physical_plan,
    query_rows,
    with_conflicting_columns,
)


def judged(spark, page_rows, rules, aliases=()):
    pages_df = with_conflicting_columns(
        create_local_df(spark, page_rows, "page_id bigint, url string")
    )
    return apply_url_rules(
        pages_df,
        create_rules_df(spark, rules),
        create_local_df(spark, aliases, "source string, target string"),
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, either_join):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/A?q=/#f": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "x://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "x://example.org/en/19#2": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://example.org?/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/y://b.org/": ("É.com", "/de/y://b.org/", "com/de/", "block"),
        "://com/de": ("com", "/de", None, "allow"),
        f"x://{'a.' * 20_000}com/de/\n": (
            "a." * 20_000 + "com",
            "/de/\n",
            "com/de/",
            "block",
        ),
        "x://tie.test/a": ("tie.test", "/a", "tie.test", "allow"),
    }
    tied_rules = [("block", "tie.test", ""), ("allow", "TIE.test", None)]
    rules = [*jobs.URL_RULES * 2, *tied_rules]
    rules += [
        ("block", None, "/"),
        ("block", "", ""),
        ("maybe", "org", ""),
        (None, "com", ""),
    ]
    rows_by_id = collect_by_key(judged(spark, enumerate(cases), rules), "page_id")
    assert [
        tuple(rows_by_id[page_id].values())[1:5] for page_id in range(len(cases))
    ] == list(cases.values())


def test_blocks_propagate_across_aliases_and_stop_at_allow_rules(spark, either_join):
    rules = [("block", "bad.test", ""), ("allow", "good.test", "")]
    aliases = [(f"http://hop.test/{n}", f"/{n + 1}") for n in range(12)] + [
        ("http://hop.test/12", "//bad.test")
    ]
    aliases += [(f"http://fan.test/{n}", "https://HOP.test/3#top") for n in range(200)]
    aliases += [
        ("http://bad.test/", "http://good.test/"),
        ("http://friend.test/", "http://good.test/"),
    ]
    aliases += [
        ("http://bad.test/old", "http://moved.test/"),
        ("http://a.test/", "http://b.test/"),
    ] * 2
    aliases += [
        ("http://b.test/", "http://a.test/"),
        ("http://a.test/", "#self"),
        (None, "//bad.test"),
        ("x", None),
    ]
    expected = {
        "https://hop.test/0": ("block", "bad.test/"),
        "http://fan.test/77": ("block", "bad.test/"),
        "http://moved.test": ("block", "bad.test/old"),
        "http://bad.test/": ("block", None),
        "http://hop.test/0?other": ("allow", None),
        "http://good.test/": ("allow", None),
        "http://friend.test/": ("allow", None),
        "http://a.test/": ("allow", None),
    }
    result_df = judged(spark, enumerate(expected), rules, aliases)
    rows_by_id = collect_by_key(result_df, "page_id")
    assert [
        (rows_by_id[page_id]["verdict"], rows_by_id[page_id]["blocked_alias"])
        for page_id in sorted(rows_by_id)
    ] == list(expected.values())
    assert "Python" not in get_physical_plan(result_df)


def test_preserves_duplicate_rows_and_handles_empty_tables(spark):
    duplicates_df = judged(spark, [(None, "http://a.test/")] * 2, [])
    assert duplicates_df.collect() == [(None, "a.test", "/", None, "allow", None)] * 2
    assert judged(spark, [], jobs.URL_RULES).count() == 0


def test_extracts_canonical_and_meta_refresh_aliases(spark):
    cases = {
        '<LINK REL="Canonical" HREF="https://a.test/?x=1&amp;y=2">': [
            "https://a.test/?x=1&y=2"
        ],
        "<link\nhref='/b' rel='alternate canonical' /><link rel=canonical href=c.html>": [
            "/b",
            "c.html",
        ],
        """<meta content="0; URL='/d'" http-equiv=Refresh><meta http-equiv="refresh" content="30">""": [
            "/d"
        ],
        '<link rel="stylesheet" href="/canonical"><a rel="canonical" href="/e"><link rel="canonical">': [],
        '<!-- <link rel="canonical" href="/f"> --><script>"<link rel=canonical href=/g>"</script>': [],
        "<p>text</p>" * 100_000 + "<link rel=canonical href=/last><script>": ["/last"],
        None: [],
    }
    aliases = extract_page_aliases(
        create_local_df(spark, enumerate(cases), "url int, html string")
    ).collect()
    assert [
        [target for source, target in aliases if source == page_id]
        for page_id in range(len(cases))
    ] == list(cases.values())


def test_resolve_url_matches_urljoin(spark):
    bases = ["https://a.test/b/c/d?q=1", "https://a.test", "https://a.test/b/"]
    references = ["e", "./e", "../e?x=../y", "../../../e", "/e/./f/../g"]
    references += ["//other.test/e", "?p=2", "..", "e/.", "ftp://x/"]
    pairs_df = create_local_df(
        spark,
        [(base, ref) for base in bases for ref in references],
        "base string, reference string",
    )
    for base, reference, resolved in pairs_df.select(
        "*", urls.resolve_url(col("base"), col("reference"))
    ).collect():
        assert resolved == urljoin(base, reference)


def test_crawl_without_aliases_matches_reference_sql(spark, medium):
    matches = query_rows(medium, "pages", jobs_sql.URL_RULE_MATCHES_SQL)
    expected = [
        row | {"verdict": row["verdict"] or "allow", "blocked_alias": None}
        for row in matches
    ]
    assert_same_rows(jobs.evaluate_url_rules(spark, medium), expected)
