import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemend.errors import PlanError
from tablemend.llm.duckdb_sql import PAGE_VERDICTS
from tablemend.llm.queries import URL_RULES, page_verdicts
from tablemend.llm.url_filter import GlobAutomaton, UrlRule, classify_urls
from tests.llm.support import (
    assert_colliding_columns_preserved,
    collect_column,
    get_final_plan,
    run_duckdb_query,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows


def make_pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def collect_judgements(spark, urls, rules=URL_RULES, **options):
    return list(
        map(
            tuple,
            collect_column(
                classify_urls(make_pages(spark, urls), rules, **options),
                "judgement",
                "page_id",
            ),
        )
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("aé*?#", max_size=6), max_size=40),
    st.lists(st.text("aé🙂#", max_size=6), max_size=20),
    st.integers(0, 130),
)
def test_automaton_matches_regex_across_machine_word_boundaries(
    patterns, texts, padding
):
    patterns = ["z" * padding + "z", *patterns]
    regexes = [
        pattern.replace("*", "[^#]*").replace("?", "[^#]") for pattern in patterns
    ]
    expected = [
        next((n for n, regex in enumerate(regexes) if re.fullmatch(regex, text)), -1)
        for text in texts
    ]
    automaton = GlobAutomaton([pattern.encode() for pattern in patterns])
    assert automaton.first_match(pa.array(texts, pa.string())).tolist() == expected


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    subdomain = "x" * 500_000
    cases = {
        "https://WWW.Example.NET/en/1?q=/de/#top": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.com/b.net/": ("a.com", "/b.net/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "x://É\n.org/fr/\ny://b.net/": (
            "É\n.org",
            "/fr/\ny://b.net/",
            "org/fr/",
            "allow",
        ),
        f"http://{subdomain}.example.com/de/": (
            f"{subdomain}.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "a.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_judgements(spark, cases) == list(cases.values())


def test_wildcards_tie_breaking_and_default_verdict(spark):
    rules = [
        UrlRule("allow", "ads?.io", "/*.js"),
        UrlRule("block", "ad??.io", "/*.js"),
        UrlRule("allow", "A.io:*"),
    ]
    rules += [UrlRule("allow", f"host{n}.io") for n in range(2000)]
    urls = [
        "http://cdn.adsé.io/x/y.json",
        "http://ads.io/y.js",
        "http://a.io:8080",
        "http://m.host1999.io/",
    ]
    expected = [
        ("ad??.io/*.js", "block"),
        (None, "block"),
        ("A.io:*", "allow"),
        ("host1999.io", "allow"),
    ]
    assert [
        row[2:] for row in collect_judgements(spark, urls, rules, default="block")
    ] == expected


def test_duplicate_rows_colliding_columns_and_empty_inputs(spark):
    pages = with_colliding_columns(make_pages(spark, ["http://a.net/"]))
    rows = classify_urls(pages.union(pages), URL_RULES).collect()
    assert [row.judgement.verdict for row in rows] == ["block", "block"]
    assert_colliding_columns_preserved(rows)
    assert collect_judgements(spark, []) == []
    assert collect_judgements(spark, ["http://a.net/"], []) == [
        ("a.net", "/", None, "allow")
    ]
    with pytest.raises(PlanError):
        UrlRule("deny", "a.net")
    with pytest.raises(PlanError, match="max_states=10"):
        classify_urls(pages, URL_RULES, max_states=10)


def test_query_matches_sql_in_one_scan(spark, medium_tables):
    columns, expected = run_duckdb_query(medium_tables, PAGE_VERDICTS)
    result = page_verdicts(spark, medium_tables)
    assert (result.columns, collect_sorted_rows(result)) == (columns, sorted(expected))
    plan = get_final_plan(result)
    assert plan.count("apply(") == 1 and "Exchange" not in plan
