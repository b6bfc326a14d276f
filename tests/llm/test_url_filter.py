"""Tests for the URL filter. All URLs and pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from martloom.llm import queries, recipe
from martloom.llm.url_filter import classify_urls, learn_templates, looks_like_spam
from tests.building import make_df
from tests.llm import brute_force, corpora
from tests.llm.corpora import collect_sorted_by_id

PAGES_SCHEMA = "page_id bigint, url string, bad boolean"


def run_url_filter(spark, labelled_urls, rules=()):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, *page) for page_id, page in enumerate(labelled_urls)],
    )
    pages_df = corpora.with_conflicting_columns(pages_df)
    return collect_sorted_by_id(
        classify_urls(pages_df, learn_templates(pages_df, F.col("bad")), rules),
        "page_id",
    )


def assert_rules_match_reference(rows, urls):
    for row, url in zip(rows, urls, strict=True):
        host, path, rule = brute_force.match_url_rule(url, recipe.URL_RULES)
        assert (row["host"], row["path"]) == (host, path)
        assert row["rule"] == (rule and rule.host + rule.path)
        assert row["verdict"] in ([rule.verdict] if rule else ["allow", "block"])


def test_rules_match_reference_on_edge_case_urls(spark):
    urls = [
        *[
            None,
            "",
            "example.net/en/",
            "://",
            "http://net",
            "http://net/",
            "http://internet/",
        ],
        *[
            "HTTP://WWW.Example.NET/en/a?x=/y#z",
            "http://example.net/EN/",
            "http://example.net/en",
        ],
        *[
            "http://myexample.net/en/",
            "http://a.example.com/de/\n1",
            "http://example.com?/de/",
        ],
        *["http://É.org/fr/", "http://org:80/fr/", "a://b/c://net/", "http://a.net#/"],
        *["http://example.com/de/"] * 2,
        "http://long.example/" + "a1/" * 20_000,
    ]
    rows = run_url_filter(spark, [(url, None) for url in urls], recipe.URL_RULES)
    assert_rules_match_reference(rows, urls)
    assert all(row["verdict"] == "allow" for row in rows if row["rule"] is None)
    corpora.assert_conflicting_columns_preserved(rows)


@pytest.mark.usefixtures("as_if_large")
def test_labels_propagate_to_pages_with_same_template(spark):
    host = "https://hot.example"
    sections = ["news", "sport", "arts", "cars", "food", "jobs"]
    labelled_urls = [
        *((f"{host}/{sections[n % 6]}/{n}.html", n % 25 == 0) for n in range(600)),
        *((f"{host}/offers/{n:x}abc9def0123/go", n % 20 > 0) for n in range(300)),
        *(
            (f"https://clean.example/offers/{n:x}abc9def0123/go", False)
            for n in range(20)
        ),
        ("https://lone.example/page", True),
    ]
    unlabelled_urls = [f"{host}/travel/7.html", f"{host}/offers/0123456789abcdef/go"]
    rows = run_url_filter(
        spark, [*labelled_urls, *((url, None) for url in unlabelled_urls)]
    )
    assert [(row["template"], row["verdict"]) for row in (rows[0], *rows[-4:])] == [
        ("/*/{n}.html", "allow"),
        ("/offers/{id}/go", "allow"),
        ("/page", "allow"),
        ("/*/{n}.html", "allow"),
        ("/offers/{id}/go", "block"),
    ]


def test_spam_detection_uses_only_visible_text(spark):
    pages = [
        "<p>Casino bonus</p>",
        "<a href='/casino'>a</a><script>porn()</script>",
        "a$$ b",
        None,
    ]
    pages_df = make_df(spark, "html string", [(page,) for page in pages])
    actual = pages_df.select(looks_like_spam(F.col("html"))).collect()
    assert [row[0] for row in actual] == [True, False, True, None]


def test_empty_input(spark):
    assert run_url_filter(spark, []) == []


def test_url_verdicts_on_sample_pages(spark, sample_tables):
    urls = [
        page["url"]
        for page in corpora.read_sorted_rows(sample_tables, "pages", "page_id")
    ]
    rows = collect_sorted_by_id(queries.url_verdicts(spark, sample_tables), "page_id")
    assert_rules_match_reference(rows, urls)
    template_verdicts = [row["verdict"] for row in rows if row["rule"] is None]
    assert template_verdicts.count("allow") > 0.8 * len(template_verdicts)
