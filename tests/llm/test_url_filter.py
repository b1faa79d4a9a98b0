"""Tests for URL filtering and host reputation. All URLs are synthetic."""

import re

import numpy as np
import pytest

from commitsift.llm import url_filter
from commitsift.llm.page_outcomes import label_pages
from commitsift.llm.queries import URL_RULES, url_verdicts
from commitsift.llm.url_filter import Rule, host_reputation, classify_urls
from tests.llm.support import collect_by_id, make_corpus_df, frame

OUTCOMES_SCHEMA = "url string, is_bad boolean"

# Page counts per host: (bad, good, unlabelled).
HOSTS = {
    **{f"s{i}.spam.example": (18, 2, 0) for i in range(6)},
    **{f"www.site{i}.example": (1, 19, 3) for i in range(20)},
    "new.spam.example": (0, 0, 1),
    "new.site0.example": (1, 0, 0),
    "lone.example": (1, 0, 0),
    "proven.example": (60, 5, 0),
    "shop.example.co.uk": (0, 1, 0),
    "192.0.2.1": (0, 1, 0),
}


def apply_url_rules(url: str | None) -> dict:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    host_rules = [rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    result = {"host": host, "path": path, "rule": rule and rule.host + rule.path}
    return result | ({"verdict": rule.verdict} if rule else {})


@pytest.fixture(scope="module")
def reputation(spark):
    rows = [
        (f"https://{host}/page", is_bad)
        for host, counts in HOSTS.items()
        for is_bad, count in zip((True, False, None), counts)
        for _ in range(count)
    ]
    return host_reputation(
        frame(spark, [*rows, (None, True), ("no address", None)], OUTCOMES_SCHEMA)
    )


def test_classifies_urls_by_host_and_domain_reputation(spark, reputation):
    expected = {
        "http://s0.spam.example/": "block",
        "http://user@S0.spam.example.:8080/": "block",
        "http://new.spam.example/": "block",
        "http://proven.example/": "block",
        "http://proven.example/pardoned": "allow",
        "http://lone.example/": "allow",
        "http://new.site0.example/": "allow",
        "http://www.site1.example/": "allow",
        "http://unknown.example/": "allow",
        None: "allow",
    }
    rows = [(url, "clashes", "clashes") for url in expected]
    pages_df = frame(spark, rows, "url string, host string, lower_bound string")
    classified_df = classify_urls(
        pages_df, reputation, [Rule("allow", "proven.example", "/p")]
    )
    assert dict(classified_df.select("url", "verdict").collect()) == expected


def test_domain_hierarchy_and_credible_intervals(reputation):
    actual = collect_by_id(reputation, "host")
    assert actual.keys() == {*HOSTS, ""}
    assert actual["shop.example.co.uk"]["domain"] == "example.co.uk"
    assert actual["192.0.2.1"]["domain"] == "192.0.2.1"
    assert all(
        0 < row["lower_bound"] < row["bad_rate"] < row["upper_bound"] < 1
        for row in actual.values()
    )
    assert (
        actual["new.site0.example"]["bad_rate"]
        < actual["lone.example"]["bad_rate"]
        < 0.8
    )
    posterior_samples = np.random.default_rng(0).beta(60.3, 5.7, 100_000)
    bounds = [
        actual["proven.example"][column] for column in ("lower_bound", "upper_bound")
    ]
    assert bounds == pytest.approx(
        np.quantile(posterior_samples, [0.05, 0.95]), abs=0.02
    )


def test_estimates_beta_binomial_overdispersion(spark):
    rng = np.random.default_rng(1)
    page_counts = rng.integers(1, 60, 3_000)
    bad_counts = rng.binomial(page_counts, rng.beta(1, 4, 3_000))
    counts_df = frame(
        spark, list(zip(bad_counts, page_counts)), "bad bigint, seen bigint"
    )
    assert url_filter._estimate_overdispersion(counts_df, []) == pytest.approx(
        1 / 6, abs=0.02
    )


def test_applies_rules_to_edge_case_urls_without_labels(spark):
    urls = [
        *(None, "", "example.org/es/", "://", "x://org", "x://org/", "x://notorg/"),
        *("x://É.ORG/Es/", "x://a.example.org/es/1", "x://badexample.org/es/"),
        "x://example.org/en/12?y://b.com/de/",
        *(
            "x://example.org:80/es/",
            "x://b.com?/de/",
            "x://b.com/de/#z",
            "a\nb://b.com/fr/\n",
        ),
    ]
    pages_df = frame(spark, [(url, None) for url in urls * 2], OUTCOMES_SCHEMA)
    classified_rows = classify_urls(
        pages_df, host_reputation(pages_df), URL_RULES
    ).collect()
    assert len(classified_rows) == 2 * len(urls)
    for row in classified_rows:
        assert (
            {"verdict": "allow"} | apply_url_rules(row.url)
        ).items() <= row.asDict().items()


def test_empty_input(spark):
    pages_df = frame(spark, [], OUTCOMES_SCHEMA)
    assert classify_urls(pages_df, host_reputation(pages_df)).collect() == []


def test_pages_inherit_labels_from_matching_documents(spark):
    docs_df = make_corpus_df(
        spark, ["good\ntext", "poor text", "rude text", "unrated", "", None]
    )
    labels = [(0, 1, 0), (1, 0, None), (2, 1, 1), (3, None, None), (4, 0, 0), (5, 0, 0)]
    html_pages = [
        "<h1>Title</h1><p>good<p>text",
        "poor text",
        "<p>rude  text",
        "unrated",
        "new",
        None,
    ]
    labelled_pages_df = label_pages(
        frame(spark, list(zip("abcdef", html_pages)), "url string, html string"),
        docs_df,
        frame(spark, labels, "doc_id bigint, quality int, toxic int"),
    )
    assert [row.is_bad for row in sorted(labelled_pages_df.collect())] == [
        False,
        True,
        True,
        *[None] * 3,
    ]


def test_query_applies_rules_and_falls_back_to_reputation(spark, sample_dir, sample):
    actual = collect_by_id(url_verdicts(spark, sample_dir), "page_id")
    assert len(actual) == len(sample("pages"))
    for page in sample("pages"):
        row = actual[page["page_id"]]
        reputation_verdict = {
            "verdict": "block" if row["lower_bound"] > 0.3 else "allow"
        }
        assert (
            reputation_verdict | apply_url_rules(page["url"])
        ).items() <= row.items()
