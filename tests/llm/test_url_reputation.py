"""Tests for URL rules and host reputation. All hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiremarts.llm import url_reputation
from hiremarts.llm.page_outcomes import page_outcomes
from hiremarts.llm.queries import URL_RULES
from hiremarts.llm.url_reputation import beta_quantile, host_reputation, classify_urls
from hiremarts.session import create_small_dataframe
from tests.llm.corpus import collect_by_id, documents, add_dirty_data


def collect_url_verdicts(spark, urls, outcomes=(), odd=False) -> dict:
    pages = create_small_dataframe(
        spark, list(enumerate(urls)), "page_id bigint, url string"
    )
    labels = create_small_dataframe(
        spark, list(outcomes), "page_id bigint, bad boolean"
    )
    return collect_by_id(
        classify_urls(
            add_dirty_data(pages, "page_id", "url") if odd else pages, labels, URL_RULES
        )
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    long_path = "/de/\n" + "a" * 100_000
    cases = {
        "https://WWW.Example.NET/en/1?x=/de/#y": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://example.net?next=http://example.com/de/": (
            "example.net",
            "",
            None,
            "allow",
        ),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        f"x://É.example.com{long_path}": (
            "É.example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_url_verdicts(
        spark,
        cases,
        [(0, None), (None, True), (1, True), (1, False), (99, True)],
        odd=True,
    )
    assert [row[1:5] for _, row in sorted(actual.items())] == list(cases.values())


def test_blocks_only_high_confidence_bad_hosts(spark):
    hosts = {f"www.site{i}.com": (40, 2) for i in range(12)}
    hosts |= {f"h{i}.farm.com": (40, 38) for i in range(6)}
    hosts |= {
        "new.farm.com": (0, 0),
        "unlucky.site0.com": (2, 2),
        "once.com": (1, 1),
        "unseen.org": (0, 0),
    }
    pages = [
        (host, i < bad if i < total else None)
        for host, (total, bad) in hosts.items()
        for i in range(total + 1)
    ]
    actual = collect_url_verdicts(
        spark,
        [f"http://{host}/" for host, _ in pages],
        enumerate(bad for _, bad in pages),
    )
    assert {row.host for row in actual.values() if row.verdict == "block"} == {
        host for host in hosts if ".farm" in host
    }


def test_groups_hosts_by_registered_domain(spark):
    domains = {
        "a.b.example.com": "example.com",
        "user@www.example.co.uk.:8080": "example.co.uk",
        "me.blogs.example": "me.blogs.example",
        "192.0.2.1:80": "192.0.2.1",
        "localhost": "localhost",
    }
    counts = create_small_dataframe(
        spark, [(host, 1, 0) for host in domains], "host string, n long, bad long"
    )
    assert (
        dict(
            host_reputation(counts, suffixes=["blogs.example"])
            .select("host", "domain")
            .collect()
        )
        == domains
    )


def test_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4000)
    rows = zip(
        (sizes % 7).tolist(),
        sizes.tolist(),
        rng.binomial(sizes, rng.beta(2, 6, 4000)).tolist(),
    )
    groups = create_small_dataframe(spark, list(rows), "domain long, n long, bad long")
    assert url_reputation._estimate_prior_strength(groups, "domain") == pytest.approx(
        8, rel=0.15
    )


def test_beta_quantile_approximates_empirical_quantile(spark):
    shapes = create_small_dataframe(
        spark,
        [(1.5, 9.0), (3.0, 3.0), (12.0, 2.0), (4000.0, 900.0)],
        "a double, b double",
    )
    for a, b, bound in shapes.withColumn(
        "bound", beta_quantile(F.col("a"), F.col("b"), 0.05)
    ).collect():
        assert bound == pytest.approx(
            np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05), abs=0.005
        )


def test_handles_empty_input(spark):
    assert collect_url_verdicts(spark, []) == {}


def test_page_inherits_label_from_extracted_document(spark):
    htmls = [
        "<h1>T</h1><p>a &amp; b<p><b>c",
        "<p>fine</p><footer>x</footer>",
        "<p>unsure",
        "<p>other",
        None,
    ]
    pages = create_small_dataframe(
        spark, list(enumerate(htmls)), "page_id long, html string"
    )
    docs = documents(
        spark, {10: "a & b\nc", 11: "a & b c", 12: "fine", 13: "unsure", 14: None}
    )
    labels = [(10, 1, 0), (11, None, 1), (12, 1, 0), (13, 1, None), (14, 0, 0)]
    outcomes = page_outcomes(
        pages,
        docs,
        create_small_dataframe(spark, labels, "doc_id long, quality int, toxic int"),
    )
    assert dict(outcomes.collect()) == {0: True, 1: False}
