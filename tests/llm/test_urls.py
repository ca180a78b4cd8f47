"""Tests for URL rules, and host reputation against exact PageRank. All hosts are fictional."""

import random

import numpy as np
import pytest

from tailrace.llm import urls
from tailrace.llm.queries import URL_RULES
from tests.builders import values
from tests.llm.corpus import documents, with_conflicting_columns

PAGE_SCHEMA = "page_id LONG, url STRING, html STRING"


def page(page_id, host, *target_hosts):
    return (
        page_id,
        f"https://{host}/",
        "".join(f'<a href="//{host}/x">x</a>' for host in target_hosts),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Shop.COM/a?b#c": ("shop.com", "/a", "com/", "allow"),
        "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.net/fr/?to=http://b.com/": ("a.net", "/fr/", "net/fr/", "block"),
        "http://b.net/fr": ("b.net", "/fr", None, "allow"),
        "http://Ü.com?x=/en/": ("Ü.com", "", None, "allow"),
        "http://casino.org/": ("casino.org", "/", None, "block"),
        "http://occasinos.org/": ("occasinos.org", "/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = documents(
        spark, [(n, url, None) for n, url in enumerate(cases)], PAGE_SCHEMA
    )
    assert [row[1:5] for row in values(urls.classify_urls(pages_df, URL_RULES))] == [
        *cases.values()
    ]


def test_link_extraction_handles_href_variants_and_deduplicates(spark):
    html = """<A class=x HREF='HTTP://B.org/1'> <a href=https://b.org>  <a href="/own">
        <a href = "//c.org?q"> <a data-href="//d.org"> <link href="//e.org"> <a href="//a.org/">"""
    pages_df = documents(
        spark, [("a.org", html * 2000), ("", html)], "host STRING, html STRING"
    )
    assert values(urls.extract_host_links(pages_df)) == [
        ("a.org", "b.org"),
        ("a.org", "c.org"),
    ]


def test_distrust_blocks_linking_hosts_unless_outweighed_by_trust(spark):
    rows = [
        page(1, "good.com", "forum.org"),
        page(2, "forum.org", "casino.net"),
        page(3, "farm.org", "casino.net"),
        page(4, "feeder.org", "farm.org", "good.com"),
        page(5, "casino.net", "victim.org"),
        *[page(None, "victim.org")] * 2,
    ]
    classified_df = urls.classify_urls(
        with_conflicting_columns(documents(spark, rows, PAGE_SCHEMA)), URL_RULES
    )
    verdicts = [verdict for _, verdict in values(classified_df, "page_id", "verdict")]
    assert verdicts == ["allow"] * 4 + ["block"] * 3


def test_reputation_scores_match_exact_pagerank(spark):
    rng, num_hosts = random.Random(3), 25
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(60)}
    links_df = documents(
        spark,
        [(str(src), str(dst)) for src, dst in edges],
        "source STRING, target STRING",
    )
    seed_rows = [
        ("0", "allow"),
        ("1", "allow"),
        ("2", "block"),
        ("2", "allow"),
        (None, "block"),
    ]
    seeds_df = documents(spark, seed_rows, "host STRING, verdict STRING")
    actual = np.zeros((num_hosts, 2))
    for row in urls.propagate_host_reputation(
        links_df, seeds_df, urls.PropagationConfig(damping=0.4)
    ).collect():
        actual[int(row.host)] = row.trust, row.distrust

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for scores, graph, seed_hosts in zip(
        actual.T, (adjacency, adjacency.T), ([0, 1], [2])
    ):
        transitions = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.4 * transitions.T,
            np.isin(range(num_hosts), seed_hosts),
        )
        assert scores == pytest.approx(expected, abs=1e-3)


def test_classify_urls_handles_tied_rules_empty_input_and_invalid_verdict(spark):
    rules = [urls.UrlRule("allow", "org"), urls.UrlRule("block", "org")]
    pages_df = documents(spark, [page(1, "a.org")], PAGE_SCHEMA)
    assert values(urls.classify_urls(pages_df, rules), "verdict") == ["block"]
    assert urls.classify_urls(documents(spark, [], PAGE_SCHEMA), []).isEmpty()
    with pytest.raises(ValueError, match="maybe"):
        urls.classify_urls(pages_df, [urls.UrlRule("maybe", "org")])
