"""Tests for URL filtering. All hostnames are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stagetrail.llm.queries import URL_RULES
from stagetrail.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    host_standing,
    classify_urls,
)
from tests.compare import assert_same_rows, index_rows_by
from tests.llm.samples import make_pages_df, table

CASES = [
    (
        "https://A.Example.ORG/es/x?y#z",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        BLOCK,
    ),
    ("http://example.org/en/10", "example.org", "/en/10", "example.org/en/1", BLOCK),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://anexample.org/es/", "anexample.org", "/es/", "org/", ALLOW),
    ("http://org/", "org", "/", "org/", ALLOW),
    ("http://b.org?/es/", "b.org", "", None, ALLOW),
    ("http://c.com:80/de/", "c.com:80", "/de/", None, ALLOW),
    ("x://É.com/de/\n://d.org/", "É.com", "/de/\n://d.org/", "com/de/", BLOCK),
    ("http://big-casino.com/fr/", "big-casino.com", "/fr/", "com/fr/", ALLOW),
    ("http://big-casino.com/en/", "big-casino.com", "/en/", None, BLOCK),
    ("http://alphabets.net#/", "alphabets.net", "", None, ALLOW),
    ("example.org/es/", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_longest_matching_rule_takes_precedence(spark):
    classified_df = classify_urls(
        make_pages_df(spark, [(None, case[0], None) for case in CASES]), URL_RULES
    )
    actual = classified_df.select("host", "path", "rule", "verdict").collect()
    assert_same_rows(actual, [case[1:] for case in CASES])


def test_distrust_propagates_backward_and_trust_forward(spark):
    html_by_host = {
        "farm.test": '<A class=x HREF="//BAD.test/a">' * 3,
        "feeder.test": "<a href='https://farm.test'>",
        "good.test": "<a href=http://paper.test/>",
        "paper.test": '<a href="http://farm.test/">',
        "casino.test": '<a href="http://victim.test/">',
        "victim.test": '<!-- <a href="http://bad.test"> --><a href="/bad.test">'
        + "<a " * 50_000,
        "listed.test": "",
    }
    classified_df = classify_urls(
        make_pages_df(
            spark, [(1, f"http://{host}/", html) for host, html in html_by_host.items()]
        ),
        [Rule(BLOCK, "bad.test"), Rule(ALLOW, "good.test")],
        known_hosts=table(
            spark, "host string, verdict string", [("listed.test", BLOCK)]
        ),
    )
    blocked = {
        host
        for host, row in index_rows_by(classified_df, "host").items()
        if row.verdict == BLOCK
    }
    assert blocked == {"farm.test", "feeder.test", "casino.test", "listed.test"}


def get_verdicts_by_host(spark, links: dict[str, list[str]], **options) -> dict:
    rows = [
        (1, f"http://{host}/", "".join(f"<a href=//{target}>" for target in targets))
        for host, targets in links.items()
    ]
    rules = [Rule(BLOCK, "bad.test"), Rule(ALLOW, "org")]
    return index_rows_by(
        classify_urls(make_pages_df(spark, rows), rules, **options), "host"
    )


def test_verdicts_are_independent_of_unrelated_seeds(spark):
    links = {
        "farm.test": ["bad.test"],
        "feeder.test": ["farm.test"],
        "paper.test": ["farm.test"],
    }
    unrelated = {f"seed{n}.org": [] for n in range(200)}
    baseline = get_verdicts_by_host(spark, links)
    with_unrelated = get_verdicts_by_host(spark, links | unrelated)
    assert with_unrelated["feeder.test"].distrust == pytest.approx(0.85**2 / 2)
    assert all(
        baseline[host] == with_unrelated[host] and baseline[host].verdict == BLOCK
        for host in links
    )


def test_small_distrust_contributions_accumulate_at_hub(spark):
    link_farms = {f"farm{n}.test": ["bad.test"] for n in range(2000)}
    unrelated = {f"seed{n}.org": [] for n in range(200)}
    hub = get_verdicts_by_host(
        spark, link_farms | unrelated | {"hub.test": list(link_farms)}
    )["hub.test"]
    assert (hub.verdict, hub.distrust) == (BLOCK, pytest.approx(0.85**2))


def test_propagation_continues_while_verdict_is_undecided(spark):
    # The exact distrust is 0.2 / (1 - 0.2**2) = 0.20833, but three iterations only reach 0.208.
    links = {"twin.test": ["bad.test"], "bad.test": ["twin.test"]}
    verdicts = get_verdicts_by_host(
        spark, links, propagation=PropagationConfig(0.2, min_distrust=0.2083)
    )
    assert verdicts["twin.test"].verdict == BLOCK


def test_host_scores_match_exact_pagerank_solution(as_if_large):
    rng, size, damping = random.Random(1), 30, 0.2
    links = {tuple(rng.sample(range(size), 2)) for _ in range(60)} | {
        (n, 0) for n in range(1, size)
    }
    scores_df = host_standing(
        table(
            as_if_large,
            "source string, target string",
            [(str(a), str(b)) for a, b in links],
        ),
        table(
            as_if_large,
            "host string, verdict string",
            [("0", BLOCK), ("1", ALLOW), ("1", ALLOW)],
        ),
        PropagationConfig(damping, tolerance=1e-3),
    )
    scores = index_rows_by(scores_df, "host")
    adjacency = np.array(
        [[(a, b) in links for b in range(size)] for a in range(size)], float
    )
    for column, edges, seed in (("trust", adjacency, 1), ("distrust", adjacency.T, 0)):
        transitions = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(size) - damping * transitions.T, np.eye(size)[seed]
        )
        assert [scores[str(n)][column] for n in range(size)] == pytest.approx(
            expected, abs=1e-3
        )


def test_empty_input_without_rules_returns_no_rows(spark):
    assert classify_urls(make_pages_df(spark, []), []).collect() == []
