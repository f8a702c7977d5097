"""URL filtering with explicit allow/block rules, falling back to host reputation.

Reputation is propagated over the host link graph with personalised PageRank. Trust propagates
forward from trusted seeds, since good hosts rarely link to bad ones (Gyöngyi et al., 2004).
Distrust propagates backward from blocked seeds, since linking to a bad host is a negative signal
(Krishnan and Raj, 2006).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
)

from stagetrail.llm.expressions import or_empty, url_host, url_path
from stagetrail.operators.joins import Lookup
from stagetrail.session import materialize, materialize_with_cleanup

ALLOW, BLOCK = "allow", "block"

# A host is a blocked seed if its name contains one of these as a whole word.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_DECIMALS = 9
_NON_RENDERED_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation and the blocking threshold.

    Attributes:
        damping: Fraction of its incoming score that a host propagates. Each seed starts with 1.
        tolerance: Maximum amount by which a host's trust or distrust may be underestimated.
        min_distrust: A host is blocked if its distrust is at least this and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.1

    def blocks(self, trust: Column, distrust: Column) -> Column:
        return (distrust >= self.min_distrust) & (distrust > trust)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    known_hosts: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`, `html`) as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule` and `verdict`, plus the host's `trust` and `distrust`.

    The longest matching rule applies; ties prefer the longer host, then the block rule. A URL that
    is null or has no `://` gets an empty host and path, has no reputation, and is allowed. Null
    HTML yields no links. Links between the same two hosts are deduplicated.

    A host is a seed if it is listed in `known_hosts` (`host`, `verdict`), if the rules give more
    than half of its pages the same verdict, or if its name contains a blocked word. Hosts that
    appear only as link targets are matched against the rules using the root path.
    """
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    rule_matches = urls.withColumn("ruling", _match_rule(rules))
    links = materialize(extract_host_links(pages), "links")
    seeds = _build_seed_hosts(rule_matches, links, rules, blocked_words)
    if known_hosts is not None:
        seeds = seeds.union(known_hosts.select("host", "verdict"))
    scores = materialize_with_cleanup(
        partial(host_standing, links, seeds, propagation), "hosts"
    )

    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    is_distrusted = propagation.blocks(trust, distrust)
    verdict = coalesce("ruling.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    scored_urls = Lookup.measured(scores, "host").attach(rule_matches, "page_id")
    return scored_urls.select(
        *("page_id", "host", "path", "ruling.rule", verdict.alias("verdict")),
        *(trust.alias("trust"), distrust.alias("distrust")),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct links from one host (`source`) to another (`target`)."""
    rendered = regexp_replace(or_empty("html"), _NON_RENDERED_PATTERN, "")
    targets = array_distinct(regexp_extract_all(rendered, lit(_LINK_HOST_PATTERN), 1))
    links = pages.select(
        url_host("url").alias("source"), explode(targets).alias("target")
    )
    links = links.withColumn("target", url_host(concat(lit("://"), "target")))
    return links.where("source not in ('', target)").distinct()


def host_standing(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from `seeds` (`host`, `verdict`).

    PageRank is summed as a power series: each iteration propagates only the previous iteration's
    delta, in both directions at once. Dangling nodes propagate nothing.

    Iteration stops once the residual mass, even if concentrated on one host, would be within the
    tolerance and change no verdict. A host's verdict is therefore independent of seeds that cannot
    reach it.
    """
    if not 0 <= propagation.damping < 1 or propagation.tolerance <= 0:
        raise ValueError(
            "spreading ends only with a damping below 1 and a tolerance above 0"
        )

    def node_id(verdict: Column, host: str) -> Column:
        return concat_ws(" ", verdict, host)

    def build_edge(verdict: str, src: str, dst: str) -> Column:
        endpoints = node_id(lit(verdict), src).alias("node"), node_id(
            lit(verdict), dst
        ).alias("onward")
        return struct(*endpoints)

    def sum_mass(verdict: str) -> Column:
        return F.sum(when(col("node").startswith(verdict), col("mass")).otherwise(0))

    def aggregate_scores(masses: DataFrame) -> DataFrame:
        return masses.groupBy(split("node", " ", 2)[1].alias("host")).agg(
            F.round(sum_mass(ALLOW), _DECIMALS).alias("trust"),
            F.round(sum_mass(BLOCK), _DECIMALS).alias("distrust"),
        )

    edge_pair = array(
        build_edge(ALLOW, "source", "target"), build_edge(BLOCK, "target", "source")
    )
    edges = links.select(inline(edge_pair))
    degrees = materialize(
        edges.groupBy("node").agg(count("*").alias("degree")), "degrees"
    )
    seeds = (
        seeds.dropna().select(node_id(col("verdict"), "host").alias("node")).distinct()
    )
    delta = materialize(seeds.withColumn("mass", lit(1.0)), "wave")
    deltas = [delta]
    # Upper bound on what one unit of frontier mass can add over all remaining iterations.
    gain = propagation.damping / (1 - propagation.damping)
    while True:
        frontier = delta.join(degrees, "node")
        totals = frontier.select(sum_mass(ALLOW), sum_mass(BLOCK)).first()
        residuals = [gain * (mass or 0) for mass in totals]
        if round(max(residuals), _DECIMALS) == 0:
            break
        if max(residuals) <= propagation.tolerance:
            summed = (
                reduce(DataFrame.union, deltas)
                .groupBy("node")
                .agg(F.sum("mass").alias("mass"))
            )
            deltas = [materialize(summed, "waves")]
            if _are_verdicts_stable(
                aggregate_scores(deltas[0]), *residuals, propagation
            ):
                break
        contribution = (col("mass") * propagation.damping / col("degree")).alias("mass")
        contributions = Lookup.measured(frontier.select("node", contribution), "node")
        incoming = contributions.attach(edges, "onward").where("mass is not null")
        incoming = incoming.groupBy(col("onward").alias("node")).agg(
            F.sum("mass").alias("mass")
        )
        deltas.append(delta := materialize(incoming, "wave"))
    return aggregate_scores(reduce(DataFrame.union, deltas))


def _are_verdicts_stable(
    scores: DataFrame,
    residual_trust: float,
    residual_distrust: float,
    propagation: PropagationConfig,
) -> bool:
    """Check that the residual mass cannot change any verdict, even for hosts not yet reached."""
    if residual_distrust and residual_distrust >= propagation.min_distrust:
        return False
    trust = col("trust")
    distrust = col("distrust")
    blocked_best_case = propagation.blocks(trust + residual_trust, distrust)
    blocked_worst_case = propagation.blocks(trust, distrust + residual_distrust)
    return scores.where(blocked_best_case != blocked_worst_case).isEmpty()


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the best matching `rule` and its `verdict` for columns `host` and `path`, or null."""
    result = when(lit(False), lit(None).cast("struct<rule: string, verdict: string>"))
    by_priority = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule)
    )
    for verdict, host, path in reversed(by_priority):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {verdict}")
        matches = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(path)
        decision = struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict"))
        result = result.when(matches, decision)
    return result


def _build_seed_hosts(
    rule_matches: DataFrame,
    links: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str],
) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("ruling.verdict") == verdict) > count("*")

    majority = when(has_majority(ALLOW), ALLOW).when(has_majority(BLOCK), BLOCK)
    crawled = rule_matches.groupBy("host").agg(majority.alias("verdict"))
    linked = links.select(
        col("target").alias("host"), lit("/").alias("path")
    ).distinct()
    linked = linked.join(crawled, "host", "left_anti").select(
        "host", _match_rule(rules)["verdict"]
    )
    seeds = crawled.union(linked)
    if blocked_words:
        pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, blocked_words))})(?![a-z])"
        verdict = when(col("host").rlike(pattern), BLOCK).otherwise(col("verdict"))
        seeds = seeds.withColumn("verdict", verdict)
    return seeds
