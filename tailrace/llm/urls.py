"""Rule-based URL filtering, falling back to trust and distrust propagated over the host graph.

Trust propagates forward along links from trusted hosts, since good sites rarely link to bad ones.
Distrust propagates backward from blocked hosts, since sites that link to bad ones are suspect. Both
are personalised PageRank, computed with joins. Only built-in Spark functions are used.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    every,
    explode_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from tailrace.functions.headers import ascii_lower
from tailrace.operators.joins import broadcast_if_small
from tailrace.session import checkpointed

ALLOW, BLOCK = "allow", "block"
# Words that mark a host name as gambling, pornography, pill selling, tracking or spam.
SPAM_WORDS = tuple(
    "adult ads bets betting casino pills poker porn spam viagra xxx".split()
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for paths starting with `path` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation and the threshold for blocking a host.

    Each seed starts with unit mass. A host accumulates incoming mass and splits `damping` times
    that amount equally among its neighbours, until an iteration propagates less than `tolerance`
    per seed. A host is blocked if its distrust is at least `min_distrust` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.05

    def __post_init__(self):
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "damping must be from 0 to under 1, and tolerance positive"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, and the host's `trust` and `distrust`.

    The longest matching rule applies, with ties going to `block`. Unmatched pages get their host's
    verdict from `propagate_host_reputation`. `seeds` defaults to `seeds_from_rules`. A URL that is
    null or has no `://` gets an empty host and path and is allowed. Null HTML has no links, and
    repeated links are deduplicated. Every row is classified, and other columns are ignored.
    """
    url = coalesce(pages[url_column], lit(""))
    parsed_pages = pages.select(
        pages[id_column].alias("page_id"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        pages[html_column].alias("html"),
    )
    rule_results = parsed_pages.withColumn("ruling", _match_rule(rules)).select(
        "*", "ruling.*"
    )
    seeds = seeds_from_rules(rule_results) if seeds is None else seeds
    hosts = propagate_host_reputation(extract_host_links(parsed_pages), seeds, config)
    hosts = broadcast_if_small(hosts.withColumnRenamed("verdict", "host_verdict"))
    return rule_results.join(hosts, "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", "host_verdict", lit(ALLOW)).alias("verdict"),
        zeroifnull("trust").alias("trust"),
        zeroifnull("distrust").alias("distrust"),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (`source`, `target`) host pairs from each page's `host` and `html`."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST)))
    return (
        pages.select(
            col("host").alias("source"), explode_outer(targets).alias("target")
        )
        .withColumn("target", ascii_lower(col("target")))
        .where("source <> '' AND source <> target")
        .distinct()
    )


def seeds_from_rules(
    rule_results: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return a seed `verdict` for each `host` with a spam word in its name or a majority verdict."""

    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    spam_pattern = "|".join(map(re.escape, spam_words)) or "(?!)"
    is_spam = col("host").rlike(f"(?<![a-z])(?:{spam_pattern})(?![a-z])")
    verdict = when(is_spam | has_majority(BLOCK), BLOCK).when(
        has_majority(ALLOW), ALLOW
    )
    return (
        rule_results.where("host <> ''")
        .groupBy("host")
        .agg(verdict.alias("verdict"))
        .dropna()
    )


def propagate_host_reputation(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute `trust`, `distrust` and `verdict` for every `host` reachable from a seed.

    A seed keeps its own verdict, and is blocked if it is listed with both. Dividing a score by its
    sum over all hosts gives the PageRank of a random walk that restarts at the seeds.
    """
    seeds = checkpointed(
        seeds.dropna(subset=["host", "verdict"])
        .groupBy("host")
        .agg(every(col("verdict") == ALLOW).alias("good"))
    )
    bidirectional_expr = (
        "stack(2, true, source, target, false, target, source) AS (good, host, to)"
    )
    edges = checkpointed(links.selectExpr(bidirectional_expr))
    degrees = checkpointed(edges.groupBy("good", "host").count())
    frontiers = [seeds.withColumn("mass", lit(1.0))]
    seed_mass = frontier_mass = _total_mass_by_label(frontiers[0])
    while any(
        mass >= config.tolerance * seed_mass[label]
        for label, mass in frontier_mass.items()
    ):
        contributions = checkpointed(
            frontiers[-1]
            .join(degrees, ["good", "host"])
            .withColumn("mass", config.damping * col("mass") / col("count"))
        )
        incoming = edges.join(contributions, ["good", "host"]).groupBy(
            col("to").alias("host"), "good"
        )
        frontiers.append(checkpointed(incoming.agg(F.sum("mass").alias("mass"))))
        frontier_mass = _total_mass_by_label(frontiers[-1])

    def sum_mass(label: bool) -> Column:
        return zeroifnull(F.sum(when(col("good") == label, col("mass"))))

    is_suspect = (col("distrust") >= config.min_distrust) & (
        col("distrust") > col("trust")
    )
    return (
        reduce(DataFrame.unionByName, frontiers)
        .groupBy("host")
        .agg(sum_mass(True).alias("trust"), sum_mass(False).alias("distrust"))
        .join(seeds, "host", "left")
        .withColumn(
            "verdict", when(coalesce("good", ~is_suspect), ALLOW).otherwise(BLOCK)
        )
        .drop("good")
    )


def _total_mass_by_label(frontier: DataFrame) -> dict[bool, float]:
    return dict(frontier.groupBy("good").sum("mass").collect())


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a (`rule`, `verdict`) struct for the highest-priority match on `host` and `path`."""
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"Unknown verdicts: {sorted(unknown)}")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    dotted_host = concat(lit("."), "host")
    match_exprs = [
        when(
            dotted_host.endswith(f".{host.lower()}") & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in ranked
    ]
    return coalesce(
        *match_exprs, lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )
