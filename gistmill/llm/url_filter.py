"""URL filtering: allow or block pages by explicit rules, falling back to host trust scores."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.strings import null_to_empty
from gistmill.llm.host_trust import PropagationSettings, compute_host_scores
from gistmill.llm.words import ascii_lower
from gistmill.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

# For reference, a host scores 0.85 if it is the only one linking to a blocked seed, and 0.21 if it is one of four.
MAX_NET_DISTRUST = 0.25

_URL = r"://([^/?#]*)([^?#]*)"
_LINK_TO_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)??href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for pages on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The concatenated host and path, such as ``example.com/de/``."""
        return self.host + self.path


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame,
    max_net_distrust: float = MAX_NET_DISTRUST,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, trust, distrust)`` for every input row, including duplicates.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its host's
    distrust exceeds its trust by more than ``max_net_distrust``. Both scores propagate from the ``(host, trusted)``
    rows of ``seeds`` over the links in the pages' ``html``. Rules are inlined into the query plan, so pass long host
    lists as ``seeds``. A URL that is null or has no ``://`` gets an empty host and path, and is allowed.
    """
    scores = compute_host_scores(
        extract_host_links(pages), seeds.filter(F.col("host") != ""), settings
    )
    scored = lookup_join(apply_rules(pages, rules), scores, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    fallback_verdict = F.when(
        F.col("distrust") - F.col("trust") > max_net_distrust, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("verdict", fallback_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)``, with null ``rule`` and ``verdict`` if no rule matches."""
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )
    parsed = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def derive_seed_hosts(
    pages: DataFrame, rules: Sequence[Rule], blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Derive ``(host, trusted)`` seeds for a crawl that has no host allowlist or blocklist.

    A host is blocked if its name contains one of ``blocked_words`` delimited by dots or hyphens, or if the rules block
    most of its pages. Otherwise, it is trusted if the rules allow most of its pages.
    """
    majorities = (
        (2 * F.count_if(F.col("verdict") == name) > F.count("*")).alias(name)
        for name in (ALLOW, BLOCK)
    )
    host_majorities = apply_rules(pages, rules).groupBy("host").agg(*majorities)
    blocked_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    is_blocked = F.col(BLOCK) | F.col("host").rlike(
        f"(?:^|[.-])(?:{blocked_pattern})(?:$|[.:-])"
    )
    return host_majorities.filter(is_blocked | F.col(ALLOW)).select(
        "host", (~is_blocked).alias("trusted")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return a ``(source, target)`` edge for each host a page links to. Relative links are same-host and skipped."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_TO_HOST)))
    links = pages.select(
        url_host(F.col("url")).alias("source"), F.explode(targets).alias("target")
    )
    return links.filter(F.col("source") != "").withColumn(
        "target", ascii_lower(F.col("target"))
    )


def url_host(url: Column) -> Column:
    """Extract the host, between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _URL, 1))


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.regexp_extract(null_to_empty(url), _URL, 2)
