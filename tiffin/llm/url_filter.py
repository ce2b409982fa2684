"""Allow or block pages using explicit URL rules, falling back to the host's link-graph scores.

The rules also seed the link graph. A host is trusted if they allow most of its pages and distrusted
if they block most of them. ``link_graph`` propagates both scores to hosts the rules do not cover.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.frames import broadcast_if_small
from tiffin.llm.link_graph import propagate_trust
from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an absolute or scheme-relative anchor URL; other links are to the same host.
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the ``classify_urls`` rules DataFrame from a short list of (verdict, host, path)."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    min_distrust: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules``, of any size, has ``verdict``,
    ``host`` and ``path``. A rule matches pages on its host and all subdomains by path prefix. The
    longest rule wins; ties go to the longer host, then to block. If no rule matches, a page is
    blocked if its host's distrust is at least ``min_distrust`` and exceeds its trust.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML has no
    links, and HTML is never truncated. Null ids and duplicate rows pass through, other columns and
    rules containing nulls are ignored, and empty input produces empty output.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    linked_hosts = F.regexp_extract_all(
        F.col("html").cast("string"), F.lit(_LINKED_HOST_PATTERN)
    )
    parsed_pages = checkpoint(
        pages.select(
            "page_id",
            _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias(
                "host"
            ),
            F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
            F.array_distinct(F.transform(linked_hosts, _ascii_lower)).alias("targets"),
        )
    )
    edges = parsed_pages.filter("host != ''").selectExpr(
        "host AS source", "explode(targets) AS target"
    )
    pages_with_rules = checkpoint(_apply_rules(parsed_pages.drop("targets"), rules))
    scores = checkpoint(
        propagate_trust(edges, _get_seed_hosts(pages_with_rules), damping, tolerance)
    )
    scored_pages = lookup_join(
        pages_with_rules, broadcast_if_small(scores, F.octet_length("host")), ["host"]
    )
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    graph_verdict = F.when(
        (distrust >= min_distrust) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    verdict_columns = {
        "verdict": F.coalesce("verdict", graph_verdict),
        "trust": trust,
        "distrust": distrust,
    }
    return scored_pages.withColumns(verdict_columns).select(
        "page_id", "host", "path", "rule", *verdict_columns
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-priority matching ``rule`` and its ``verdict`` to each page.

    Each path is truncated to every prefix length for which its host has a rule, and the prefixes
    are used as join keys. Work per page is therefore bounded by URL length, not rules per host.
    """
    domain = _ascii_lower(F.col("host"))
    name = F.concat(domain, "path")
    # Structs compare field by field, so the maximum matching struct is the highest-priority rule.
    ranked_rule = F.struct(
        F.length(name), F.length(domain), "verdict", name.alias("name")
    )
    valid_rules = rules.select("verdict", "host", "path").dropna()
    rules_by_prefix = valid_rules.groupBy(
        domain.alias("domain"), F.col("path").alias("prefix")
    )
    rules_by_prefix = checkpoint(rules_by_prefix.agg(F.max(ranked_rule).alias("rule")))
    prefix_lengths = checkpoint(_get_prefix_lengths_by_host(pages, rules_by_prefix))
    prefixes = (
        lookup_join(
            pages,
            broadcast_if_small(prefix_lengths, 2 * F.octet_length("host")),
            ["host"],
            "inner",
        )
        .filter(F.col("cut") <= F.length("path"))
        .select("host", "path", "domain", F.left("path", "cut").alias("prefix"))
    )
    rules_by_prefix = broadcast_if_small(
        rules_by_prefix, 2 * F.octet_length("rule.name")
    )
    matches = lookup_join(prefixes, rules_by_prefix, ["domain", "prefix"], "inner")
    best_matches = matches.groupBy("host", "path").agg(F.max("rule").alias("winner"))
    pages_with_rules = lookup_join(pages, best_matches, ["host", "path"])
    return pages_with_rules.selectExpr(
        *pages.columns, "winner.name AS rule", "winner.verdict"
    )


def _get_prefix_lengths_by_host(
    pages: DataFrame, rules_by_prefix: DataFrame
) -> DataFrame:
    """Return the rule path lengths for every ``domain`` suffix of each distinct ``host``."""
    domains = F.expr(
        "transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))"
    )
    hosts = pages.select("host").distinct().withColumn("domain", F.explode(domains))
    prefix_lengths = rules_by_prefix.select(
        "domain", F.length("prefix").alias("cut")
    ).distinct()
    return lookup_join(hosts, prefix_lengths, ["domain"], "inner")


def _get_seed_hosts(pages_with_rules: DataFrame) -> DataFrame:
    def is_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    trusted = F.when(is_majority(ALLOW), True).when(is_majority(BLOCK), False)
    return pages_with_rules.groupBy("host").agg(trusted.alias("trusted"))
