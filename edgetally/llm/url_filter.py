"""Classify web page URLs using allow and block rules, falling back to host reputation when no rule matches.

This module uses only native DataFrame operations, so no Python runs on the executors.
"""

import re
import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.llm.host_ranks import rank_hosts
from edgetally.operators.lookups import join_lookup

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Captures the host of an anchor with an absolute or protocol-relative URL. Other links stay on the same host.
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    seeds: DataFrame | None = None,
    steps: int = 20,
    min_distrust: float = 0.01,
) -> DataFrame:
    """Return each ``page_id`` with its URL's ``host`` and ``path``, the matching ``rule`` and the ``verdict``.

    The longest matching rule applies, with block rules winning ties. If none matches, the verdict uses the
    host's ``trust`` and ``distrust``, which ``rank_hosts`` propagates over the links in the pages' ``html``.
    Seed hosts are those matched by a host-wide rule, those containing one of the ``blocked_words`` delimited by
    dots or hyphens, and those in the ``seeds`` DataFrame. Use ``seeds`` for large host lists.

    A URL that is null or lacks ``://`` has an empty host and path. Hosts that no rule or seed reaches are
    allowed. Null HTML has no links. Every row gets a verdict, and duplicate links count once.
    """
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    seed_hosts = _label_seed_hosts(urls.select("host").distinct(), rules, blocked_words)
    seed_hosts = (
        seed_hosts
        if seeds is None
        else seed_hosts.union(seeds.select(_ascii_lower("host"), "is_trusted"))
    )
    host_ranks = rank_hosts(
        extract_host_links(pages), seed_hosts, steps, min_distrust=min_distrust
    )

    ranked_urls = join_lookup(urls, host_ranks, ["host"], "left").withColumn(
        "fitting", _longest_matching_rule(rules, F.col("path"))
    )
    return ranked_urls.select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce(
            "fitting.verdict", F.when(F.col("is_blocked"), "block").otherwise("allow")
        ).alias("verdict"),
        *[F.zeroifnull(name).alias(name) for name in ("trust", "distrust")],
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return edges from each page's ``source`` host to every ``target`` host its anchors link to."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST)))
    links = pages.select(
        url_host("url").alias("source"), F.explode(targets).alias("target")
    )
    return links.filter(F.col("source") != "").withColumn(
        "target", _ascii_lower("target")
    )


def url_host(url: Column | str) -> Column:
    """Extract the host, from after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only ASCII letters."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[Rule], path: Column) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path`` with its ``verdict``, or null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    cases = []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    ):
        is_match = dotted_host.endswith(
            _ascii_lower(F.lit(f".{rule.host}"))
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        cases.append(F.when(is_match, rule_struct))
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _label_seed_hosts(
    hosts: DataFrame, rules: Sequence[Rule], blocked_words: Sequence[str]
) -> DataFrame:
    """Return each ``host`` with an ``is_trusted`` label, which is null for non-seed hosts."""
    is_trusted = _longest_matching_rule(rules, F.lit("/"))["verdict"] == "allow"
    if blocked_words:
        blocked_pattern = "|".join(re.escape(word.lower()) for word in blocked_words)
        is_trusted = F.when(
            F.col("host").rlike(rf"(^|[.-])({blocked_pattern})([.:-]|$)"), False
        ).otherwise(is_trusted)
    return hosts.select("host", is_trusted.alias("is_trusted"))
