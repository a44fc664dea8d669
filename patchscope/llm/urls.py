"""URL filters: stated host and path rules first, then association rules mined from labelled pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The item that stands for an unwanted page; no URL token holds a space.
UNWANTED = "unwanted page"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def stated_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules (``host/path``) that fits: its host or a subdomain, and a path that begins with its own."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = (host.eqNullSafe(rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct parts of a host (as ``host:part``) and of a path, without parts of digits alone."""
    words = F.filter(F.split(F.lower(path), "[^\\p{L}\\p{N}-]+"), lambda t: t.rlike("[^0-9]"))
    names = F.transform(F.filter(F.split(host, "[.:]"), lambda t: t != ""), lambda t: F.concat(F.lit("host:"), t))
    return F.array_sort(F.array_distinct(F.concat(names, words)))


def mined_rules(pages: DataFrame, support: float, confidence: float, least_pages: int = 20) -> DataFrame:
    """Token combinations that foretell unwanted pages: ``tokens``, ``confidence``.

    ``pages`` has ``tokens`` and the boolean ``unwanted``. A rule is right
    for at least ``support`` of the pages and for at least ``least_pages`` of
    them, and for at least ``confidence`` of those with its tokens; one that adds tokens to a rule of the same or a higher
    confidence is dropped, as it matches nothing new.
    """
    items = F.when(F.col("unwanted"), F.array_append("tokens", F.lit(UNWANTED))).otherwise(F.col("tokens"))
    support = min(1.0, max(support, least_pages / max(1, pages.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(pages.select(items.alias("items")))
    rules = (model.associationRules.where(F.col("consequent") == F.array(F.lit(UNWANTED)))
             .select(F.array_sort("antecedent").alias("tokens"), "confidence"))
    # A shorter rule makes a longer one needless if all of its tokens are in it: look it up by each token left out.
    shorter = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("least"))
    parts = rules.select("tokens", "confidence", F.explode(F.transform("tokens", lambda t: F.array_except(
        "tokens", F.array(t)))).alias("part"))
    needless = parts.join(shorter, "part").where(F.col("least") >= F.col("confidence")).select("tokens").distinct()
    return rules.join(needless, "tokens", "left_anti")


def rule_matches(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``tokens`` list that holds all tokens of a rule, its highest ``confidence``.

    The rules are looked up by an inverted index from a token to the rules with it.
    """
    rules = rules.select(F.xxhash64("tokens").alias("rule"), F.size("tokens").alias("needed"), "confidence",
                         F.explode("tokens").alias("token"))
    return (tokens.distinct().select("tokens", F.explode("tokens").alias("token")).join(rules, "token")
            .groupBy("tokens", "rule", "needed", "confidence").agg(F.count("*").alias("held")).where("held = needed")
            .groupBy("tokens").agg(F.max("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, labels: DataFrame, allow: Sequence[str], block: Sequence[str],
               support: float = 0.002, confidence: float = 0.6) -> DataFrame:
    """Allow or block every page by its URL.

    The longest stated rule that fits decides; without one, a page is blocked if
    it holds all tokens of a rule mined from labelled pages. ``pages`` has
    ``page_id`` and ``url``; ``labels`` has ``page_id`` and ``unwanted``, and
    rows of it with a null are left out. Returns ``page_id``, ``host``,
    ``path``, ``rule`` (the stated one, or null), ``verdict`` and
    ``confidence`` (of the mined rule that matches, or null) for every row.
    Without labels, what no stated rule fits is allowed. An empty table gives an
    empty result; other columns are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.select("*", stated_rule(F.col("host"), F.col("path"), [*allow, *block]).alias("rule"),
                           url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    labelled = judged.join(labels.where("unwanted is not null").select("page_id", "unwanted"), "page_id")
    found = rule_matches(judged.select("tokens"), mined_rules(labelled, support, confidence))
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(list(block))).otherwise(F.col("confidence").isNotNull())
    return judged.join(found, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"), "confidence")
