"""Judging page addresses by rules and by the reputation of their hosts.

A rule names a host and the start of a path; the longest rule that fits decides.
Elsewhere the host's reputation does: the share of its labelled pages that were
bad, shrunk towards the share of its registered domain, and that towards the
share of its suffix. How strongly is learned from how much the hosts of a
domain differ (a beta-binomial prior). A host without labelled pages is judged
by its domain, or else its suffix, or else by all pages. A page is blocked only
if its host's share of bad pages is above the limit with high confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Share of bad pages above which a host is blocked, and how many standard deviations it must be above.
LIMIT = 0.5
CONFIDENCE = 2.0
#: Bounds of the prior's weight, in labelled pages.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 1000.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty if there is none."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path with its leading slash, without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else NULL. A rule fits its host, all subdomains and every path that starts with its own."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def registered_domain(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add ``share``: bad pages of each group, shrunk to ``prior`` with the weight that the groups' spread implies.

    The weight comes from the method of moments over all groups with labelled
    pages: groups that differ no more than chance would have them are shrunk
    most. ``doubt`` times ``share * (1 - share)`` is the variance of the share;
    a group without labelled pages has its parent's doubt on top of its own.
    """
    distance = F.col("pages") * F.pow(F.col("bad") / F.col("pages") - F.col("prior"), 2)
    chance = F.col("prior") * (1 - F.col("prior"))
    moments = groups.where("pages > 0").agg(F.sum(distance).alias("_spread"), F.sum(chance).alias("_chance"), F.sum(F.col("pages") * chance).alias("_most"))
    excess = (F.col("_spread") - F.col("_chance")) / F.nullif(F.col("_most") - F.col("_chance"), F.lit(0.0))
    weight = F.when(excess > 0, F.greatest(F.lit(LEAST_WEIGHT), F.least(F.lit(MOST_WEIGHT), 1 / excess - 1))).otherwise(MOST_WEIGHT)
    return groups.crossJoin(F.broadcast(moments.select(F.coalesce(weight, F.lit(MOST_WEIGHT)).alias("weight")))) \
        .withColumns({"share": (F.col("bad") + F.col("weight") * F.col("prior")) / (F.col("pages") + F.col("weight")),
                      "doubt": 1 / (F.col("pages") + F.col("weight") + 1) + F.when(F.col("pages") == 0, F.col("prior_doubt")).otherwise(0)})


def _with_prior(groups: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """Add ``prior``, the share of the group's parent without the group itself, whose pages would else count twice, and ``prior_doubt``."""
    known = parents.select(parent, F.col("doubt").alias("prior_doubt"), *(F.col(name).alias(f"_{name}") for name in ("bad", "pages", "weight", "prior")))
    others = (F.col("_bad") - F.col("bad") + F.col("_weight") * F.col("_prior")) / (F.col("_pages") - F.col("pages") + F.col("_weight"))
    return groups.join(known, parent).withColumn("prior", others).select(*groups.columns, "prior", "prior_doubt")


def reputations(outcomes: DataFrame) -> DataFrame:
    """``host``, ``bad_share`` and ``bad_share_bound`` from labelled pages (``host``, ``bad`` boolean).

    The bound is the lower end of the posterior. Outcomes without a host are
    left out; those without a label count as no page, but their host is judged
    too. Outcomes shrink to one row per host before anything is joined.
    """
    hosts = outcomes.where("host != ''").groupBy("host") \
        .agg(F.count("bad").alias("pages"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad")) \
        .withColumns({"domain": registered_domain(F.col("host")), "suffix": suffix(F.col("host"))})
    totals = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    everywhere = hosts.agg(((F.sum("bad") + 1) / (F.sum("pages") + 2)).alias("prior"), (1 / (F.sum("pages") + 3)).alias("prior_doubt"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*totals).crossJoin(F.broadcast(everywhere)))
    domains = _shrunk(_with_prior(hosts.groupBy("suffix", "domain").agg(*totals), suffixes, "suffix"))
    judged = _shrunk(_with_prior(hosts, domains, "domain"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) * F.col("doubt"))
    return judged.select("host", F.col("share").alias("bad_share"), (F.col("share") - CONFIDENCE * deviation).alias("bad_share_bound"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and the host's reputation for every page.

    ``rules`` maps rules to verdicts. A host without labelled pages has the
    reputation of its surroundings; a page without an address has none and is
    allowed. Repeated rows are judged alike.
    """
    address = F.col(url)
    split = pages.select(key, host_of(address).alias("host"), path_of(address).alias("path"))
    ruled = split.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    unlabelled = split.select("host", F.lit(None).cast("boolean").alias("bad"))
    known = ruled.join(reputations(outcomes.select("host", "bad").unionByName(unlabelled)), "host", "left")
    by_rule = F.create_map(*(F.lit(part) for pair in rules.items() for part in pair)) if rules else F.lit(None)
    earned = F.when(F.col("bad_share_bound") > LIMIT, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(F.element_at(by_rule, F.col("rule")), earned) if rules else earned
    return known.select(key, "host", "path", "rule", verdict.alias("verdict"), "bad_share", "bad_share_bound")
