"""Judges urls by rules, and by their host's reputation where no rule fits.

A host's reputation is its rate of bad pages. Hosts with few labelled pages lean
on their registered domain (the last two labels), domains on their suffix (the
last label) and suffixes on the whole: at each level the rates vary around the
level above as a beta distribution, whose strength is estimated from the
data. A host is blocked when the lower bound of its posterior rate is too high.

A NULL url, or one without ``://``, has an empty host and path. NULL outcomes
and outcomes of unknown pages do not count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """``site`` is a host, a slash and the beginning of a path: it fits the host and its subdomains."""

    verdict: str
    site: str


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(rules: list[Rule]) -> Column:
    """The site of the longest rule that fits ``host`` and ``path``, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.site), r.site)):
        host, _, path = rule.site.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))
        found = F.when(fits, F.lit(rule.site)).otherwise(found)
    return found


def _strength(groups: DataFrame) -> float:
    """How many pages the level above is worth: from how far the rates spread beyond chance."""
    excess = F.sum(F.pow(F.col("bad") - F.col("n") * F.col("mean"), 2) / (F.col("mean") * (1 - F.col("mean"))) - F.col("n"))
    row = groups.where("n > 0").agg(excess.alias("excess"), F.sum(F.col("n") * (F.col("n") - 1)).alias("pairs")).first()
    share = min(0.999, max(1e-4, row.excess / row.pairs)) if row.pairs else 0.1
    return 1 / share - 1


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host``, ``n`` labelled pages, and ``alpha`` and ``beta`` of the posterior of its rate of bad pages, for each host.

    ``pages`` has ``page_id`` and ``host``; ``outcomes`` has ``page_id`` and
    ``bad``, 0 or 1.
    """
    outcomes = outcomes.where("bad is not null").groupBy("page_id").agg(F.max("bad").cast("double").alias("bad"))
    counted = pages.join(outcomes, "page_id", "left").groupBy("host").agg(F.count("bad").cast("double").alias("n"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"))
    labels = F.split("host", r"\.")
    groups = counted.withColumns({"suffix": F.element_at(labels, -1), "domain": F.array_join(F.slice(F.concat(F.array(F.lit("")), labels), -2, 2), ".")})
    whole = counted.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    mean = F.lit(((whole.bad or 0) + 1) / ((whole.n or 0) + 2))
    above = None
    for level in ("suffix", "domain", "host"):
        keys = ["suffix", "domain", "host"][: ["suffix", "domain", "host"].index(level) + 1]
        own = groups.groupBy(keys).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
        own = own.withColumn("mean", mean) if above is None else own.join(above, keys[:-1])
        strength = _strength(own)
        alpha, beta = F.col("bad") + strength * F.col("mean"), F.col("n") - F.col("bad") + strength * (1 - F.col("mean"))
        own = own.select(*keys, "n", alpha.alias("alpha"), beta.alias("beta"))
        above = own.select(*keys, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("mean"))
    return own.select("host", "n", "alpha", "beta")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], worst: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_rate`` for each row of ``pages`` (``page_id``, ``url``).

    A host is blocked if its rate of bad pages exceeds ``worst`` even
    ``deviations`` standard deviations below the posterior mean.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    total = F.col("alpha") + F.col("beta")
    rate = F.col("alpha") / total
    bound = rate - deviations * F.sqrt(rate * (1 - rate) / (total + 1))
    hosts = host_reputation(pages, outcomes).select("host", rate.alias("bad_rate"), F.when(bound > worst, "block").otherwise("allow").alias("by_host"))
    verdicts = {rule.site: rule.verdict for rule in rules}
    by_rule = F.lit(None).cast("string")
    for site, verdict in verdicts.items():
        by_rule = F.when(F.col("rule") == site, verdict).otherwise(by_rule)
    judged = pages.join(hosts, "host").withColumn("rule", longest_rule(rules))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, "by_host").alias("verdict"), "bad_rate")
