"""URL filtering by host rules and an empirical-Bayes reputation of hosts.

A host's share of good pages is estimated from labelled outcomes. With few pages of its
own it leans on its registered domain, that on its suffix, and that on all pages: each
level is a beta prior for the next, as strong as the spread between its members warrants.
A page is blocked when even the upper bound of its host's posterior is too low.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), rule.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _levels(host: Column, double_suffixes: Sequence[str]) -> list[Column]:
    """Suffix, registered domain and host; ``double_suffixes`` are those of two labels."""
    last_two = F.substring_index(host, ".", -2)
    double = last_two.isin(list(double_suffixes)) if double_suffixes else F.lit(False)
    suffix = F.when(double, last_two).otherwise(F.substring_index(host, ".", -1))
    domain = F.when(double, F.substring_index(host, ".", -3)).otherwise(last_two)
    return [suffix.alias("suffix"), domain.alias("domain"), host.alias("host")]


def _prior_strength(groups: DataFrame, prior: Column) -> float:
    """Pages that a prior is worth: many if the groups differ no more than chance makes them."""
    variance = prior * (1 - prior)
    row = groups.agg(
        F.sum((F.col("good") - F.col("n") * prior) ** 2 - F.col("n") * variance).alias("beyond_chance"),
        F.sum(F.col("n") * (F.col("n") - 1) * variance).alias("most"),
    ).first()
    likeness = (row["beyond_chance"] or 0.0) / row["most"] if row["most"] else 0.0
    likeness = min(max(likeness, 0.001), 0.5)
    return (1 - likeness) / likeness


def host_reputation(outcomes: DataFrame, double_suffixes: Sequence[str] = ()) -> tuple[list[DataFrame], tuple[float, float]]:
    """Beta posteriors ``a`` and ``b`` per suffix, domain and host, and those of all pages.

    ``outcomes`` has ``url`` and ``good`` (1 or 0, NULL ignored), a row per labelled page.
    """
    labelled = outcomes.where("good is not null").select(url_host(F.col("url")).alias("host"), F.col("good").cast("double").alias("good"))
    hosts = labelled.groupBy("host").agg(F.sum("good").alias("good"), F.count("*").alias("n"))
    hosts = stored(hosts.select(*_levels(F.col("host"), double_suffixes), "good", "n"), "host-outcomes")
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    everywhere = ((total["good"] or 0.0) + 1, (total["n"] or 0) - (total["good"] or 0.0) + 1)
    names = ["suffix", "domain", "host"]
    above = None
    levels = []
    for depth, name in enumerate(names):
        sums = hosts.groupBy(*names[: depth + 1]).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        if above is None:
            sums = sums.withColumn("prior", F.lit(everywhere[0] / sum(everywhere)))
        else:
            sums = sums.join(above.select(*names[:depth], (F.col("a") / (F.col("a") + F.col("b"))).alias("prior")), names[:depth])
        sums = stored(sums, "reputation-level")
        strength = _prior_strength(sums, F.col("prior"))
        above = sums.withColumn("a", F.col("good") + strength * F.col("prior")).withColumn(
            "b", F.col("n") - F.col("good") + strength * (1 - F.col("prior"))
        )
        levels.append(above.select(F.col(name).alias(f"{name}_key"), F.struct("a", "b").alias(f"{name}_beta")))
    return levels, everywhere


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    least_good: float = 0.5,
    deviations: float = 2.0,
    double_suffixes: Sequence[str] = (),
) -> DataFrame:
    """A verdict for every page: that of the longest rule that fits, else of its host.

    Returns ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and
    ``reputation``, the upper posterior bound of the share of good pages: the mean plus
    ``deviations`` standard deviations. A host without labelled pages takes the posterior of
    its domain, suffix or all pages. A NULL or malformed url has an empty host and path and
    is judged like an unknown host.
    """
    levels, everywhere = host_reputation(outcomes, double_suffixes)
    judged = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    suffix, domain, host = _levels(F.col("host"), double_suffixes)
    judged = judged.withColumns({"suffix": suffix, "domain": domain})
    for name, level in zip(("suffix", "domain", "host"), levels, strict=True):
        judged = judged.join(level, F.col(name) == F.col(f"{name}_key"), "left").drop(f"{name}_key")
    known = F.struct(F.lit(float(everywhere[0])).alias("a"), F.lit(float(everywhere[1])).alias("b"))
    judged = judged.withColumn("beta", F.coalesce("host_beta", "domain_beta", "suffix_beta", known))
    n = F.col("beta.a") + F.col("beta.b")
    mean = F.col("beta.a") / n
    upper = F.least(F.lit(1.0), mean + deviations * F.sqrt(mean * (1 - mean) / (n + 1)))
    return judged.withColumn("reputation", upper).select(
        id_col,
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("reputation") < least_good, "block").otherwise("allow")).alias("verdict"),
        "reputation",
    )
