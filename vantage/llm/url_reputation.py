"""Reputation of web hosts, and a verdict for every URL.

Pages with a known outcome vote on their host. A host with few pages says little,
so its rate of bad pages is drawn towards that of its registered domain, the
domain's towards its suffix and the suffix's towards all hosts. How strongly
depends on how alike the members of each level are, which the outcomes tell
(an empirical-Bayes beta-binomial model). A URL is blocked when even the low end
of its host's rate is too high. Explicit rules come before reputation.

Everything is a column expression, a grouping or an equi-join. Null URLs and URLs
without ``://`` have an empty host and path; hosts without outcomes are allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Suffixes of two parts under which domains are registered.
SECOND_LEVEL = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "co.nz", "co.za")


def host(url: Column) -> Column:
    name = F.when(F.locate("://", url) > 0, F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1))
    return F.coalesce(F.translate(name, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.when(F.locate("://", url) > 0, F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule such as ``example.com/private/`` that covers the host, or its subdomains, and the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        covers = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def page_outcomes(pages: DataFrame, most_symbols: float = 0.01) -> DataFrame:
    """Weak labels ``url, bad``: a page is bad when symbols that prose hardly uses make up over ``most_symbols`` of it."""
    size = F.length("html")
    symbols = size - F.length(F.translate("html", "$%*~^|", ""))
    return pages.filter(size > 0).select("url", (symbols > most_symbols * size).cast("int").alias("bad"))


def _spread(children: DataFrame, level: str, prior: Column) -> DataFrame:
    """Per ``level``: pages, bad pages and how strongly its children share one rate (``strength``)."""
    sums = children.groupBy(level).agg(
        F.sum("pages").alias("pages"), F.sum("bad").alias("bad"), F.count("*").alias("children"),
        F.sum(F.col("pages") * F.col("pages")).alias("squares"), F.sum(F.col("bad") * F.col("bad") / F.col("pages")).alias("between"),
    )
    rate = F.col("bad") / F.col("pages")
    noise = rate * (1 - rate)
    free = F.col("children") - 1
    room = noise * (F.col("pages") - F.col("squares") / F.col("pages") - free)
    alike = (F.col("between") - F.col("pages") * rate * rate - noise * free) / F.when(room > 0, room)
    alike = F.greatest(F.lit(0.001), F.least(F.lit(0.9), F.coalesce(alike, prior)))
    return sums.select(level, "pages", "bad", ((1 - alike) / alike).alias("strength"))


def host_reputation(outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """One row per host of ``url, bad`` outcomes: ``host, bad_rate, low_rate``.

    ``low_rate`` is the posterior mean less ``deviations`` posterior standard deviations.
    """
    parts = F.split("host", r"\.")
    last_two = F.concat_ws(".", F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2))
    long = last_two.isin(*SECOND_LEVEL)
    hosts = (
        outcomes.select(host(F.col("url")).alias("host"), "bad").filter("host != '' AND bad IS NOT NULL")
        .groupBy("host").agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"))
        .withColumn("suffix", F.when(long, last_two).otherwise(F.element_at(parts, -1)))
        .withColumn("domain", F.concat_ws(".", F.slice(parts, F.greatest(F.size(parts) - F.when(long, 2).otherwise(1), F.lit(1)), 3)))
        .withColumn("web", F.lit("all"))
    )
    usual = F.lit(0.1)
    domains = _spread(hosts, "domain", usual).join(hosts.groupBy("domain").agg(F.first("suffix").alias("suffix")), "domain")
    suffixes = _spread(domains.drop("strength"), "suffix", usual).withColumn("web", F.lit("all"))
    web = _spread(suffixes.drop("strength"), "web", usual)

    def shrink(rows: DataFrame, above: DataFrame, level: str) -> DataFrame:
        """Add the posterior mean of ``rows`` under the rate and strength of the level above."""
        up = above.select(level, F.col("rate").alias("up_rate"), F.col("strength").alias("up_strength"))
        mean = (F.col("bad") + F.col("up_strength") * F.col("up_rate")) / (F.col("pages") + F.col("up_strength"))
        return rows.join(up, level).withColumn("rate", mean)

    web = web.withColumn("rate", F.col("bad") / F.col("pages"))
    suffixes = shrink(suffixes, web, "web").drop("up_rate", "up_strength")
    domains = shrink(domains, suffixes, "suffix").drop("up_rate", "up_strength")
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("pages") + F.col("up_strength") + 1))
    return shrink(hosts, domains, "domain").select("host", F.col("rate").alias("bad_rate"), F.greatest(F.lit(0.0), F.col("rate") - deviations * spread).alias("low_rate"))


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: dict[str, str], most_bad: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` with the host's rates, one row per page."""
    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    verdict = F.when(F.col("low_rate") > most_bad, "block").otherwise("allow")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    judged = urls.join(reputation, "host", "left").withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "bad_rate", "low_rate")
