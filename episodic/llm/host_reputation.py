"""URL filter: hand-kept rules first, then the reputation of the host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episodic.llm.common import ascii_lower, stored

# Under a country's two letters, these labels belong to the registry: co.uk is a suffix like com, not an owner's domain.
REGISTRY_LABELS = ["ac", "co", "com", "edu", "gob", "gov", "gouv", "go", "ne", "net", "or", "org", "nom", "mil", "sch"]

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (lower case) and path; both are empty for NULL or a url without ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return (pages.withColumn("host", ascii_lower(F.regexp_extract(url, URL_PARTS, 1)))
            .withColumn("path", F.regexp_extract(url, URL_PARTS, 2)))


def longest_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``(host, path, verdict)`` that fits a url, as a struct (rule, verdict), or NULL.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path))
        chosen = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))) \
            .otherwise(chosen)
    return chosen


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Label each page (host, bad) by its own markup.

    A page is bad when over 2.5% of its characters are ``*$%#!|`` or over 30% are
    capitals, the marks of symbol spam and shouting.  Pages without markup give no outcome.
    """
    size = F.length("html")
    marks = size - F.length(F.regexp_replace("html", r"[*$%#!|]+", ""))
    capitals = size - F.length(F.regexp_replace("html", "[A-Z]+", ""))
    return (pages.where(size > 0)
            .select("host", ((marks > size * 0.025) | (capitals > size * 0.3)).cast("long").alias("bad")))


def host_posteriors(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """Posterior rate of bad pages for every host of ``outcomes(host, bad)``.

    Each host's rate is shrunk towards that of its registered domain (the suffix
    and one label more), which is shrunk towards its suffix (the last label, or the
    last two as in ``co.uk``), which is shrunk towards the rate of all pages.  How strongly is learnt at each level
    from how far the rates of its members spread beyond chance (the
    beta-binomial's method of moments).  Outcomes are summed per host before
    anything else, so a host with most of the pages costs one row.

    Returns host, n_outcomes, bad_rate (posterior mean) and bad_rate_floor, the
    mean less ``z`` posterior standard deviations.
    """
    labels = F.reverse(F.split("host", r"\."))
    registry = (F.length(F.get(labels, F.lit(0))) == 2) & F.get(labels, F.lit(1)).isin(REGISTRY_LABELS)
    size = F.when(registry, 2).otherwise(1)
    hosts = stored(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.sum("bad").alias("bad"))
                   .where("n > 0")
                   .withColumn("suffix", F.concat_ws(".", F.slice(labels, F.lit(1), size)))
                   .withColumn("domain", F.concat_ws(".", F.slice(labels, F.lit(1), size + 1))), "host-outcomes")
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    members = (hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
               .withColumn("prior", F.lit((total.bad + 1) / (total.n + 2) if total.n else 0.5)))
    above = None
    for level, below in (("suffix", "domain"), ("domain", "host"), ("host", None)):
        if above is not None:
            members = (hosts.groupBy(*dict.fromkeys((parent, level))).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
                       .join(above, parent))
        spread = members.agg(
            F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)
                  / (F.col("prior") * (1 - F.col("prior")))).alias("seen"),
            F.count("*").alias("k"), F.sum("n").alias("n")).first()
        within = (spread.seen - spread.k) / (spread.n - spread.k) if spread.n and spread.n > spread.k else 0.0
        strength = 1 / min(max(within, 1e-3), 0.9) - 1
        members = members.withColumn("rate", (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength))
        parent, above = level, members.select(level, F.col("rate").alias("prior"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + F.lit(strength + 1)))
    return members.select("host", F.col("n").alias("n_outcomes"), F.col("rate").alias("bad_rate"),
                          F.greatest(F.col("rate") - z * deviation, F.lit(0.0)).alias("bad_rate_floor"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]],
               max_bad_rate: float = 0.2) -> DataFrame:
    """Allow or block every row of ``pages(page_id, url)``.

    The longest fitting rule decides.  Without one, a page is blocked when its
    host's rate of bad pages is above ``max_bad_rate`` even at the lower end of
    what the outcomes support.  Hosts without outcomes are allowed.

    Returns page_id, host, path, rule, verdict, bad_rate, bad_rate_floor.
    """
    reputation = stored(host_posteriors(outcomes), "host-reputation")
    judged = with_host_and_path(pages.select("page_id", "url")).withColumn("chosen", longest_rule(rules))
    by_host = F.when(F.col("bad_rate_floor") > max_bad_rate, "block").otherwise("allow")
    return (judged.join(reputation, "host", "left")
            .select("page_id", "host", "path", F.col("chosen.rule").alias("rule"),
                    F.coalesce("chosen.verdict", by_host).alias("verdict"), "bad_rate", "bad_rate_floor"))
