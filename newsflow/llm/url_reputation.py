"""Filtering URLs by rules and, where none fits, by the reputation of their host.

The pages that a rule judges are the labelled outcomes.  A host's share of good pages is
shrunk towards that of its registered domain, that towards its suffix, and that towards
all pages, each by a beta prior whose strength comes from how much the shares at that
level really differ.  A page is blocked when even the upper bound of its host's share of
good pages is low, so hosts of which little is known pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

# Host and path beginning, and the verdict for what they fit.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}

# Second-level names under which country domains are registered.
SHARED_SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")

# Standard deviations between a share's mean and its upper bound, and the least share that passes.
BOUND_DEVIATIONS = 1.645
LEAST_GOOD = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty for NULL or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path, up to a query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or above it and whose path begins ``path``; else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def registered_domain(host: Column) -> Column:
    """The last two names of a host, or three below a shared second level such as ``co.uk``."""
    plain = F.regexp_replace(host, r":\d*$", "")
    shared = "|".join(SHARED_SECOND_LEVEL)
    domain = F.regexp_extract(plain, rf"[^.]+\.(?:(?:{shared})\.[a-z]{{2}}|[^.]+)$", 0)
    return F.when(domain == "", plain).otherwise(domain)


def _strength(groups: DataFrame, mean: Column) -> float:
    """Pseudo-counts of the beta prior around ``mean`` that explain how the groups' shares spread."""
    spread = F.col("n") * F.pow(F.col("good") / F.col("n") - mean, 2) / (mean * (1 - mean))
    known = groups.where((F.col("n") > 1) & (mean > 0) & (mean < 1))
    row = known.agg(F.sum(spread - 1).alias("excess"), F.sum(F.col("n") - 1).alias("n")).first()
    correlation = min(max((row["excess"] or 0.0) / (row["n"] or 1), 0.001), 0.999)
    return 1 / correlation - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, mean, upper)`` for every host of ``(host, good)`` rows; ``good`` is 1, 0 or NULL for no label."""
    hosts = outcomes.groupBy("host").agg(F.sum("good").alias("good"), F.count("good").alias("n"))
    domain = registered_domain(F.col("host"))
    hosts = materialize(hosts.select("host", domain.alias("domain"), F.regexp_replace(domain, r"^[^.]*\.", "").alias("suffix"),
                                     F.coalesce("good", F.lit(0)).alias("good"), "n"))
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    # one good and one bad page more, so that no share is 0 or 1
    parent = hosts.select("suffix").distinct().withColumn("mean", F.lit(((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)))
    above = "suffix"
    for level in ("suffix", "domain", "host"):
        keys = list(dict.fromkeys([above, level]))
        counts = hosts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        joined = counts.join(broadcast_if_small(parent), above)
        strength = _strength(joined, F.col("mean"))
        mean = (F.col("good") + strength * F.col("mean")) / (F.col("n") + strength)
        parent = materialize(joined.select(level, mean.alias("mean"), (F.col("n") + strength).alias("weight")))
        above = level
        if level != "host":
            parent = parent.drop("weight")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return parent.select("host", "mean", (F.col("mean") + BOUND_DEVIATIONS * deviation).alias("upper"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", page_id: str = "page_id") -> DataFrame:
    """``(page_id, host, path, rule, verdict, good_share, upper_bound)`` for every row of ``pages``.

    The longest fitting rule decides; else the host's reputation does.  URLs that are NULL or
    have no ``://`` share the empty host, which has no reputation of its own and passes or
    fails with the average page.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    parsed = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r for r, verdict in rules.items() if verdict == ALLOW])
    reputation = host_reputation(parsed.select("host", allowed.cast("int").alias("good")))
    by_rule = F.when(allowed, ALLOW).when(F.col("rule").isNotNull(), BLOCK)
    by_host = F.when(F.col("upper") < LEAST_GOOD, BLOCK).otherwise(ALLOW)
    return parsed.join(broadcast_if_small(reputation), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"),
        F.col("mean").alias("good_share"), F.least("upper", F.lit(1.0)).alias("upper_bound"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: its host and path, the rule that fits, and whether the page may be used."""
    return judge_urls(read_table(spark, base_dir, "pages"), RULES)
