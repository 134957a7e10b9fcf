"""Allow or block page addresses by fixed rules and by the reputation of their host.

Labelled outcomes (good or bad pages) are counted per host, registered domain and suffix.
Few labels say little about a host, so its rate of good pages is shrunk towards that of
its domain, the domain's towards its suffix and the suffix's towards the overall rate. How
strongly is learned from the data: the less the groups of a level differ, beyond what
chance explains, the stronger the beta prior from above. A host without labels has the
posterior of its domain, else of its suffix, else the overall rate. A host is blocked only
when even the upper bound of its posterior rate lies below the wanted rate.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennel.llm.common import written


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"),
                 Rule("www.example.com", "/en/", "allow"), Rule("net", "/es/", "block"),
                 Rule("net", "/fr/", "block"))
# Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br",
                      "com.cn", "com.mx", "com.tr", "gov.uk", "net.au", "org.au", "org.uk")
WANTED_RATE = 0.5
BOUND_SDS = 2.0
LEVELS = ("suffix", "domain", "host")
# Prior strengths, in pages: the range that the estimate is held to.
WEAKEST, STRONGEST = 1.0, 10_000.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or an address without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Text and verdict of the longest rule that fits (null where none does)."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def name_levels(host: Column) -> list[Column]:
    """Suffix and registered domain of a host; a port is left out, an IP address is its own domain."""
    name = F.regexp_replace(host, r":\d*$", "")
    address = name.rlike(r"^[\d.]+$|^\[")
    labels = F.when(F.substring_index(name, ".", -2).isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    suffix = F.when(labels == 2, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(labels == 2, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    return [F.when(address, F.lit("")).otherwise(suffix).alias("suffix"),
            F.when(address, name).otherwise(domain).alias("domain")]


def _strength(groups: DataFrame) -> DataFrame:
    """One row: the strength of the beta prior that explains how ``groups`` differ.

    Moments of the beta-binomial: squared distances of the groups' rates from their
    prior means, less what binomial chance adds, against the variance of single pages.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    between = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2) - chance)
    pages = F.sum((F.col("n") - 1) * chance)
    share = F.greatest(F.try_divide(between, pages), F.lit(0.0))
    strength = F.try_divide(1 - share, share)
    return groups.agg(F.least(F.greatest(F.coalesce(strength, F.lit(STRONGEST)), F.lit(WEAKEST)),
                              F.lit(STRONGEST)).alias("strength"))


def _bounded(rate: Column, weight: Column) -> Column:
    """Rate and upper bound of a beta posterior."""
    return F.struct(rate.alias("rate"), (rate + BOUND_SDS * F.sqrt(rate * (1 - rate) / (weight + 1))).alias("upper"))


def host_reputation(outcomes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``host, rate, upper`` of every host of ``wanted``, from labelled pages (``host``, ``good`` boolean).

    Counts are summed before anything is shuffled or joined, so a host with a large share
    of all pages costs no more than another. Rows with a null are ignored.
    """
    # One row per host from here on, written once for the three levels.
    hosts = written(outcomes.where(F.col("good").isNotNull() & F.col("host").isNotNull())
                    .groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("good").cast("int")).alias("good"))
                    .select("host", "n", "good", *name_levels(F.col("host"))), "hosts")
    total = hosts.agg(F.try_divide(F.sum("good") + F.lit(0.5), F.sum("n") + F.lit(1.0)).alias("prior"), F.sum("n").alias("n"))
    named = (wanted.select("host").distinct().select("host", *name_levels(F.col("host")))
             .crossJoin(F.broadcast(total.select(_bounded(F.col("prior"), F.col("n") + 1).alias("overall")))))
    above, keys = total.select("prior"), []
    for level in LEVELS:
        parent, keys = list(keys), [*keys, level]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        # The overall rate and each strength are single rows.
        groups = groups.join(above, parent) if parent else groups.crossJoin(F.broadcast(above))
        groups = groups.crossJoin(F.broadcast(_strength(groups)))
        a = F.col("good") + F.col("strength") * F.col("prior")
        b = F.col("n") - F.col("good") + F.col("strength") * (1 - F.col("prior"))
        rated = groups.select(*keys, (a / (a + b)).alias("rate"), (a + b).alias("weight"))
        named = named.join(rated.select(*keys, _bounded(F.col("rate"), F.col("weight")).alias(f"of_{level}")), keys, "left")
        above = rated.select(*keys, F.col("rate").alias("prior"))
    nearest = F.coalesce(*[f"of_{level}" for level in reversed(LEVELS)], "overall")
    return named.select("host", nearest["rate"].alias("rate"), nearest["upper"].alias("upper"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES,
                wanted_rate: float = WANTED_RATE) -> DataFrame:
    """``page_id, host, path, rule, verdict, rate`` for every row of ``pages``.

    ``outcomes`` holds labelled pages (``url``, ``good``). The longest fitting rule decides;
    otherwise a page is blocked when the bound of its host's reputation is below
    ``wanted_rate``. Addresses without a host are allowed, and so is every host when no page is
    labelled. Repeated rows are each judged.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(outcomes.select(host.alias("host"), "good").where(F.col("host") != ""),
                            judged.where(F.col("host") != ""))
    reputation = F.when(F.col("upper") < wanted_rate, F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(known, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), reputation).alias("verdict"), "rate")
