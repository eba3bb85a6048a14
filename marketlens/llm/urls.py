"""Judge urls by rules and by the reputation of their hosts.

Labelled page outcomes are counted per host. Few outcomes say little, so the
share of bad pages is shrunk by beta-binomial priors: a suffix towards all pages,
a registered domain towards its suffix, a host towards its domain. How strongly is
estimated from how much the shares differ at each level. A host is blocked when
even the lower bound of its share is high. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tasks import stored

# Suffixes of two parts under which anyone can register a domain.
TWO_PART_SUFFIXES = [
    "ac.jp", "ac.uk", "co.id", "co.il", "co.in", "co.jp", "co.kr", "co.nz", "co.th", "co.uk", "co.za", "com.ar", "com.au",
    "com.br", "com.cn", "com.co", "com.hk", "com.mx", "com.my", "com.sg", "com.tr", "com.tw", "com.ua", "com.vn", "ne.jp",
    "net.au", "or.jp", "org.au", "org.uk",
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; nulls if none fits.

    ``rules`` maps a host and path such as ``example.com/en/`` to ``allow`` or
    ``block``. A rule fits its host and all subdomains.
    """
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        at, slash, start = name.partition("/")
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def strength(groups: DataFrame) -> float:
    """Prior observations per group, by the moments of the groups' shares ``bad / n``.

    The less the shares differ beyond chance, the stronger the prior, from 1 to 1000.
    """
    total = groups.agg(F.count("*").alias("g"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
                       F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"), F.sum(1 / F.col("n")).alias("inverse")).first()
    if total.g < 2:
        return 1000.0
    share = total.bad / total.n
    spread = total.g * (total.squares - total.n * share ** 2) / ((total.g - 1) * total.n)
    beyond = spread - share * (1 - share) * total.inverse / total.g
    return 1000.0 if beyond <= 0 else min(1000.0, max(1.0, (share * (1 - share) - spread) / beyond))


def domain_of(host: str, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """The registered domain of a host and its suffix, which has two parts if it is one of ``suffixes``."""
    two = F.substring_index(host, ".", -2)
    long = two.isin(*suffixes)
    return (F.when(long, F.substring_index(host, ".", -3)).otherwise(two),
            F.when(long, two).otherwise(F.substring_index(host, ".", -1)))


def host_reputations(hosts: DataFrame, outcomes: DataFrame, z: float = 1.64,
                     suffixes: Sequence[str] = TWO_PART_SUFFIXES) -> DataFrame:
    """Shrunk share of bad pages for every host of ``hosts``.

    ``outcomes`` has a host and ``bad`` (0 or 1) per labelled page. Returns host,
    n (labelled pages), bad_share (posterior mean) and bad_share_low (``z``
    standard deviations below it). Without outcomes every share is 0.
    """
    counted = outcomes.where("bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    domain, suffix = domain_of("host", suffixes)
    counts = stored(hosts.select("host").distinct().join(counted, "host", "full").select(
        "host", domain.alias("domain"), suffix.alias("suffix"),
        F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("bad", F.lit(0)).alias("bad")))
    total = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    share, known = F.lit((total.bad or 0) / (total.n or 1)), counts
    for level in ("domain", "suffix"):
        groups = counts.groupBy(level).agg(F.sum("n").alias(f"{level}_n"), F.sum("bad").alias(f"{level}_bad"))
        known = known.join(groups, level)
    # Each level's prior leaves out what the level below has counted, so that no page counts twice.
    levels = [("suffix_", "domain_", counts.groupBy("suffix")), ("domain_", "", counts.groupBy("domain"))]
    for above, below, groups in levels:
        weight = strength(groups.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).where("n > 0"))
        n, bad = (F.col(f"{above}{c}") - F.col(f"{below}{c}") for c in ("n", "bad"))
        share = (bad + weight * share) / (n + weight)
    weight = strength(counts.where("n > 0"))
    mean = (F.col("bad") + weight * share) / (F.col("n") + weight)
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + weight + 1))
    return known.select("host", "n", mean.alias("bad_share")).withColumn(
        "bad_share_low", F.greatest(F.lit(0.0), F.col("bad_share") - z * deviation))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], most_bad: float = 0.5) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url).

    ``outcomes`` has url and ``bad`` (0 or 1) of labelled pages. The longest rule
    that fits decides; without one, a host is blocked if its share of bad pages is
    above ``most_bad`` even at the lower bound. Returns page_id, host, path, rule,
    verdict and bad_share. A null url, or one without ``://``, has an empty host
    and path. Other columns are not read.
    """
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    known = host_reputations(parts, outcomes.select(host_of("url").alias("host"), "bad"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_share_low") > most_bad, "block").otherwise("allow")
    return parts.join(known, "host").select("page_id", "host", "path", rule.alias("rule"),
                                            F.coalesce(verdict, by_host).alias("verdict"), "bad_share")
