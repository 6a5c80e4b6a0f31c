"""Allow and block pages by their address: hand-written rules first, host reputation for the rest.

A host's reputation is the share of bad pages among those already labelled. Few labels say little,
so each share is shrunk towards that of the level above: the host towards its registered domain, the
domain towards its suffix, the suffix towards all pages. How strongly is itself taken from the data
(a beta-binomial prior fitted to the spread of the level's shares). A host is blocked if even the
lower bound of its share is high. All of it is built from Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelog.llm.storage import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Suffixes of two labels under which anyone can register a domain, by country.
SHARED_SUFFIXES = {
    "ar": "com edu gob net org", "au": "asn com edu gov id net org", "bd": "com edu gov net org",
    "br": "art blog com eco edu gov ind jus net org", "cn": "ac com edu gov net org",
    "co": "com edu gov net org", "cy": "ac com gov net org", "ec": "com edu gob net org",
    "eg": "com edu gov net org", "gr": "com edu gov net org", "gt": "com edu gob net org",
    "hk": "com edu gov idv net org", "hu": "co info org", "id": "ac biz co go my net or sch web",
    "il": "ac co gov muni net org", "in": "ac co edu firm gen gov ind net nic org res",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or", "kr": "ac co go ne or pe re",
    "lk": "com edu gov net org", "ma": "ac co gov net org", "mx": "com edu gob net org",
    "my": "com edu gov net org", "ng": "com edu gov net org", "np": "com edu gov net org",
    "nz": "ac co geek gen govt iwi kiwi maori net org school", "pe": "com edu gob net org",
    "ph": "com edu gov net org", "pk": "com edu gov net org", "pl": "com edu gov info net org",
    "pt": "com edu gov org", "py": "com edu gov net org", "ro": "com info org", "rs": "ac co edu gov org",
    "sa": "com edu gov net org", "sg": "com edu gov net org", "th": "ac co go in net or",
    "tr": "av bel biz com edu gen gov k12 net org web", "tw": "com edu gov idv net org",
    "tz": "ac co go ne or", "ua": "com edu gov in kiev net org", "ug": "ac co go ne or",
    "uk": "ac co gov ltd me net nhs org plc police sch", "uy": "com edu gub net org",
    "ve": "co com edu gob net org", "vn": "ac com edu gov net org", "za": "ac co edu gov net org web",
}
#: Levels from the widest to the narrowest.
LEVELS = ["suffix", "domain", "host"]
#: A host is blocked if its share of bad pages is surely above this.
MOST_BAD = 0.5
#: Standard deviations between the expected share and its lower bound.
DEVIATIONS = 2.0


class Rule(NamedTuple):
    """Blocks or allows a host with its subdomains, for paths with a prefix."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, with A-Z in lower case; '' without
    a :// or a url."""
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, CAPITALS.lower())
    return F.when(F.instr(url, "://") > 0, host).otherwise("")


def path_of(url: Column) -> Column:
    """What follows the host up to a ? or #; '' without a :// or a url."""
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    return F.when(F.instr(url, "://") > 0,
                  F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)).otherwise("")


def by_rules(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of the longest rule that fits, as text, and its verdict; null if none does."""
    fits = [F.when(((host == rule.host) | host.endswith("." + rule.host))
                   & path.startswith(rule.path),
                   F.struct(F.lit(rule.host + rule.path).alias("rule"),
                            F.lit(rule.verdict).alias("verdict")))
            for rule in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)]
    return F.coalesce(*fits, F.lit(None))


def with_levels(pages: DataFrame) -> DataFrame:
    """Adds the suffix of ``host`` (its last label, or the last two for shared suffixes such as co.uk)
    and the registered domain, which has one label more."""
    two = F.substring_index("host", ".", -2)
    shared = two.isin([f"{name}.{country}" for country, names in SHARED_SUFFIXES.items()
                       for name in names.split()])
    return pages.withColumns({
        "domain": F.when(shared, F.substring_index("host", ".", -3)).otherwise(two),
        "suffix": F.when(shared, two).otherwise(F.substring_index("host", ".", -1))})


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Per ``host`` in ``outcomes`` (columns ``host`` and ``bad``, true or false): the expected
    share of bad pages and its lower bound. Rows without an outcome or a host count for nothing.

    Pages are summed per host before anything is shuffled, and every later step works on hosts.
    """
    hosts = stored(with_levels(
        outcomes.where("host <> '' and bad is not null").groupBy("host")
        .agg(F.count("*").cast("double").alias("n"),
             F.sum(F.col("bad").cast("double")).alias("k"))), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    # one bad and one good page more than seen, so that no share is 0 or 1
    above = hosts.select("suffix").distinct().withColumn(
        "prior", F.lit(((total.k or 0.0) + 1) / ((total.n or 0.0) + 2))).withColumn(
        "doubt", F.lit(0.0))
    for place, level in enumerate(LEVELS):
        up = LEVELS[:place]
        groups = stored(hosts.groupBy(level, *up).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
                        .join(above, up[-1] if up else level), level)
        strength = prior_strength(groups)
        alpha = F.col("k") + strength * F.col("prior")
        size = F.col("n") + strength
        share = alpha / size
        # chance among the group's own pages, and what is not sure about the level above
        doubt = share * (1 - share) / (size + 1) + (strength / size) ** 2 * F.col("doubt")
        known = groups.select(level, share.alias("share"),
                              (share - DEVIATIONS * F.sqrt(doubt)).alias("bound"),
                              doubt.alias("doubt"))
        above = known.select(level, F.col("share").alias("prior"), "doubt")
    return known.drop("doubt")


def prior_strength(groups: DataFrame) -> float:
    """How many pages the prior is worth: fitted to how far the groups' shares k / n lie from
    their priors, beyond what chance does. One row reaches the driver."""
    share, prior = F.col("k") / F.col("n"), F.col("prior")
    fit = groups.agg(F.sum(F.col("n") * (share - prior) ** 2).alias("spread"),
                     F.sum(prior * (1 - prior)).alias("chance"),
                     F.sum(F.col("n") * prior * (1 - prior)).alias("most")).first()
    if not fit.most:
        return 1.0
    # the share of the variance that is true difference between groups
    between = (fit.spread - fit.chance) / max(fit.most - fit.chance, 1e-9)
    between = min(max(between, 0.001), 0.5)
    return 1 / between - 1


def judged_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule],
                url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits, or null) and ``verdict``
    (the rule's, else block for hosts with a bad reputation, else allow).

    Hosts without labelled pages are allowed. Null and broken urls have an empty host and path.
    Every row stays; columns of the same names are replaced.
    """
    host = host_of(F.col(url))
    placed = pages.withColumn("path", path_of(F.col(url))).withColumn("host", host)
    known = stored(host_reputation(outcomes).select(F.col("host").alias("__host"), "bound"),
                   "reputation").withColumnRenamed("bound", "__bound")
    found = by_rules(F.col("host"), F.col("path"), rules)
    return (placed.join(known, placed["host"] == known["__host"], "left")
            .withColumn("rule", found)
            .withColumn("verdict", F.coalesce(
                F.col("rule.verdict"),
                F.when(F.col("__bound") > MOST_BAD, "block").otherwise("allow")))
            .withColumn("rule", F.col("rule.rule"))
            .drop("__host", "__bound"))
