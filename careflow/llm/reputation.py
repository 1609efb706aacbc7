"""URL filters: hand-kept rules first, then the reputation of the host.

A host's share of bad pages is estimated with beta-binomial shrinkage. Few labelled
pages say little about a host, so its estimate leans on that of its registered domain,
which leans on its suffix, which leans on all pages. How much a level leans on the one
above is estimated from how far its members really differ (empirical Bayes).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.session import checkpoint_root

#: A host is blocked if its share of bad pages is above MOST_BAD with about 95 % certainty.
MOST_BAD, CERTAINTY = 0.5, 1.645
LEVELS = ("suffix", "domain", "host")
#: Public suffixes of two labels, by their last one: the usual ones of the Public Suffix List (publicsuffix.org).
SECOND_LABELS = {
    "ar": "com edu gob gov int mil net org", "au": "asn com edu gov id net org", "bd": "ac com edu gov net org", "br": "art blog com edu eco gov ind jus net org",
    "cn": "ac com edu gov net org", "co": "com edu gov net org", "cy": "ac com gov net org", "eg": "com edu gov net org", "gr": "com edu gov net org",
    "hk": "com edu gov idv net org", "hu": "co info org", "id": "ac co go or sch web", "il": "ac co gov muni net org", "in": "ac co edu firm gen gov ind net nic org res",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or", "kr": "ac co go ne or pe re", "mx": "com edu gob net org", "my": "com edu gov net org",
    "ng": "com edu gov net org", "nz": "ac co geek gen govt iwi maori net org school", "pe": "com edu gob net org", "ph": "com edu gov net org",
    "pk": "com edu gov net org", "pl": "com edu gov info net org", "pt": "com edu gov org", "sa": "com edu gov net org", "sg": "com edu gov net org",
    "th": "ac co go in net or", "tr": "bel com edu gen gov k12 net org web", "tw": "com edu gov idv net org", "ua": "com edu gov in net org",
    "uk": "ac co gov ltd me net nhs org plc police sch", "uy": "com edu gub net org", "ve": "co com gob net org", "vn": "ac com edu gov net org",
    "za": "ac co gov net nom org school web",
}


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest of a hand-kept list of rules that fits, as a struct (rule, verdict), or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host + r.path))
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _parents(host: Column) -> dict[str, Column]:
    last = lambda labels: F.substring_index(host, ".", -labels)
    double = last(2).isin([f"{second}.{top}" for top, seconds in SECOND_LABELS.items() for second in seconds.split()])
    return {"suffix": F.when(double, last(2)).otherwise(last(1)), "domain": F.when(double, last(3)).otherwise(last(2)), "host": host}


def host_reputations(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return host and bad_at_least, a lower bound of its share of bad pages, for each row of ``hosts`` (host).

    ``outcomes`` (host, bad boolean) has one row for each labelled page. Outcomes that are null
    teach nothing. A host without any gets the estimate of its domain, suffix or all
    pages; without any outcomes, every bound is 0. ``hosts`` are distinct and not null.
    """
    counts = outcomes.filter("host != '' and bad is not null").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if("bad").alias("bad")
    )
    known = hosts.select("host").join(counts, "host", "left").fillna(0, ["pages", "bad"])
    # One row for each host, read once for every level.
    checkpoint_root(hosts.sparkSession)
    known = known.select("pages", "bad", *(c.alias(n) for n, c in _parents(F.col("host")).items())).checkpoint()
    pages, bad = known.agg(F.sum("pages"), F.sum("bad")).first()
    above = {"up_n": pages or 0, "up_k": bad or 0, "up_prior": 0.5 if pages else 0.0, "up_weight": 1.0}
    estimate = known.withColumns({name: F.lit(value) for name, value in above.items()})
    n, k, prior = F.col("n"), F.col("k"), F.col("prior")
    for level in LEVELS:
        counted = estimate.groupBy(level).agg(
            F.sum("pages").alias("n"), F.sum("bad").alias("k"), *(F.first(name).alias(name) for name in above)
        )
        # A member's prior is what the level above says without the member's own pages.
        others = (F.col("up_k") - k + F.col("up_weight") * F.col("up_prior")) / (F.col("up_n") - n + F.col("up_weight"))
        members = counted.select(level, "n", "k", others.alias("prior"))
        spread = n * F.pow(k / n - prior, 2) / (prior * (1 - prior))
        labelled, excess, total = members.filter("n > 0").agg(F.count("*"), F.sum(spread), F.sum("n")).first()
        # Spread beyond what chance explains, as a correlation within members; it sets the prior's weight in pages.
        within = (excess - labelled) / (total - labelled) if labelled and total > labelled else 0.0
        weight = 1 / min(max(within, 1e-3), 0.5) - 1
        shrunk = members.select(level, n.alias("up_n"), k.alias("up_k"), prior.alias("up_prior"), F.lit(weight).alias("up_weight"))
        estimate = estimate.drop(*above).join(shrunk, level)
    estimate = estimate.select(
        "host",
        ((F.col("up_k") + F.col("up_weight") * F.col("up_prior")) / (F.col("up_n") + F.col("up_weight"))).alias("mean"),
        (F.col("up_n") + F.col("up_weight")).alias("weight"),
    )
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return estimate.select("host", F.greatest(F.col("mean") - CERTAINTY * deviation, F.lit(0.0)).alias("bad_at_least"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return page_id, host, path, rule, verdict and bad_at_least for every row of ``pages`` (page_id, url).

    ``outcomes`` (url, bad boolean) are labelled pages. A fitting rule decides (``rule`` names
    it); otherwise a host is blocked if its share of bad pages is surely high. A null url
    or one without ``://`` has an empty host and path. Repeated rows stay, other columns are ignored.
    """
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    reputations = host_reputations(
        located.select("host").distinct(), outcomes.select(host_of(F.col("url")).alias("host"), "bad")
    )
    fitted = located.join(reputations, "host", "left").withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("bad_at_least") > MOST_BAD, "block").otherwise("allow")
    return fitted.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_host).alias("verdict"), "bad_at_least"
    )
