"""URL filtering with explicit allow and block rules, falling back to host reputation when no rule matches.

Reputation is the probability that a page on the host is bad, estimated from labelled pages by empirical Bayes. Rates
are shrunk through a hierarchy of beta-binomial models: the global rate is the prior mean for each public suffix, a
suffix's posterior is the prior for its registered domains, and a domain's posterior is the prior for its hosts. Each
level's prior strength is estimated from the dispersion of its members. The model runs entirely as Spark expressions.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    try_divide,
    when,
)

from lotwise import scratch
from lotwise.functions.columns import column
from lotwise.functions.text import ascii_lower
from lotwise.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

# Minimum and maximum prior strength, as a pseudo-count of pages.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}.")


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_share` and `bad_share_bound` to every page.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its host's
    share of bad pages exceeds `max_bad_share` with the given posterior `confidence`, as estimated from `outcomes`
    (`url` and boolean `bad`). Hosts without outcomes fall back to their domain, and domains to their suffix.

    URLs that are null or lack `://` get an empty host and path, and are grouped as one host. Outcomes with a null label
    are ignored, and duplicates are all counted. With no outcomes, only rules block pages. All input rows and columns
    are preserved, except that the new columns overwrite any with the same name.
    """
    host, path = split_url(column(url_column))
    parsed = pages.select(
        struct("*").alias("row"), host.alias("host"), path.alias("path")
    )
    labelled = outcomes.select(split_url(col("url"))[0].alias("host"), "bad")
    reputation = host_reputation(
        labelled.unionByName(parsed.select("host"), True), compound_suffixes
    )
    lower_bound = _wilson_lower_bound(col("mean"), col("weight"), confidence)

    rule = _match_longest_rule(rules, col("host"), col("path"))
    reputation_verdict = when(col("bound") > max_bad_share, BLOCK).otherwise(ALLOW)
    output_row = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", rule["name"])
        .withField("verdict", coalesce(rule["verdict"], reputation_verdict))
        .withField("bad_share", col("mean"))
        .withField("bad_share_bound", col("bound"))
    )
    scored = join_lookup(
        parsed, reputation.select("host", "mean", lower_bound.alias("bound")), ["host"]
    )
    return scored.select(output_row.alias("row")).select("row.*")


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the lowercased host, including any user info and port, and the path without query or fragment."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def host_reputation(
    outcomes: DataFrame, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Return the beta posterior `mean` and `weight` (in pages) for each `host` in `outcomes` (`host`, `bad`)."""
    counts = outcomes.groupBy("host").agg(
        count("bad").alias("pages"), count_if("bad").alias("bad")
    )
    hosts = scratch.checkpoint(
        counts.withColumns(_domain_and_suffix(col("host"), compound_suffixes))
    )
    posterior = hosts.groupBy("web").agg(
        ((F.sum("bad") + 1) / (F.sum("pages") + 2)).alias("mean")
    )
    for parent, level in (("web", "suffix"), ("suffix", "domain"), ("domain", "host")):
        level_stats = hosts.groupBy(parent, level).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        priors = posterior.select(parent, col("mean").alias("prior"))
        level_stats = scratch.checkpoint(join_lookup(level_stats, priors, [parent]))
        strength = _estimate_prior_strength(level_stats)
        weight = strength + col("pages")
        mean = (strength * col("prior") + col("bad")) / weight
        posterior = level_stats.select(
            level, mean.alias("mean"), weight.alias("weight")
        )
    return posterior


def _domain_and_suffix(
    host: Column, compound_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Return a host's registered domain and suffix. An IP address is its own domain, with an empty suffix."""
    hostname = regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    suffixes = "|".join([*map(re.escape, compound_suffixes), "[^.]*"])
    domain = regexp_extract(hostname, rf"(?:^|\.)((?:[^.]*\.)?(?:{suffixes}))$", 1)
    ip_pattern = r"^([\d.]+|\[.*\])$"
    domain = when(hostname.rlike(ip_pattern), hostname).otherwise(domain)
    suffix = when(domain.rlike(ip_pattern), "").otherwise(
        regexp_extract(domain, rf"(?:^|\.)({suffixes})$", 1)
    )
    return {"domain": domain, "suffix": suffix, "web": lit("")}


def _estimate_prior_strength(level_stats: DataFrame) -> float:
    """Estimate the prior strength, as a pseudo-count of pages, by the method of moments.

    With prior mean p and strength s, the number of bad pages out of n has variance n p (1 - p) (1 + (n - 1) / (s + 1)).
    """
    pages = col("pages").cast("double")
    prior = col("prior")
    binomial_variance = pages * prior * (1 - prior)
    excess_variance = F.sum((col("bad") - pages * prior) ** 2 - binomial_variance)
    dispersion = level_stats.agg(
        try_divide(excess_variance, F.sum(binomial_variance * (pages - 1)))
    ).first()[0]
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if dispersion is None:
        return min_strength
    return (
        min(max_strength, max(min_strength, 1 / dispersion - 1))
        if dispersion > 0
        else max_strength
    )


def _wilson_lower_bound(mean: Column, weight: Column, confidence: float) -> Column:
    """Approximate a lower quantile of the beta posterior with the Wilson score bound, which stays within [0, 1]."""
    z = NormalDist().inv_cdf(confidence)
    margin = z * sqrt(weight * mean * (1 - mean) + z**2 / 4)
    return (weight * mean + z**2 / 2 - margin) / (weight + z**2)


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        matches = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return when(
            matches,
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
