"""Tests for URL rules and host reputation using synthetic hosts."""

import numpy as np
import pytest

from lotwise.llm.url_filter import ALLOW, BLOCK, UrlRule, host_reputation, classify_urls
from tests.llm.support import (
    assert_colliding_columns_preserved,
    to_multiset,
    create_df,
    with_colliding_columns,
)
from tests.support import get_physical_plan

OUTCOME_SCHEMA = "url string, bad boolean"
RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "site.org", "/es/"),
    UrlRule(ALLOW, "a.net", "/x"),
    UrlRule(BLOCK, "net", "/xyz"),
]
URL_CASES = [
    ("https://WWW.Site.ORG/es/A?q=/#f", "www.site.org", "/es/A", "site.org/es/", BLOCK),
    ("http://site.org/ES/", "site.org", "/ES/", "org/", ALLOW),
    ("http://mysite.org/es/", "mysite.org", "/es/", "org/", ALLOW),
    ("http://mysite.org/es/", "mysite.org", "/es/", "org/", ALLOW),
    ("ftp://org/?u=http://b.net/xyz", "org", "/", "org/", ALLOW),
    ("http://a.net/xyz", "a.net", "/xyz", "net/xyz", BLOCK),
    ("http://site.org#/es/", "site.org", "", None, ALLOW),
    ("http://me@É.org:80/", "me@É.org:80", "/", None, ALLOW),
    ("http://b.com/" + "x" * 100_000, "b.com", "/" + "x" * 100_000, None, ALLOW),
    ("site.org/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_applies_longest_matching_rule_and_defaults_to_allow_without_outcomes(spark):
    pages_df = with_colliding_columns(
        create_df(spark, [(row[0], 0) for row in URL_CASES], "url string, host int")
    )
    classified_df = classify_urls(pages_df, create_df(spark, [], OUTCOME_SCHEMA), RULES)
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(URL_CASES)
    assert_colliding_columns_preserved(classified_df.collect())
    assert "Python" not in get_physical_plan(classified_df)


def test_hosts_with_few_outcomes_inherit_domain_reputation(spark):
    counts_by_host = {f"h{i}.good{i % 5}.co.uk": (20, i % 2) for i in range(20)}
    counts_by_host |= {f"h{i}.junk.co.uk": (20, 19) for i in range(4)}
    counts_by_host |= {"rogue.good0.co.uk": (60, 58), "unlucky.good1.co.uk": (1, 1)}
    outcomes = [
        (f"http://{host}/", i < bad_count)
        for host, (page_count, bad_count) in counts_by_host.items()
        for i in range(page_count)
    ]
    expected_verdicts = {
        "http://h0.junk.co.uk/": BLOCK,
        "http://h0.junk.co.uk/help": ALLOW,
        "http://unseen.junk.co.uk:8080/": BLOCK,
        "http://rogue.good0.co.uk/": BLOCK,
        "http://h0.good0.co.uk/": ALLOW,
        "http://unlucky.good1.co.uk/": ALLOW,
        "http://unseen.co.uk/": ALLOW,
        "http://10.0.0.1/": ALLOW,
    }
    outcomes = create_df(
        spark,
        [*outcomes, ("http://h0.good0.co.uk/", None), (None, True)],
        OUTCOME_SCHEMA,
    )
    pages_df = create_df(spark, [(url,) for url in expected_verdicts], "url string")
    classified_df = classify_urls(
        pages_df, outcomes, [UrlRule(ALLOW, "junk.co.uk", "/help")], confidence=0.8
    )
    assert dict(classified_df.select("url", "verdict").collect()) == expected_verdicts


def test_recovers_prior_strength_and_shrinkage_reduces_error(spark):
    rng, pages_per_host = np.random.default_rng(0), 10
    true_rates = rng.beta(2, 6, 2000)
    bad_counts = rng.binomial(pages_per_host, true_rates)
    rows = [
        (f"h{host_index:04d}.site.com", bool(page_index < bad_count))
        for host_index, bad_count in enumerate(bad_counts)
        for page_index in range(pages_per_host)
    ]
    posterior = (
        host_reputation(create_df(spark, rows, "host string, bad boolean"))
        .toArrow()
        .sort_by("host")
    )
    assert posterior["weight"][0].as_py() - pages_per_host == pytest.approx(
        2 + 6, rel=0.2
    )
    assert np.mean((posterior["mean"].to_numpy() - true_rates) ** 2) < 0.7 * np.mean(
        (bad_counts / pages_per_host - true_rates) ** 2
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            create_df(spark, [], "url string"), create_df(spark, [], OUTCOME_SCHEMA)
        ).collect()
        == []
    )
