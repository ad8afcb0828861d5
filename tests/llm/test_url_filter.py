"""Tests for URL rules and host reputation. All hosts are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from classmill.llm.queries import URL_RULES
from classmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    beta_quantile,
    filter_urls,
    host_reputation,
)
from classmill.runtime.frames import create_local_dataframe
from tests.helpers import assert_same_rows, get_physical_plan


def make_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", page_idx < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for page_idx in range(n_pages)
    ]
    return create_local_dataframe(spark, rows, "url string, is_bad boolean")


def make_pages_df(spark, urls):
    return create_local_dataframe(spark, zip(urls), "url string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://A.Example.NET/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("https://example.net?/en/", "example.net", "", None, ALLOW),
        ("https://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("x://net/#y://org/fr/", "net", "/", "net/", BLOCK),
        (
            "http://É.example.com/de/\n",
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            BLOCK,
        ),
        (
            "http://internet/" + "p" * 100_000,
            "internet",
            "/" + "p" * 100_000,
            None,
            ALLOW,
        ),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = make_pages_df(spark, [row[0] for row in expected]).withColumns(
        dict.fromkeys(["site", "host"], F.lit("own"))
    )
    verdicts_df = filter_urls(pages_df, make_outcomes_df(spark, {}), URL_RULES)
    assert_same_rows(
        verdicts_df.where("site = 'own'").select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(verdicts_df))


def test_host_reputation_shrinks_towards_domain_and_suffix_priors(spark):
    host_counts = {
        f"h{host}.shop{domain}.test": (host % 2, 20)
        for host in range(6)
        for domain in range(8)
    }
    host_counts |= {f"h{host}.farm.test": (19 + host % 2, 20) for host in range(6)}
    host_counts |= {f"www.junk{domain}.invalid": (20, 20) for domain in range(8)}
    host_counts |= {"once.shop0.test": (1, 1), "hacked.shop1.test": (390, 400)}
    expected_verdicts = {
        "h0.shop2.test": ALLOW,
        "once.shop0.test": ALLOW,
        "hacked.shop1.test": BLOCK,
        "user@HACKED.shop1.test.:8080": BLOCK,
        "h0.farm.test": BLOCK,
        "h1.farm.test": ALLOW,
        "unseen.farm.test": BLOCK,
        "unseen.example": ALLOW,
    }
    pages_df = make_pages_df(
        spark,
        [
            f"https://{host}/"
            for host in [*expected_verdicts, "www.new.invalid", "www.new.test"]
        ],
    )
    rows = filter_urls(
        pages_df, make_outcomes_df(spark, host_counts), [UrlRule(ALLOW, "h1.farm.test")]
    ).collect()
    rows_by_host = {row.url[8:-1]: row for row in rows}
    assert {
        host: rows_by_host[host].verdict for host in expected_verdicts
    } == expected_verdicts
    assert (
        rows_by_host["www.new.invalid"].bad_share
        > 0.9
        > 0.5
        > rows_by_host["www.new.test"].bad_share
    )


def test_recovers_prior_and_bound_matches_posterior_quantile(spark):
    rng = np.random.default_rng(4)
    true_rates = rng.beta(3, 9, 600)
    host_counts = {
        f"h{i}.one.co.uk": (int(rng.binomial(25, rate)), 25)
        for i, rate in enumerate(true_rates)
    }
    rows_by_host = {
        row.site: row
        for row in host_reputation(make_outcomes_df(spark, host_counts)).collect()
    }
    rows = [rows_by_host[host] for host in host_counts]
    assert {(row.domain, row.suffix) for row in rows} == {("one.co.uk", "co.uk")}
    assert rows[0].alpha + rows[0].beta - 25 == pytest.approx(12, rel=0.25)
    smoothed_rates = np.array([row.bad_share for row in rows])
    raw_rates = np.array([row.n_bad / 25 for row in rows])
    assert ((smoothed_rates - true_rates) ** 2).mean() < 0.8 * (
        (raw_rates - true_rates) ** 2
    ).mean()
    for row in rows[:20]:
        quantile = np.quantile(rng.beta(row.alpha, row.beta, 20_000), 0.05)
        assert row.bad_share_bound == pytest.approx(quantile, abs=0.005)


@pytest.mark.parametrize("share", [0.05, 0.5, 0.99])
def test_beta_quantile_for_uniform_skewed_and_concentrated_posteriors(spark, share):
    shapes = [
        (1.0, 1.0),
        (1.9, 0.1),
        (0.1, 1.9),
        (0.5, 0.5),
        (1e-6, 2.0),
        (3.0, 40.0),
        (3e9, 7e9),
        (50.0, 1e-3),
    ]
    quantiles_df = create_local_dataframe(spark, shapes, "a double, b double").select(
        beta_quantile(F.col("a"), F.col("b"), share)
    )
    expected = [
        np.quantile(np.random.default_rng(1).beta(*shape, 400_000), share)
        for shape in shapes
    ]
    assert [row[0] for row in quantiles_df.collect()] == pytest.approx(
        expected, abs=0.004
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            make_pages_df(spark, []), make_outcomes_df(spark, {}), URL_RULES
        ).collect()
        == []
    )
